"""Merkle manifest of a document table: one digest for all documents, and for each a proof that it is among them.

Every language has a tree over its documents in order of doc_id, and one more tree joins the languages. A
document's place in its tree is found without sorting: bitmaps hold the ids of each language, a directory holds
how many leaves lie before each bitmap, and a rank query counts the bits below an id. Leaves then fill the slots
of blocks by their place, and each block is reduced several levels at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkfunnel.llm.text import stored, with_row_id
from linkfunnel.sources.tables import broadcast_if_small

#: Neighbouring nodes that become one.
RUN = 8
#: Ids of a bitmap, as a power of two, and bitmaps under one entry of the directory above, likewise.
BITMAP_BITS, ENTRY_BITS = 15, 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(text: Column) -> Column:
    """Digest of a document (doc_id, source, lang, n_chars) that has the given text."""
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]
    marked = (F.concat(F.octet_length(f).cast("string"), F.lit(":"), f) for f in (f.cast("string") for f in fields))
    return F.sha2(F.concat(*(F.coalesce(m, F.lit("-")) for m in marked)), 256)


def _leaves_before(counts: DataFrame, tree: list[str], bits: int) -> DataFrame:
    """``counts`` (tree, at, n; ``at`` has ``bits`` bits) with ``before``, the sum of n over smaller ``at`` of the tree.

    Counts are added up per range of ``at`` first, then within each range, so no task gets a whole large tree.
    """
    ahead = F.sum("n").over(Window.partitionBy(*tree, "up").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    up = F.shiftright("at", ENTRY_BITS) if bits > ENTRY_BITS else F.lit(0).cast("long")
    within = counts.withColumn("up", up).withColumn("before", F.coalesce(ahead, F.lit(0)))
    if bits <= ENTRY_BITS:
        return within.drop("up")
    ranges = counts.groupBy(*tree, up.alias("at")).agg(F.sum("n").alias("n"))
    ranges = _leaves_before(ranges, tree, bits - ENTRY_BITS).select(
        *tree, F.col("at").alias("up"), F.col("before").alias("earlier"))
    return (within.join(ranges, [*tree, "up"]).withColumn("before", F.col("before") + F.col("earlier"))
            .drop("up", "earlier"))


def with_places(rows: DataFrame, tree: list[str], number: str, row: str) -> DataFrame:
    """``rows`` with ``place``, from 0, in the order of ``number`` (long) within the columns ``tree``, none of them NULL.

    Rows with equal numbers follow each other in the order of ``row``, which is unique.
    """
    bitmap, bit = F.shiftright(number, BITMAP_BITS), F.col(number).bitwiseAND((1 << BITMAP_BITS) - 1).cast("int")
    ids = rows.groupBy(*tree, number).agg(F.count(F.lit(1)).alias("n"))
    more = F.when(F.col("n") > 1, F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more")))
    bitmaps = stored(ids.groupBy(*tree, bitmap.alias("at")).agg(
        F.bitmap_construct_agg(bit).alias("ids"), F.sum("n").alias("n"), F.collect_list(more).alias("repeated")),
        "manifest-bitmaps")
    starts = _leaves_before(bitmaps.select(*tree, "at", "n"), tree, 64 - BITMAP_BITS)
    directory = bitmaps.drop("n").join(starts.select(*tree, "at", "before"), [*tree, "at"])

    whole = F.shiftright(bit, 3)
    last = F.conv(F.hex(F.substring("ids", whole + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7)) - 1
    below = F.bitmap_count(F.substring("ids", F.lit(1), whole)) + F.bit_count(last.bitwiseAND(lower))
    copies = F.aggregate(F.filter("repeated", lambda r: r.bit < bit), F.lit(0).cast("long"), lambda n, r: n + r.more)
    found = rows.withColumn("at", bitmap).join(directory, [*tree, "at"])
    placed = found.select(*rows.columns, (F.col("before") + below + copies).alias("place"),
                          F.exists("repeated", lambda r: r.bit == bit).alias("shared"))
    if bitmaps.filter(F.size("repeated") > 0).isEmpty():
        return placed.drop("shared")
    shared = placed.filter("shared").drop("shared").withColumnRenamed("place", "first")
    shared = with_places(shared, [*tree, number], row, row)
    return placed.filter("not shared").drop("shared").unionByName(
        shared.withColumn("place", F.col("first") + F.col("place")).drop("first"))


def levels_above(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, then the ``levels`` above them, one by one."""
    found = [nodes]
    for _ in range(levels):
        found.append([digest("".join(found[-1][k:k + RUN])) for k in range(0, len(found[-1]), RUN)])
    return found


def siblings(block: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a node in its run, and of the nodes above it, up to the top of the block."""
    found = []
    for level in block[:-1]:
        first = place - place % RUN
        found.append(("".join(level[first:place]), "".join(level[place + 1:first + RUN])))
        place //= RUN
    return found


def root_from(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node leads to with the siblings on its way up."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _slots(nodes: pa.Table, high: int) -> tuple[list[dict], list[list[str]]]:
    """Rows of a block that is ``high`` levels high, in the order of their places, and the block's levels."""
    rows: list = [None] * nodes.num_rows
    for row in nodes.to_pylist():
        rows[row["place"] % RUN ** high] = row
    return rows, levels_above([r["digest"] for r in rows], min(rows[0]["levels"], high))


PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
TOPS = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("levels", pa.int32()), ("digest", pa.string())])
PATHS = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", PATH), ("top", pa.string())])


def _pairs(path: list[dict]) -> list[tuple[str, str]]:
    return [(p["left"], p["right"]) for p in path]


def _of_block(high: int) -> list:
    return ["tree", F.shiftright("place", 3 * high).alias("block")]


def block_tops(nodes: DataFrame, high: int) -> DataFrame:
    """The node that each block of ``nodes`` (tree, place, levels, digest) comes down to; ``levels`` is what is left."""

    def reduce(nodes: pa.Table) -> pa.Table:
        rows, levels = _slots(nodes, high)
        first = rows[0]
        return pa.Table.from_pylist([{
            "tree": first["tree"], "place": first["place"] // RUN ** high, "digest": levels[-1][0],
            "levels": max(first["levels"] - high, 0)}], TOPS)

    slim = nodes.select("tree", "place", "levels", "digest")
    return stored(slim.groupBy(*_of_block(high)).applyInArrow(reduce, from_arrow_schema(TOPS)), "manifest-tops")


def paths_up(nodes: DataFrame, high: int) -> DataFrame:
    """For each of ``nodes`` (tree, place, levels, digest) the siblings on its way up and the top of its tree."""
    if not nodes.agg(F.max("levels")).first()[0]:
        return nodes.select("tree", "place", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                            F.col("digest").alias("top"))

    def spread(nodes: pa.Table, above: pa.Table) -> pa.Table:
        rows, levels = _slots(nodes, high)
        up = above.to_pylist()[0]
        return pa.Table.from_pylist([{
            "tree": r["tree"], "place": r["place"], "top": up["top"],
            "path": [{"left": a, "right": b} for a, b in siblings(levels, k)] + up["path"]}
            for k, r in enumerate(rows)], PATHS)

    above = paths_up(block_tops(nodes, high), high)
    return nodes.groupBy(*_of_block(high)).cogroup(above.groupBy("tree", "place")).applyInArrow(
        spread, from_arrow_schema(PATHS))


def _levels(leaves: str) -> Column:
    """Levels above so many leaves: the digits of the last place in the number system of a run."""
    return F.when(F.col(leaves) > 1, F.length(F.conv(F.col(leaves) - 1, 10, RUN))).otherwise(0).cast("int")


MANIFEST = pa.schema([
    ("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
    ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_())])


def document_manifest(docs: DataFrame, high: int = 4) -> DataFrame:
    """Leaf, roots and proof of every document (doc_id, source, lang, n_chars, text), and a tamper test.

    Columns: doc_id, leaf, subroot (of the language), root, proof_sha256 (digest of all siblings on the way up),
    folded_root and verified. For the test, documents whose id has a checksum that 3 divides lose their capitals;
    folded_root is what such a leaf leads to with the original siblings, and verified whether that is the root.

    Every row is a leaf. A NULL doc_id counts as the smallest; rows with equal ids stand in any fixed order. An
    empty table gives an empty result. The list of languages is sorted in one task, the rest never is. A task
    reduces blocks of 8 ** ``high`` leaves.
    """
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = with_row_id(docs.select(
        F.concat(F.lit("="), "lang").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(F.col("text")).alias("digest"),
        F.when(tampered, leaf_digest(F.translate("text", CAPITALS, CAPITALS.lower()))).alias("changed"),
    ).fillna({"tree": ""}).withColumn("number", F.coalesce("doc_id", F.lit(-1 << 63))), "manifest-leaves", "row")

    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).select("tree", _levels("n").alias("levels"))
    sizes = broadcast_if_small(stored(sizes, "manifest-sizes"))
    leaves = stored(with_places(leaves, ["tree"], "number", "row").join(sizes, "tree").drop("number", "row"),
                    "manifest-places")

    blocks = stored(paths_up(block_tops(leaves, high), high), "manifest-blocks")
    subroots = blocks.filter("place = 0").select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.col("top").alias("digest"), F.col("tree").alias("lang"))
    subroots = stored(subroots.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy())), "manifest-languages")
    subroots = subroots.withColumn("levels", _levels("n"))
    languages = paths_up(subroots.drop("lang", "n"), high).select(
        "place", F.col("path").alias("onward"), F.col("top").alias("root"))
    languages = subroots.select("place", F.col("lang").alias("tree")).join(languages, "place").drop("place")
    above = blocks.join(languages, "tree")

    def prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
        rows, levels = _slots(leaves, high)
        up = above.to_pylist()[0]
        onward = _pairs(up["path"]) + _pairs(up["onward"])
        return pa.Table.from_pylist(list(proofs(rows, levels, onward, up["top"], up["root"])), MANIFEST)

    return leaves.groupBy(*_of_block(high)).cogroup(above.groupBy("tree", "place")).applyInArrow(
        prove, from_arrow_schema(MANIFEST))


def proofs(rows: list[dict], levels: list[list[str]], onward: list[tuple[str, str]], subroot: str, root: str
           ) -> Iterator[dict]:
    """Manifest rows of a block's documents; ``onward`` has the siblings above the block."""
    for k, row in enumerate(rows):
        path = siblings(levels, k) + onward
        folded = root_from(row["changed"] or row["digest"], path)
        yield {"doc_id": row["doc_id"], "leaf": row["digest"], "subroot": subroot, "root": root,
               "proof_sha256": digest("".join(a + b for a, b in path)), "folded_root": folded,
               "verified": folded == root}
