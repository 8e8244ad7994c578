"""Near-duplicate vectors by binary codes and exact cosines.

Iterative quantisation learns a rotation on a bounded sample that turns vectors into balanced bits, and
keeps near vectors' bits alike. Codes from several such rotations are cut into keys of 16 bits, one hash table
each; vectors that share a key in any table are compared by their exact cosine. A full table entry is dealt
into blocks, and pairs of blocks are compared in different tasks: counts and groups leave a task, never
the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkfunnel.llm.groups import connected_components
from linkfunnel.llm.text import map_rows, stored, with_row_id

#: Vectors that the rotations are learnt from; rotations, bits of each, and bits of a key. At cosine 0.93 two
#: vectors share about one key in five, so it takes some forty keys to miss next to no pair.
SAMPLE_ROWS = 20_000
ROTATIONS, BITS, KEY_BITS = 10, 64, 16
#: Vectors of a table entry that are compared as one block.
BLOCK = 1024


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Projection (dimensions by BITS) after which the signs of centred vectors are balanced bits."""
    rng = np.random.default_rng(seed)
    _, _, axes = np.linalg.svd(x[:10_000], full_matrices=False)
    main = axes[:BITS].T
    y = x @ main
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0][:y.shape[1]]
    for _ in range(rounds):
        u, _, vt = np.linalg.svd(y.T @ np.where(y @ turn > 0, 1.0, -1.0), full_matrices=False)
        turn = u @ vt
    return main @ turn


def fit_codes(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projections from at most SAMPLE_ROWS rows of ``vectors`` (row_id, vector as bytes)."""
    rows = vectors.orderBy(F.xxhash64("row_id")).limit(SAMPLE_ROWS).select("vector").collect()
    found = [np.frombuffer(r[0], "<f4").astype(np.float64) for r in rows]
    size = int(np.median([len(v) for v in found])) if found else 1
    x = np.array([v / np.linalg.norm(v) for v in found if len(v) == size]).reshape(-1, size)
    if not len(x):
        return np.zeros(size), np.zeros((size, ROTATIONS * BITS))
    mean = x.mean(0)
    return mean, np.hstack([learn_rotation(x - mean, seed) for seed in range(ROTATIONS)])


def _bytes_of(vector: list | None) -> bytes | None:
    """A vector as 32-bit floats; None if it is NULL, empty, zero or not finite throughout."""
    if not vector or None in vector:
        return None
    x = np.array(vector, "<f4")
    return x.tobytes() if np.isfinite(x).all() and x.any() else None


COMPARED = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _compare(least: float):
    """Links within groups of rows sorted by (bucket, p, q), as a function of Arrow batches."""

    def settle(rows: list[tuple]) -> list[tuple]:
        own = np.array([r[3] for r in rows])
        if len({r[7] for r in rows}) < 2:
            return []
        x = np.array([np.frombuffer(r[6], "<f4") for r in rows], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        keys = np.array([np.frombuffer(r[8], "<u2") for r in rows])
        weight, table, node = np.array([r[5] for r in rows]), rows[0][4], np.array([r[7] for r in rows])
        near = x @ x.T >= least
        for t in range(table):  # pairs that an earlier table has found
            near &= keys[:, None, t] != keys[None, :, t]
        if rows[0][1] != rows[0][2]:
            near &= own[:, None] != own[None, :]
        np.fill_diagonal(near, False)
        linked = np.flatnonzero(near.any(1))
        if not len(linked):
            return []
        near, root = near[np.ix_(linked, linked)], np.arange(len(linked))
        links = near @ weight[linked]
        a, b = np.nonzero(near)
        while True:  # the lowest place that each row reaches
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        node = node[linked]
        return list(zip(node.tolist(), links.tolist(), node[root].tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at, out = [], None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != at:
                    out += settle(held) if len(held) > 1 else []
                    held, at = [], row[:3]
                held.append(row)
            if len(out) > 20_000:
                yield _batch(out)
                out = []
        out += settle(held) if len(held) > 1 else []
        if out:
            yield _batch(out)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), COMPARED)], schema=COMPARED)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and groups of vectors (vec_id, embedding, label) with cosine ``least`` or more.

    Only vectors of one label are compared. Returns for every row vec_id, n_links, component_id (smallest
    vec_id reachable) and kept. Rows whose label or vector is NULL, or whose vector is empty, zero or not
    finite throughout, link with nothing; so do vectors of different lengths. Equal vectors are compared
    once and counted as often as they come.
    """
    rows = with_row_id(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                      F.col("embedding").cast("array<float>")), "vectors")
    packed = stored(map_rows(
        rows.select("row_id", "vec_id", "label", "embedding"),
        lambda: lambda row_id, vec_id, label, v: [(row_id, vec_id, label, _bytes_of(v))],
        pa.schema([("row_id", pa.int64()), ("vec_id", pa.int64()), ("label", pa.int64()),
                   ("vector", pa.binary())])), "vectors-packed")
    usable = packed.filter("vector IS NOT NULL AND label IS NOT NULL")
    nodes = stored(usable.groupBy("label", "vector").agg(
        F.min("row_id").alias("node"), F.count("*").alias("copies")), "vectors-distinct")
    mean, turn = fit_codes(nodes.select(F.col("node").alias("row_id"), "vector"))

    def code():
        def each(node, vector):
            x = np.frombuffer(vector, "<f4").astype(np.float64)
            x = np.resize(x / np.linalg.norm(x), len(mean)) - mean
            return [(node, np.packbits(x @ turn > 0, bitorder="little").tobytes())]

        return each

    codes = map_rows(nodes.select("node", "vector"), code,
                     pa.schema([("node", pa.int64()), ("keys", pa.binary())]))
    width = KEY_BITS // 4
    tables = F.array(*(F.substring(F.hex("keys"), 1 + width * t, width)
                       for t in range(ROTATIONS * BITS // KEY_BITS)))
    keyed = stored(codes.join(nodes, "node"), "vectors-coded")
    entries = keyed.select("*", F.posexplode(tables).alias("t", "key")).withColumn(
        "bucket", F.concat_ws(":", "label", F.length("vector"), "t", "key"))
    full = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.join(full, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = dealt.select(
        "bucket", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "t",
        "copies", "vector", "node", "keys")
    found = stored(groups.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q").mapInArrow(
        _compare(least), from_arrow_schema(COMPARED)), "vectors-linked")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = stored(nodes.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("root")), "vectors-placed")
    of_row = stored(usable.join(placed, ["label", "vector"]).select("row_id", "vec_id", "n_links", "root"),
                    "vectors-grouped")
    least_id = of_row.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    alone = packed.filter("vector IS NULL OR label IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = of_row.join(least_id, "root").select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
