"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most two bits have a 32-bit half that differs in at most one.
Every half is therefore indexed 32 times, each time with another bit left out: such halves share
an entry, an equality join finds them, and the bit count of the whole fingerprints verifies them.

Many versions of one text fill a few index entries with thousands of fingerprints. Their pairs are
never listed. Fingerprints that differ in at most two bits also share a neighbour, that is a value
at most one bit from both; members of a crowded entry are linked through their shared neighbours,
65 rows each, which finds the same groups exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.groups import connected_components
from linkfunnel.llm.text import free_name, map_rows, stored, with_row_id, word_blocks

HASH_SEED = 42
#: Index entries with more fingerprints are linked through shared neighbours.
CROWDED = 32


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 without a word.

    Words are lower-cased (A-Z only). A bit is set if more than half of the hashed word shingles,
    repeats included, have it set. A text of fewer words is one shingle.
    """
    import xxhash

    digest = xxhash.xxh64_intdigest
    counts, n, carry = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        words = carry + [w.lower() for w in words] if carry else b" ".join(words).lower().split()
        carry = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
        if len(words) < shingle_words:
            continue
        line = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(sizes) - 1
        starts = (ends - sizes + 1)[: len(words) - shingle_words + 1].tolist()
        hashes = [digest(line[a:b], HASH_SEED)
                  for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
        counts += _bit_counts(np.array(hashes, np.uint64))
        n += len(hashes)
    if not n and carry:
        counts, n = _bit_counts(np.array([digest(b" ".join(carry), HASH_SEED)], np.uint64)), 1
    bits = np.packbits(2 * counts > n, bitorder="little") if n else np.zeros(8, np.uint8)
    return int(bits.view("<i8")[0])


_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_PLACES = np.arange(8) * 256


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set."""
    seen = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLACES
    return (np.bincount(seen.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS).ravel()


def with_fingerprints(docs: DataFrame, key: str = "doc_id", shingle_words: int = 3) -> DataFrame:
    """Columns ``key`` and bits (the fingerprint as a long) for every row of ``docs``."""
    rows = docs.select(F.col(key).cast("long").alias(key), F.col("text").cast("binary").alias("text"))
    return map_rows(
        rows, lambda: lambda k, text: [(k, fingerprint(text, shingle_words))],
        pa.schema([(key, pa.int64()), ("bits", pa.int64())]))


def linked_fingerprints(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all fingerprints (column bits, distinct) at two or fewer bits.

    A link stands for a pair at two or fewer bits, or, in crowded entries, for two members of a
    chain of such pairs; the groups are the same as with all pairs.
    """
    index = prints.select("bits", F.explode(_index_entries(F.col("bits"))).alias("entry"))
    sizes = stored(
        index.groupBy("entry").agg(F.count("*").alias("n"), F.min("bits").alias("a"),
                                   F.max("bits").alias("b")).filter("n > 1"), "index-sizes")
    pairs = sizes.filter("n = 2").select("a", "b")
    # The members of larger entries are looked up by the two values a half can have there, so that
    # this takes two rows a fingerprint and not one for every entry again.
    low6 = F.col("entry").bitwiseAND(63)
    value, half = F.shiftright("entry", 6), F.shiftright(low6, 5)
    bit = F.expr("shiftleft(1L, CAST(entry & 31 AS INT))")
    wanted = sizes.filter("n > 2").select("entry", "n", F.explode(F.array(
        value * 2 + half, value.bitwiseOR(bit) * 2 + half)).alias("half"))
    low, high = _halves(F.col("bits"))
    halves = prints.select("bits", F.explode(F.array(low * 2, high * 2 + 1)).alias("half"))
    shared = stored(halves.join(wanted, "half").select("entry", "n", "bits"), "index-shared")
    some = shared.filter(F.col("n") <= crowded)
    more = (some.select("entry", F.col("bits").alias("a"))
            .join(some.select("entry", F.col("bits").alias("b")), "entry").filter("a < b")
            .select("a", "b"))
    near = pairs.union(more).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    many = shared.filter(F.col("n") > crowded).select("bits").distinct()
    around = many.select("bits", F.explode(_neighbours(F.col("bits"))).alias("spot"))
    first = around.groupBy("spot").agg(F.min("bits").alias("a"), F.max("bits").alias("top"))
    first = first.filter("a < top").select("spot", "a")
    return near.union(around.join(first, "spot").select("a", F.col("bits").alias("b")))


def _halves(bits: Column) -> tuple[Column, Column]:
    return bits.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(bits, 32)


def _index_entries(bits: Column) -> Column:
    """Each half with one bit left out; the entry's number also tells the half and the bit."""
    entries = [F.shiftleft(half.bitwiseAND(0xFFFFFFFF ^ (1 << i)), 6) + F.lit(32 * k + i)
               for k, half in enumerate(_halves(bits)) for i in range(32)]
    return F.array(*entries)


def _neighbours(bits: Column) -> Column:
    """The value itself and the 64 values one bit away."""
    masks = [0, *(1 << i for i in range(63)), -(1 << 63)]
    return F.array(*(bits.bitwiseXOR(F.lit(m).cast("long")) for m in masks))


def near_duplicate_groups(prints: DataFrame, key: str = "doc_id") -> DataFrame:
    """Groups of rows whose fingerprints are linked at two or fewer bits, over any chain.

    ``prints`` has ``key`` and bits. Returns key, bits and component_id, the smallest key of the
    group (NULL if all its keys are NULL). Repeated rows and keys each keep their row.
    """
    values = stored(prints.groupBy("bits").agg(F.min(key).alias("least")), "fingerprints")
    groups = stored(connected_components(linked_fingerprints(values.select("bits"))), "groups")
    grouped = values.join(groups.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    of_value = stored(grouped.join(smallest, "root").select("bits", "component_id"), "components")
    return prints.join(of_value, "bits")


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """SimHash groups of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    NULL and empty texts have fingerprint zero and form one group, with any text at two or fewer
    bits from zero. An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(with_fingerprints(docs, shingle_words=shingle_words), "simhash")
    found = near_duplicate_groups(prints)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each SimHash group: the one with the smallest doc_id.

    Rows with a doc_id go before rows without; of equal rows one stays.
    """
    row = free_name(docs, "row")
    rows = with_row_id(docs, "simhash-rows", row)
    prints = stored(with_fingerprints(rows, row, shingle_words), "simhash")
    groups = near_duplicate_groups(prints, row).select(row, F.col("component_id").alias("group"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(row).alias("row")))
    kept = (rows.select(F.col(row), "doc_id").join(groups, row).groupBy("group")
            .agg(first.alias("first")).select(F.col("first.row").alias(row)))
    return rows.join(kept, row).drop(row)
