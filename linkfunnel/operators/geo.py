"""Place an IP address with an IP-range table (start_ip..end_ip inclusive, non-overlapping).

A range join would compare every address with every range. Instead each range is listed under
every /16 block it touches, and there under the cells that it touches: a block is cut into about as
many cells of one width as it has ranges. Addresses join on their cell, followed by a ``between``
check, so an address meets a few ranges however finely the table divides its block. Because ranges
do not overlap, the listed rows are at most three times ``ranges + 65,536`` whatever the range
widths, so the side is bounded and normally broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfunnel.functions.ip import ipv4_number, strip_mapped_prefix
from linkfunnel.sources.tables import broadcast_if_small

BLOCK_BITS = 16
PLACE_COLUMNS = ("city", "state", "country")
UNKNOWN = "Unknown"


def range_blocks(ranges: DataFrame) -> DataFrame:
    """Each range repeated under every /16 block it covers (column ``_block``)."""
    return ranges.where("start_ip <= end_ip").select(
        F.col("start_ip").alias("_start"),
        F.col("end_ip").alias("_end"),
        *PLACE_COLUMNS,
        F.explode(
            F.sequence(F.shiftright("start_ip", BLOCK_BITS), F.shiftright("end_ip", BLOCK_BITS))
        ).alias("_block"),
    )


def block_cells(blocks: DataFrame) -> DataFrame:
    """Per /16 block of ``range_blocks`` the width of its cells, a power of two (column ``_width``)."""
    bits = F.least(F.ceil(F.log2(F.count(F.lit(1)))), F.lit(BLOCK_BITS))
    return blocks.groupBy("_block").agg(F.pow(F.lit(2), BLOCK_BITS - bits).cast("long").alias("_width"))


def _cell(v: Column) -> Column:
    """The first address of the cell that ``v`` is in."""
    return v - v % F.col("_width")


def range_cells(blocks: DataFrame, cells: DataFrame) -> DataFrame:
    """Each row of ``range_blocks`` repeated under every cell of its block that the range touches (column ``_cell``)."""
    first = F.shiftleft("_block", BLOCK_BITS)
    low, high = F.greatest("_start", first), F.least("_end", first + F.lit((1 << BLOCK_BITS) - 1))
    return blocks.join(broadcast_if_small(cells), "_block").select(
        "_start", "_end", *PLACE_COLUMNS, F.explode(F.sequence(_cell(low), _cell(high), F.col("_width"))).alias("_cell"))


def locate(df: DataFrame, ip: Column | str, ranges: DataFrame, prefix: str = "") -> DataFrame:
    """``df`` plus ``{prefix}city/state/country`` of its ``ip``; 'Unknown' when not placeable.

    An address is placed when, after dropping a leading '::ffff:', it is a dotted IPv4 inside
    some range; a range's NULL or '' value also reads 'Unknown'. Row count is unchanged.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    blocks = range_blocks(ranges)
    cells = block_cells(blocks)
    with_v = df.withColumn("_v", ipv4_number(strip_mapped_prefix(ip))).withColumn(
        "_block", F.shiftright("_v", BLOCK_BITS)
    )
    # Cells of different blocks differ in their first address, so it is the key of a cell.
    with_cell = with_v.join(broadcast_if_small(cells), "_block", "left").withColumn("_vcell", _cell(F.col("_v")))
    joined = with_cell.join(
        broadcast_if_small(range_cells(blocks, cells)),
        (F.col("_vcell") == F.col("_cell")) & F.col("_v").between(F.col("_start"), F.col("_end")),
        "left",
    )
    placed = {
        f"{prefix}{c}": F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(UNKNOWN)) for c in PLACE_COLUMNS
    }
    return joined.withColumns(placed).drop("_v", "_vcell", "_start", "_end", "_block", "_width", "_cell", *[
        c for c in PLACE_COLUMNS if f"{prefix}{c}" != c
    ])
