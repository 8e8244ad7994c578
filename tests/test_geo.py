"""Addresses meet few ranges however finely the range table divides a block."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkfunnel.operators import geo


def test_dense_blocks_and_wide_ranges(spark):
    # One block cut into 4096 ranges of 16 addresses, a range over three blocks, and one address alone.
    base = 10 << 24
    ranges = [(base + 16 * k, base + 16 * k + 15, f"c{k}") for k in range(4096)]
    ranges += [(base + (5 << 16) + 7, base + (8 << 16) - 9, "wide"), (base + (9 << 16), base + (9 << 16), "one")]
    table = spark.createDataFrame(ranges, "start_ip long, end_ip long, city string").withColumns(
        {"state": F.lit("s"), "country": F.lit("")})
    blocks = geo.range_blocks(table)
    listed = geo.range_cells(blocks, geo.block_cells(blocks))
    assert listed.groupBy("_cell").count().agg(F.max("count")).first()[0] == 1
    assert listed.count() <= 3 * (len(ranges) + 4)
    places = {"10.0.0.0": "c0", "10.0.255.255": "c4095", "::ffff:10.0.1.17": "c17", "10.5.0.6": "Unknown", "10.5.0.7": "wide",
              "10.6.9.9": "wide", "10.7.255.247": "wide", "10.7.255.248": "Unknown", "10.9.0.0": "one",
              "10.9.0.1": "Unknown", "11.0.0.1": "Unknown", "no address": "Unknown", None: "Unknown"}
    found = geo.locate(spark.createDataFrame([(ip,) for ip in places], "ip string"), "ip", table)
    assert {r.ip: r.city for r in found.collect()} == places and found.columns == ["ip", "city", "state", "country"]
