"""A campaign fact in versions by send month: a change writes the months that it reaches, and no others.

A version is a folder with ``rows``, the months that it wrote, and ``months``, which tells for each month of the fact
in which version's rows it lies. Versions before stay readable. Reports prune months as in any fact with the column
``send_month``, see ``layout``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.sources.layout import SEND_MONTH, send_month
from linkfunnel.sources.storage import exists, write_once
from linkfunnel.sources.tables import broadcast_if_small

#: ``n_rows`` of the month, and how many ids of it the version that wrote it was to change.
MONTHS = f"{SEND_MONTH} date, folder string, n_rows long, changed_rows long"


def in_months(months: list) -> Column:
    """Whether a row is in one of ``months``; None stands for rows without a send date."""
    dated = F.coalesce(F.col(SEND_MONTH).isin([m for m in months if m is not None]), F.lit(False))
    return dated | F.col(SEND_MONTH).isNull() if None in months else dated


def _write(rows: DataFrame, kept: list, changed: dict, path: str) -> None:
    """Write a version of ``rows``, whole months, and ``kept``, the list's lines of all other months."""
    spark, folder = rows.sparkSession, f"{path}/rows"
    if exists(spark, folder) and not exists(spark, f"{folder}/_SUCCESS"):
        raise FileExistsError(f"{folder} holds unfinished work of another job")
    written = write_once(rows, folder, [SEND_MONTH])
    sizes = written.groupBy(SEND_MONTH).count().collect()
    lines = [*kept, *((m, folder, n, changed.get(m, 0)) for m, n in sizes)]
    write_once(rows.limit(0), f"{path}/columns")
    write_once(spark.createDataFrame(lines, MONTHS).coalesce(1), f"{path}/months")


def first_version(fact: DataFrame, path: str) -> None:
    """Write all of ``fact`` as the version ``path``."""
    _write(fact.withColumn(SEND_MONTH, send_month()).hint("rebalance", SEND_MONTH), [], {}, path)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The whole fact of a version, with the column ``send_month``."""
    columns = spark.read.parquet(f"{path}/columns").schema
    months: dict[str, list] = {}
    for line in spark.read.parquet(f"{path}/months").collect():
        months.setdefault(line.folder, []).append(line[SEND_MONTH])
    parts = [spark.read.schema(columns).parquet(folder).where(in_months(held)) for folder, held in months.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], columns)


def next_version(spark: SparkSession, version: str, codes: DataFrame, fold: Callable[[DataFrame], DataFrame],
                 path: str) -> None:
    """Write the version that follows ``version`` to ``path``, with ``fold`` applied to the months it can change.

    These are the months that have a link in ``codes`` (column ``code``). They hold every row of such a link, so ``fold``,
    which takes rows of the fact and returns them changed, does there what it would do to the whole fact. Finding them
    reads the links only. The rows come from files of one month each, so they are written as they are read, without
    being dealt by month again. ``path`` is the folder of one run: repeated after a stop, it keeps what is finished.
    """
    fact = read_version(spark, version)
    owned = fact.select(SEND_MONTH, "id", F.explode(F.array("feedback_code", "video_code")).alias("code"))
    reached = owned.join(broadcast_if_small(codes.select("code").distinct()), "code", "left_semi")
    changed = dict(map(tuple, reached.groupBy(SEND_MONTH).agg(F.count_distinct("id")).collect()))
    kept = [tuple(m) for m in spark.read.parquet(f"{version}/months").collect() if m[SEND_MONTH] not in changed]
    _write(fold(fact.where(in_months(list(changed)))), kept, changed, path)


def written_months(spark: SparkSession, path: str) -> DataFrame:
    """The months that a version wrote itself: send_month, n_rows and changed_rows."""
    return spark.read.parquet(f"{path}/months").where(F.col("folder") == f"{path}/rows").drop("folder")
