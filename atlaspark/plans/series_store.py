"""The series table: each landing replaces the rows of the series it holds.

Rows are the eight canonical columns of complete rows (code trimmed and
upper-cased, blank codes and NaN values as null, rows with any null dropped).
The table is partitioned by a hash of the series, and a write replaces only the
rows of its own series: others that share a partition with them are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atlaspark.functions.text import nan_to_null, normalize_code
from atlaspark.session import run_folder
from atlaspark.sources.series import CANONICAL, SERIES
from atlaspark.sources.sinks import write_parquet
from atlaspark.sources.tables import load

LANDING = ["landed_at", "file_name"]
#: Partitions of the table.  One for each series would be a file for each, and
#: opening and moving so many small files takes longer than writing their rows.
PARTS = 128


def write_series(landed: DataFrame, path: str) -> DataFrame:
    """Write the latest landing (ties by file name) of every series in
    ``landed`` to the table at ``path``; returns the table's rows.

    Each series also gets a row without values, which readers skip: it replaces
    the old rows of a series whose latest landing has no complete row."""
    spark = landed.sparkSession
    landed = landed.dropna(subset=[*SERIES, *LANDING])
    landings = landed.select(*SERIES, *LANDING).distinct().persist()  # few, and needed four times
    newest_first = Window.partitionBy(*SERIES).orderBy(*[F.desc(c) for c in LANDING])
    # One small row each, so the rows themselves are filtered where they are read.
    superseded = landings.withColumn("_n", F.row_number().over(newest_first)).where("_n > 1").drop("_n")
    rows = landed.join(F.broadcast(superseded), [*SERIES, *LANDING], "left_anti").withColumns(
        {"country_code": normalize_code("country_code"), "value": nan_to_null("value")}
    )
    series = landings.select(*SERIES).distinct()
    part = F.pmod(F.xxhash64(*SERIES), F.lit(PARTS)).cast("int")
    kept = rows.select(*CANONICAL).dropna().unionByName(series, allowMissingColumns=True).withColumn("series_part", part)
    write_parquet(spark.createDataFrame([], kept.schema), path, partition_by=["series_part"], overwrite=True)  # so that there is a table to read
    stored = spark.read.schema(kept.schema).parquet(path)
    others = stored.join(F.broadcast(series.select(part.alias("series_part")).distinct()), "series_part", "left_semi")
    kept = kept.unionByName(others.join(series, SERIES, "left_anti"))
    # Gather each partition first, or every task writes a file for each.
    write_parquet(kept.hint("rebalance", "series_part"), path, partition_by=["series_part"], overwrite=True)
    landings.unpersist()
    return spark.read.schema(kept.schema).parquet(path).select(*CANONICAL).dropna()


def replace_series(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every landing of ``series_files`` to the series table and return
    the table's rows.  Rerunning into the same folder changes nothing."""
    return write_series(load(spark, base_dir, "series_files"), out_dir or run_folder(spark, "replace_series"))
