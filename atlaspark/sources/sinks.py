"""Writers for published tables.

Jobs write into a folder they were given (or a fresh run folder under the
shared work root) and read the result back, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from atlaspark.session import run_folder


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    overwrite: bool = False,
) -> str:
    """Write Parquet.  An existing target is an error unless ``overwrite``;
    with ``partition_by`` an overwrite replaces only the partitions present
    in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def published(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    out_dir: str | None = None,
    partition_by: Sequence[str] | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``df`` as the job's table (in ``out_dir``, or a fresh run
    folder) and return the table as read back, with the original column
    order and types."""
    path = out_dir or run_folder(spark, job)
    write_parquet(df, path, partition_by, overwrite)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """CSV with one header line; quotes doubled inside quoted fields; nulls
    empty.  Replaces an existing target folder only when ``overwrite``."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return path


def write_text_lines(df: DataFrame, column: str, path: str, overwrite: bool = False) -> str:
    df.select(column).write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path
