"""Loading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder ``<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
