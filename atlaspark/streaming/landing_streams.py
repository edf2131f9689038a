"""Streaming jobs over landed series files and covariate pages.

Both read their table as a file stream and process everything available in
micro-batches (``availableNow``), with the stream checkpoint and the result
under one folder of the shared work root, so a stopped job resumes from its
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.operators.panel import flatten_pages, page_counts
from atlaspark.plans.series_store import write_series
from atlaspark.session import run_folder
from atlaspark.sources.tables import load
from atlaspark.streaming.store import collect_landings, read_batches, run_available, table_stream, write_batch

PAGE_KEY = ["measure", "country_code", "year"]
PAGE_ORDER = ["fetched_at", "page_id", "position"]


def stream_series_files(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the series table current as files land: per series, the complete
    rows of its latest landing; late or repeated landings change nothing."""
    root = out_dir or run_folder(spark, "stream_series_files")
    return write_series(collect_landings(spark, base_dir, "series_files", root, files_per_batch), f"{root}/table")


def _latest_records(records: DataFrame) -> DataFrame:
    best = records.groupBy(*PAGE_KEY).agg(F.max_by(F.struct("country", "value", *PAGE_ORDER), F.struct(*PAGE_ORDER)).alias("r"))
    return best.select(*PAGE_KEY, "r.country", "r.value", *[F.col(f"r.{c}").alias(c) for c in PAGE_ORDER])


def _error_counts(pages: DataFrame) -> DataFrame:
    return pages.filter(~page_counts("body")).groupBy("measure").agg(F.count(F.lit(1)).alias("errors"))


def stream_indicator_pages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current value per (measure, entity, year) from the pages fetched so
    far, the latest fetch winning; error bodies are counted per measure.  Each
    batch keeps its own latest values, and they are compared when read."""
    pages = load(spark, base_dir, "indicator_pages")
    root = out_dir or run_folder(spark, "stream_indicator_pages")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_error_counts(batch), f"{root}/errors", batch_id)
        write_batch(_latest_records(flatten_pages(batch)), f"{root}/values", batch_id)

    handle(pages.limit(0), -1)  # so that both tables exist before any page has landed
    run_available(table_stream(spark, base_dir, "indicator_pages", pages.schema), handle, f"{root}/_checkpoint")
    values = read_batches(spark, f"{root}/values", _latest_records(flatten_pages(pages)).schema)
    return _latest_records(values).select(*PAGE_KEY, "country", "value", "fetched_at")


def page_error_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Error bodies per measure counted by :func:`stream_indicator_pages`."""
    return spark.read.parquet(f"{out_dir}/errors").groupBy("measure").agg(F.sum("errors").alias("errors"))
