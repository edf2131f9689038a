"""Incremental refresh of the consolidated fact table as series files land."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from atlaspark.plans.facts import FACT_COLUMNS, consolidate
from atlaspark.session import run_folder
from atlaspark.sources.sinks import published
from atlaspark.streaming.store import collect_landings


def refresh_facts_incremental(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Take in every landing present, in micro-batches, and write the fact
    table of all landings taken in so far: it equals the consolidated table of
    the whole input.  The checkpoint records the files done, so a restart
    resumes after the last committed batch.  Each run writes its table to a
    folder of its own, named by the time, so that readers of the table before
    it are not disturbed."""
    root = out_dir or run_folder(spark, "refresh_facts_incremental")
    facts, _ = consolidate(collect_landings(spark, base_dir, "series_files", root, files_per_batch))
    return published(spark, facts.select(*FACT_COLUMNS, "type"), "refresh_facts_incremental", f"{root}/facts/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")
