"""Boundary jobs: coded subset, parsed coordinates and simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.operators.geometry import parse_geometry, simplify
from atlaspark.sources.sinks import published
from atlaspark.sources.tables import load


def coded_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boundaries that carry a code (a blank code is kept)."""
    return load(spark, base_dir, "boundaries").filter(F.col("iso_3166_1_alpha_2_codes").isNotNull())


CODED_BOUNDARIES_SQL = "SELECT * FROM boundaries WHERE iso_3166_1_alpha_2_codes IS NOT NULL"


def parse_boundaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed nested coordinates with part, ring and point counts."""
    return parse_geometry(load(spark, base_dir, "boundaries"))


def simplify_boundaries(
    spark: SparkSession, base_dir: str, tolerance: float = 0.1, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Douglas-Peucker simplification of every polygon ring, written as a table."""
    return published(spark, simplify(load(spark, base_dir, "boundaries"), tolerance), "simplify_boundaries", out_dir, overwrite=overwrite)
