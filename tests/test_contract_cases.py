"""Worked answers for odd pages, shapes, labels and reviewed name matches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from atlaspark.functions.labels import fixed2_text, tick_text
from atlaspark.operators.geometry import simplify_coordinates
from atlaspark.operators.panel import page_counts, page_problem
from atlaspark.plans.facts import consolidate
from atlaspark.plans.slices import slice_coverage_approx
from atlaspark.sources.tables import load

from conftest import data_root


def test_page_bodies_are_judged_whole(spark):
    # Bodies made up for the test.
    cases = {
        '[{"a":1},[{"b":2}]]': None, '[{"a":1},[]]': None, '[{"a":1},[]] trailing': "not_json", "[1,2": "not_json",
        "": "not_json", '[{"message":1}]': "error", '[{"a":1},null]': "no_records", '[1,"[x"]': "no_records",
    }
    rows = spark.createDataFrame(list(cases.items()), "body string, want string")
    for r in rows.select("*", page_problem("body").alias("problem"), page_counts("body").alias("ok")).collect():
        assert (r.problem, r.ok) == (r.want, r.want is None), r.body


def test_empty_polygon_stays(spark):
    assert simplify_coordinates("Polygon", "[]", 0.1) == "[]"


def test_infinite_and_huge_labels():
    assert [tick_text(float("inf")), tick_text(float("-inf")), fixed2_text(float("inf"))] == ["∞", "-∞", "∞"]
    assert fixed2_text(1e27) == "1000000000000000013287555072.00"


def test_coverage_estimate_within_two_percent(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = slice_coverage_approx(spark, base)
    facts, _ = consolidate(load(spark, base, "series_files"))
    keys = ["category", "indicator", "source", "year"]
    exact = facts.where("type = 'Annual' and value is not null and country_code is not null").groupBy(*keys).agg(F.countDistinct("country_code").alias("n"))
    off = got.join(exact, keys).where(F.abs(F.col("entities") - F.col("n")) > 0.02 * F.col("n"))
    assert off.count() == 0
