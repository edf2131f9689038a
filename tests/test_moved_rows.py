"""Large tables are moved between tasks no more often than a job needs."""

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from atlaspark.plans import facts, panel, trends
from atlaspark.sources import series as landed
from atlaspark.sources.series import current_rows

SERIES_FILE = "file_name string, landed_at timestamp, year double, country string, value double, unit string, category string, indicator string, source string, country_code string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """One series file that landed twice, two boundaries and a page of people, all made up for the test."""
    d = str(tmp_path_factory.mktemp("tables"))
    rows = [("f", dt.datetime(2024, 1, day), 2000.0, "Aland", 5.0 * day, "t", "c", "i", "s", "AA") for day in (1, 2)]
    spark.createDataFrame(rows, SERIES_FILE).write.parquet(f"{d}/series_files.parquet")
    spark.createDataFrame([(1, "Aland", "AA"), (2, "Beland", "BB")], "feature_id long, name string, iso_3166_1_alpha_2_codes string").write.parquet(f"{d}/boundaries.parquet")
    rules = "rule_id long, category string, indicator string, source string, from_unit string, to_unit string, factor double"
    spark.createDataFrame([], rules).write.parquet(f"{d}/unit_rules.parquet")
    body = '[{}, [{"country": {"id": "AA", "value": "Aland"}, "date": "2000", "value": 20}]]'
    page = [(1, "population_total", 1, 50, body, dt.datetime(2024, 1, 1))]
    spark.createDataFrame(page, "page_id long, measure string, page int, per_page int, body string, fetched_at timestamp").write.parquet(f"{d}/indicator_pages.parquet")
    return d


def plan_of(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_rows_are_filtered_by_landing_where_they_are_read(spark, tables):
    current = current_rows(spark.read.parquet(f"{tables}/series_files.parquet"))
    assert [r.value for r in current.collect()] == [10.0]
    assert "rightHint=(strategy=broadcast)" in plan_of(current)


def test_yearly_values_are_moved_once_for_all_groups_of_an_entity(spark, tables):
    per = trends.yearly_values(spark, tables).groupBy("category", "indicator", "unit", "country_code", "year").count()
    assert len(re.findall(r"Exchange hashpartitioning\(category[^)]*country_code", plan_of(per, "executedPlan"))) == 1


def test_rows_are_moved_to_their_slice_before_they_become_two_facts(spark, tables):
    rows = facts.with_totals(spark.read.parquet(f"{tables}/series_files.parquet")).select(*facts.FACT_COLUMNS, "_cum")
    panel = facts.panel_values(spark, tables)
    plan = plan_of(facts.by_slice(facts.with_denominators(rows, panel, facts.NORM_SPECS), facts.NORM_SPECS))
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression")


def test_only_repeated_keys_are_counted(spark, tables):
    found = facts.duplicate_fact_keys(spark, tables)
    assert found.count() == 0
    plan = plan_of(found)
    assert plan.index("Expand") < plan.index("Filter (_n")


def test_running_totals_keep_the_number_of_partitions(spark, tables):
    series = spark.read.parquet(f"{tables}/series_files.parquet")
    assert facts.with_totals(series).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_repeated_keys_keep_the_number_of_partitions(spark, tables):
    assert plan_of(facts.duplicate_fact_keys(spark, tables), "executedPlan").count("REPARTITION_BY_NUM") == 2


def test_yearly_values_are_means_of_distinct_values_found_in_one_sort(spark, tables, tmp_path):
    d = str(tmp_path)
    day = dt.datetime(2024, 1, 1)
    # Made-up values: one is reported twice, and once as a negative zero.
    rows = [("f", day, 2000.0, "Aland", v, "t", "c", "i", "s", code) for v, code in [(1.0, "AA"), (1.0, "aa "), (4.0, "AA"), (0.0, "AA"), (-0.0, "AA"), (7.0, "BB"), (None, "BB")]]
    spark.createDataFrame(rows, SERIES_FILE).write.parquet(f"{d}/series_files.parquet")
    spark.read.parquet(f"{tables}/unit_rules.parquet").write.parquet(f"{d}/unit_rules.parquet")
    per = trends.yearly_values(spark, d)
    last = per.withColumn("last", F.max("year").over(Window.partitionBy(*trends.LINE)))
    assert sorted((r.country_code, round(r.value, 9)) for r in last.collect()) == [("AA", round(5 / 3, 9)), ("BB", 7.0)]
    assert plan_of(last, "executedPlan").split("== Initial Plan ==")[0].count("Sort [category") == 1
    assert "avg(value" not in "".join(line for line in plan_of(last, "executedPlan").splitlines() if "Aggregate" in line)


def test_people_are_ranked_in_partitions_that_are_not_merged(spark, tables):
    assert plan_of(trends.emission_inequality(spark, tables), "executedPlan").count("REPARTITION_BY_NUM") == 2


def test_a_larger_table_is_sorted_in_more_partitions(spark, tables, tmp_path, monkeypatch):
    d = str(tmp_path)
    # Twenty made-up rows, and tasks that are to hold one each.
    rows = [("f", dt.datetime(2024, 1, 1), 2000.0 + n, "Aland", 5.0, "t", "c", "i", "s", "AA") for n in range(20)]
    spark.createDataFrame(rows, SERIES_FILE).write.parquet(f"{d}/series_files.parquet")
    spark.read.parquet(f"{tables}/unit_rules.parquet").write.parquet(f"{d}/unit_rules.parquet")
    monkeypatch.setattr(landed, "TASK_ROWS", 1)
    for found in (facts.consolidated_facts(spark, d), trends.yearly_values(spark, d)):
        assert found.rdd.getNumPartitions() == max(20, int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_pages_are_dealt_out_before_they_are_parsed(spark, tables):
    plan = plan_of(panel.page_records(spark, tables))
    assert plan.index("Generate") < plan.index("RepartitionByExpression [page_id")
