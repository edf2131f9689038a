"""Windows, ranges and scales on made-up slices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from atlaspark.operators.ranges import RangeMode, bounds, value_stats, zero_position
from atlaspark.operators.scales import layer_rows, layer_stats
from atlaspark.operators.windows import average_rank, running_total
from atlaspark.plans import slices


def test_running_total_masks_nulls(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 2.0)], "year int, v double").withColumn("g", F.lit("a"))
    got = df.select("year", running_total("v", ["g"], ["year"]).alias("c")).orderBy("year").collect()
    assert [r.c for r in got] == [1.0, None, 3.0]


def test_average_rank_ties_share_mean(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (40.0,), (None,)], "v double").withColumn("g", F.lit(1))
    got = sorted(average_rank(df, "v", ["g"]).collect(), key=lambda r: (r.v is None, r.v or 0))
    assert [r["rank"] for r in got] == [1.0, 2.5, 2.5, 4.0, None]


def test_rank_sum_property(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").withColumn("g", F.lit(1))
    s = average_rank(df, "v", ["g"]).agg(F.sum("rank")).first()[0]
    n = len(vals)
    assert s == pytest.approx(n * (n + 1) / 2)


@pytest.mark.parametrize("mode,expected", [("raw", (10, 40)), ("q0.1", (13, 34)), ("*0.8", (8, 32))])
def test_range_modes(spark, mode, expected):
    df = spark.createDataFrame([(v,) for v in [10.0, 20.0, 20.0, 40.0, None]], "v double").withColumn("g", F.lit(1))
    m = RangeMode.parse(mode)
    lo, hi = bounds(m)
    row = value_stats(df, ["g"], "v", mode=m).select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row.lo, row.hi) == pytest.approx(expected)


def test_unknown_range_mode():
    for bad in ["q0.7", "x", "*", "qq"]:
        with pytest.raises(ValueError):
            RangeMode.parse(bad)


def test_zero_position(spark):
    df = spark.createDataFrame([(-10.0, 30.0), (5.0, 5.0), (30.0, 40.0)], "lo double, hi double")
    got = [r[0] for r in df.select(zero_position(F.col("lo"), F.col("hi"))).collect()]
    assert got == pytest.approx([0.25, 0.5, 3.0])


def layer(spark, values, scale, mode="raw"):
    rows = spark.createDataFrame([(float(v) if v is not None else None, "tC") for v in values], "v double, unit string")
    rows = rows.withColumn("normalization", F.lit("No norm"))
    stats = layer_stats(rows, ["normalization"], scale, RangeMode.parse(mode), F.lit("Annual"))
    return layer_rows(rows, stats, ["normalization"], scale).orderBy("v").collect()


def test_absolute_scale_worked_answer(spark):
    got = layer(spark, [-2000, 500, 4000], "absolute")
    assert [r.z for r in got] == pytest.approx([-2.0, 0.5, 4.0])
    assert (got[0].zmin, got[0].zmax, got[0].unit) == (-4.0, 4.0, "ktC/year")
    assert got[0].ticks == pytest.approx([-4, -3, -2, -1, 0, 1, 2, 3, 4])


def test_relative_scale_ticks(spark):
    got = layer(spark, [-2000, 500, 4000], "relative")
    assert (got[0].zmin, got[0].zmax) == (-2.0, 4.0)
    t = got[0].ticks
    assert [b - a for a, b in zip(t, t[1:])] == pytest.approx([0.75] * 8)
    assert t[-1] == 4.0


def test_empty_layer(spark):
    got = layer(spark, [None, None], "relative")
    assert all(r.no_data and r.z == 0.0 and r.zmin == 0.0 and r.zmax == 1.0 and r.unit == "" and r.ticks == [] for r in got)


def test_rank_and_log_bounds(spark):
    got = layer(spark, [10, 20, 20, 40, None], "rank")
    assert sorted(r.z for r in got if r.v is not None) == [1.0, 2.5, 2.5, 4.0]
    assert (got[0].zmin, got[0].zmax) == (1.0, 4.0)
    got = layer(spark, [-99, 9], "log")
    assert (got[0].zmin, got[0].zmax) == pytest.approx((-2.0, 1.0))


def test_results_do_not_depend_on_partitioning(spark, odd):
    from conftest import as_multiset

    from atlaspark.plans.facts import consolidate
    from atlaspark.sources.series import SLICE, clean_facts
    from atlaspark.sources.tables import load

    series = load(spark, odd, "series_files")
    layouts = [series.repartition(1), series.repartition(13, "country"), series.repartition(5)]
    facts = [as_multiset(consolidate(s)[0].collect()) for s in layouts]
    assert facts[0] == facts[1] == facts[2]
    m = RangeMode.parse("q0.05")
    stats = [as_multiset(value_stats(clean_facts(s), SLICE, "value", unit="unit", mode=m, extremes=True).collect()) for s in layouts]
    assert stats[0] == stats[1] == stats[2]
    ranks = [as_multiset(average_rank(clean_facts(s), "value", SLICE).collect()) for s in layouts]
    assert ranks[0] == ranks[1] == ranks[2]


def test_regions_are_summed_after_their_rows_are_moved(spark, tmp_path, capsys):
    """Sums made before would hold a key for nearly every row of a file."""
    day = dt.datetime(2024, 1, 1)
    rows = [("f", day, 2000, v, "t", "C", "I", "S", code) for code, v in [("aa", 5.0), ("AA-1", 1.0), ("AA-2", 2.0), ("BB-1", 4.0), ("CC", 1.0), ("DD-x", 1.0)]]
    schema = "file_name string, landed_at timestamp_ntz, year int, value double, unit string, category string, indicator string, source string, country_code string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/series_files.parquet")
    found = slices.region_rollup_gaps(spark, str(tmp_path))
    assert sorted((r.country_code, r.country_value, r.regions_value, r.region_rows, r.gap) for r in found.collect()) == [
        ("AA", 5.0, 3.0, 2, 2.0), ("BB", None, 4.0, 1, None),
    ]
    found = slices.region_rollup_gaps(spark, str(tmp_path))
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("partial_sum") < plan.index("Exchange hashpartitioning(")
