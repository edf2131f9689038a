"""Landed tables as streams: out-of-order and repeated batches, restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from atlaspark.operators.panel import page_counts
from atlaspark.plans.facts import consolidate
from atlaspark.plans.series_store import PARTS, replace_series, write_series
from atlaspark.sources.tables import load
from atlaspark.streaming.incremental import refresh_facts_incremental
from atlaspark.streaming.landing_streams import page_error_counts, stream_indicator_pages, stream_series_files
from atlaspark.streaming.store import read_batches, write_batch

from conftest import as_multiset

COLS = "file_name string, landed_at timestamp_ntz, year int, country string, value double, unit string, " \
       "category string, indicator string, source string, country_code string, note string"


def landing(file_name, day, rows, series=("C", "I", "S")):
    t = dt.datetime(2024, 1, day)
    return [(file_name, t, y, n, v, "tC", *series, code, None) for y, n, v, code in rows]


def test_batches_out_of_order_and_run_again(spark):
    old = landing("f1", 1, [(2000, "A", 1.0, "aa"), (2001, "A", 2.0, "aa")])
    new = landing("f1", 2, [(2000, "A", 5.0, "aa"), (2001, "A", None, " aa "), (2002, "A", 1.0, "AA")])
    other = landing("f2", 1, [(2000, "B", 3.0, None)])  # a file with no code column: skipped
    all_rows = spark.createDataFrame(old + new + other, COLS)
    want, _ = consolidate(all_rows)
    path = os.path.join(tempfile.mkdtemp(prefix="facts-"), "landed")
    # An attempt that died half-way, then newest first, the older landing late, and the first batch again.
    for i, part in [(0, new[:1]), (0, new + other), (1, old), (0, new + other)]:
        write_batch(spark.createDataFrame(part, COLS), path, i)
    got, _ = consolidate(read_batches(spark, path, all_rows.schema))
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_landings_replace_only_their_series(spark):
    a1 = landing("a", 1, [(2000, "A", 1.0, "aa")], ("C", "I", "S1"))
    b1 = landing("b", 1, [(2000, "B", 2.0, "bb"), (2000, "B", 2.0, "bb")], ("C", "I", "S2"))
    a2 = landing("a", 3, [(2001, "A", float("nan"), "aa"), (2002, "A", 4.0, "aa")], ("C", "I", "S1"))
    a3 = landing("a", 4, [(2002, "A", None, "aa")], ("C", "I", "S1"))
    path = os.path.join(tempfile.mkdtemp(prefix="series-"), "table")
    found = lambda rows: sorted((r.source, r.year, r.value, r.country_code) for r in write_series(spark.createDataFrame(rows, COLS), path).collect())
    both = [("S2", 2000, 2.0, "BB")] * 2
    assert found(a2 + a1 + b1) == [("S1", 2002, 4.0, "AA"), *both]
    assert found(a2) == [("S1", 2002, 4.0, "AA"), *both]
    assert found(a3) == both  # the series' latest landing has no complete row


def test_streams_and_refresh_match_batch_and_survive_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="restart-")
    first = refresh_facts_incremental(spark, odd, out_dir=os.path.join(root, "facts")).collect()
    again = refresh_facts_incremental(spark, odd, out_dir=os.path.join(root, "facts")).collect()
    want, _ = consolidate(load(spark, odd, "series_files"))
    assert as_multiset(first) == as_multiset(want.collect()) == as_multiset(again)
    s1 = stream_series_files(spark, odd, out_dir=os.path.join(root, "series")).collect()
    s2 = stream_series_files(spark, odd, out_dir=os.path.join(root, "series")).collect()
    batch = replace_series(spark, odd).collect()
    assert as_multiset(s1) == as_multiset(batch) == as_multiset(s2)
    p1 = stream_indicator_pages(spark, odd, out_dir=os.path.join(root, "pages"))
    p2 = stream_indicator_pages(spark, odd, out_dir=os.path.join(root, "pages"))
    assert as_multiset(p1.collect()) == as_multiset(p2.collect())
    errors = load(spark, odd, "indicator_pages").filter(~page_counts("body")).groupBy("measure").count()
    assert as_multiset(page_error_counts(spark, os.path.join(root, "pages")).collect()) == as_multiset(errors.collect())
    assert p1.groupBy("measure", "country_code", "year").count().filter(F.col("count") > 1).count() == 0


def test_series_share_partitions_and_keep_their_rows(spark):
    """More series than partitions: the files do not grow with the series, and a landing leaves all others as they were."""
    path = os.path.join(tempfile.mkdtemp(prefix="series-"), "table")
    n = 3 * PARTS
    first = [r for i in range(n) for r in landing(f"f{i}", 1, [(2000, "A", float(i), "aa")] * 2, ("C", "I", f"S{i}"))]
    write_series(spark.createDataFrame(first, COLS), path)
    assert len([d for d in os.listdir(path) if "=" in d]) <= PARTS
    # One series is revised, and another lands without any complete row.
    second = landing("f0", 2, [(2001, "A", -1.0, "aa")], ("C", "I", "S0")) + landing("f1", 2, [(2001, "A", None, "aa")], ("C", "I", "S1"))
    got = write_series(spark.createDataFrame(second, COLS), path).collect()
    want = [("S0", 2001, -1.0)] + [(f"S{i}", 2000, float(i)) for i in range(2, n) for _ in range(2)]
    assert sorted((r.source, r.year, r.value) for r in got) == sorted(want)


def test_landing_spread_over_batches_and_runs(spark):
    """One landing in two part files: read in one batch each, or with the second part landing between two runs."""
    rows = landing("f1", 1, [(y, "A", float(y), "aa") for y in range(2000, 2004)])
    older = landing("f1", 1, [(1990, "A", 1.0, "aa")])
    newest = [(f, dt.datetime(2024, 1, 5), *rest) for f, _, *rest in rows]
    for job, batch_job in ((refresh_facts_incremental, None), (stream_series_files, replace_series)):
        for per_batch in (1, None):
            base, out = tempfile.mkdtemp(prefix="split-"), tempfile.mkdtemp(prefix="split-out-")
            folder, done = os.path.join(base, "series_files.parquet"), os.path.join(out, "result")
            for part in (newest[:2] + older, newest[2:]):
                spark.createDataFrame(part, COLS).coalesce(1).write.mode("append").parquet(folder)
                got = job(spark, base, out_dir=done, files_per_batch=per_batch).collect()
            want = batch_job(spark, base) if batch_job else consolidate(load(spark, base, "series_files"))[0]
            assert as_multiset(got) == as_multiset(want.collect())
            assert {r.year for r in got} == {2000, 2001, 2002, 2003}


def test_files_are_skipped_on_null_columns_only(spark):
    nan = float("nan")
    rows = spark.createDataFrame(
        landing("blank", 1, [(2000, "A", 1.0, " ")])
        + landing("nan", 1, [(2000, "A", nan, "aa")])
        + landing("null", 1, [(2000, "A", 1.0, None)]),
        COLS,
    )
    facts, skipped = consolidate(rows)
    got = sorted((r.file_name, r.type, r.value, r.country_code) for r in facts.collect())
    assert got == [
        ("blank", "Annual", 1.0, None), ("blank", "Cumulative", None, None),
        ("nan", "Annual", None, "AA"), ("nan", "Cumulative", None, "AA"),
    ]
    assert [r.file_name for r in skipped.collect()] == ["null"]
