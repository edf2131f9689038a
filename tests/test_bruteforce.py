"""Queries without SQL, checked against plain-Python versions on sf0.01."""

from collections import defaultdict

from atlaspark.plans import slices
from atlaspark.plans.facts import normalized_facts
from atlaspark.plans.panel import page_records
from atlaspark.streaming.landing_streams import stream_indicator_pages

from conftest import as_multiset

SLICE = ("category", "indicator", "source", "year")


def values_by_slice(spark, base):
    out = defaultdict(list)
    for r in slices.facts(spark, base).select(*SLICE, "value").collect():
        if r.value is not None:
            out[tuple(r[k] for k in SLICE)].append(r.value)
    return out


def test_approximate_quantiles_stay_within_rank_error(spark, sf001):
    p = 0.1
    exact = values_by_slice(spark, sf001)
    for r in slices.range_quantile_approx(spark, sf001, p).collect():
        vals = sorted(exact.get(tuple(r[k] for k in SLICE), []))
        assert r.n == len(vals)
        if not vals:
            assert r.lo is None and r.hi is None
            continue
        n = len(vals)
        for q, target in ((r.lo, p), (r.hi, 1 - p)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "the bound must be one of the slice's values"
            want = target * (n - 1) + 1
            assert min(abs(k - want) for k in ranks) <= 0.001 * n + 1


def test_coverage_estimate_within_two_percent(spark, sf001):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in slices.facts(spark, sf001).select(*SLICE, "country_code", "value").collect():
        key = tuple(r[k] for k in SLICE)
        rows[key] += 1
        if r.value is not None:
            exact[key].add(r.country_code)
    got = slices.slice_coverage_approx(spark, sf001).collect()
    assert len(got) == len(rows)
    for r in got:
        key = tuple(r[k] for k in SLICE)
        e = len(exact.get(key, ()))
        assert r.rows == rows[key]
        assert (r.entities == 0) if e == 0 else abs(r.entities - e) <= 0.02 * e


def test_streamed_pages_equal_latest_record_per_key(spark, sf001):
    best = {}
    for r in page_records(spark, sf001).collect():
        key = (r.measure, r.country_code, r.year)
        order = (r.fetched_at, r.page_id, r.position)
        if key not in best or order > best[key][0]:
            best[key] = (order, (r.measure, r.country_code, r.year, r.country, r.value, r.fetched_at))
    want = [v for _, v in best.values()]
    assert as_multiset(stream_indicator_pages(spark, sf001).collect()) == as_multiset(want)


def average_ranks(values):
    present = sorted(v for v in values if v is not None)
    pos = defaultdict(list)
    for i, v in enumerate(present, start=1):
        pos[v].append(i)
    return [None if v is None else sum(pos[v]) / len(pos[v]) for v in values]
