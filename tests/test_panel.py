"""Covariate pages, the dense panel and normalization on made-up pages."""

import json

import pytest

from atlaspark.operators.panel import NORM_SPECS, assemble_panel, flatten_pages, normalize, page_problem


def page(measure, page_id, fetched, records):
    meta = {"page": 1, "pages": 1, "per_page": 10, "total": 1}
    return (page_id, measure, 1, 10, fetched, json.dumps([meta, records]))


def rec(code, name, year, value):
    return {"indicator": {"id": "x", "value": "x"}, "country": {"id": code, "value": name}, "date": str(year), "value": value}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, measure string, page int, per_page int, fetched_at timestamp_ntz, body string")


def test_flatten_and_problems(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        page("population_total", 1, t0, [rec("AA", "Aland", 2000, 200), rec("AA", "Aland", 2001, None)]),
        (2, "population_total", 2, 10, t0, json.dumps([{"message": "error"}])),
        (3, "population_total", 3, 10, t0, json.dumps([{"page": 3}, None])),
        (4, "population_total", 4, 10, t0, "not json"),
    ]
    df = pages_df(spark, rows)
    recs = flatten_pages(df).collect()
    assert [(r.country_code, r.year, r.value, r.position) for r in recs] == [("AA", 2000, 200.0, 0), ("AA", 2001, None, 1)]
    reasons = {r.page_id: r.reason for r in df.select("page_id", page_problem("body").alias("reason")).collect()}
    assert reasons == {1: None, 2: "error", 3: "no_records", 4: "not_json"}


def test_panel_and_normalization_worked_answer(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        page("population_total", 1, t0, [rec("AA", "Aland", 2000, 200), rec("BB", "Bland", 2000, 200)]),
        page("area_km2", 2, t0, [rec("AA", "Aland", 2000, 50), rec("BB", "Bland", 2000, 0)]),
        page("gdp_current_usd", 3, t0, [rec("AA", "Aland", 2000, 1), rec("BB", "Bland", 2000, 4e6)]),
        page("gdp_current_usd", 4, t1, [rec("AA", "Aland", 2000, 4e6)]),  # a later fetch wins
        page("gdp_ppp_current_intl", 5, t0, [rec("AA", "Aland", 2000, 8e6), rec("BB", "Bland", 2000, 8e6)]),
    ]
    panel = assemble_panel(flatten_pages(pages_df(spark, rows)), 1999, 2001)
    assert panel.count() == 6
    facts = spark.createDataFrame(
        [("AA", 2000, 100.0, "tC"), ("BB", 2000, 100.0, "tC"), ("CC", 2000, 100.0, "tC"), (None, 2000, 1.0, "tC")],
        "country_code string, year int, value double, unit string",
    )
    got = {r.country_code: r for r in normalize(facts, panel).collect()}
    a = got["AA"]
    assert (a.value_norm_area, a.value_norm_population, a.value_norm_gdp, a.value_norm_ppp) == pytest.approx((2, 5, 25, 12.5))
    assert (a.value_norm_gdp_hab, a.value_norm_ppp_hab, a.value_norm_densite) == pytest.approx((5, 2.5, 25))
    assert got["BB"].value_norm_area is None and got["BB"].value_norm_densite is None
    assert got["CC"].value_norm_area is None and got["CC"].unit_norm_area == "tC/km²"
    assert [s.name for s in NORM_SPECS] == ["area", "population", "gdp", "ppp", "gdp_hab", "ppp_hab", "densite"]
    missing = panel.filter("country_code = 'AA' and year = 1999").first()
    assert missing.missing_population_total and missing.population_density is None


def test_panel_csv_round_trip_in_order(spark, odd):
    from atlaspark.plans.panel import covariate_panel, export_panel_csv

    from conftest import as_multiset

    back = export_panel_csv(spark, odd).collect()
    assert as_multiset(back) == as_multiset(covariate_panel(spark, odd).collect())
    keys = [(r.country_code, r.year) for r in back]
    assert keys == sorted(keys)
