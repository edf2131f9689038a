"""Jobs on yearly values, landings, names and raw inputs, on small tables made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from atlaspark.operators.components import component_roots
from atlaspark.plans import catalog, codes, entities, facts, landings, panel, trends
from atlaspark.sources.files import INDICATOR_MEASURES

SCHEMAS = {
    "series_files": "file_name string, landed_at timestamp_ntz, year int, country string, value double, unit string, category string, "
    "indicator string, source string, country_code string, note string",
    "unit_rules": "rule_id long, category string, indicator string, source string, from_unit string, factor double, to_unit string",
    "indicator_pages": "page_id long, measure string, page int, per_page int, fetched_at timestamp_ntz, body string",
    "boundaries": "feature_id long, name string, french_short string, iso_3166_1_alpha_2_codes string, geometry struct<type string, coordinates string>",
    "code_lookup": "country string, alpha2 string, alpha3 string, numeric string",
    "code_entries": "entry_id long, kind string, country string, country_code string, entered_at timestamp_ntz",
    "match_decisions": "decision_id long, name string, candidate string, tier string, decision string, decided_at timestamp_ntz",
    "sheet_lines": "file_name string, sheet_name string, line_no int, cells array<string>",
    "sheet_specs": "spec_id long, file_name string, sheet_name string, header_row int, category string, indicator string, source string, unit string, factor double",
}
DAY = [dt.datetime(2024, 1, day) for day in range(1, 29)]


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables to a folder; those not given are empty."""

    def write(**rows):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def row(year, value, code="AA", source="S", unit="t", country="Aland", landed=DAY[0], file=None, indicator="I"):
    return (file or f"{source}.csv", landed, year, country, value, unit, "C", indicator, source, code, None)


def page(measure, values, page_id=1):
    """A page with one record for each (code, year) in ``values``."""
    records = [{"country": {"id": code, "value": code}, "date": str(year), "value": value} for (code, year), value in values.items()]
    return (page_id, measure, 1, 50, DAY[0], json.dumps([{"page": 1}, records]))


def boundary(i, name, code):
    return (i, name, None, code, None)


def close(got, want):
    return len(got) == len(want) and all(a == b or (isinstance(b, float) and a is not None and abs(a - b) < 1e-9) for a, b in zip(got, want))


def test_trend_reaches_zero(spark, tables):
    rows = [row(2018, 30.0), row(2019, 20.0), row(2020, 10.0), row(2020, 10.0), row(2000, 999.0)]
    rows += [row(2019, 5.0, "BB"), row(2020, 5.0, " bb "), row(2020, 7.0, "CC"), row(2015, 1.0, "DD"), row(2020, -9.0, "DD"), row(2020, float("nan"), "DD")]
    got = {r.country_code: tuple(r)[5:] for r in trends.project_emission_trends(spark, tables(series_files=rows)).collect()}
    assert set(got) == {"AA", "BB", "DD"}
    assert close(got["AA"], (2020, 3, -10.0, 10.0, 2021.0)) and got["BB"] == (2020, 2, 0.0, 5.0, None)
    assert close(got["DD"], (2020, 2, -2.0, -9.0, None))


def test_change_splits_into_three_effects(spark, tables):
    rows = [row(2000, 100.0), row(2001, 121.0), row(2003, 5.0), row(2000, 4.0, "BB"), row(2001, 4.0, "BB"), row(2000, 0.0, "CC"), row(2001, 3.0, "CC")]
    people = {("AA", 2000): 10, ("AA", 2001): 11, ("BB", 2000): 10, ("BB", 2001): 20, ("CC", 2000): 1, ("CC", 2001): 1}
    gdp = {key: value for key, value in people.items() if key[0] != "BB"} | {("BB", 2000): 10, ("BB", 2001): 10}
    base = tables(series_files=rows, indicator_pages=[page("population_total", people, 1), page("gdp_current_usd", gdp, 2)])
    got = {r.country_code: tuple(r)[6:] for r in trends.decompose_emission_change(spark, base).collect()}
    assert close(got["AA"], (21.0, 10.5, 0.0, 10.5))
    assert got["BB"][0] == 0 and abs(sum(got["BB"][1:])) < 1e-9 and got["BB"][1] > 2.7
    assert got["CC"] == (3.0, None, None, None)


def test_sources_are_compared_once_each(spark, tables):
    rows = [row(2000, 80.0, source="A"), row(2000, 100.0, source="C"), row(2000, 100.0, source="B"), row(2000, 100.0, source="B")]
    rows += [row(2001, 0.0, source="A"), row(2001, 0.0, source="B"), row(2002, 1.0, source="A"), row(2000, 9.0, source="D", unit="kt")]
    rows += [row(2003, -4.0, source="A"), row(2003, 1.0, source="B")]
    got = {r.year: tuple(r)[5:] for r in trends.compare_sources(spark, tables(series_files=rows)).collect()}
    assert set(got) == {2000, 2001, 2003}
    assert close(got[2000], (3, 80.0, "A", 100.0, "B", 0.2)) and got[2001] == (2, 0.0, "A", 0.0, "A", 0.0)
    assert close(got[2003], (2, -4.0, "A", 1.0, "B", 1.25))


def test_converted_values_are_averaged_over_distinct_ones(spark, tables):
    rows = [row(2000, 1.0), row(2000, 1.0), row(2000, 2.0), row(2000, 3.0, unit="kg")]
    base = tables(series_files=rows, unit_rules=[(1, "C", "I", "S", "t", 9.0, "g"), (2, "C", "I", "S", "t", 10.0, "g"), (3, "C", "I", "S", "kg", 5.0, " ")])
    assert {(r.unit, r.value) for r in trends.yearly_values(spark, base).collect()} == {("g", 15.0), ("kg", 3.0)}


def test_inequality_counts_people(spark, tables):
    rows = [row(2000, 3.0), row(2000, 1.0, "BB"), row(2000, 50.0, "AA-1"), row(2001, 1.0), row(2002, 0.0), row(2002, 0.0, "BB")]
    people = {(code, year): n for year in (2000, 2001, 2002) for code, n in (("AA", 1), ("BB", 3), ("AA-1", 1))}
    nations = [boundary(1, "Aland", "aa"), boundary(2, "Borduria", "BB"), boundary(3, "North", "AA-1")]
    got = {r.year: tuple(r)[5:] for r in trends.emission_inequality(spark, tables(series_files=rows, indicator_pages=[page("population_total", people)], boundaries=nations)).collect()}
    assert set(got) == {2000, 2002} and close(got[2000], (2, 4.0, 1.0, 0.5, 0.3)) and got[2002] == (2, 4.0, 0.0, None, None)


def test_sources_are_spliced_in_order(spark, tables):
    rows = [row(2001, 10.0, source="A"), row(2000, 4.0, source="B"), row(2001, 5.0, source="B"), row(1999, 1.0, source="C"), row(1998, 7.0, source="D"), row(2000, 2.0, source="C")]
    base = tables(series_files=rows)
    got = {r.year: tuple(r)[5:] for r in trends.splice_sources(spark, base).collect()}
    assert got == {2001: (10.0, "A", 1.0), 2000: (8.0, "B", 2.0), 1999: (4.0, "C", 4.0), 1998: (7.0, "D", 1.0)}
    got = {r.year: tuple(r)[5:] for r in trends.splice_sources(spark, base, preferred=["B"]).collect()}
    assert got == {2001: (5.0, "B", 1.0), 2000: (4.0, "B", 1.0), 1999: (2.0, "C", 2.0), 1998: (7.0, "D", 1.0)}


def test_estimates_beat_a_plain_guess(spark, sf001):
    """Known values are hidden a tenth at a time; the guess is the median value per head times population."""
    year = 2015
    known = trends.yearly_values(spark, sf001).cache()
    people = trends.covariates(spark, sf001, "population_total").where("population_total > 0").cache()
    codes = people.select("country_code").distinct()
    line = [*trends.LINE, "year"]
    errors, guesses = [], []
    for fold in range(10):
        hidden = known.where((F.col("year") == year) & (F.pmod(F.xxhash64(*trends.LINE), F.lit(10)) == fold))
        rest = known.join(hidden, line, "left_anti")
        found = trends.estimates(rest, people, codes, year).join(hidden.where("value <> 0"), line)
        heads = rest.where(F.col("year") == year).join(people, ["country_code", "year"])
        heads = heads.groupBy(*trends.SERIES, "unit").agg(F.percentile(F.col("value") / F.col("population_total"), 0.5).alias("head"))
        for r in found.join(heads, [*trends.SERIES, "unit"]).join(people, ["country_code", "year"]).collect():
            errors.append(abs(r.estimate - r.value) / abs(r.value))
            guesses.append(abs(r.head * r.population_total - r.value) / abs(r.value))
    middle = lambda x: sorted(x)[len(x) // 2]
    assert len(errors) > 20 and middle(errors) <= middle(guesses)


def test_estimates_are_for_entities_without_a_value(spark, tables):
    rows = [row(2023, float(i + 1), f"K{i}") for i in range(10)] + [row(2023, 5.0, "K0", source="few")]
    rows += [row(2020, 40.0, "ZZ"), row(2020, 2.0, "K0"), row(2020, 1.0, "K1")]  # 4 a head, where the median is 2
    people = {(f"K{i}", 2023): 1 for i in range(10)} | {("K0", 2020): 1, ("K1", 2020): 1, ("ZZ", 2020): 10, ("ZZ", 2023): 20, ("YY", 2023): 2, ("XX", 2023): 0, ("WW", 2023): 5}
    mapped = [boundary(i, code, code) for i, code in enumerate(["ZZ", "YY", "XX", "K1", None])]
    out = trends.estimate_missing_values(spark, tables(series_files=rows, indicator_pages=[page("population_total", people)], boundaries=mapped))
    assert {tuple(r)[2:] for r in out.collect()} == {("S", "t", 2023, "ZZ", 220.0), ("S", "t", 2023, "YY", 11.0)}


def test_revisions_between_landings(spark, tables):
    old = [row(2000, 5.0), row(2000, 5.0), row(2001, 1.0), row(2002, 2.0), row(None, float("nan")), row(2004, None)]
    new = [row(2000, 5.0, landed=DAY[1]), row(2000, 7.0, landed=DAY[1]), row(2002, 2.0, "ZZ", landed=DAY[1]), row(None, 3.0, landed=DAY[1]), row(2004, float("nan"), landed=DAY[1])]
    same = [row(r[2], r[4], "QQ", landed=DAY[2]) for r in reversed(new)]
    last = [row(2001, 1.0, landed=DAY[3])]
    got = {(r.landed_at, r.previous_landed_at, r.year, r.change): (r.old_values, r.new_values) for r in landings.series_revisions(spark, tables(series_files=old + new + same + last)).collect()}
    first, third = (DAY[1], DAY[0]), (DAY[3], DAY[2])
    assert got == {
        (*first, 2000, "revised"): ([5.0], [5.0, 7.0]), (*first, 2001, "removed"): ([1.0], None), (*first, None, "revised"): ([], [3.0]),
        (*third, 2001, "added"): (None, [1.0]), (*third, 2000, "removed"): ([5.0, 7.0], None), (*third, 2002, "removed"): ([2.0], None),
        (*third, None, "removed"): ([3.0], None), (*third, 2004, "removed"): ([], None),
    }


def test_broken_landings_are_refused(spark, tables):
    points = lambda n, day, code="AA": [row(1900 + i, 1.0, code, landed=DAY[day]) for i in range(n)]
    rows = points(100, 0) + points(50, 1) + points(95, 2) + points(95, 2) + points(100, 3, None) + points(95, 4, " aa ")
    rows += [row(2000, None, file="empty.csv"), row(None, 1.0, file="odd.csv"), row(2000, float("nan"), file="odd.csv")]
    base = tables(series_files=rows)
    out = landings.screen_landings(spark, base, out_dir=f"{base}/out")
    got = {(r.file_name, r.landed_at): tuple(r)[2:] for r in out.collect()}
    assert got == {
        ("S.csv", DAY[0]): (100, None, True, None, False), ("S.csv", DAY[1]): (50, 0.5, False, "lost_points", False),
        ("S.csv", DAY[2]): (95, 0.05, True, None, False), ("S.csv", DAY[3]): (0, 1.0, False, "missing_column", False),
        ("S.csv", DAY[4]): (95, 0.0, True, None, True), ("empty.csv", DAY[0]): (0, None, False, "missing_column", False),
        ("odd.csv", DAY[0]): (0, None, True, None, True),
    }
    assert spark.read.parquet(f"{base}/out/accepted").count() == 97 and spark.read.parquet(f"{base}/out/quarantine").count() == 151


def test_components_of_chains_stars_and_loops(spark, tmp_path):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (302, 301)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "work")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 300, 301: 300, 302: 300}


def test_names_are_linked_over_chains(spark, tables):
    rows = [row(2000, 1.0, "AA", country="Aland"), row(2000, 1.0, "aa", country="Åland"), row(2000, 1.0, " BB", country="Åland")]
    rows += [row(2000, 1.0, "BB", country="Ostland"), row(2000, 1.0, None, country=" OSTLAND"), row(2000, 1.0, "CC", country="Alone"), row(2000, 1.0, "AA", country=" ")]
    rows += [row(2000, 1.0, "DD", country="old name", file="x", landed=DAY[0]), row(2000, 1.0, "CC", country="new", file="x", landed=DAY[1])]
    decisions = [(1, "Ostrich", "Ostland", "fuzzy", "reject", DAY[0]), (2, "Ostrich", "Ostland", "fuzzy", "accept", DAY[0]), (3, "Lone", "Alone", "fuzzy", "accept", DAY[0]),
                 (4, "Lone", "Alone", "fuzzy", "reject", DAY[1]), (5, "Lone", "nowhere", "fuzzy", "accept", DAY[1])]
    base = tables(series_files=rows, match_decisions=decisions, boundaries=[boundary(1, "Ostrich", "EE"), boundary(2, "Lone", " "), boundary(3, "ostrich ", None)])
    got = {r.name: tuple(r)[1:] for r in entities.link_entity_names(spark, base).collect()}
    chain = (" OSTLAND", 6, ["AA", "BB", "EE"])
    assert got == {name: chain for name in ("Aland", "Åland", "Ostland", " OSTLAND", "Ostrich", "ostrich ")} | {
        "Alone": ("Alone", 2, ["CC"]), "new": ("Alone", 2, ["CC"]), "Lone": ("Lone", 1, []),
    }


def test_gaps_are_filled_between_known_years(spark, tables):
    ids = {name: key for key, name in INDICATOR_MEASURES.items()}
    people = {("AA", 2000): 10, ("AA", 2001): None, ("AA", 2003): 16, ("AA", 2005): 0, ("BB", 2001): 5}
    base = tables(indicator_pages=[page(ids["population_total"], people, 1), page("gdp_current_usd", {("AA", 2001): 24}, 2)])
    out = panel.fill_covariate_gaps(spark, base)
    got = {(r.country_code, r.year): r for r in out.where("year BETWEEN 1999 AND 2006").collect()}
    series = [(got["AA", year].population_total, got["AA", year].filled_population_total) for year in range(1999, 2007)]
    assert series == [(None, False), (10.0, False), (12.0, True), (14.0, True), (16.0, False), (8.0, True), (0.0, False), (None, False)]
    assert got["AA", 2001].gdp_percapita == 2.0 and not got["AA", 2002].filled_gdp_current_usd
    assert out.count() == 2 * 176 and got["BB", 2000].population_total is None


def test_odd_records_cost_only_themselves(spark, tables):
    good = {"country": {"id": "AA", "value": "Aland"}, "date": "2000", "value": 5}
    body = json.dumps([{"page": 1}, [good, 5, "text", None, {"country": "AA", "date": 2001, "value": "7"}, [1], good | {"date": "2002"}]])
    out = panel.flatten_indicator_pages(spark, tables(indicator_pages=[(1, "area_km2", 1, 50, DAY[0], body)]))
    got = {r.position: (r.country_code, r.year, r.value) for r in out.collect()}
    assert len(got) == 7 and got[0] == ("AA", 2000, 5.0) and got[6] == ("AA", 2002, 5.0) and got[1] == (None, None, None)
    assert got[4][1:] == (2001, 7.0)


SHEET = [["preamble"], ["Year", "Aland", " ", "Ostland"], ["2000.0", "1", "2", "x", "9"], [None, "", "  "], ["note", "5"], [], [None, "late"], ["2001", "1e1", None, " "]]


def test_coverage_counts_codes_before_and_after_overrides(spark, tables):
    series = [row(2000, 1.0), row(2000, 2.0, None, country="Borduria"), row(2001, 2.0, " ", country="Borduria")]
    series += [row(2000, 3.0, "", country="Syldavia"), row(2000, 3.0, None, country=None)]
    series += [row(1999, 9.0, None, country="Old", file="T.csv"), row(1999, 9.0, landed=DAY[1], file="T.csv")]
    base = tables(
        series_files=series,
        code_entries=[(1, "override", "Borduria", "BO", DAY[0]), (2, "correction", "Syldavia", "SY", DAY[0])],
        boundaries=[(1, "Aland", None, "AA", None), (2, "Khemed", None, None, None), (3, "San Theodoros", None, "ST", None)],
    )
    found = codes.match_coverage(spark, base).first().asDict()  # names on one side only are taken from all landings, "Old" included
    assert found == {"rows": 6, "uncoded_before": 4, "uncoded_after": 2, "data_only_names": 3, "boundary_only_names": 2, "names": 3}


def test_options_depend_on_their_parents(spark, tables):
    series = [row(2000, 1.0, source=s, indicator=i) for i, s in [("I", "B"), ("I", "A"), ("J", "Z"), (None, "N")]]
    series += [("x.csv", DAY[0], 2000, "Aland", 1.0, "t", "D", "I", "X", "AA", None)]
    base = tables(series_files=series)

    def options(**chosen):
        return {r.level: (r.options, r.default) for r in catalog.dependent_options(spark, base, **chosen).collect()}

    assert options(category="C", indicator="I") == {"indicator": (["I", "J"], "I"), "source": (["A", "B", "X"], "A")}
    assert options(category="C", indicator="I", sources_by_category=True)["source"] == (["A", "B"], "A")
    assert options(category="none", indicator="none") == {"indicator": ([], None), "source": ([], None)}
    assert options() == options(category="C", indicator="I")


def test_current_rows_are_stacked_with_repeats(spark, tables):
    old, new = row(2000, 1.0), row(2000, 2.0, landed=DAY[1])
    other = row(None, None, None, source="T", country=None)
    base = tables(series_files=[old, new, new, other])
    assert Counter(map(tuple, catalog.union_series(spark, base).collect())) == Counter([new, new, other])


def test_a_slice_holds_its_facts_only(spark, tables):
    series = [row(2000, 1.0), row(2001, 2.0), row(2001, 5.0, "BB"), row(2001, 7.0, source="s"), row(2001, 8.0, indicator="i", file="i.csv")]
    base = tables(series_files=series)

    def values(**chosen):
        return sorted((r.country_code, r.value) for r in facts.filter_slice(spark, base, "C", "I", "S", **chosen).collect())

    assert values(year=2001) == [("AA", 2.0), ("BB", 5.0)]
    assert values(year=2001, type="Cumulative") == [("AA", 3.0), ("BB", 5.0)]
    assert values(year=2001, country_code="BB") == [("BB", 5.0)]
    assert values(year=1990) == []
