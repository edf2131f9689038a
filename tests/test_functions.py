"""Column expressions on small hand-made inputs."""

import numpy as np
import pytest

from atlaspark.functions.labels import fixed2_text, scientific_text, symlog, tick_text, tick_texts, unit_label
from atlaspark.functions.text import normalize_code, parse_number, parse_year, slug_part, strip_outer_quotes


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_year_truncates_and_rejects_junk(spark):
    df = one_col(spark, ["1990", "1991.0", "1992.5", "note", "NaN", None, " 1993 ", "-0.5", "1e3", "inf"])
    got = [r[0] for r in df.select(parse_year("x")).collect()]
    assert got == [1990, 1991, 1992, None, None, None, 1993, 0, 1000, None]


def test_parse_number_scaled(spark):
    df = one_col(spark, ["2", "-1.5", "x", "NaN", "", "..", "-", "n/a", "1.5E2"])
    got = [r[0] for r in df.select(parse_number("x") * 1000).collect()]
    assert got == [2000.0, -1500.0, None, None, None, None, None, None, 150000.0]


def test_symlog_is_odd_and_keeps_null(spark):
    df = one_col(spark, [-99.0, 0.0, 9.0, None], "double")
    got = [r[0] for r in df.select(symlog("x")).collect()]
    assert got[0] == pytest.approx(-2.0) and got[1] == 0.0 and got[2] == pytest.approx(1.0) and got[3] is None


def test_unit_label(spark):
    df = spark.createDataFrame([("tC", "Annual"), ("tC", "Cumulative"), (None, "Annual")], "u string, t string")
    assert [r[0] for r in df.select(unit_label("u", "t")).collect()] == ["tC/year", "tC", ""]


def test_scientific_text():
    assert scientific_text(123456.0) == "1.23×10^5"
    assert scientific_text(1000.0) == "1.0×10^3"
    assert scientific_text(-0.00012) == "-1.2×10^-4"
    assert scientific_text(0.0) == "0.0×10^0"
    assert scientific_text(None) == "No data"


def test_tick_text_rounds_half_even_on_binary_value():
    assert [tick_text(t) for t in [100.5, 100.0, 12.25, 10.0, 0.125]] == ["100", "100.0", "12.2", "10.0", "0.12"]


def test_two_decimals_half_away_from_zero():
    assert fixed2_text(4.0) == "4.00"
    assert fixed2_text(0.125) == "0.13"
    assert fixed2_text(-0.125) == "-0.13"
    assert fixed2_text(1.005) == "1.00"  # the double just below 1.005


def test_slug_parts(spark):
    df = one_col(spark, ["Fossil Fuel", "Émis CO₂ (net)", None])
    assert [r[0] for r in df.select(slug_part("x")).collect()] == ["Fossil_Fuel", "Émis_CO₂_net", "unknown"]


def test_strip_outer_quotes_and_codes(spark):
    df = one_col(spark, ['"Athurene, Federated States of"', "Plain", '"', None])
    got = [r[0] for r in df.select(strip_outer_quotes("x")).collect()]
    assert got == ["Athurene, Federated States of", "Plain", '"', None]
    codes = one_col(spark, ["  ab ", "", "   ", None, "NA"])
    assert [r[0] for r in codes.select(normalize_code("x")).collect()] == ["AB", None, None, None, "NA"]


def test_tick_texts_of_many_numbers_equal_those_of_each():
    eighths = np.arange(-1700, 1701) / 8  # many lie halfway between two texts
    ticks = np.concatenate([eighths, eighths / 25, [0.0, -0.0, -0.001, 9.995, 99.95, 1e17, -1e30, np.inf, -np.inf, np.nan]])
    assert tick_texts(ticks).to_pylist() == [tick_text(float(t)) for t in ticks]


def test_codes_are_trimmed_of_all_white_space_without_a_pattern(spark):
    spaces = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
    df = spark.createDataFrame([(f"{spaces}a{spaces}b{spaces}",), (spaces,)], "c string").select(normalize_code("c").alias("c"))
    assert [r.c for r in df.collect()] == [f"A{spaces}B", None]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()
