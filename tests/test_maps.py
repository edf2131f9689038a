"""Map layers: the published-table path equals the derived one; parameters are checked."""

import pytest

from atlaspark.plans import facts

from conftest import as_multiset


def test_series_restriction_is_exact(spark, odd):
    from pyspark.sql import functions as F

    from atlaspark.plans.facts import consolidated_facts, series_facts
    from atlaspark.sources.tables import load

    series = load(spark, odd, "series_files")
    everything = consolidated_facts(spark, odd)
    keys = everything.select("category", "indicator", "source").dropna().distinct().orderBy("category", "indicator", "source").limit(4).collect()
    for c, i, s in keys:
        cond = (F.col("category") == c) & (F.col("indicator") == i) & (F.col("source") == s)
        a = series_facts(series, c, i, s).filter(cond).collect()
        b = everything.filter(cond).collect()
        assert as_multiset(a) == as_multiset(b)
