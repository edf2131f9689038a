"""Plan checks: native jobs stay in the JVM, filters and projections reach the scan."""

from atlaspark.plans import catalog, facts, panel, slices

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_have_no_python_stage(spark, sf001):
    for job in (facts.consolidated_facts, slices.range_raw, slices.range_quantile, slices.average_rank,
                slices.cumulative_sum, panel.covariate_panel, catalog.file_profile, facts.normalized_facts):
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(slices.range_raw(spark, sf001))
    assert "note" not in text.split("ReadSchema")[1].split("\n")[0]
