"""atlaspark: Spark jobs for entity-by-year indicator panels.

The library turns landed series files, wide year-by-entity sheets and paged
covariate answers into tidy, coded, normalized fact tables, and derives the
per-slice bounds, ranks, scales and labels that a choropleth map needs.
Every operator is a function from DataFrames to DataFrames; the jobs in
``atlaspark.plans`` read a folder of Parquet tables and chain them.
"""

__all__ = ["session"]


def _ship_with_udfs() -> None:
    """Pickle this package's functions by value, so Python stages run on
    executors where the package is not installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
