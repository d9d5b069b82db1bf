"""marquee: a Spark-native movie-catalogue data platform.

Curation, quality gates, warehouse loads, catalogue queries, request metrics,
chat history and vector retrieval, written as composable DataFrame and
Structured Streaming jobs.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to
    Python workers, so pandas UDF tasks run without an installed copy of the
    package on the executors."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
