"""Table profiling, data quality, structured querying and discovery on Spark.

Every operation takes and returns Spark DataFrames; the heavy work (scans, shuffles,
aggregations, joins, windows) runs on the cluster, and only small summaries reach the
driver.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value into Python tasks, so executors run the
    UDF / applyInPandas code even where the package is not installed."""
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
