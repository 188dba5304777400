"""tickwise: price time-series features and forecasting on Apache Spark.

Raw minute price bars are cleaned and profiled, rolled up into hourly
open/high/low/close/volume bars, widened with technical indicators and
calendar features, scaled and split chronologically, and fed to regression
models whose hold-out metrics and multi-hour forecasts come back as
DataFrames.  Every step is a DataFrame transformation that runs per series
(venue, symbol) so that many instruments are processed side by side.
"""

SERIES_KEYS = ("venue", "symbol")

__all__ = ["SERIES_KEYS"]


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    The Arrow-batched steps (model solves, neighbour search) run library
    functions inside Spark's Python workers; pickling them by value means
    the workers need no separate installation of the package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
