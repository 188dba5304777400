"""The hourly feature table and the model-ready projections of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import SERIES_KEYS
from tickwise.operators.indicators import ALL_GROUPS, HORIZON, add_indicators

TARGETS = [f"next_{k}h_price" for k in range(1, HORIZON + 1)]

# Columns of the feature table after the series keys, in table order.
FEATURE_TABLE_COLUMNS = [
    "ts", "open", "high", "low", "close", "volume",
    "ma6", "ma12", "ma24", "volatility", "roc6", "rsi", "macd", "macd_signal",
    "ma20", "bb_upper", "bb_lower", "bb_width", "close_open_diff", "high_low_diff",
    "momentum", "hour", "day_of_week", "hour_sin", "hour_cos", "day_sin", "day_cos",
    *TARGETS,
]

# The twenty model inputs, in the order models see them.
MODEL_FEATURES = [
    "volume", "ma6", "ma12", "ma24", "volatility", "roc6", "rsi", "macd", "macd_signal", "ma20",
    "bb_upper", "bb_lower", "bb_width", "close_open_diff", "high_low_diff", "momentum",
    "hour_sin", "hour_cos", "day_sin", "day_cos",
]

# Columns of the correlation study, in display order.
CORR_COLUMNS = [
    "open", "high", "low", "close", "volume", "ma6", "ma12", "ma24", "volatility", "roc6",
    "rsi", "macd", "bb_width", "next_1h_price",
]


def feature_table(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All indicators, calendar features and the twelve targets, every bar kept."""
    keys = list(keys)
    groups = ALL_GROUPS - {"std20", "diff", "ret"}
    df = add_indicators(bars, groups, keys)
    return df.select(*keys, *FEATURE_TABLE_COLUMNS)


def complete_rows(features: DataFrame) -> DataFrame:
    """Feature rows in which no column is null: the rows models train on."""
    return features.na.drop("any")


def select_features(complete: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                    target: str = "next_1h_price",
                    features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(keys, ts, features array, label) with the unscaled model inputs."""
    return complete.select(*keys, "ts",
                           F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                           F.col(target).alias("label"))
