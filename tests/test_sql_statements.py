"""Each job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tickwise.plans import bars, features, ingest, profile, scoring, training

K = ["venue", "symbol"]

CASES = [
    (bars.epoch_to_timestamp_rows, bars.EPOCH_TO_TIMESTAMP_SQL, K + ["seq", "ts_epoch"]),
    (bars.drop_missing_rows, bars.DROP_MISSING_ROWS_SQL, K + ["seq", "ts", "ingest_ts"]),
    (bars.hourly_ohlcv, bars.HOURLY_OHLCV_SQL, K + ["ts"]),
    (bars.minute_bars_latest, bars.MINUTE_BARS_LATEST_SQL, K + ["ts"]),
    (profile.null_counts_per_series, profile.NULL_COUNTS_SQL, K + ["field"]),
    (profile.describe_prices, profile.DESCRIBE_PRICES_SQL, K + ["field"]),
    (features.time_index_rows, features.TIME_INDEX_SQL, K + ["ts"]),
    (features.sma_close, features.SMA_CLOSE_SQL, K + ["ts"]),
    (features.rolling_std20, features.ROLLING_STD20_SQL, K + ["ts"]),
    (features.price_diff, features.PRICE_DIFF_SQL, K + ["ts"]),
    (features.pct_change, features.PCT_CHANGE_SQL, K + ["ts"]),
    (features.gain_loss14, features.GAIN_LOSS14_SQL, K + ["ts"]),
    (features.rsi14, features.RSI14_SQL, K + ["ts"]),
    (features.ema_close, features.EMA_CLOSE_SQL, K + ["ts"]),
    (features.macd_line, features.MACD_LINE_SQL, K + ["ts"]),
    (features.macd_signal_line, features.MACD_SIGNAL_SQL, K + ["ts"]),
    (features.bollinger_bands, features.BOLLINGER_BANDS_SQL, K + ["ts"]),
    (features.bollinger_width, features.BOLLINGER_WIDTH_SQL, K + ["ts"]),
    (features.volatility12, features.VOLATILITY12_SQL, K + ["ts"]),
    (features.rate_of_change6, features.RATE_OF_CHANGE6_SQL, K + ["ts"]),
    (features.momentum6, features.MOMENTUM6_SQL, K + ["ts"]),
    (features.lead_targets, features.LEAD_TARGETS_SQL, K + ["ts"]),
    (features.candle_spreads_rows, features.CANDLE_SPREADS_SQL, K + ["ts"]),
    (features.calendar_parts_rows, features.CALENDAR_PARTS_SQL, K + ["ts"]),
    (features.cyclical_encoding_rows, features.CYCLICAL_ENCODING_SQL, K + ["ts"]),
    (features.feature_table_written, features.FEATURE_TABLE_ROWS_SQL, K + ["ts"]),
    (features.complete_feature_rows, features.COMPLETE_FEATURE_ROWS_SQL, K + ["ts"]),
    (features.select_feature_rows, features.SELECT_FEATURES_SQL, K + ["ts"]),
    (features.first_bars, features.FIRST_ROWS_SQL, K + ["ts"]),
    (features.last_closes, features.LAST_ROWS_SQL, K + ["ts"]),
    (features.corr_matrix_rows, features.CORR_MATRIX_SQL_FULL, K + ["col_a", "col_b"]),
    (features.corr_pairs_rows, features.CORR_PAIRS_SQL, K + ["col_a", "col_b"]),
    (training.training_set, training.TRAINING_SET_SQL, K + ["ts"]),
    (training.minmax_scaled_rows, training.MINMAX_SCALE_SQL, K + ["ts"]),
    (training.minmax_inverse_rows, training.MINMAX_INVERSE_SQL, K + ["ts"]),
    (training.chrono_split_rows, training.CHRONO_SPLIT_SQL, K + ["ts"]),
    (training.kfold_assign_rows, training.KFOLD_ASSIGN_SQL, K + ["ts"]),
    (training.latest_features, training.LATEST_FEATURES_SQL, K),
    (training.horizon_timestamps, training.HORIZON_TIMESTAMPS_SQL, K + ["step"]),
    (scoring.forecast_log_latest, scoring.FORECAST_LOG_LATEST_SQL, K + ["model", "origin_ts", "step"]),
    (scoring.forecast_log_scoring, scoring.FORECAST_LOG_SCORING_SQL, ["model", "step"]),
    (scoring.metric_rmse, scoring.METRIC_RMSE_SQL, ["model"]),
    (scoring.metric_mae, scoring.METRIC_MAE_SQL, ["model"]),
    (scoring.metric_r2, scoring.METRIC_R2_SQL, ["model"]),
    (scoring.metric_mape, scoring.METRIC_MAPE_SQL, ["model"]),
    (ingest.csv_price_ingest, ingest.CSV_PRICE_INGEST_SQL, ["file_name", "line_no"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf_small, job, sql, key):
    got = job(spark, sf_small).toPandas()
    want = duck(sf_small).execute(sql).df()
    assert_same_rows(got, want, key, rel=1e-8, abs_=1e-9)
