"""Readers for the price store's tables and raw CSV exports."""

from tickwise.sources.tables import (
    BAR_COLUMNS,
    read_forecast_log,
    read_minute_bars,
    read_price_files,
    read_table,
)

__all__ = ["BAR_COLUMNS", "read_forecast_log", "read_minute_bars", "read_price_files", "read_table"]
