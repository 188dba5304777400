"""Column expressions shared by the operators."""

from tickwise.functions.columns import (
    array_dot,
    is_missing,
    model_label,
    nan_to_null,
    safe_div,
)

__all__ = ["array_dot", "is_missing", "model_label", "nan_to_null", "safe_div"]
