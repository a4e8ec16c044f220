"""Column expressions shared by the operators; all built-in Spark functions."""

from dimfold.functions.bands import (
    POINTS_BANDS,
    RATING_BANDS,
    classify,
    classify_mean,
    six_digit_decimal,
)
from dimfold.functions.columns import any_differs, differs, first_item, last_item

__all__ = [
    "POINTS_BANDS",
    "RATING_BANDS",
    "classify",
    "classify_mean",
    "six_digit_decimal",
    "any_differs",
    "differs",
    "first_item",
    "last_item",
]
