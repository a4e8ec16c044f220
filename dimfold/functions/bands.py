"""Class bands: map a measure to ``star``/``good``/``average``/``bad``.

A measure falls in the first band whose threshold it strictly exceeds; a NULL
measure, or one below every threshold, gets the default label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per game of a season: above 20 star, above 15 good, above 10 average.
POINTS_BANDS: tuple[tuple[float, str], ...] = ((20, "star"), (15, "good"), (10, "average"))
# Mean film rating so far: above 8 star, above 7 good, above 6 average.
RATING_BANDS: tuple[tuple[float, str], ...] = ((8, "star"), (7, "good"), (6, "average"))
DEFAULT_LABEL = "bad"

# Precision of a single rating once rounded to six significant digits.
RATING_DECIMAL = "decimal(20,10)"


def classify(measure: Column, bands: Sequence[tuple[float, str]] = POINTS_BANDS,
             default: str = DEFAULT_LABEL) -> Column:
    """First band whose threshold ``measure`` strictly exceeds, else ``default``."""
    expr = None
    for threshold, label in bands:
        cond = measure > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def classify_mean(total: Column, count: Column, bands: Sequence[tuple[float, str]] = RATING_BANDS,
                  default: str = DEFAULT_LABEL) -> Column:
    """Classify the exact mean ``total / count`` without dividing.

    ``total`` is a decimal sum, so ``total > t * count`` is exact; a plain
    float mean of 7.9 and 8.1 lands just above 8 and would be misclassified.
    A zero or NULL count gives ``default``.
    """
    expr = None
    for threshold, label in bands:
        cond = (count > 0) & (total > F.lit(threshold) * count)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def six_digit_decimal(value: Column) -> Column:
    """A float rounded to six significant digits, as an exact decimal.

    ``7.1f`` is stored as 7.0999999; formatting with six significant digits
    and parsing the text gives exactly 7.1.
    """
    text = F.format_string("%.5e", value.cast("double"))
    return F.when(value.isNotNull(), text.cast(RATING_DECIMAL))
