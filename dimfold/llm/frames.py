"""Small shared steps of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.sources import staged

__all__ = ["SPACES", "lower_ascii", "staged", "texts", "words"]

#: A word, as all operators count it: a run of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``doc_id`` (long) and ``text`` (NULL as empty) alone, so that
    no other column of ``docs`` can clash with an operator's own."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for a text without any."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
