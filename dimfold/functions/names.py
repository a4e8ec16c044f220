"""Forms of a name that count as the same name."""

from __future__ import annotations

import re
from unicodedata import normalize

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{WHITE_SPACE}]+")


@F.pandas_udf(T.StringType())
def name_form(names: pd.Series) -> pd.Series:
    """Names in lower case and normal form NFC, with single spaces between words.

    Spark has no function for Unicode normal forms; apply this to distinct names.
    """
    return names.map(lambda n: _SPACES.sub(" ", normalize("NFC", n.lower())).strip(" "), na_action="ignore")
