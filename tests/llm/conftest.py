import os
import sys
from pathlib import Path

import pytest

# Python workers import the library from the repository.
ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from llm_cases import ODD


@pytest.fixture(scope="session")
def odd(spark):
    """Texts with NULLs, repeats and odd white space, and columns that clash with those of operators."""
    rows = [(i * 3, t, None if i % 4 == 0 else f"s{i % 3}", "x", 5, "y") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, word string, n long, node string").repartition(3)
