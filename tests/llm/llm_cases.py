"""Odd texts that every operator must handle, and where the shared tables lie."""

import os

ODD = [None, "", " ", "\n", "one", "a b c d", "É ß ΑΣ\tx  y\n\nz ", "same text here for two rows", "same text here for two rows",
       "same  text here for two rows", " ".join(f"w{i % 97}x{i}" for i in range(9000))]


def data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
