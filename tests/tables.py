"""Where the tables that the tests read lie."""

import os


def data_dir(scale: str) -> str:
    """Folder of one scale of the project tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
