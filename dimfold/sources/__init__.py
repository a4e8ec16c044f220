"""Reading the fact feeds and stored tables, and writing job outputs safely."""

from dimfold.sources.store import (
    VersionedTable,
    list_partition_values,
    new_location,
    path_exists,
    read_partition,
    seed_partitions,
    staged,
    work_dir,
    write_partitions,
)
from dimfold.sources.tables import conform, read_table, table_path

__all__ = [
    "VersionedTable",
    "conform",
    "list_partition_values",
    "new_location",
    "path_exists",
    "read_partition",
    "read_table",
    "seed_partitions",
    "staged",
    "table_path",
    "work_dir",
    "write_partitions",
]
