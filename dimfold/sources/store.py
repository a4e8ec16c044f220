"""Where jobs write, and how they replace outputs without losing the old ones.

Job outputs go under the session's checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster names shared storage.
File system calls go through Hadoop's ``FileSystem`` so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job outputs."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return d.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, which
    cuts its lineage and survives lost executors."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_partition_values(spark: SparkSession, root: str, column: str) -> list[int]:
    """Integer values of the ``column=value`` partition folders under ``root``.

    Only committed partitions are listed: Spark stages uncommitted output in
    hidden folders, which start with a dot or an underscore.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    values = []
    prefix = f"{column}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(int(name[len(prefix):]))
    return sorted(values)


def read_partition(spark: SparkSession, table: str, column: str, value: int) -> DataFrame:
    """One partition of a partitioned table, listing only that folder; the
    partition column is kept."""
    return spark.read.option("basePath", table).parquet(f"{table.rstrip('/')}/{column}={value}")


def write_partitions(df: DataFrame, path: str, period: str) -> None:
    """Write ``df`` partitioned by ``period``, replacing only the periods it holds.

    Dynamic partition overwrite makes a rerun of the same period replace any
    partial earlier attempt while leaving every other period untouched.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(period)
        .parquet(path)
    )


def seed_partitions(df: DataFrame, path: str, period: str) -> None:
    """Copy ``df`` into the table at ``path`` once, as its first partitions.

    The copy counts only when the marker written after it exists, so one that
    stopped half way is done again; partitions of other periods stay.
    """
    spark, marker = df.sparkSession, f"{path.rstrip('/')}/_SEEDED"
    if path_exists(spark, marker):
        return
    write_partitions(df, path, period)
    fs, p = _fs(spark, marker)
    fs.create(p, True).close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


class PointedTable:
    """A table whose live content is named by the latest of its pointer files.

    Each switch creates a new file ``home/_VERSION-<n>``; the highest ``n``
    wins. A load that stops half way leaves the previous content live, and
    nothing is ever overwritten or deleted. Creating a pointer fails if another
    writer took the same number first.
    """

    PREFIX = "_VERSION-"

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home.rstrip("/")

    def _latest(self) -> tuple[int, str]:
        """Number and text of the live pointer; 0 and nothing without one."""
        fs, p = _fs(self.spark, self.home)
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        pointers = sorted(n for n in names if n.startswith(self.PREFIX))
        if not pointers:
            return 0, ""
        return int(pointers[-1][len(self.PREFIX):]), (_read_text(self.spark, f"{self.home}/{pointers[-1]}") or "").strip()

    def partitions(self, folder: str, column: str) -> list[int]:
        return list_partition_values(self.spark, f"{self.home}/{folder}", column)

    def _switch(self, target: str, after: int | None = None) -> None:
        """Point to ``target``, as the successor of pointer ``after`` (the live one if not given)."""
        n = (self._latest()[0] if after is None else after) + 1
        fs, ptr = _fs(self.spark, f"{self.home}/{self.PREFIX}{n:010d}")
        out = fs.create(ptr, False)
        try:
            out.write(bytearray((target + "\n").encode("utf-8")))
        finally:
            out.close()


class VersionedTable(PointedTable):
    """A table whose every load writes a new folder and then switches to it."""

    def current_path(self) -> str | None:
        name = self._latest()[1]
        if not name:
            return None
        return name if ("/" in name or ":" in name) else f"{self.home}/{name}"

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def adopt(self, path: str) -> None:
        """Make an existing table (read, never written) the live version."""
        self._switch(path)

    def publish(self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None,
                partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a new version, switch the pointer to it, return it read back.

        ``verify`` runs on the written rows before the switch; if it raises,
        the live version stays as it was.
        """
        name = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self.home}/{name}")
        written = self.spark.read.parquet(f"{self.home}/{name}")
        if verify is not None:
            verify(written)
        self._switch(name)
        return written
