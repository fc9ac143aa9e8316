"""Named tables with atomic replacement, stored as Parquet under one root folder.

Without a transactional table format, overwriting a Parquet table in place
leaves it half written if a job dies mid-write, and fails outright when the
job reads the table it replaces. Here each write goes to a fresh version
folder; only after Spark has committed it does a small marker file under
``_commits/`` make that version current. Readers always resolve the newest
marker, so they see either the old complete table or the new complete one.
Earlier versions are left in place for readers still holding them; removing
them is a retention task outside a single run.

The default root is a folder inside the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


TABLE_FOLDER_CONF = "spark.fxlake.tableFolder"
DEFAULT_FOLDER = "fxlake-warehouse"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; it must name a shared folder")
    return root.rstrip("/")


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def from_session(cls, spark: SparkSession, folder: str | None = None) -> "TableStore":
        """The store in the session's shared folder; ``spark.fxlake.tableFolder`` names its sub-folder."""
        folder = folder or spark.conf.get(TABLE_FOLDER_CONF, None) or DEFAULT_FOLDER
        return cls(spark, f"{checkpoint_root(spark)}/{folder}")

    # Hadoop file-system access through the session's JVM, so any scheme works.
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(p).getFileSystem(conf)

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def versions(self, name: str) -> list[str]:
        folder = self._commits(name)
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(self._path(folder)))

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_path(self, name: str) -> str:
        versions = self.versions(name)
        if not versions:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.root}/{name}/data/{versions[-1]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def new_version_path(self, name: str, tag: str | None = None) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        if tag is not None:
            version = f"{version}-{tag}"
        return version, f"{self.root}/{name}/data/{version}"

    def current_tag(self, name: str) -> str | None:
        """Tag written with the current version (for example the last applied micro-batch)."""
        versions = self.versions(name)
        if not versions:
            return None
        parts = versions[-1].split("-", 2)
        return parts[2] if len(parts) == 3 else None

    def commit(self, name: str, version: str) -> None:
        marker = f"{self._commits(name)}/{version}"
        self._fs(marker).create(self._path(marker), False).close()

    def write(
        self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), tag: str | None = None
    ) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        Reading back from storage also cuts the lineage, so later steps start
        from the stored rows instead of recomputing the plan.
        """
        version, path = self.new_version_path(name, tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, name: str, batch_key: str) -> bool:
        """Add ``df`` as batch ``batch_key`` of an append-only table; a batch already added is skipped.

        Returns whether the batch was written. Re-running a batch (for
        example after a restart) therefore never duplicates its rows.
        """
        marker = f"{self.root}/{name}/_batches/{batch_key}"
        fs = self._fs(marker)
        if fs.exists(self._path(marker)):
            return False
        path = f"{self.root}/{name}/batches/{batch_key}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        out = fs.create(self._path(marker), False)
        out.write(bytearray(path.encode("utf-8")))
        out.close()
        return True

    def batch_keys(self, name: str) -> list[str]:
        """Keys of the committed batches of an append-only table, in order."""
        folder = f"{self.root}/{name}/_batches"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(self._path(folder)))

    def read_appended(self, name: str, schema: str, after: str | None = None) -> DataFrame:
        """Committed batches of an append-only table, optionally only those keyed after ``after``.

        Empty with ``schema`` when there are none.
        """
        folder = f"{self.root}/{name}/_batches"
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return self.spark.createDataFrame([], schema)
        paths = []
        for status in fs.listStatus(self._path(folder)):
            if after is not None and status.getPath().getName() <= after:
                continue
            stream = fs.open(status.getPath())
            try:
                paths.append(bytes(self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8"))
            finally:
                stream.close()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*sorted(paths))
