"""A tracking store of Parquet tables under one root folder.

Appends are idempotent: only rows whose key is not yet stored are written,
so replaying a batch after a failure leaves every table unchanged. Whole
tables are replaced by writing a new snapshot folder, never by rewriting
files in place; one writer per table is assumed.

What a job writes to several tables can be made visible at once: see
:meth:`TrackingStore.job`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskade.session import saved, scratch_path


class TrackingStore:
    """Parquet tables under one root.

    Appended rows are in ``<table>/rows``, replaced tables in
    ``<table>/snapshots/<n>-<id>`` and the rows of jobs in ``<table>/jobs/<job>``.
    What a job wrote counts once ``jobs/<job>`` marks it as complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """Folder of the table's appended rows."""
        return f"{self.root}/{table}/rows"

    def _folder(self, path: str):
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _names(self, path: str) -> list[str]:
        files, folder = self._folder(path)
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _is_written(self, path: str) -> bool:
        files, marker = self._folder(f"{path}/_SUCCESS")
        return files.exists(marker)

    def _snapshots(self, table: str) -> list[str]:
        """Complete snapshots, in the order in which they were written."""
        base, jobs = f"{self.root}/{table}/snapshots", set(self._names(f"{self.root}/jobs"))
        names = [name for name in self._names(base) if "-job-" not in name or name.partition("-job-")[2] in jobs]
        return [f"{base}/{name}" for name in names if self._is_written(f"{base}/{name}")]

    def read(self, table: str) -> DataFrame | None:
        """The rows appended singly and by complete jobs, or None when there are none yet."""
        own = f"{self.root}/{table}/jobs"
        done = sorted(set(self._names(own)) & set(self._names(f"{self.root}/jobs")))
        paths = [path for path in (self.path(table), *(f"{own}/{name}" for name in done)) if self._is_written(path)]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def append_new(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append the rows whose ``key`` is not stored yet; returns all of ``rows``, read from where they were written."""
        current = self.read(table)
        if current is None:
            rows.write.mode("append").parquet(self.path(table))
            return self.spark.read.schema(rows.schema).parquet(self.path(table))
        rows = saved(rows, table)
        rows.join(current.select(*key).distinct(), list(key), "left_anti").select(*rows.columns) \
            .write.mode("append").parquet(self.path(table))
        return rows

    def _next_snapshot(self, table: str, snapshot_id: str) -> str:
        done = self._snapshots(table)
        last = int(done[-1].rsplit("/", 1)[1].partition("-")[0]) if done else 0
        return f"{self.root}/{table}/snapshots/{last + 1:012d}-{snapshot_id}"

    def write_snapshot(self, table: str, rows: DataFrame, snapshot_id: str | None = None) -> DataFrame:
        """Write ``rows`` as the table's newest snapshot and return it.

        A snapshot whose ``snapshot_id`` is complete isn't written again; without
        an id there is always a new one.
        """
        for path in self._snapshots(table):
            if path.rsplit("/", 1)[1].partition("-")[2] == snapshot_id:
                return self.spark.read.parquet(path)
        path = self._next_snapshot(table, snapshot_id or uuid.uuid4().hex)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def snapshot(self, table: str, snapshot_id: str) -> DataFrame | None:
        """The complete snapshot of that id, or None."""
        found = [path for path in self._snapshots(table) if path.rsplit("/", 1)[1].partition("-")[2] == snapshot_id]
        return self.spark.read.parquet(found[0]) if found else None

    def latest_snapshot(self, table: str) -> DataFrame | None:
        """The snapshot written last, or None."""
        done = self._snapshots(table)
        return self.spark.read.parquet(done[-1]) if done else None

    def current(self, table: str, given: DataFrame, key: Sequence[str]) -> DataFrame:
        """The table as it is now: the newest snapshot, or ``given`` before the first one, and later appended rows by ``key``."""
        newest, appended = self.latest_snapshot(table), self.read(table)
        base = given if newest is None else newest
        if appended is None:
            return base
        return base.unionByName(appended.join(base.select(*key), list(key), "left_anti"), allowMissingColumns=True)

    @contextmanager
    def job(self) -> Iterator[JobWriter]:
        """Writes to several tables that readers see together, or not at all if the block fails.

        The job counts as complete by one marker file, created after all its
        tables are written.
        """
        writer = JobWriter(self, uuid.uuid4().hex)
        yield writer
        files, marker = self._folder(f"{self.root}/jobs/{writer.job_id}")
        files.create(marker, False).close()


class JobWriter:
    """The tables of one job; see :meth:`TrackingStore.job`."""

    def __init__(self, store: TrackingStore, job_id: str):
        self.store, self.job_id = store, job_id

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to a table, once for each table and job."""
        rows.write.parquet(f"{self.store.root}/{table}/jobs/{self.job_id}")

    def write_snapshot(self, table: str, rows: DataFrame) -> None:
        """Replace a whole table."""
        rows.write.parquet(self.store._next_snapshot(table, f"job-{self.job_id}"))


def open_store(spark: SparkSession, root: str | None) -> TrackingStore:
    """The store under ``root``, or a new one in the session's scratch folder."""
    return TrackingStore(spark, root or scratch_path(spark, "tracking"))


def batch_id(rows: DataFrame, *key: str) -> str:
    """Content id of a batch: hex of the row count and the sum of key hashes (order independent)."""
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.xxhash64(*key).cast("decimal(38,0)")).alias("s")).first()
    return f"{agg['n']:x}-{int(agg['s'] or 0) & ((1 << 128) - 1):032x}"
