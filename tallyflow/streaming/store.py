"""Tables that streaming jobs publish batch by batch.

``VersionedTable`` keeps complete versions of a table under
``<root>/v=<batch id>``. A version is finished when its ``_SUCCESS`` marker
exists, and readers only ever read the newest finished version, so they never
see a half-written table. A batch replayed after a failure recomputes and
overwrites its own version with the same rows.

``BatchParts`` keeps what each batch produced under ``<root>/batch=<id>`` -
partial window counts, emitted rows, replies - which readers combine.

``TotalsTable`` publishes totals per key without rewriting all of them every
batch: a batch writes only its changes as a part, and every
``compact_every`` batches a complete snapshot is written as a version.
Readers take the newest finished snapshot and the finished changes after it.
What the snapshot before that has replaced is deleted by the run that wrote it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import fs

_VERSION = "v="
_BATCH = "batch="


class VersionedTable:
    """Complete versions of a table, one folder per version; readers take the newest finished."""

    def __init__(self, spark: SparkSession, root: str, schema: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        # Versions this run wrote and has not deleted.
        self._own: set[int] = set()

    def path(self, version: int) -> str:
        return f"{self.root}/{_VERSION}{version:020d}"

    def finished_versions(self) -> list[int]:
        versions = []
        for name in fs.list_folders(self.spark, self.root):
            if name.startswith(_VERSION):
                version = int(name[len(_VERSION):])
                if fs.exists(self.spark, f"{self.path(version)}/_SUCCESS"):
                    versions.append(version)
        return sorted(versions)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in self.finished_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given version, or the newest finished one; empty before the first."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        # Text is split where it was joined: a carriage return stays in its line.
        return self.spark.read.schema(self.schema).option("lineSep", "\n").format(self.fmt).load(self.path(version))

    def read_before(self, version: int) -> DataFrame:
        """The newest finished version older than ``version`` (the input of ``version``)."""
        previous = self.latest_version(before=version)
        return self.read(previous) if previous is not None else self.spark.createDataFrame([], self.schema)

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").format(self.fmt).save(self.path(version))
        self._own.add(version)

    def delete_before(self, version: int) -> None:
        """Delete the versions older than ``version`` that this run wrote."""
        for old in [v for v in self._own if v < version]:
            fs.delete(self.spark, self.path(old))
            self._own.remove(old)


class BatchParts:
    """What each micro-batch wrote, one folder per batch id, rewritten on replay."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Parts this run wrote and has not deleted.
        self._own: set[int] = set()

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_BATCH}{batch_id:020d}"

    def write(self, df: DataFrame, batch_id: int, fmt: str = "parquet") -> None:
        df.write.mode("overwrite").format(fmt).save(self.path(batch_id))
        self._own.add(batch_id)

    def delete_upto(self, batch_id: int) -> None:
        """Delete the parts up to ``batch_id`` that this run wrote."""
        for old in [b for b in self._own if b <= batch_id]:
            fs.delete(self.spark, self.path(old))
            self._own.remove(old)

    def finished(self, after: int | None = None, upto: int | None = None) -> list[int]:
        """Ids of the finished parts, optionally only those in (``after``, ``upto``]."""
        ids = []
        for name in fs.list_folders(self.spark, self.root):
            if not name.startswith(_BATCH):
                continue
            batch_id = int(name[len(_BATCH):])
            if (after is not None and batch_id <= after) or (upto is not None and batch_id > upto):
                continue
            if fs.exists(self.spark, f"{self.path(batch_id)}/_SUCCESS"):
                ids.append(batch_id)
        return sorted(ids)

    def read(self, with_batch_id: bool = False, after: int | None = None, upto: int | None = None) -> DataFrame:
        """The finished parts (only those in (``after``, ``upto``] when given).

        Only the parts in range are opened, so a reader after a snapshot does
        not touch the parts the snapshot already holds.
        """
        ids = self.finished(after, upto)
        if not ids:
            df = self.spark.createDataFrame([], self.schema)
            return df.withColumn("batch_id", F.lit(None).cast("bigint")) if with_batch_id else df
        df = self.spark.read.schema(self.schema).parquet(*[self.path(i) for i in ids])
        if with_batch_id:
            batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint")
            df = df.withColumn("batch_id", batch)
        return df


def replace_rows(previous: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``previous`` with the rows of ``changes`` replacing those of the same key."""
    keys = list(keys)
    kept = previous.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*previous.columns))


def add_counts(previous: DataFrame, delta: DataFrame, keys: Sequence[str], value: str = "cnt") -> DataFrame:
    """Totals per key: ``previous`` plus ``delta`` (keys in either are kept)."""
    keys = list(keys)
    both = previous.select(*keys, value).unionByName(delta.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


class TotalsTable:
    """Totals per key, published batch by batch as changes plus periodic snapshots.

    ``mode='replace'``: a batch's rows are the new totals of the keys it
    changed. ``mode='add'``: a batch's rows are counts to add, one row per key. Either way a
    replayed batch rewrites its own part, so nothing is applied twice, and the
    cost of a batch is proportional to its changes, not to all keys.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str],
                 value: str = "cnt", mode: str = "replace", compact_every: int = 10):
        if mode not in ("replace", "add"):
            raise ValueError(mode)
        self.spark = spark
        self.keys = list(keys)
        self.value = value
        self.mode = mode
        self.compact_every = compact_every
        self.schema = schema
        self.snapshots = VersionedTable(spark, f"{root.rstrip('/')}/snapshots", schema)
        self.changes = BatchParts(spark, f"{root.rstrip('/')}/changes", schema)

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Record batch ``batch_id``; every ``compact_every`` batches also write a snapshot."""
        self.changes.write(rows.select(*self.keys, self.value), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            # A replayed batch must not read the snapshot that it overwrites.
            previous = self.snapshots.latest_version(before=batch_id)
            self.snapshots.publish(self._merged(previous, upto=batch_id), batch_id)
            if previous is not None:
                # The last snapshot but one and the changes after it stay, for
                # readers that began with it and for a replay of this batch.
                self.changes.delete_upto(previous)
                self.snapshots.delete_before(previous)

    def read(self, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The totals after batch ``upto`` (default: the newest finished batch).

        With ``only`` (a DataFrame of keys) just those keys are read: the
        snapshot and the changes are filtered before they are merged, so a
        lookup of a few keys does not aggregate every key.
        """
        return self._merged(self.snapshots.latest_version(before=None if upto is None else upto + 1), upto, only)

    def _merged(self, base_version: int | None, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The snapshot ``base_version`` with the changes after it."""
        if base_version is None:
            base = self.spark.createDataFrame([], self.schema)
        else:
            base = self.snapshots.read(base_version)
        parts = self.changes.read(with_batch_id=True, after=base_version, upto=upto)
        changed = len(self.changes.finished(base_version, upto))
        if self.mode == "add" and only is None and changed + (base_version is not None) == 1:
            # A snapshot or a batch has each key once: alone it needs no sum.
            return (parts if changed else base).select(*self.keys, self.value)
        if only is not None:
            wanted = only.select(*self.keys).distinct()
            base = base.join(wanted, self.keys, "left_semi")
            parts = parts.join(wanted, self.keys, "left_semi")
        if self.mode == "add":
            return add_counts(base, parts, self.keys, self.value)
        latest = parts.groupBy(*self.keys).agg(
            F.max_by(self.value, "batch_id").cast("bigint").alias(self.value)
        )
        return replace_rows(base, latest, self.keys)

    def read_before(self, batch_id: int) -> DataFrame:
        return self.read(upto=batch_id - 1)

    def batches(self) -> list[int]:
        """Ids of the batches with finished changes."""
        return self.changes.finished()
