"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tallyflow import fs
from tallyflow.session import run_folder

# With this setting Spark deletes the shuffle files of a job as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables written here in this run.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: work that several later steps use runs once, and a lost
    executor costs a re-read instead of a recomputation. Nothing reads the
    shuffle files behind the table again, so they are deleted with the write.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialize` wrote, once nothing will read them again."""
    for table in tables:
        fs.delete(table.sparkSession, _written.pop(table))
