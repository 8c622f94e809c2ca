"""Session defaults, shared work folders and size-checked joins.

Every job in this package is a plain DataFrame plan; this module only holds
what several of them share: a session with sensible defaults, the folder
where intermediate results are materialized (the session's checkpoint
folder, which on a cluster must be shared storage), and a join helper that
broadcasts a side only after counting it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lookup side may be broadcast when its measured size is at most this
# many bytes: well below executor memory, so every task can hold a copy.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "linerecords",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir`.

    On a cluster this must name shared storage, and the job fails when it
    is missing. Only a local session without the setting gets a fresh
    folder of its own under the system temp folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linerecords-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query that runs inside as soon as it ends.

    Otherwise they stay on the disk until the driver next collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The rows are persisted first: saving a checkpoint runs its own job,
    which would otherwise compute the whole plan a second time. The
    persisted copy is released once the checkpoint files are written.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def measured_bytes(df: DataFrame) -> int:
    """An upper estimate of a table's size in memory: 16 bytes per value
    plus the bytes of every string, summed by one small aggregation."""
    from pyspark.sql import types as T
    widths = [F.coalesce(F.octet_length(F.col(f.name)).cast("long"), F.lit(0))
              for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    per_row = F.lit(16 * max(len(df.columns), 1)).cast("long")
    for w in widths:
        per_row = per_row + w
    return int(df.agg(F.coalesce(F.sum(per_row), F.lit(0))).first()[0])


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup only
    when measuring it proves it small. Beyond that bound the join shuffles
    and adaptive execution splits skewed keys."""
    if measured_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
