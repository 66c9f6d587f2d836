"""Session helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables at or below this many rows may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Documents in one partition when they are partitioned by key.
KEYED_ROWS = 1_000

OUTPUT_DIR_CONF = "fabula.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset and Spark runs in local mode, a fresh local folder is created and
    registered as the checkpoint dir; on a cluster an unset dir is an error,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="fabula-ckpt-")
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``'s written tables and reports.

    Uses ``fabula.output.dir`` when set, else a folder under the shared
    checkpoint dir; each call gets a fresh sub-folder so runs never overwrite.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/fabula-output"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint dir and cut its lineage.

    The rows are persisted while the checkpoint is written, so they are
    computed once rather than once for the count and again for the files.
    """
    from pyspark import StorageLevel
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join, broadcasting ``small`` only after checking it has at most ``limit`` rows.

    Above the limit the join falls back to a shuffle join chosen by Catalyst.
    """
    if small.limit(limit + 1).count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def spread(df: DataFrame, key: str | None = None, rows: int = KEYED_ROWS) -> DataFrame:
    """Give a narrow scan at least one partition per core.

    Large tables already arrive in many splits and pass through untouched; a
    small table stored as one file is spread over the cluster before heavy
    per-row text work.  With ``key`` the rows are hash-partitioned on it, so
    later per-key aggregations and windows need no further shuffle.  Such a
    partition gets about ``rows`` rows: a text becomes hundreds of term
    rows, and those of one partition should fit in a task's memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if key is not None:
        return df.repartition(max(cores, -(-df.count() // rows)), key)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def sized_partitions(df: DataFrame, rows_per_partition: int = 20_000, minimum: int = 2) -> DataFrame:
    """Repartition input of an iterative MLlib fit to about ``rows_per_partition`` rows each.

    Every optimiser iteration exchanges one dense gradient per partition, so
    partitions much smaller than this make the exchange, not the data,
    dominate each iteration; large inputs still get many partitions.
    """
    n = df.count()
    parts = max(minimum, -(-n // rows_per_partition))
    return df.repartition(parts)
