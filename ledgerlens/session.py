"""Session settings the jobs rely on."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Stored bytes whose rows one task sorts and hashes.
PART_BYTES = 16 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress and lineage checkpoints must survive the loss of any
    executor, so they live in this shared folder, never on a machine's local
    disk.  The setting is read from the session; a job fails early when it is
    missing rather than pick a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 for rows that come from none."""
    context = df.sparkSession.sparkContext
    paths = [context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(file)) for file in df.inputFiles()]
    conf = context._jsc.hadoopConfiguration()
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` into parts that a task can sort and hash in memory.

    There are as many as ``spark.sql.shuffle.partitions`` says, and more where
    the files behind ``df`` hold over ``PART_BYTES`` for each, so that a task's
    rows don't grow with the input.  Without a number, adaptive execution joins
    the parts until there is about one for each core.  Aggregates, joins and
    windows by these keys need no further shuffle.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(configured, -(-input_bytes(df) // PART_BYTES)), *keys)


def input_key(*paths: str) -> str:
    """A short stable key of input locations, to keep the state of different inputs apart."""
    return hashlib.sha1("|".join(paths).encode()).hexdigest()[:12]
