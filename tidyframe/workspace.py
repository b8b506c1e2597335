"""Where jobs put the tables they write.

Every staging table, quarantine table, stream checkpoint and exported folder
lives below the session's shared checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at storage every executor can reach.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_SUBFOLDER = "tidyframe"
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Parquet bytes for each partition of a shuffle: reports are about ten times as large there.
_BYTES_PER_PARTITION = 4 << 20
_MOST_PARTITIONS = 10_000
# Folders named by this process; only these may be discarded.
_OWN_PATHS: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared folder for written tables.

    Reads the checkpoint folder the cluster names.  When it is unset and the
    session runs in local mode, a fresh temporary folder is registered as the
    checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyframe-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        current = sc.getCheckpointDir()
    return f"{current.rstrip('/')}/{_SUBFOLDER}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used, for a table called ``name``."""
    return own_path(f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:16]}")


def own_path(path: str) -> str:
    """Note that this process is about to make the folder ``path``, so that it may discard it later."""
    _OWN_PATHS.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that nothing reads any more; this process must have made it (``own_path``)."""
    if path not in _OWN_PATHS:
        raise ValueError("only folders that this process made can be discarded")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _OWN_PATHS.remove(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def spread_shuffles(spark: SparkSession, *paths: str) -> None:
    """Let shuffles start with more partitions when the Parquet tables at ``paths`` are large, never with fewer.

    With a fixed number of partitions, what one task reads grows with the table until it spills.
    Adaptive execution merges partitions that turn out small.
    """
    size = 0
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        size += files.getContentSummary(folder).getLength()
    wanted = min(size // _BYTES_PER_PARTITION, _MOST_PARTITIONS)
    if wanted > int(spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_FIRST_PARTITIONS, str(wanted))


def stable_path(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder path that is the same for the same ``name`` and ``parts``.

    Reruns of a job over the same input write here and replace what an earlier
    run left.
    """
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/{name}-{digest}"


def fresh_table_name(name: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"tidyframe_{name}_{uuid.uuid4().hex[:12]}"
