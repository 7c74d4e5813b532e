"""Session-level helpers: where jobs write, and size-checked broadcasts.

The library never changes session settings. Output locations come from the
caller, or -- for the table jobs that take only a data folder -- from the
session: ``cropflow.workspace`` if set, otherwise the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A broadcast side must hold at most this many rows; beyond it the join shuffles.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000
# ... and at most this many bytes by the schema's size estimate.
DEFAULT_BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _context(spark: SparkSession):
    """The SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder of the session, or None when unset."""
    sc = _context(spark)
    if sc is not None:
        configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if configured:
            return configured
    try:
        return spark.conf.get("spark.checkpoint.dir", None) or None
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh scratch folder for local sessions without one.

    On a cluster the folder must be configured (``spark.checkpoint.dir`` on
    shared storage): a machine-local folder would not survive executor loss.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    sc = _context(spark)
    if sc is None or not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropflow-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Shared folder under which table jobs keep their layers and reports."""
    base = None
    try:
        base = spark.conf.get("cropflow.workspace", None)
    except Exception:
        base = None
    base = base or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/cropflow"


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable folder for one job over one data folder; a rerun replaces it."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{workspace(spark)}/{job}/{name}"


def run_root(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run of a job, for outputs read back lazily."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable checkpoint folder."""
    folder = ensure_checkpoint_dir(df.sparkSession)
    sc = _context(df.sparkSession)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def _type_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, T.StructType):
        return sum(_type_bytes(f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 48
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return 128
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory size of one row: 8 bytes per fixed-width value, more for text and collections."""
    return 8 + _type_bytes(df.schema)


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT, max_bytes: int = DEFAULT_BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The table is materialised once (checkpointed) and counted; above
    ``max_rows`` rows, or above ``max_bytes`` by the schema's size estimate,
    it is returned unmarked and the join shuffles instead.
    """
    small = materialize(df)
    rows = small.count()
    fits = rows <= max_rows and rows * estimated_row_bytes(small) <= max_bytes
    return F.broadcast(small) if fits else small
