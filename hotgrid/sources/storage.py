"""Where jobs keep what they write between steps.

Jobs that materialize data (checkpoints, stream state, staged outputs) use
the shared folder the cluster names in `spark.checkpoint.dir`, so every
executor sees the same files and a lost executor loses nothing. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_LOCAL_FALLBACKS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, from `spark.checkpoint.dir`.

    Raises on a cluster where the setting is missing: a machine-local folder
    would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACKS:
        _LOCAL_FALLBACKS[key] = tempfile.mkdtemp(prefix="hotgrid-")
    return _LOCAL_FALLBACKS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` write under the shared folder; returns that folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/hotgrid/{purpose}-{uuid.uuid4().hex[:12]}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema):
    """The Parquet data at `path`, or an empty frame of `schema` if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
