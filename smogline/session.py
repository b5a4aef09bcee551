"""Session settings and the shared work folder.

Jobs that write side tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors. Only when the session names none (a local test session, say) do
we fall back to a folder beside the SQL warehouse.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless calendar arithmetic in UTC and
# runtime re-planning of shuffles (partition coalescing, skew-join splits).
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only if none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_run_subfolder(current) else current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        named = posixpath.join(warehouse, "_smogline_checkpoints")
    sc.setCheckpointDir(named)
    return named


def _is_run_subfolder(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the named dir.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def work_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    With ``fresh`` each call gets its own run folder, so a job never has to
    delete what an earlier run left behind.
    """
    base = posixpath.join(checkpoint_root(spark), "smogline", job)
    return posixpath.join(base, uuid.uuid4().hex) if fresh else base
