"""Session settings and the shared work folder of a job.

Jobs that write tables, checkpoints or stream state need a folder every
executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session, never assumed. Only
a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings a job session should carry; see ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "slatework", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session gets a new temporary folder and
    the session's checkpoint directory is set to it; on a cluster the
    setting is required, since a machine-local folder would be lost with
    the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="slatework-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the directory from the session setting."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one job run under the shared checkpoint root."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/slatework/{job}-{uuid.uuid4().hex}"


def literal_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small frame of literal rows built in the JVM (no Python worker involved).

    For job parameters such as one slate or one run id; an empty ``rows``
    gives an empty frame of the schema.
    """
    from pyspark.sql import functions as F

    def one(values: tuple) -> DataFrame:
        return spark.range(1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema.fields)]
        )

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    frame = one(rows[0])
    for values in rows[1:]:
        frame = frame.unionByName(one(values))
    return frame
