"""Session construction and the shared folder jobs write into.

Jobs that publish tables or cut lineage write under the folder named by the
cluster in ``spark.checkpoint.dir``.  Only a local session with no such setting
gets a fresh folder of its own, which keeps tests and laptops working while a
cluster always uses its shared, fault-tolerant storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# from runtime sizes, splits skewed shuffle partitions and coalesces small ones.
SCALE_CONF = {
    # Batch jobs need no web UI; stage and task times come from event logs.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Checkpoint files of DataFrames that are no longer referenced are removed
    # by Spark itself.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """A starting shuffle partition count for ``input_bytes`` of input.

    Adaptive execution coalesces partitions that turn out small, so the count
    is sized for the largest shuffle (about the whole input) at
    ``target_bytes`` each.
    """
    return max(200, -(-input_bytes // target_bytes))


def build_session(
    master: str | None = None,
    app_name: str = "revspark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = _context(spark)
    if sc is not None and (sc.master.startswith("local") or spark.conf.get("spark.checkpoint.dir", None)):
        checkpoint_root(spark)  # plans that checkpoint need the folder from the start
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh folder as the context's
    checkpoint folder; a cluster session must name one.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        # The context appends a unique sub-folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session must name a shared folder"
        )
    root = tempfile.mkdtemp(prefix="revspark-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``revspark.output.dir`` or a folder in the checkpoint root."""
    configured = spark.conf.get("revspark.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/revspark-output"


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A folder no earlier run has used, for one run of one job."""
    return f"{output_root(spark)}/{job_name}/run-{uuid.uuid4().hex[:12]}"
