"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a deployment should carry; the plans are written for them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed intermediates are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    It must be set by the deployment (a folder every executor can reach);
    lineage of iterative jobs is cut there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


OUTPUT_DIR_SETTING = "spark.auditlens.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Where published tables go: ``spark.auditlens.output.dir``, else the warehouse folder."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/auditlens"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: each branch
    then starts from the written rows instead of repeating, and re-planning,
    the whole computation behind them. The copy survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
