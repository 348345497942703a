"""Spark session settings and lake locations."""

from __future__ import annotations

import secrets
import tempfile

from pyspark.sql import SparkSession

# Settings every job of the lake assumes: UTC wall-clock dates, ANSI SQL, adaptive plans.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    # Recording where in the program each column was made takes most of the time to plan wide cleaning jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Java runs generated methods beyond this many bytes uncompiled, several times slower; Spark then uses smaller ones.
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = 8000

LAKE_ROOT_CONF = "spark.clinical_lake.lakeRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"
SCRATCH_CONF = "spark.clinical_lake.localScratch"
# Spark hides settings with "secret" in their name from its logs.
RELEASE_SECRET_CONF = "spark.clinical_lake.releaseSecret"


def build_session(master: str | None = None, app_name: str = "clinical_lake", **conf: str) -> SparkSession:
    """A session with the lake's defaults; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_methods_compiled(spark: SparkSession) -> None:
    """Lower the session's limit for generated methods to what Java compiles; results do not depend on it."""
    if int(spark.conf.get(METHOD_LIMIT_CONF)) > COMPILED_METHOD_BYTES:
        spark.conf.set(METHOD_LIMIT_CONF, str(COMPILED_METHOD_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets its own scratch folder, since there every
    executor runs on this machine; on a cluster the setting is required.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(SCRATCH_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="clinical-lake-")
    spark.conf.set(SCRATCH_CONF, scratch)
    return scratch


def lake_root(spark: SparkSession) -> str:
    """Root of the lake zones: `spark.clinical_lake.lakeRoot`, else `<shared dir>/lake`."""
    value = spark.conf.get(LAKE_ROOT_CONF, None)
    if value:
        return value.rstrip("/")
    return f"{shared_dir(spark)}/lake"


def release_secret(spark: SparkSession) -> bytes:
    """Key of the pseudonyms in released data: `spark.clinical_lake.releaseSecret`, else a random one for this session."""
    value = spark.conf.get(RELEASE_SECRET_CONF, None)
    if not value:
        value = secrets.token_hex(32)
        spark.conf.set(RELEASE_SECRET_CONF, value)
    return value.encode()
