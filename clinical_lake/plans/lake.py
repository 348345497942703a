"""Jobs that write the lake: refined tables, audits, reports, analytics and manifests.

Zones live under one lake root. `raw` holds the landed feeds. Every job writes the others into a
folder of its own, `runs/<run>`: `refined` (cleaned tables and the patient master), `consumption`
(analytics and the quality report), `audit` (one audit row per job) and `quarantine`. Tables that
an earlier run returned thus stay readable. A finished product is released: a small table
names its current run, and `current_zones` finds it.

Audit counters of a cleaning job are taken with `DataFrame.observe` while the refined
table is written, so cleaning runs once. The observation sits above the final shuffle
(the sort of the output), in the result stage, where Spark applies each task's metrics
exactly once even when tasks are retried.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.plans.cleaning import FIXES, NULLS, RELIABLE, Cleaned, unified_rows
from clinical_lake.plans.profiling import rejected_variant_calls
from clinical_lake.operators.materialize import run_concurrently
from clinical_lake.operators.survivorship import ROWS_COLUMN, null_count
from clinical_lake.settings import PATIENT_COLUMNS, RELIABLE_CALL_RULE

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("nulls", T.LongType()),
        T.StructField("encoding", T.LongType()),
        T.StructField("processing_timestamp", T.TimestampType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Refined table name of each raw feed.
REFINED_NAMES = {
    "site_alpha_patients": "site_alpha_patients",
    "site_beta_patients": "site_beta_patients",
    "site_gamma_lab_results": "lab_results",
    "diagnoses_icd10": "diagnoses",
    "medications_log": "medications",
    "genomics_variants": "genomics_variants",
    "clinical_notes_metadata": "clinical_notes_metadata",
}

QUALITY_REPORT_SCHEMA = (
    "dataset string, rows_in bigint, rows_out bigint, duplicates bigint, nulls bigint, encoding bigint, "
    "generated_at timestamp, reliable_call_definition string"
)


@dataclass(frozen=True)
class LakeZones:
    """The zones that one run of a job reads and writes."""

    root: str
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def own(self) -> str:
        return f"{self.root}/runs/{self.run}"

    @property
    def refined(self) -> str:
        return f"{self.own}/refined"

    @property
    def consumption(self) -> str:
        return f"{self.own}/consumption"

    @property
    def audit(self) -> str:
        return f"{self.own}/audit"

    @property
    def quarantine(self) -> str:
        return f"{self.own}/quarantine"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def release(spark: SparkSession, zones: LakeZones, product: str) -> None:
    """Make this run the current one of a product, once all of its tables are written."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    row = spark.createDataFrame([(product, zones.run, now)], "product string, run string, released_at string")
    row.coalesce(1).write.mode("append").parquet(f"{zones.root}/releases")


def current_zones(spark: SparkSession, root: str, product: str) -> LakeZones:
    """Zones of the run that was released last for a product."""
    released = spark.read.parquet(f"{root}/releases").where(F.col("product") == product)
    run = released.agg(F.max_by("run", "released_at").alias("run")).first()["run"]
    if run is None:
        raise LookupError(f"{product} has not been released in {root}")
    return LakeZones(root, run)


def write_sorted(df: DataFrame, path: str, keys: list[str]) -> int:
    """Overwrite `path` with `df` globally sorted by `keys` (NULLs last); returns the row count.

    The sort range-partitions the rows, so every file holds one key range. The count is
    observed during the write, in its final stage, so it costs no extra pass.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    df.orderBy(*[F.asc_nulls_last(k) for k in keys]).observe(obs, F.count(F.lit(1)).alias("n")).write.mode(
        "overwrite"
    ).parquet(path)
    return int(obs.get["n"])


def write_unified(spark: SparkSession, alpha: DataFrame, beta: DataFrame, zones: LakeZones) -> DataFrame:
    """Write the unified patients and their audit, counted during the write, so that both sites are read once."""
    obs = Observation(f"unified_{zones.run}")
    path = f"{zones.refined}/patients"
    counted = unified_rows(alpha, beta).orderBy(F.asc_nulls_last("patient_id")).observe(
        obs,
        F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.coalesce(F.sum(null_count(list(PATIENT_COLUMNS))), F.lit(0)).cast("bigint").alias("nulls"),
    )
    counted.select(*PATIENT_COLUMNS).write.mode("overwrite").parquet(path)
    m = obs.get
    audit = ("unified_patients", m["rows_in"], m["rows_out"], m["rows_in"] - m["rows_out"], m["nulls"], None)
    kind = "dataset string, rows_in bigint, rows_out bigint, duplicates bigint, nulls bigint, patients_without_demographics bigint"
    write_audit_frame(spark.createDataFrame([audit], kind), zones, "unified_patients")
    return spark.read.parquet(path)


def with_collection_year(labs: DataFrame) -> DataFrame:
    year = F.coalesce(F.year("collection_date").cast("string"), F.lit("unknown"))
    return labs.withColumn("collection_year", year)


def write_labs_partitioned(labs: DataFrame, path: str) -> None:
    """Replace the lab table, partitioned by collection year and sorted within.

    Rows are range-partitioned on (year, date, id) so a large year spreads over many
    tasks, each writing one sorted file per year it covers. The whole table is replaced
    (static overwrite), so a year that disappeared does not linger.
    """
    keys = [F.asc_nulls_last("collection_year"), F.asc_nulls_last("collection_date"), F.asc_nulls_last("lab_result_id")]
    (
        with_collection_year(labs)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("collection_year")
        .parquet(path)
    )


def read_labs_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned lab table with `collection_year` always read as text."""
    schema = T.StructType(
        [
            T.StructField("lab_result_id", T.StringType()),
            T.StructField("patient_id", T.StringType()),
            T.StructField("test_name", T.StringType()),
            T.StructField("test_value", T.DoubleType()),
            T.StructField("test_unit", T.StringType()),
            T.StructField("collection_date", T.TimestampNTZType()),
            T.StructField("ordering_physician", T.StringType()),
            T.StructField("site", T.StringType()),
            T.StructField("collection_year", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(path)


def audit_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                r["dataset"], r["rows_in"], r["rows_out"], r["duplicates"], r["nulls"], r["encoding"],
                r["processing_timestamp"], r.get("metadata") or {},
            )
            for r in rows
        ],
        AUDIT_SCHEMA,
    )


def write_cleaned(
    spark: SparkSession, cleaned: Cleaned, zones: LakeZones, processing_timestamp: dt.datetime | None = None
) -> dict:
    """Write a cleaner's refined table and its audit row; returns the audit as a dict."""
    ts = processing_timestamp or utc_now()
    obs = Observation(f"audit_{cleaned.dataset}")
    survivors = cleaned.survivors
    reliable = F.col(RELIABLE) if RELIABLE in survivors.columns else F.lit(True)
    metrics = [
        F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(reliable).alias("rows_out"),
        F.coalesce(F.sum(NULLS), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(FIXES), F.lit(0)).cast("bigint").alias("encoding"),
    ]
    path = f"{zones.refined}/{REFINED_NAMES[cleaned.dataset]}"
    if cleaned.dataset == "site_gamma_lab_results":
        keys = [F.asc_nulls_last("collection_year"), F.asc_nulls_last("collection_date"), F.asc_nulls_last("lab_result_id")]
        staged = (
            with_collection_year(survivors).repartitionByRange(*keys).sortWithinPartitions(*keys).observe(obs, *metrics)
        )
        (
            staged.select(*cleaned.columns, "collection_year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("collection_year")
            .parquet(path)
        )
    elif RELIABLE in survivors.columns:
        # Survivors feed two writes (reliable calls and the quarantine of rejected
        # ones); keep them for the second instead of cleaning the feed twice.
        survivors = survivors.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged = survivors.orderBy(F.asc_nulls_last(cleaned.key)).observe(obs, *metrics)
            staged.where(reliable).select(*cleaned.columns).write.mode("overwrite").parquet(path)
            rejected_variant_calls(survivors).orderBy(F.asc_nulls_last(cleaned.key)).write.mode("overwrite").parquet(
                f"{zones.quarantine}/{REFINED_NAMES[cleaned.dataset]}"
            )
        finally:
            survivors.unpersist()
    else:
        staged = survivors.orderBy(F.asc_nulls_last(cleaned.key)).observe(obs, *metrics)
        staged.select(*cleaned.columns).write.mode("overwrite").parquet(path)
    m = obs.get
    audit = {
        "dataset": cleaned.dataset,
        "rows_in": int(m["rows_in"]),
        "rows_out": int(m["rows_out"]),
        "duplicates": int(m["rows_in"]) - int(m["keys"]),
        "nulls": int(m["nulls"]),
        "encoding": int(m["encoding"]),
        "processing_timestamp": ts,
        "metadata": {k: str(v) for k, v in cleaned.metadata.items()},
    }
    audit_frame(spark, [audit]).write.mode("overwrite").parquet(f"{zones.audit}/{cleaned.dataset}")
    return audit


def read_refined(spark: SparkSession, zones: LakeZones, name: str) -> DataFrame:
    if name == "lab_results":
        return read_labs_partitioned(spark, f"{zones.refined}/lab_results").drop("collection_year")
    return spark.read.parquet(f"{zones.refined}/{name}")


def write_audit_frame(df: DataFrame, zones: LakeZones, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{zones.audit}/{name}")


def quality_report_frame(audits: DataFrame) -> DataFrame:
    """Per-feed audit rows plus a 'total' row summing every counter."""
    counters = ["rows_in", "rows_out", "duplicates", "nulls", "encoding"]
    rolled = audits.rollup("dataset").agg(*[F.sum(c).cast("bigint").alias(c) for c in counters])
    return rolled.select(F.coalesce(F.col("dataset"), F.lit("total")).alias("dataset"), *counters)


def write_quality_report(report: DataFrame, zones: LakeZones, generated_at: dt.datetime) -> None:
    """Write the report rows with the generation time and the reliable-call rule."""
    report.select(
        "*",
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        F.lit(json.dumps(RELIABLE_CALL_RULE, sort_keys=True)).alias("reliable_call_definition"),
    ).write.mode("overwrite").json(f"{zones.consumption}/quality_report")
