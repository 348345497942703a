"""Lab results as a stream: ingest with survivorship, critical alerts, live roll-ups.

The lab feed is read with Structured Streaming's file source (declared schema, files in
arrival order, a bounded amount of data per micro-batch). Each micro-batch is cleaned with the
same expressions as the batch cleaner and merged into key-bucketed tables by
`foreachBatch`. The stream's checkpoint records which files were consumed; the merges
are idempotent per batch id, so a stop at any point followed by a restart neither loses
nor doubles rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.operators.keyed_store import KeyedStore, is_committed
from clinical_lake.operators.materialize import materialize
from clinical_lake.operators.survivorship import non_null_count
from clinical_lake.plans import cleaning as C
from clinical_lake.plans import master
from clinical_lake.plans.risk import lab_bounds, outside_critical
from clinical_lake.sources.feeds import ORDINAL_FILE, ORDINAL_ROW, RAW_SCHEMAS

# Files that one micro-batch takes on by default. Each merge rewrites what is stored, so many small ones cost far more.
BATCH_BYTES = 2**30

LAB_SCHEMA = T.StructType(
    [
        T.StructField("lab_result_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("test_value", T.DoubleType()),
        T.StructField("test_unit", T.StringType()),
        T.StructField("collection_date", T.TimestampNTZType()),
        T.StructField("ordering_physician", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)
# Where a stored version stands in the feed: files may arrive in any order.
ORDINALS = [T.StructField(ORDINAL_FILE, T.StringType()), T.StructField(ORDINAL_ROW, T.LongType())]
STORED_LAB_SCHEMA = T.StructType([*LAB_SCHEMA.fields, T.StructField("__score", T.IntegerType()), *ORDINALS])
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("lab_result_count", T.LongType()),
        T.StructField("distinct_lab_tests", T.LongType()),
        T.StructField("avg_lab_value", T.DoubleType()),
        T.StructField("latest_lab_date", T.TimestampNTZType()),
        T.StructField("lab_sites", T.StringType()),
    ]
)
FIRST_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("lab_result_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("test_value", T.DoubleType()),
        T.StructField("collection_date", T.TimestampNTZType()),
        T.StructField("is_alert", T.BooleanType()),
        *ORDINALS,
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its tables, staging and checkpoint."""

    root: str

    @property
    def labs(self) -> str:
        return f"{self.root}/lab_results"

    @property
    def rollup(self) -> str:
        return f"{self.root}/lab_rollup"

    @property
    def first_versions(self) -> str:
        return f"{self.root}/first_versions"

    @property
    def batch_audit(self) -> str:
        return f"{self.root}/batch_audit"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


@dataclass(frozen=True)
class FeedFiles:
    """A streamed feed: the folder files arrive in, optionally narrowed by a file-name glob."""

    folder: str
    glob: str | None = None


def table_files(spark: SparkSession, source_dir: str, name: str) -> FeedFiles:
    """The files of the table `<name>.parquet` in `source_dir`, which is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir, f"{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return FeedFiles(f"{source_dir}/{name}.parquet")
    return FeedFiles(source_dir, f"{name}.parquet")


def lab_stream(spark: SparkSession, feed: FeedFiles, files_per_batch: int | None = None) -> DataFrame:
    """The raw lab feed as a stream, oldest files first, with each row's file ordinal.

    A micro-batch takes BATCH_BYTES of files, however many they are, or `files_per_batch` of them.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(RAW_SCHEMAS["site_gamma_lab_results"]).option(*limit).option("latestFirst", "false")
    if feed.glob:
        reader = reader.option("pathGlobFilter", feed.glob)
    stream = reader.parquet(feed.folder)
    return stream.select(
        "*", F.col("_metadata.file_path").alias(ORDINAL_FILE), F.col("_metadata.row_index").alias(ORDINAL_ROW)
    )


def _lab_store(paths: StreamPaths) -> KeyedStore:
    return KeyedStore(paths.labs, "lab_result_id", STORED_LAB_SCHEMA)


def _batch_survivors(batch: DataFrame) -> DataFrame:
    """The batch's most complete row per id (earliest on ties) with its completeness, cleaned once for all uses."""
    cleaned = C.clean_lab_results(batch)
    return materialize(cleaned.survivors.withColumn("__score", non_null_count(C.LAB_COLUMNS).cast("int")))


def _earlier(stored, incoming):
    place = lambda version: F.struct(version(ORDINAL_FILE), version(ORDINAL_ROW))
    return place(incoming) < place(stored)


def _more_complete(stored, incoming):
    """The fuller version stays; of equally full ones the earlier in the feed, whichever file came first."""
    same = incoming("__score") == stored("__score")
    return (incoming("__score") > stored("__score")) | (same & _earlier(stored, incoming))


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Merge one micro-batch into the lab table and record the batch's counts."""
    best = _batch_survivors(batch)
    result = _lab_store(paths).merge(spark, best, _more_complete, paths.staging("lab_results"), batch_id)
    totals = best.agg(F.sum(C.ROWS_COLUMN).cast("long").alias("rows_in"), F.count(F.lit(1)).alias("distinct_ids")).first()
    spark.createDataFrame(
        [(batch_id, totals["rows_in"] or 0, totals["distinct_ids"], result.inserted, result.replaced, result.kept)],
        "batch_id long, rows_in long, distinct_ids long, inserted long, replaced long, unchanged long",
    ).write.mode("overwrite").parquet(f"{paths.batch_audit}/batch_id={batch_id}")


def run_to_completion(query) -> None:
    """Block until a stream has consumed every available file, then stop it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stream_lab_ingest(spark: SparkSession, feed: FeedFiles, paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the whole available feed; returns the lab table."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, paths)

    query = (
        lab_stream(spark, feed, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", paths.checkpoint("ingest"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return _lab_store(paths).read(spark).select(*LAB_SCHEMA.fieldNames())


def stream_critical_lab_alerts(
    spark: SparkSession, feed: FeedFiles, lab_ranges: DataFrame, paths: StreamPaths, files_per_batch: int | None = None
) -> DataFrame:
    """One alert per lab id whose first version in the feed is outside its critical bounds.

    The first version of every id is kept in a keyed table with its place in the feed. Only an
    earlier version, from a file that arrives late, replaces it; a replayed batch changes
    nothing, so alerts are raised once across restarts.
    """
    bounds = lab_bounds(lab_ranges)
    store = KeyedStore(paths.first_versions, "lab_result_id", FIRST_VERSION_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prepared = C.prepare_text(batch, "site_gamma_lab_results")
        typed = prepared.select(
            "lab_result_id",
            F.col("patient_ref").alias("patient_id"),
            F.upper("test_name").alias("test_name"),
            C.parse_decimal(F.col("test_value")).alias("test_value"),
            C.parse_date(F.col("collection_date"), C.MONTH_FIRST).alias("collection_date"),
            ORDINAL_FILE,
            ORDINAL_ROW,
        ).where(F.col("lab_result_id").isNotNull())
        first = typed.groupBy("lab_result_id").agg(
            F.min(F.struct(ORDINAL_FILE, ORDINAL_ROW, "patient_id", "test_name", "test_value", "collection_date")).alias("f")
        )
        flagged = first.select("lab_result_id", "f.*").join(
            bounds, "test_name", "left"
        )
        versions = flagged.select(
            "lab_result_id", "patient_id", "test_name", "test_value", "collection_date",
            F.coalesce(outside_critical(), F.lit(False)).alias("is_alert"),
            ORDINAL_FILE,
            ORDINAL_ROW,
        )
        store.merge(spark, materialize(versions), _earlier, paths.staging("first_versions"), batch_id)

    query = (
        lab_stream(spark, feed, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", paths.checkpoint("alerts"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return store.read(spark).where(F.col("is_alert")).select(
        "lab_result_id", "patient_id", "test_name", "test_value", "collection_date"
    )


def stream_patient_lab_rollup(
    spark: SparkSession, feed: FeedFiles, paths: StreamPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Keep per-patient lab roll-ups current as results arrive.

    After a micro-batch is merged into the lab table, the roll-ups of every patient it
    touched (the incoming rows' patients and those of the rows they replaced) are
    recomputed from the lab table and merged into the roll-up table.
    """
    rollups = KeyedStore(paths.rollup, "patient_id", ROLLUP_SCHEMA)
    labs = _lab_store(paths)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        best = _batch_survivors(batch)
        affected_stage = f"{paths.staging('affected')}/batch={batch_id}"
        if not is_committed(spark, affected_stage):
            # Patients of the incoming rows and of the stored rows they may replace,
            # taken before the merge and kept per batch so a replay sees the same set.
            stored = labs.read(spark)
            ids = best.select(F.col("lab_result_id").alias("__id"))
            replaced = stored.join(ids, stored["lab_result_id"].eqNullSafe(ids["__id"]), "left_semi")
            replaced.select("patient_id").unionByName(best.select("patient_id")).distinct().write.mode(
                "overwrite"
            ).parquet(affected_stage)
        labs.merge(spark, best, _more_complete, paths.staging("lab_results"), batch_id)
        affected = spark.read.parquet(affected_stage).select(F.col("patient_id").alias("__pid"))
        stored = labs.read(spark)
        current = stored.join(affected, stored["patient_id"].eqNullSafe(affected["__pid"]), "left_semi")
        rollups.merge(
            spark,
            materialize(master.lab_rollup(current)),
            lambda s, i: F.lit(True),
            paths.staging("lab_rollup"),
            batch_id,
            delete_keys=affected,
        )

    query = (
        lab_stream(spark, feed, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", paths.checkpoint("rollup"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return rollups.read(spark)
