"""File-level sources and sinks: checksums, raw landing and zone manifests.

Files are listed and hashed by Spark's `binaryFile` source, so the hashing runs on the
executors, one task per file; a file must fit one task (at most 2 GB). Spark skips files
and folders whose names start with '_' or '.', which is where completion markers live.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.operators.keyed_store import is_committed

LANDED_MARKER_DIR = "_landed"


def list_files(spark: SparkSession, root: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """path, file name, length and modification time of every data file below `root`.

    File contents are not read: only the metadata columns are selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        df = reader.load(root)
    except AnalysisException:
        return spark.createDataFrame([], "path string, file_name string, size_bytes bigint, modified timestamp")
    return df.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def file_checksums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """file_name, size_bytes and lower-case hex SHA-256 of each file under `paths`."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return df.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def land_tables(
    spark: SparkSession, sources: dict[str, tuple[str, DataFrame]], raw_root: str
) -> DataFrame:
    """Copy each source table, given with the path it comes from, into `raw_root/<name>.parquet`, every row and value unchanged.

    A table counts as landed once its marker under `raw_root/_landed/<name>` is written,
    which happens only after its copy committed. The marker names the source: a table
    landed from there is never rewritten, one from elsewhere is replaced. An
    unmarked one (for instance after a stop mid-copy) is copied again from scratch, so a
    restart neither loses nor duplicates rows. Returns (dataset, row_count) per table,
    counted on the landed copy.
    """
    from concurrent.futures import ThreadPoolExecutor

    def land(name: str, source: str, table: DataFrame) -> None:
        target = f"{raw_root}/{name}.parquet"
        marker = f"{raw_root}/{LANDED_MARKER_DIR}/{name}"
        if not is_committed(spark, marker) or spark.read.parquet(marker).first()["source"] != source:
            table.write.mode("overwrite").parquet(target)
            spark.createDataFrame([(name, source)], "dataset string, source string").write.mode("overwrite").parquet(marker)

    # Feeds are independent: their copy jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(len(sources), 8))) as pool:
        for f in [pool.submit(land, name, *source) for name, source in sources.items()]:
            f.result()
    counts = [
        spark.read.parquet(f"{raw_root}/{name}.parquet").select(F.lit(name).alias("dataset"))
        for name in sources
    ]
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    return stacked.groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))


def schema_text(schema: T.StructType) -> str:
    return ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def _path_only(uri: str) -> str:
    """A path or URI without its scheme and authority ('file:/a/b' -> '/a/b')."""
    return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", uri).rstrip("/")


def relative_path(path_col, root: str):
    """The part of a listed file URI below `root`."""
    return F.regexp_extract(path_col, r"\Q" + _path_only(root) + r"\E/(.*)$", 1)


def zone_manifest(
    spark: SparkSession, zone_root: str, processing_timestamp: str, manifest_name: str = "manifest.json"
) -> DataFrame:
    """One row per data file of a zone: relative name, rows, schema, SHA-256, timestamp.

    Each top-level entry of the zone is a table; it is read once with the file path of
    every row, so the row counts per file are one aggregation per table. Files without
    rows count 0. The manifest itself is excluded. Only the list of table names (one per
    table, not per file) reaches the driver.
    """
    root = zone_root.rstrip("/")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(F.element_at(F.split(relative_path(F.col("path"), root), "/"), 1).alias("table"))
    )
    tables = sorted(r.table for r in listing.distinct().collect() if r.table and r.table != manifest_name)
    if not tables:
        return spark.createDataFrame(
            [], "file_name string, row_count bigint, schema string, sha256_checksum string, processing_timestamp timestamp"
        )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([f"{root}/{t}" for t in tables])
        .select(relative_path(F.col("path"), root).alias("file_name"), F.sha2("content", 256).alias("sha256_checksum"))
        .withColumn("table", F.element_at(F.split("file_name", "/"), 1))
    )
    counts = []
    schemas = []
    for table in tables:
        df = spark.read.parquet(f"{root}/{table}")
        schemas.append((table, schema_text(df.schema)))
        counts.append(
            df.groupBy(relative_path(F.col("_metadata.file_path"), root).alias("file_name")).agg(
                F.count(F.lit(1)).alias("row_count")
            )
        )
    if counts:
        per_file = counts[0]
        for c in counts[1:]:
            per_file = per_file.unionByName(c)
    else:
        per_file = spark.createDataFrame([], "file_name string, row_count bigint")
    table_schemas = spark.createDataFrame(schemas, "table string, schema string")
    return (
        files.join(per_file, "file_name", "left")
        .join(F.broadcast(table_schemas), "table", "left")
        .select(
            "file_name",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            "schema",
            "sha256_checksum",
            F.lit(processing_timestamp).cast("timestamp").alias("processing_timestamp"),
        )
    )
