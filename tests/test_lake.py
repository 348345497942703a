"""Lake jobs: landing, manifests, checksums, partitioned storage, reruns, streams with restarts."""

from __future__ import annotations

import glob
import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinical_lake import queries as Q
from clinical_lake.session import LAKE_ROOT_CONF
from clinical_lake.sources import feeds as S
from clinical_lake.streaming import labs as ST

SMALL = "sf0.001"


@pytest.fixture
def lake(spark, scratch_dir):
    root = os.path.join(scratch_dir, "lake")
    spark.conf.set(LAKE_ROOT_CONF, root)
    yield root
    spark.conf.unset(LAKE_ROOT_CONF)


def _sorted_rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_file_checksums_match_hashlib(spark, data_dir):
    source = os.path.join(data_dir, SMALL)
    got = {r["file_name"]: (r["size_bytes"], r["sha256"]) for r in Q.file_checksums(spark, source).collect()}
    assert len(got) == 10
    for name, (size, digest) in got.items():
        data = open(os.path.join(source, name), "rb").read()
        assert size == len(data) and digest == hashlib.sha256(data).hexdigest()


def test_landing_is_restartable_and_manifested(spark, data_dir, lake):
    source = os.path.join(data_dir, SMALL)
    first = {r["dataset"]: r["row_count"] for r in Q.land_raw_sources(spark, source).collect()}
    for name, n in first.items():
        assert n == spark.read.parquet(os.path.join(source, f"{name}.parquet")).count()
    again = {r["dataset"]: r["row_count"] for r in Q.land_raw_sources(spark, source).collect()}
    assert again == first
    manifest = Q.zone_manifest(spark, source).collect()
    assert sum(r["row_count"] for r in manifest) == sum(first.values())
    assert len({r["processing_timestamp"] for r in manifest}) == 1
    for r in manifest:
        path = os.path.join(lake, "raw", r["file_name"])
        assert hashlib.sha256(open(path, "rb").read()).hexdigest() == r["sha256_checksum"]
    assert glob.glob(os.path.join(lake, "raw", "manifest.json", "*.json"))


def test_lab_partitions_and_counts(spark, data_dir, lake):
    source = os.path.join(data_dir, SMALL)
    counts = {r["collection_year"]: r for r in Q.lab_partition_counts(spark, source).collect()}
    cleaned = Q.ClinicalTables(spark, source).labs
    assert sum(r["row_count"] for r in counts.values()) == cleaned.count()
    years = {str(y) if y is not None else "unknown" for (y,) in cleaned.select(F.year("collection_date")).distinct().collect()}
    assert set(counts) == years
    if "unknown" in counts:
        assert counts["unknown"]["min_date"] is None
    parts = glob.glob(os.path.join(lake, "runs", "*", "refined", "lab_results", "collection_year=*", "*.parquet"))
    assert parts
    for part in parts:
        frame = pd.read_parquet(part)
        keys = list(zip(frame["collection_date"].fillna(pd.Timestamp.max), frame["lab_result_id"].fillna("￿")))
        assert keys == sorted(keys)


def test_missing_required_column_stops_cleaning(spark, scratch_dir):
    broken = os.path.join(scratch_dir, "broken")
    # A made-up lab feed that lacks most required columns.
    spark.createDataFrame([("LR1", "PT1")], "lab_result_id string, patient_ref string").write.parquet(
        os.path.join(broken, "site_gamma_lab_results.parquet")
    )
    with pytest.raises(S.MissingColumnsError):
        Q.ClinicalTables(spark, broken).labs


def test_stream_restart_neither_loses_nor_doubles(spark, data_dir, scratch_dir):
    """Half of the feed's files arrive, the stream runs and stops; the rest arrive and it resumes."""
    source = os.path.join(data_dir, "odd")
    written = os.path.join(scratch_dir, "written")
    feed = os.path.join(scratch_dir, "arriving")
    os.makedirs(feed)
    raw = spark.read.parquet(os.path.join(source, "site_gamma_lab_results.parquet")).select(
        "*", F.col("_metadata.row_index").alias("i")
    )
    n = raw.count()
    chunks = 4
    for k in range(chunks):
        part = raw.where((F.col("i") >= k * n // chunks) & (F.col("i") < (k + 1) * n // chunks))
        part.orderBy("i").drop("i").coalesce(1).write.parquet(os.path.join(written, f"chunk{k}"))

    def arrive(k):
        (part_file,) = glob.glob(os.path.join(written, f"chunk{k}", "part-*.parquet"))
        os.rename(part_file, os.path.join(feed, f"labs-{k:02d}.parquet"))

    paths = ST.StreamPaths(os.path.join(scratch_dir, "stream"))
    files = ST.FeedFiles(feed, "labs-*.parquet")

    def run():
        query = (
            ST.lab_stream(spark, files, files_per_batch=1)
            .writeStream.foreachBatch(lambda b, i: ST.ingest_batch(spark, b, i, paths))
            .option("checkpointLocation", paths.checkpoint("ingest"))
            .trigger(availableNow=True)
            .start()
        )
        ST.run_to_completion(query)
        return _sorted_rows(ST._lab_store(paths).read(spark).select(*ST.LAB_SCHEMA.fieldNames()))

    for k in range(chunks // 2):
        arrive(k)
    run()
    for k in range(chunks // 2, chunks):
        arrive(k)
    resumed = run()
    assert run() == resumed
    expected = _sorted_rows(Q.ClinicalTables(spark, source).labs.select(*ST.LAB_SCHEMA.fieldNames()))
    assert resumed == expected
    assert spark.read.parquet(paths.batch_audit).count() == chunks


STREAMS = {
    "alerts": lambda spark, feed, ranges, paths: ST.stream_critical_lab_alerts(spark, feed, ranges, paths),
    "ingest": lambda spark, feed, ranges, paths: ST.stream_lab_ingest(spark, feed, paths),
    "rollup": lambda spark, feed, ranges, paths: ST.stream_patient_lab_rollup(spark, feed, paths),
}


@pytest.mark.parametrize("name", STREAMS)
def test_small_files_share_a_micro_batch(spark, data_dir, scratch_dir, name):
    source = os.path.join(data_dir, SMALL)
    folder = os.path.join(scratch_dir, "labs")
    spark.read.parquet(os.path.join(source, "site_gamma_lab_results.parquet")).repartition(3).write.parquet(folder)
    paths = ST.StreamPaths(os.path.join(scratch_dir, "stream"))
    found = STREAMS[name](spark, ST.FeedFiles(folder), Q.ClinicalTables(spark, source).lab_ranges, paths)
    assert found.count() > 0
    assert os.listdir(os.path.join(paths.checkpoint(name), "commits")).count("0") == 1
    assert "1" not in os.listdir(os.path.join(paths.checkpoint(name), "commits"))
