"""Feeds stored as folders of files give the same results as single files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from clinical_lake import queries as Q
from clinical_lake.sources.feeds import LOOKUP_SCHEMAS, RAW_SCHEMAS, MissingColumnsError, drop_ordinal, read_feed, validated_feed


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The odd tables, each feed cut into three files in row order."""
    source, target = os.path.join(data_dir, "odd"), str(tmp_path_factory.mktemp("folders"))
    for name in [*RAW_SCHEMAS, *LOOKUP_SCHEMAS]:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        parts = 3 if name in RAW_SCHEMAS else 1
        placed = table.select("*", F.col("_metadata.row_index").alias("at"))
        placed.repartitionByRange(parts, "at").sortWithinPartitions("at").drop("at").write.parquet(f"{target}/{name}.parquet")
        for second, file in enumerate(sorted(glob.glob(f"{target}/{name}.parquet/part-*"))):
            os.utime(file, (1_700_000_000 - second,) * 2)  # the last file arrives first
    return source, target


@pytest.mark.parametrize("stream", [Q.stream_lab_ingest, Q.stream_critical_lab_alerts])
def test_streams_do_not_depend_on_when_files_arrive(spark, folders, stream):
    one, several = (sorted(map(str, stream(spark, source).collect())) for source in folders)
    assert one == several != []


def test_streamed_labs_equal_the_batch_job(spark, folders):
    for source in folders:
        assert sorted(map(str, Q.stream_lab_ingest(spark, source).collect())) == sorted(map(str, Q.clean_lab_results(spark, source).collect()))


def test_csv_columns_are_found_by_name(spark, folders, scratch_dir):
    feed = "clinical_notes_metadata"
    table = spark.read.parquet(f"{folders[0]}/{feed}.parquet")
    table.select(*reversed(table.columns)).coalesce(1).write.csv(f"{scratch_dir}/{feed}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = validated_feed(spark, scratch_dir, feed, "csv").select(*table.columns)
    text = lambda df: sorted(map(str, df.na.fill("").collect()))
    assert text(got) == text(read_feed(spark, folders[0], feed).select(*table.columns))
    table.drop("note_date").coalesce(1).write.csv(f"{scratch_dir}/less/{feed}.csv", header=True)
    with pytest.raises(MissingColumnsError):
        validated_feed(spark, f"{scratch_dir}/less", feed, "csv")


def test_landing_another_source_replaces_the_first(spark, folders, data_dir, monkeypatch, scratch_dir):
    monkeypatch.setattr(Q, "lake_root", lambda spark: scratch_dir)
    for source in (folders[0], os.path.join(data_dir, "sf0.001"), folders[0]):
        landed = {r["dataset"]: r["row_count"] for r in Q.land_raw_sources(spark, source).collect()}
        assert landed == {name: spark.read.parquet(f"{source}/{name}.parquet").count() for name in landed} != {}
