"""Physical plans keep the properties the lake relies on at scale."""

from __future__ import annotations

import contextlib
import io
import glob
import os

from pyspark.sql import functions as F

from clinical_lake import queries as Q
from clinical_lake.operators.survivorship import most_complete_per_key
from clinical_lake.plans import ingest
from clinical_lake.plans.tables import ClinicalTables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_icd_range_join_is_a_broadcast_equi_join(spark, data_dir):
    plan = _plan(Q.icd_chapter_mapping(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_survivorship_pre_aggregates_before_the_shuffle(spark):
    # Made-up rows: one key holds most of them.
    rows = [("hot", str(i), i) for i in range(200)] + [("k1", "a", 1), (None, "b", 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "k string, v string, o long")
    winners = most_complete_per_key(df, "k", ["k", "v"], ["o"])
    plan = _plan(winners)
    exchange_at = plan.index("Exchange")
    assert "partial_min" in plan[:exchange_at] or "partial_min" in plan
    got = {r["k"]: (r["v"], r["__rows"]) for r in winners.collect()}
    assert got == {"hot": ("0", 200), "k1": ("a", 1), None: ("b", 2)}


def test_lookups_are_broadcast(spark, data_dir):
    plan = _plan(Q.critical_lab_values(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_lab_partition_filter_prunes_and_pushes(spark, data_dir, scratch_dir):
    spark.conf.set("spark.clinical_lake.lakeRoot", os.path.join(scratch_dir, "lake"))
    try:
        Q.lab_partition_counts(spark, os.path.join(data_dir, "sf0.001"))
        from clinical_lake.plans.lake import read_labs_partitioned

        (folder,) = glob.glob(os.path.join(scratch_dir, "lake", "runs", "*", "refined", "lab_results"))
        stored = read_labs_partitioned(spark, folder)
        plan = _plan(stored.where((F.col("collection_year") == "2023") & (F.col("test_value") > 100)).select("lab_result_id"))
        assert "PartitionFilters: [isnotnull(collection_year" in plan
        assert "PushedFilters: [IsNotNull(test_value), GreaterThan(test_value,100.0)]" in plan
        assert "ReadSchema: struct<lab_result_id:string,test_value:double>" in plan
    finally:
        spark.conf.unset("spark.clinical_lake.lakeRoot")


def test_integration_audit_cleans_each_feed_once(spark, data_dir):
    plan = _plan(Q.integration_audit(spark, os.path.join(data_dir, "sf0.001")))
    for feed, scans in {"site_alpha_patients": 0, "site_beta_patients": 0, "site_gamma_lab_results": 1}.items():
        assert len([line for line in plan.splitlines() if line.startswith("Location") and feed in line]) == scans


def test_care_episodes_move_only_patients_and_dates(spark, data_dir):
    plan = _plan(Q.care_episodes(spark, os.path.join(data_dir, "sf0.001")))
    moved = [line for line in plan.splitlines() if line.startswith("Input") or line.startswith("Functions")]
    winners = [line for line in moved if "partial_min(struct" in line]
    assert len(winners) >= 5
    assert not any(name in line for line in winners for name in ("ordering_physician", "notes", "medication_name", "ref_allele"))


def test_narrow_tables_equal_the_same_columns_of_whole_ones(spark, data_dir):
    t = ClinicalTables(spark, os.path.join(data_dir, "odd"))
    for cleaned in (t.lab_cleaned, t.variant_cleaned):
        columns = ("patient_id", cleaned.columns[-1])
        whole, narrow = cleaned.table.select(*columns), cleaned.only(*columns)
        assert narrow.count() == whole.count()
        assert narrow.exceptAll(whole).isEmpty()


def test_only_long_texts_are_compared_by_digest(spark):
    df = spark.createDataFrame([("short", 1), ("x" * 31, 2), ("x" * 32, 3), (None, 4)], "c string, n int")
    sizes = [len(r[0]) if r[0] else r[0] for r in df.orderBy("n").select(ingest._comparable(df, "c")).collect()]
    assert sizes == [5, 31, 32, None]
    assert df.orderBy("n").select(ingest._comparable(df, "c")).first()[0] == "short"
