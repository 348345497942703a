"""A source folder that mixes CSV, JSON and Parquet reads like one of Parquet tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from clinical_lake import queries as Q
from clinical_lake.sources import feeds as S

# Text made up to break careless readers: quotes, separators, escapes, line breaks and other scripts.
HARD_TEXT = ['say "hi", then "bye"', "back\\slash, \\\"both\\\"", "two\nlines\r\nthree", "\ttab", '"', "ünï 漢字 🙂", "'", ","]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The odd tables with hard text in a feed, as Parquet and in mixed formats."""
    given, plain, mixed = os.path.join(data_dir, "odd"), str(tmp_path_factory.mktemp("plain")), str(tmp_path_factory.mktemp("mixed"))
    for name in S.FEEDS + S.LOOKUPS:
        table = spark.read.parquet(f"{given}/{name}.parquet")
        if name == "diagnoses_icd10":
            notes = F.element_at(F.array(*map(F.lit, HARD_TEXT)), F.pmod(F.xxhash64("diagnosis_id"), F.lit(len(HARD_TEXT))).cast("int") + 1)
            table = table.withColumn("notes", F.when(F.length("notes") % 2 == 0, F.col("notes")).otherwise(notes))
        table.write.parquet(f"{plain}/{name}.parquet")
        table = spark.read.parquet(f"{plain}/{name}.parquet")
        if name in (*S.CSV_FEEDS, "icd10_chapters"):
            parts = 3 if name in S.FEEDS else 1  # a feed may be a folder of several files
            table.repartition(parts).write.csv(
                f"{mixed}/{name}.CSV", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
            )
        elif name in ("site_beta_patients", "medications_log"):
            with open(f"{mixed}/{name}.json", "w") as f:
                json.dump([r.asDict(recursive=True) for r in table.collect()], f, indent=1, ensure_ascii=False)
        elif name in ("gene_reference", "lab_test_ranges"):
            rows = [r.asDict() for r in table.collect()]
            with open(f"{mixed}/{name}.json", "w") as f:
                json.dump({r.pop(table.columns[0]): r for r in rows}, f)
        else:
            table.write.parquet(f"{mixed}/{name}.parquet")
    with open(f"{mixed}/diagnoses_icd10.txt", "w") as f:
        f.write("not a table")
    return plain, mixed


def test_no_cell_is_lost_between_formats(spark, folders):
    plain, mixed = ({r[:2]: r[2:] for r in map(tuple, Q.source_reconciliation(spark, f).collect())} for f in folders)
    assert {k: v[1:] for k, v in mixed.items()} == {k: v[1:] for k, v in plain.items()}
    assert ("site_beta_patients", "name.given") in mixed
    formats = {table: fmt for (table, _), (fmt, *_) in mixed.items()}
    assert formats["site_alpha_patients"] == "csv" and formats["gene_reference"] == "json" and formats["genomics_variants"] == "parquet"


def test_counts_are_those_of_the_cells(spark, folders):
    row = {r.column_name: r for r in Q.source_reconciliation(spark, folders[0]).where("table_name = 'gene_reference'").collect()}
    genes = spark.read.parquet(f"{folders[0]}/gene_reference.parquet").collect()
    assert row["gene"].row_count == row["gene"].distinct_values == len(genes)
    assert row["associated_cancers"].distinct_values == len({tuple(g.associated_cancers) for g in genes})


@pytest.mark.parametrize("query", [Q.icd_chapter_mapping, Q.medication_rollup, Q.oncology_risk_cohort, Q.cross_site_patients])
def test_queries_read_any_format(spark, folders, query):
    plain, mixed = (sorted(map(str, query(spark, f).collect())) for f in folders)
    assert len(plain) == len(mixed) > 0
    # Of equally complete rows the earliest stays, and files of a shuffled feed have another order.
    assert query is Q.icd_chapter_mapping or plain == mixed


def test_landing_turns_every_feed_into_parquet(spark, folders, monkeypatch, scratch_dir):
    monkeypatch.setattr(Q, "lake_root", lambda spark: scratch_dir)
    landed = {r["dataset"]: r["row_count"] for r in Q.land_raw_sources(spark, folders[1]).collect()}
    assert landed == {name: spark.read.parquet(f"{folders[0]}/{name}.parquet").count() for name in S.FEEDS}


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_a_missing_column_stops_a_feed(spark, folders, scratch_dir, fmt):
    table = spark.read.parquet(f"{folders[0]}/medications_log.parquet").drop("route").where("start_date IS NOT NULL")
    writer = table.write.option("header", True)
    getattr(writer, fmt)(f"{scratch_dir}/medications_log.{fmt}")
    with pytest.raises(S.MissingColumnsError, match="route"):
        S.validated_feed(spark, scratch_dir, "medications_log")


def test_a_missing_table_is_named(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="medications_log"):
        S.validated_feed(spark, scratch_dir, "medications_log")
