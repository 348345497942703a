"""Readers for CSV, JSON and Parquet feeds, file discovery and keyed JSON lookups."""

from __future__ import annotations

import json
import os

from clinical_lake.plans import cleaning as C
from clinical_lake.sources import feeds as S


def test_csv_and_json_feeds_clean_like_parquet(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    alpha = spark.read.parquet(os.path.join(source, "site_alpha_patients.parquet"))
    beta = spark.read.parquet(os.path.join(source, "site_beta_patients.parquet"))
    alpha.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(os.path.join(scratch_dir, "site_alpha_patients.csv"))
    beta.coalesce(1).write.json(os.path.join(scratch_dir, "site_beta_patients.json"))
    from_csv = C.clean_alpha_patients(S.read_feed(spark, scratch_dir, "site_alpha_patients", "csv"))
    from_parquet = C.clean_alpha_patients(S.read_feed(spark, source, "site_alpha_patients"))
    assert from_csv.table.count() == from_parquet.table.count()
    assert from_csv.table.select("patient_id").distinct().count() == from_csv.table.count()
    from_json = C.clean_beta_patients(S.read_feed(spark, scratch_dir, "site_beta_patients", "json"))
    assert sorted(r[0] or "" for r in from_json.table.select("patient_id").collect()) == sorted(
        r[0] or "" for r in C.clean_beta_patients(S.read_feed(spark, source, "site_beta_patients")).table.select("patient_id").collect()
    )


def test_json_document_of_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "medications_log.json")
    # Made-up medication orders written as one JSON array document.
    records = [
        {"medication_id": "M1", "patient_id": "PT1", "medication_name": "Drug A", "route": "ORAL",
         "frequency": "Daily", "start_date": "01/02/2024", "end_date": None, "status": "Active"},
        {"medication_id": "M1", "patient_id": "PT1", "medication_name": "Drug A", "route": None,
         "frequency": None, "start_date": None, "end_date": None, "status": None},
    ]
    with open(path, "w") as fh:
        json.dump(records, fh, indent=2)
    raw = S.read_table(spark, S.TableLocation(path, "json", multiline=True), S.RAW_SCHEMAS["medications_log"], with_ordinal=True)
    rows = C.clean_medications(raw).table.collect()
    assert len(rows) == 1 and rows[0]["route"] == "oral" and rows[0]["status"] == "active"


def test_discovery_by_suffix(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    for name in ("a.CSV", "b.json", "c.parquet", "notes.txt", "a.json"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x\n")
    found = S.discover_tables(spark, folder)
    assert set(found) == {"a", "b", "c"}
    assert found["a"].fmt == "json" and found["b"].fmt == "json" and found["c"].fmt == "parquet"


def test_keyed_json_lookup(spark, scratch_dir):
    path = os.path.join(scratch_dir, "genes.json")
    # Made-up gene entries in the keyed-object layout.
    with open(path, "w") as fh:
        json.dump({"GENE1": {"full_name": "One", "associated_cancers": ["x", "y"]}, "GENE2": {"full_name": "Two", "associated_cancers": []}}, fh)
    schema = "struct<full_name:string,associated_cancers:array<string>>"
    from pyspark.sql import types as T

    value = T._parse_datatype_string(schema)
    rows = {r["gene"]: r for r in S.read_keyed_json_lookup(spark, path, value, "gene").collect()}
    assert set(rows) == {"GENE1", "GENE2"}
    assert rows["GENE1"]["associated_cancers"] == ["x", "y"]
