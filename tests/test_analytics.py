"""Analytics against plain-Python versions computed from the row-by-row cleaned tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clinical_lake import queries as Q

AS_OF = dt.datetime(2026, 1, 1)
FOLDER = "odd"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, FOLDER)


def _rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _by_key(rows, key):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r for r in rows}


def _pipe(values):
    kept = sorted({v for v in values if v is not None and v.strip()})
    return " | ".join(kept) if kept else None


def _age(dob):
    if dob is None:
        return None
    return math.floor((AS_OF - dob).total_seconds() / 86400) / 365.25


def expected_master(t):
    per = defaultdict(dict)
    for p in t["patients"]:
        if p["patient_id"] is not None:
            per[p["patient_id"]].update(p)
    domains = {
        "lab": (t["site_gamma_lab_results"], "lab_result_id"),
        "diag": (t["diagnoses_icd10"], "diagnosis_id"),
        "med": (t["medications_log"], "medication_id"),
        "var": ([r for r in t["genomics_variants"]], "variant_id"),
    }
    groups = {k: defaultdict(list) for k in domains}
    for k, (rows, _) in domains.items():
        for r in rows:
            if r["patient_id"] is not None:
                groups[k][r["patient_id"]].append(r)
                per.setdefault(r["patient_id"], {})
    out = {}
    for pid, p in per.items():
        row = {"patient_id": pid, "has_patient_demographics": p.get("source_dataset") is not None}
        labs = groups["lab"].get(pid)
        if labs:
            vals = [r["test_value"] for r in labs if r["test_value"] is not None]
            dates = [r["collection_date"] for r in labs if r["collection_date"] is not None]
            row.update(
                lab_result_count=len({r["lab_result_id"] for r in labs if r["lab_result_id"] is not None}),
                distinct_lab_tests=len({r["test_name"] for r in labs if r["test_name"] is not None}),
                avg_lab_value=sum(vals) / len(vals) if vals else None,
                latest_lab_date=max(dates) if dates else None,
                lab_sites=_pipe(r["site"] for r in labs),
            )
        else:
            row.update(lab_result_count=None, distinct_lab_tests=None, avg_lab_value=None, latest_lab_date=None, lab_sites=None)
        diags = groups["diag"].get(pid)
        row.update(
            diagnosis_count=len({r["diagnosis_id"] for r in diags if r["diagnosis_id"] is not None}) if diags else None,
            primary_diagnosis_count=sum(1 for r in diags if r["is_primary"] is True) if diags else None,
            diagnosis_codes=_pipe(r["icd10_code"] for r in diags) if diags else None,
        )
        meds = groups["med"].get(pid)
        row.update(
            medication_count=len({r["medication_id"] for r in meds if r["medication_id"] is not None}) if meds else None,
            active_medication_count=sum(1 for r in meds if r["status"] == "active") if meds else None,
            medications=_pipe(r["medication_name"] for r in meds) if meds else None,
        )
        var = groups["var"].get(pid)
        row.update(
            reliable_variant_count=len({r["variant_id"] for r in var if r["variant_id"] is not None}) if var else None,
            pathogenic_variant_count=sum(
                1 for r in var if r["clinical_significance"] in ("Pathogenic", "Likely Pathogenic")
            ) if var else None,
            genes_detected=_pipe(r["gene"] for r in var) if var else None,
        )
        row["date_of_birth"] = p.get("date_of_birth")
        row["site"] = p.get("site")
        out[pid] = row
    return out


def expected_category(code):
    if code is None:
        return None
    cat = re.sub(r"[^A-Z0-9]", "", code.upper())[:3]
    return cat if re.fullmatch(r"[A-Z][0-9]{2}", cat) else None


def test_icd_examples(spark):
    from pyspark.sql import functions as F

    from clinical_lake.plans.coding import map_icd_chapters

    # Made-up diagnosis codes covering case, dots, an unmappable bound and gaps.
    codes = ["c50.9", "D49", "D50", "O80", "C7A", "U07.1", None, "e11-9", "EX"]
    diagnoses = spark.createDataFrame([(str(i), "P", c) for i, c in enumerate(codes)], "diagnosis_id string, patient_id string, icd10_code string")
    chapters = spark.createDataFrame(
        [("C00-D49", "Neoplasms"), ("D50-D89", "Blood"), ("O00-O9A", "Pregnancy"), ("E00-E89", "Endocrine")],
        "code_range string, chapter_name string",
    )
    got = {r["icd10_code"]: r["chapter_name"] for r in map_icd_chapters(diagnoses, chapters).collect()}
    assert got == {
        "c50.9": "Neoplasms", "D49": "Neoplasms", "D50": "Blood", "O80": "Unmapped", "C7A": "Unmapped",
        "U07.1": "Unmapped", None: "Unmapped", "e11-9": "Endocrine", "EX": "Unmapped",
    }
    assert F is not None


def test_hot_contact_and_hot_patient(spark):
    """A third of all patients share one email, and one patient holds a third of all labs."""
    from clinical_lake.plans.identity import identity_clusters
    from clinical_lake.plans.master import lab_rollup

    # Made-up patients: 300 in total, every third one on a shared household email.
    patients = spark.createDataFrame(
        [
            (f"P{i:04d}", "shared@example.test" if i % 3 == 0 else f"p{i}@example.test", "Not Available")
            for i in range(300)
        ]
        + [("Q0001", "Not Available", "555-0100"), ("Q0002", "Not Available", "(555) 0100")],
        "patient_id string, contact_email string, contact_phone string",
    )
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(patients).collect()}
    shared = [f"P{i:04d}" for i in range(0, 300, 3)]
    assert {p: got[p] for p in shared} == {p: ("P0000", 100) for p in shared}
    assert got["Q0001"] == ("Q0001", 2) and got["Q0002"] == ("Q0001", 2)
    assert len(got) == 102

    # Made-up lab rows: patient H holds a third of them.
    rows = [(f"L{i}", "H" if i % 3 == 0 else f"X{i % 50}", "GLUCOSE_FASTING", float(i % 7), None, "Site A") for i in range(3000)]
    labs = spark.createDataFrame(
        rows, "lab_result_id string, patient_id string, test_name string, test_value double, collection_date timestamp_ntz, site string"
    )
    hot = {r["patient_id"]: r for r in lab_rollup(labs).collect()}["H"]
    assert hot["lab_result_count"] == 1000 and hot["distinct_lab_tests"] == 1 and hot["lab_sites"] == "Site A"
    assert abs(hot["avg_lab_value"] - sum(float(i % 7) for i in range(0, 3000, 3)) / 1000) < 1e-12


def test_profiles_agree_with_the_audits(spark, source):
    """Repaired cells and duplicate keys per feed add up to the cleaning audit's counters."""
    t = Q.ClinicalTables(spark, source)
    audits = {name: c.audit().first() for name, c in t.cleaned.items()}
    repaired = defaultdict(int)
    for r in _rows(Q.encoding_repair_counts(spark, source)):
        repaired[r["dataset"]] += r["repaired_cells"]
    dup_rows, dup_keys = defaultdict(int), defaultdict(int)
    for r in _rows(Q.duplicate_keys(spark, source)):
        dup_rows[r["dataset"]] += r["row_count"]
        dup_keys[r["dataset"]] += 1
        assert 1 <= r["distinct_versions"] <= r["row_count"]
    for name, a in audits.items():
        assert repaired[name] == a["encoding"], name
        assert dup_rows[name] - dup_keys[name] == a["duplicates"], name
    profile = _rows(Q.column_null_profile(spark, source))
    for r in profile:
        assert r["cleaned_nulls"] >= r["raw_nulls"]
    shapes = _rows(Q.date_shape_profile(spark, source))
    for r in shapes:
        assert 0 <= r["parsed_count"] <= r["value_count"]
        if r["shape"] in ("null", "other"):
            assert r["parsed_count"] == 0
