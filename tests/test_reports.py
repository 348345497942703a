"""Report queries against SQL over the same cleaned tables, run by another engine.

How the tables are cleaned has tests of its own; here they are the input.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from clinical_lake import queries as Q
from clinical_lake.plans.tables import ClinicalTables

AGE = "floor(epoch(TIMESTAMP '2026-01-01' - date_of_birth) / 86400) / 365.25"
BOUNDS = "LEFT JOIN (SELECT upper(test_name) AS test_name, * EXCLUDE test_name FROM lab_test_ranges) r USING (test_name)"
CRITICAL = "coalesce(test_value < critical_low OR test_value > critical_high, false)"
KEY_TESTS = "('GLUCOSE_FASTING', 'HBA1C', 'TOTAL_CHOLESTEROL', 'CREATININE', 'HEMOGLOBIN', 'TSH')"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def engine(spark, source):
    t = ClinicalTables(spark, source, reuse=True).preload()
    frames = {
        "alpha": t.alpha.table, "beta": t.beta.table, "patients": t.patients, "labs": t.labs, "diagnoses": t.diagnoses,
        "medications": t.medications, "variants": t.variants, "mapped": Q.icd_chapter_mapping(spark, source),
        "diabetes": Q.diabetes_risk_cohort(spark, source), "oncology": Q.oncology_risk_cohort(spark, source),
        "lab_test_ranges": spark.read.parquet(f"{source}/lab_test_ranges.parquet"),
    }
    db = duckdb.connect()
    for name, frame in frames.items():
        db.register(f"{name}_arrow", frame.toArrow())
        db.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_arrow")
    db.execute("CREATE VIEW people AS SELECT * FROM patients WHERE patient_id IS NOT NULL")
    tables = ("patients", "labs", "diagnoses", "medications", "variants")
    ids = " UNION ".join(f"SELECT patient_id FROM {name} WHERE patient_id IS NOT NULL" for name in tables)
    db.execute(f"CREATE TABLE ids AS {ids}")
    return db


def _plain(value):
    if isinstance(value, (float, int)) and not isinstance(value, bool):
        return float(value)
    return tuple(value) if isinstance(value, list) else value


def _in_order(rows):
    """Rows ordered by all cells that are no measured numbers, which may differ in their last digits."""
    rows = [tuple(map(_plain, r)) for r in rows]
    return sorted(rows, key=lambda r: [f"{v:.3e}" if isinstance(v, float) else str(v) for v in r])


def test_integration_audit(spark, source, engine):
    got = {r.dataset: r for r in Q.integration_audit(spark, source).collect()}
    one = lambda sql: engine.execute(sql).fetchone()[0]
    both, unified = one("SELECT (SELECT count(*) FROM alpha) + (SELECT count(*) FROM beta)"), one("SELECT count(*) FROM patients")
    assert tuple(got["unified_patients"])[1:4] == (both, unified, both - unified)
    cells = sum(engine.execute("SELECT count(COLUMNS(*)) FROM patients").fetchone())
    assert got["unified_patients"].nulls == 12 * unified - cells
    ids, without = one("SELECT count(*) FROM ids"), one("SELECT count(*) FROM ids WHERE patient_id NOT IN (SELECT patient_id FROM people)")
    assert (got["patient_master"].rows_in, got["patient_master"].patients_without_demographics) == (ids, without)


def test_rejected_variant_calls_and_reliable_ones_are_all_survivors(spark, source, engine):
    rejected = Q.rejected_variant_calls(spark, source).collect()
    survivors = ClinicalTables(spark, source).variant_cleaned.survivors.count()
    assert len(rejected) + engine.execute("SELECT count(*) FROM variants").fetchone()[0] == survivors
    for r in rejected:
        assert r.reasons == [x for x in ("missing_field", "low_depth", "frequency_out_of_range", "invalid_chromosome") if x in r.reasons] != []
        assert ("low_depth" in r.reasons) == (r.read_depth is None or r.read_depth < 30)
        assert ("frequency_out_of_range" in r.reasons) == (r.allele_frequency is None or not 0.05 <= r.allele_frequency <= 0.95)
