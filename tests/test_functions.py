"""Edge cases of the cleaning functions and of the small rule-based operators."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clinical_lake.functions.dates import DASH_DAY_FIRST, parse_date
from clinical_lake.functions.text import clean_text_columns, odd_cells
from clinical_lake.functions.values import parse_boolean, parse_decimal
from clinical_lake.plans import risk, stats


def test_text_cleaning_cases(spark):
    # Made-up cells: white space, full-width letters, mojibake, U+FFFD and null tokens.
    cells = ["  Ann \t Lee ", "ＡＢ１", "JosÃ©", "SÃO", "a�b", "N/A", "Not Available", "unknown", "#N/A", "　x y "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = clean_text_columns(df, ["c"], fix_flag_prefix="fixed_").collect()
    assert [r["c"] for r in got] == ["Ann Lee", "AB1", "José", "SÃO", "ab", None, None, "unknown", "#N/A", "x y"]
    assert [r["fixed_c"] for r in got] == [False, False, True, False, True, False, False, False, False, False]
    csv_tokens = clean_text_columns(df, ["c"], tokens=("", "na", "n/a", "null", "none", "nan", "not available", "#n/a", "<na>")).collect()
    assert csv_tokens[8]["c"] is None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dates_by_shape_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up date texts of every shape, impossible ones included.
        texts = ["03/04/2020", "13/04/2020", "03-04-2020", "2020-03-04T10:30:00", "2023-03-12T02:30:00",
                 "2023-02-30", "2020/03/04", "Mar 4, 2020", "4 Mar 2020", "2020-03-04T25:00:00", "soon", None,
                 "2020-03-04T10:30", "2020-03-04T10:30:00.5", "March 4, 2020", "4 March 2020", "2020/03/04T10:30:09"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(parse_date(F.col("t")).alias("m"), parse_date(F.col("t"), DASH_DAY_FIRST).alias("d")).collect()
        d = dt.datetime
        assert [r["m"] for r in rows] == [
            d(2020, 3, 4), None, d(2020, 3, 4), d(2020, 3, 4, 10, 30), d(2023, 3, 12, 2, 30),
            None, d(2020, 3, 4), d(2020, 3, 4), d(2020, 3, 4), None, None, None,
            None, None, None, None, d(2020, 3, 4, 10, 30, 9),
        ]
        assert rows[2]["d"] == d(2020, 4, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_booleans_and_decimals(spark):
    df = spark.createDataFrame([(v,) for v in ["YES", "0", "t", "1.0", " n ", None]], "v string")
    assert [r[0] for r in df.select(parse_boolean(F.col("v"))).collect()] == [True, False, None, None, False, None]
    nums = ["12.5", "-3", "1e3", "Infinity", "NaN", "12,5", "1.5d", "<0.5", ".5", "1e999", None]
    df = spark.createDataFrame([(v,) for v in nums], "v string")
    assert [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()] == [
        12.5, -3.0, 1000.0, None, None, None, None, None, 0.5, None, None,
    ]


def _ranges(spark):
    # Made-up critical bounds for two tests.
    return spark.createDataFrame(
        [("glucose_fasting", "mg/dL", 70.0, 99.0, 40.0, 400.0), ("hba1c", "%", 4.0, 5.6, 3.0, 14.0)],
        "test_name string, unit string, normal_low double, normal_high double, critical_low double, critical_high double",
    )


def _labs(spark, rows):
    return spark.createDataFrame(
        [(f"L{i}", p, t, v, "mg/dL", None, "Dr", "Site") for i, (p, t, v) in enumerate(rows)],
        "lab_result_id string, patient_id string, test_name string, test_value double, test_unit string, "
        "collection_date timestamp_ntz, ordering_physician string, site string",
    )


def test_lab_statistics_trims_to_bounds(spark):
    labs = _labs(spark, [("P", "GLUCOSE_FASTING", v) for v in (39.0, 40.0, 100.0, 400.0, 401.0)] + [("P", "HBA1C", 5.0)])
    got = {r["test_name"]: r for r in stats.lab_statistics(labs, _ranges(spark)).collect()}
    g = got["GLUCOSE_FASTING"]
    assert (g["row_count"], g["valid_row_count"], g["excluded_row_count"]) == (5, 3, 2)
    assert (g["mean"], g["median"], g["percentile_10"], g["percentile_90"]) == (180.0, 100.0, 52.0, 340.0)
    assert got["HBA1C"]["std_dev"] == 0.0


def test_diabetes_threshold_and_double_flag(spark):
    labs = _labs(spark, [("A", "GLUCOSE_FASTING", 400.0), ("B", "GLUCOSE_FASTING", 401.0), ("B", "HBA1C", 15.0), ("C", "GLUCOSE_FASTING", -5.0)])
    cohort = {r["patient_id"]: r for r in risk.diabetes_risk_cohort(labs, _ranges(spark)).collect()}
    assert set(cohort) == {"B"}
    assert cohort["B"]["triggered_tests"] == ["GLUCOSE_FASTING", "HBA1C"] and cohort["B"]["max_observed_value"] == 401.0
    negatives = risk.negative_lab_values(labs)
    criticals = risk.critical_lab_values(labs, _ranges(spark))
    assert negatives.count() == 1
    assert {r["lab_result_id"] for r in criticals.collect()} == {"L1", "L2", "L3"}
    no_patients = spark.createDataFrame([], "patient_id string")
    flagged = risk.flagged_records(no_patients, no_patients, negatives, criticals)
    assert sorted(r["record_id"] for r in flagged.collect()) == ["L1", "L2", "L3"]


def test_cleaning_calls_python_once_per_row(spark):
    # Made-up cells: plain ones, and ones that each step has to change.
    cells = ["plain text", "a  b", " a", "a\n", "ﬁne", "Ã©", "N/A", "", None, "x y", "tab\tbed", "\x7f"]
    df = spark.createDataFrame([(c, "other", c) for c in cells], "a string, b string, c string")
    cleaned = clean_text_columns(df, ["a", "b", "c"])
    want = ["plain text", "a b", "a", "a", "fine", "é", None, None, None, "x y", "tab bed", "\x7f"]
    assert [tuple(r) for r in cleaned.collect()] == [(w, "other", w) for w in want]
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan


def test_cleaning_keeps_generated_methods_small_enough_to_be_compiled(spark):
    conf = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(conf)
    df = spark.createDataFrame([("a",)], "c string")
    try:
        for limit, kept in (("65535", 8000), ("5000", 5000)):
            spark.conf.set(conf, limit)
            clean_text_columns(df, ["c"])
            assert int(spark.conf.get(conf)) == kept
    finally:
        spark.conf.set(conf, before)


def test_cleaning_matches_no_patterns_cell_by_cell_in_the_plan(spark):
    cleaned = clean_text_columns(spark.createDataFrame([("a", "b")], "a string, b string"), ["a", "b"])
    plan = cleaned._jdf.queryExecution().executedPlan().toString().lower()
    assert "rlike" not in plan and "regexp_replace" not in plan


def test_only_odd_cells_are_cleaned_one_by_one():
    # Made-up cells, cut out of a longer column as Arrow may hand them over.
    cells = pa.array(["cut off ", "plain text", None, "two  spaces", "", "end ", " start", "tab\tbed", "é", "x"]).slice(1)
    assert odd_cells(cells).tolist() == [2, 4, 5, 6, 7]
    assert odd_cells(pa.array([None, None], pa.string())).tolist() == []
