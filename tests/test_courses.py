"""Time-based queries against plain-Python versions over the row-by-row cleaned tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from clinical_lake import queries as Q
from clinical_lake.operators.timeline import count_overlaps, nearest_facts
from clinical_lake.plans import courses

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def bounds(source):
    rows = pd.read_parquet(os.path.join(source, "lab_test_ranges.parquet")).to_dict("records")
    return {r["test_name"].upper(): (r["critical_low"], r["critical_high"]) for r in rows}


def _drug(name):
    return None if name is None else re.split(r" (?=[0-9])", name.lower())[0]


def _same(got, expected):
    assert len(got) == len(expected) > 0
    order = lambda r: [(v is None, str(v)) for v in r]
    for a, b in zip(sorted(got, key=order), sorted(expected, key=order), strict=True):
        assert a == pytest.approx(b, rel=1e-9) if any(isinstance(v, float) for v in a) else a == b


def test_episodes_split_after_more_than_the_gap(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 2)]
    table = spark.createDataFrame([("p", d) for d in days], "patient_id string, on date")
    got = sorted(map(tuple, courses.care_episodes({"n": (table, "on")}).collect()))
    assert got == [("p", 1, days[0], days[1], 2, 2), ("p", 2, days[2], days[2], 1, 1)]


def test_readmission_intervals(spark):
    d = lambda day: None if day is None else dt.datetime(2024, 1, day, 9 if day % 2 else 0)
    visits = [
        ("a", d(1), d(5)), ("a", d(1), d(8)), ("a", d(1), None),  # one stay, sent three times
        ("a", d(4), d(20)),  # begins during the first stay
        ("a", d(8), d(7)),  # discharge before admission does not count
        ("a", d(20), d(21)), ("a", None, d(3)), (None, d(1), d(2)),
        ("b", d(2), d(2)), ("b", d(3), d(9)),
    ]
    day = lambda n: dt.date(2024, 1, n)
    expected = {
        ("a", day(1), day(8), day(8), 0), ("a", day(4), day(20), day(20), 0),
        ("b", day(2), day(2), day(3), 1),
    }
    frame = spark.createDataFrame(visits, "patient_id string, admission_date timestamp_ntz, discharge_date timestamp_ntz")
    got = list(map(tuple, courses.readmission_intervals(frame).collect()))
    assert len(got) == len(expected) and set(got) == expected


def test_readmissions_of_both_sites(spark, source):
    rows = Q.readmission_intervals(spark, source).collect()
    assert rows and all(r.days_between >= 0 and r.next_admission_date > r.admission_date for r in rows)
    assert len({(r.patient_id, r.admission_date) for r in rows}) == len(rows)


def test_one_patient_is_spread_over_stretches(spark):
    """Nearest facts do not depend on how finely a timeline is cut."""
    facts = spark.createDataFrame([("p", i * 7, (i * 7, i)) for i in range(100)], "k string, at int, fact struct<at: int, n: int>")
    questions = spark.createDataFrame([("p", i) for i in range(-5, 720)], "k string, at int")
    for width in (3, 50, 10_000):
        for r in nearest_facts(questions, facts, ["k"], "at", width).collect():
            before, after = min(r["at"] // 7, 99), r["at"] // 7 + 1
            assert r.before == ((before * 7, before) if r["at"] >= 0 else None)
            assert r.after == ((max(after, 0) * 7, max(after, 0)) if after < 100 else None)


def test_overlaps_of_nothing_and_of_equal_intervals(spark):
    kind = "k string, a int, b int"
    same = spark.createDataFrame([("x", 1, 3)] * 3 + [("x", 4, 4), (None, 1, 3)], kind)
    got = sorted((r.b, r.n) for r in count_overlaps(same, ["k"], "a", "b", "n").collect())
    assert got == [(3, 0), (3, 2), (3, 2), (3, 2), (4, 0)]
    assert count_overlaps(same.limit(0), ["k"], "a", "b", "n").count() == 0


def test_overlap_counts_are_not_broadcast(spark):
    """Spark takes the counts of a well compressed table for small, but there are as many as intervals."""
    orders = spark.range(50).select((F.col("id") % 5).alias("k"), F.col("id").alias("a"), (F.col("id") + 7).alias("b"))
    met = count_overlaps(orders, ["k"], "a", "b", "n")
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.n) for r in met.collect()} == {(i, (i >= 5) + (i < 45)) for i in range(50)}
