"""Associations, research releases and quantiles against plain-Python versions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from clinical_lake import queries as Q
from clinical_lake.operators.quantiles import quantiles_from_counts
from clinical_lake.plans.release import deidentify


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def mapped(spark, source):
    return Q.icd_chapter_mapping(spark, source).collect()


def test_comorbidity_pairs(spark, source, mapped):
    held = defaultdict(set)
    for r in mapped:
        if r.patient_id is not None and r.icd_category is not None:
            held[r.patient_id].add(r.icd_category)
    single = Counter(c for cs in held.values() for c in cs)
    pairs = Counter(p for cs in held.values() for p in combinations(sorted(cs), 2))
    got = {(r.category_a, r.category_b): r for r in Q.comorbidity_pairs(spark, source).collect()}
    assert got.keys() == pairs.keys() and pairs
    for (a, b), n in pairs.items():
        r = got[a, b]
        assert (r.patient_count, r.count_a, r.count_b) == (n, single[a], single[b])
        assert r.lift == pytest.approx(n * len(held) / (single[a] * single[b]))


def test_gene_chapter_association(spark, source, mapped):
    chapters, genes = defaultdict(set), {r.patient_id: set(r.pathogenic_genes) for r in Q.oncology_risk_cohort(spark, source).collect()}
    for r in mapped:
        if r.patient_id is not None:
            chapters[r.patient_id] |= {r.chapter_name} - {"Unmapped"}
    called = {r.patient_id for r in Q.variant_rollup(spark, source).collect()} - {None}
    people = [(genes.get(p, set()), chapters[p]) for p in called if p in chapters]
    expected = {}
    for g in set().union(*(x for x, _ in people)):
        for c in set().union(*(y for _, y in people)):
            cells = Counter((g in x, c in y) for x, y in people)
            expected[g, c] = cells[True, True], cells[True, False], cells[False, True], cells[False, False]
    rows = Q.gene_chapter_association(spark, source).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        a, b, c, d = expected[r.gene, r.chapter_name]
        assert (r.both_count, r.gene_only_count, r.chapter_only_count, r.neither_count) == (a, b, c, d) and a + b + c + d == len(people)
        assert r.odds_ratio == pytest.approx((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)))
        divisor = (a + b) * (c + d) * (a + c) * (b + d)
        assert r.chi_square == (pytest.approx(len(people) * (a * d - b * c) ** 2 / divisor) if divisor else None)


MASTER = (
    "patient_id string, date_of_birth timestamp_ntz, sex string, site string, has_patient_demographics boolean, first_name string, "
    "lab_result_count long, diagnosis_count long, medication_count long, reliable_variant_count long"
)


# Patients made up for the test: groups of many sizes, some without a birth date or site.
def _patients(spark):
    rows = []
    for n, (year, sex, site) in enumerate([(1990, "F", "A"), (1990, "F", "B"), (1990, "F", None), (1950, "M", "A"), (1950, "M", "B"), (None, "U", "A"), (1920, "M", "A")]):
        rows += [(f"P{n}-{i}", year and f"{year}-05-01", sex, site, True, "Name", i, None, 1, None) for i in range([9, 3, 2, 4, 5, 6, 4][n])]
    rows.append(("X", None, "U", "A", False, None, 1, None, None, None))
    df = spark.createDataFrame(rows, MASTER.replace("timestamp_ntz", "string"))
    return df.withColumn("date_of_birth", df.date_of_birth.cast("timestamp_ntz"))


def test_nobody_stands_out_in_a_release(spark):
    master = _patients(spark)
    chapters = spark.createDataFrame([("P0-1", ["Neoplasms"]), (None, ["x"])], "patient_id string, chapters array<string>")
    extract = deidentify(master, chapters, b"one", k=5)
    rows = extract.collect()
    groups = Counter((r.age_band, r.sex, r.site) for r in rows)
    # The small groups of 1990 are told without a site; the four of 1950 and of 1920 are too few even so.
    assert groups == {(30, "F", "A"): 9, (30, "F", None): 5, (70, "M", "B"): 5, (None, "U", "A"): 6}
    assert [r.chapters for r in rows if r.chapters] == [["Neoplasms"]]
    ids = lambda secret: {r.research_id for r in deidentify(master, chapters, secret, k=5).collect()}
    assert ids(b"one") == {r.research_id for r in rows} and len(ids(b"one")) == len(rows) and not ids(b"one") & ids(b"two")


def test_quantiles_equal_sorting_all_values(spark):
    rng = random.Random(2)
    values = {g: [rng.choice([rng.gauss(0, 9), 1.5, 2.0]) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 999), ("d", 40))}
    counts = [(g, v, n) for g, vs in values.items() for v, n in Counter(vs).items()]
    fractions = [0, 0.1, 0.5, 0.9, 1]
    frame = spark.createDataFrame(counts, "g string, v double, n long")
    got = {r.g: r.quantiles for r in quantiles_from_counts(frame, "g", "v", "n", fractions).collect()}
    assert got.keys() == values.keys()
    for g, vs in values.items():
        assert got[g] == pytest.approx(list(np.quantile(vs, fractions)))
