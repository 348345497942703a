"""Patient and lab statistics.

Quantiles of lab values are picked by rank from counted values (`operators.quantiles`). Those of
ages and stays, which have few distinct values, use Spark's `percentile`. Rounding uses `bround` (half-even); at an exact
decimal tie it can differ from rounding the binary value by one in the last digit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from clinical_lake.functions.values import age_in_years, seconds_of_day, whole_days_between
from clinical_lake.operators.materialize import materialize
from clinical_lake.operators.quantiles import quantiles_from_counts
from clinical_lake.plans.risk import lab_bounds, outside_critical, with_age
from clinical_lake.settings import DEFAULT_AS_OF, KEY_LAB_TESTS


def patient_ages(patients: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each unified patient's age in years at `as_of` (NULL birth date gives NULL)."""
    return patients.select(
        "patient_id", "date_of_birth", age_in_years(F.col("date_of_birth"), as_of).alias("age_years"), "site"
    )


def demographics_summary(master: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Patient count and age mean, median, min and max (2 decimals) over patients with demographics."""
    aged = with_age(master, as_of)
    return aged.agg(
        F.count(F.lit(1)).alias("total_patient_count"),
        F.bround(F.avg("age_years"), 2).alias("age_mean"),
        F.bround(F.percentile("age_years", 0.5), 2).alias("age_median"),
        F.bround(F.min("age_years"), 2).alias("age_min"),
        F.bround(F.max("age_years"), 2).alias("age_max"),
    )


def demographic_counts(master: DataFrame) -> DataFrame:
    """Patients with demographics by sex and by site ('Unknown' for NULL)."""
    people = master.where(F.col("has_patient_demographics"))

    def by(dim: str) -> DataFrame:
        return people.groupBy(F.coalesce(F.col(dim), F.lit("Unknown")).alias("value")).agg(
            F.count(F.lit(1)).alias("patient_count")
        ).select(F.lit(dim).alias("dimension"), "value", "patient_count")

    return by("sex").unionByName(by("site"))


def site_share(counts: DataFrame) -> DataFrame:
    """Patients per site and their share of all patients, in percent (1 decimal).

    The total is a window over the site rows (one per site), not over patients.
    """
    sites = counts.where(F.col("dimension") == "site").select(F.col("value").alias("site"), "patient_count")
    total = F.sum("patient_count").over(Window.partitionBy())
    return sites.select(
        "site", "patient_count", F.bround(F.col("patient_count") * 100.0 / total, 1).alias("percentage")
    )


def _valid_lab_values(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Rows with a test name and value, flagged valid when within bounds (or unbounded)."""
    rows = labs.where(F.col("test_name").isNotNull() & F.col("test_value").isNotNull())
    joined = rows.join(lab_bounds(lab_ranges), "test_name", "left")
    valid = F.col("critical_low").isNull() | F.col("test_value").between(F.col("critical_low"), F.col("critical_high"))
    return joined.select("test_name", "test_value", valid.alias("valid"))


def lab_statistics(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Per test: row counts and trimmed mean, median, std dev, p10 and p90 (4 decimals).

    Everything follows from how often each value occurs, so results are read once and no task
    holds all values of a test.
    """
    counts = materialize(
        _valid_lab_values(labs, lab_ranges).groupBy("test_name", "test_value", "valid").agg(F.count(F.lit(1)).alias("n"))
    )
    valid = counts.where("valid")
    value, n = F.col("test_value"), F.col("n")
    stats = counts.groupBy("test_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("valid"), n)).alias("valid_row_count"),
        (F.sum(F.when(F.col("valid"), n * value)) / F.sum(F.when(F.col("valid"), n))).alias("mean"),
    )
    off = value - F.col("mean")
    spread = valid.join(stats, "test_name").groupBy("test_name").agg(F.sum(n * off * off).alias("squares"))
    quantiles = quantiles_from_counts(valid, "test_name", "test_value", "n", [0.5, 0.1, 0.9])
    q = F.col("quantiles")
    deviation = F.when(F.col("valid_row_count") > 1, F.sqrt(F.col("squares") / F.greatest(F.col("valid_row_count") - 1, F.lit(1))))
    return stats.join(spread, "test_name").join(quantiles, "test_name").select(
        "test_name",
        "row_count",
        "valid_row_count",
        (F.col("row_count") - F.col("valid_row_count")).alias("excluded_row_count"),
        F.bround("mean", 4).alias("mean"),
        F.bround(q[0], 4).alias("median"),
        F.bround(F.coalesce(deviation, F.lit(0.0)), 4).alias("std_dev"),
        F.bround(q[1], 4).alias("percentile_10"),
        F.bround(q[2], 4).alias("percentile_90"),
    )


def approx_lab_quantiles(labs: DataFrame, lab_ranges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, median and p90 of valid values per test (rank error <= 1/accuracy)."""
    valid = _valid_lab_values(labs, lab_ranges).where(F.col("valid"))
    q = F.percentile_approx("test_value", [0.1, 0.5, 0.9], accuracy)
    return valid.groupBy("test_name").agg(F.count(F.lit(1)).alias("valid_row_count"), q.alias("q")).select(
        "test_name",
        "valid_row_count",
        F.col("q")[0].alias("approx_p10"),
        F.col("q")[1].alias("approx_median"),
        F.col("q")[2].alias("approx_p90"),
    )


def lab_trends(labs: DataFrame, tests: tuple[str, ...] = KEY_LAB_TESTS) -> DataFrame:
    """Slope of the least-squares line through each patient's values of a key test, per 365.25 days.

    Patients need values at two different times at least. Moments are added up per task.
    """
    rows = labs.where(F.col("test_name").isin(list(tests))).dropna(subset=["patient_id", "test_value", "collection_date"])
    years = (F.unix_date(F.to_date("collection_date")) + seconds_of_day(F.col("collection_date")) / 86400) / F.lit(365.25)
    lines = rows.groupBy("patient_id", "test_name").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.min("collection_date").alias("first_date"),
        F.max("collection_date").alias("last_date"),
        F.when(F.min("test_value") == F.max("test_value"), F.lit(0.0)).otherwise(F.regr_slope("test_value", years)).alias("slope_per_year"),
    )
    return lines.where("first_date < last_date")


def lab_pivot(labs: DataFrame, tests: tuple[str, ...] = KEY_LAB_TESTS) -> DataFrame:
    """Per patient, the mean value of each key test (one column per test)."""
    rows = labs.where(
        F.col("patient_id").isNotNull() & F.col("test_value").isNotNull() & F.col("test_name").isin(list(tests))
    )
    pivot = rows.groupBy("patient_id").pivot("test_name", list(tests)).agg(F.avg("test_value"))
    return pivot.select("patient_id", *[F.col(t).alias(t.lower()) for t in tests])


def monthly_lab_trends(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Per test and calendar month: volume, values, mean and critical hits."""
    rows = labs.where(F.col("collection_date").isNotNull() & F.col("test_name").isNotNull())
    joined = rows.join(lab_bounds(lab_ranges), "test_name", "left")
    critical = F.coalesce(outside_critical(), F.lit(False))
    return joined.groupBy("test_name", F.trunc(F.col("collection_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count("test_value").alias("value_count"),
        F.avg("test_value").alias("mean_value"),
        F.count_if(critical).alias("critical_count"),
    )


def approx_distinct_patients(labs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per test and month: exact result count and a HyperLogLog++ distinct-patient estimate."""
    rows = labs.where(
        F.col("patient_id").isNotNull() & F.col("test_name").isNotNull() & F.col("collection_date").isNotNull()
    )
    agg = rows.groupBy("test_name", F.trunc(F.col("collection_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("result_count"),
        F.approx_count_distinct("patient_id", rsd).alias("approx_patients"),
    )
    return agg.select(
        "test_name", "month", "result_count", F.least("approx_patients", "result_count").alias("approx_patients")
    )


def latest_lab_per_patient_test(labs: DataFrame) -> DataFrame:
    """Each patient's latest result per test; ties go to the larger id, a NULL id losing.

    `max(struct(...))` is a plain aggregation, so a busy patient is pre-aggregated per task.
    """
    rows = labs.where(
        F.col("patient_id").isNotNull() & F.col("test_name").isNotNull() & F.col("collection_date").isNotNull()
    )
    latest = F.max(
        F.struct(
            F.col("collection_date").alias("d"),
            F.col("lab_result_id").isNotNull().alias("has_id"),
            F.col("lab_result_id").alias("id"),
            F.col("test_value").alias("v"),
        )
    )
    agg = rows.groupBy("patient_id", "test_name").agg(latest.alias("w"), F.count(F.lit(1)).alias("result_count"))
    return agg.select(
        "patient_id",
        "test_name",
        F.col("w.id").alias("lab_result_id"),
        F.col("w.v").alias("test_value"),
        F.col("w.d").alias("collection_date"),
        "result_count",
    )


def lab_unit_consistency(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Units seen per test and whether they match the reference unit of the test."""
    counts = labs.groupBy("test_name", "test_unit").agg(F.count(F.lit(1)).alias("result_count"))
    joined = counts.join(lab_bounds(lab_ranges), "test_name", "left")
    matches = F.when(
        F.col("critical_low").isNotNull() | F.col("reference_unit").isNotNull(),
        F.coalesce(F.col("test_unit") == F.col("reference_unit"), F.lit(False)),
    )
    return joined.select("test_name", "test_unit", "result_count", matches.alias("matches_reference"))


def physician_critical_rates(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Per ordering physician: results, critical and negative results, critical share."""
    joined = labs.join(lab_bounds(lab_ranges), "test_name", "left")
    agg = joined.groupBy("ordering_physician").agg(
        F.count(F.lit(1)).alias("result_count"),
        F.count_if(F.coalesce(outside_critical(), F.lit(False))).alias("critical_count"),
        F.count_if(F.coalesce(F.col("test_value") < 0, F.lit(False))).alias("negative_count"),
    )
    return agg.select(
        "ordering_physician",
        "result_count",
        "critical_count",
        "negative_count",
        (F.col("critical_count") / F.col("result_count")).alias("critical_share"),
    )


def length_of_stay(master: DataFrame) -> DataFrame:
    """Stay statistics per site over patients with both admission and discharge dates."""
    stays = master.where(
        F.col("has_patient_demographics")
        & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
    ).select(
        F.coalesce(F.col("site"), F.lit("Unknown")).alias("site"),
        whole_days_between(F.col("admission_date"), F.col("discharge_date")).alias("stay_days"),
    )
    ok = F.when(F.col("stay_days") >= 0, F.col("stay_days").cast("double"))
    return stays.groupBy("site").agg(
        F.count_if(F.col("stay_days") >= 0).alias("stay_count"),
        F.count_if(F.col("stay_days") < 0).alias("negative_count"),
        F.avg(ok).alias("mean_stay_days"),
        F.percentile(ok, 0.5).alias("median_stay_days"),
    )


def source_row_counts(
    patients: DataFrame, master: DataFrame, labs: DataFrame, diagnoses: DataFrame, variants: DataFrame
) -> DataFrame:
    """Row counts of the main refined tables."""
    tables = {
        "patients": patients,
        "patient_master": master,
        "lab_results": labs,
        "diagnoses": diagnoses,
        "genomics_variants": variants,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
