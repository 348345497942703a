"""Risk cohorts, anomaly rules and per-patient flags.

Lab bounds and tracked genes are small lookups, broadcast after a size check. Rules
flag rows; they never remove them from any table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.functions.values import age_in_years
from clinical_lake.operators.lookup import checked_broadcast
from clinical_lake.settings import (
    AGE_MAX_YEARS,
    AGE_MIN_YEARS,
    ANOMALY_RULES,
    DEFAULT_AS_OF,
    DIABETES_TESTS,
    PATHOGENIC_SIGNIFICANCE,
)

FLAG_COLUMNS = ["lab_result_id", "patient_id", "test_name", "test_value", "test_unit", "collection_date"]


def lab_bounds(lab_ranges: DataFrame) -> DataFrame:
    """Critical bounds keyed by upper-cased test name (with the reference unit)."""
    return checked_broadcast(
        lab_ranges.select(
            F.upper(F.col("test_name")).alias("test_name"),
            F.col("unit").alias("reference_unit"),
            "critical_low",
            "critical_high",
        )
    )


def outside_critical(value: str = "test_value") -> F.Column:
    v = F.col(value)
    return v.isNotNull() & ((v < F.col("critical_low")) | (v > F.col("critical_high")))


def critical_lab_values(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Results of configured tests strictly outside the critical bounds (units not checked)."""
    joined = labs.join(lab_bounds(lab_ranges), "test_name", "inner")
    return joined.where(outside_critical()).select(*FLAG_COLUMNS)


def negative_lab_values(labs: DataFrame) -> DataFrame:
    """Results with a value below zero, for any test."""
    return labs.where(F.col("test_value") < 0).select(*FLAG_COLUMNS)


def diabetes_risk_cohort(labs: DataFrame, lab_ranges: DataFrame) -> DataFrame:
    """Patients with fasting glucose or HbA1c strictly above its critical high bound."""
    hits = (
        labs.where(F.col("test_name").isin(list(DIABETES_TESTS)) & F.col("patient_id").isNotNull())
        .join(lab_bounds(lab_ranges), "test_name", "inner")
        .where(F.col("test_value") > F.col("critical_high"))
    )
    return hits.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("test_name")).alias("triggered_tests"),
        F.max("test_value").alias("max_observed_value"),
    )


def oncology_risk_cohort(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Patients with a reliable, exactly pathogenic call in a tracked gene (case-sensitive)."""
    tracked = checked_broadcast(genes.select("gene", "associated_cancers"))
    hits = variants.where(
        F.col("clinical_significance").isin(list(PATHOGENIC_SIGNIFICANCE)) & F.col("patient_id").isNotNull()
    ).join(tracked, "gene", "inner")
    return hits.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("gene")).alias("pathogenic_genes"),
        F.count("variant_id").alias("variant_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("associated_cancers")))).alias("associated_cancers"),
    )


def combined_risk_patients(diabetes: DataFrame, oncology: DataFrame) -> DataFrame:
    """Patients in both cohorts with both sets of evidence."""
    return diabetes.join(oncology, "patient_id", "inner").select(
        "patient_id", "triggered_tests", "max_observed_value", "pathogenic_genes", "associated_cancers"
    )


def with_age(master: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Master rows with demographics and their age in years at `as_of`."""
    return master.where(F.col("has_patient_demographics")).withColumn(
        "age_years", age_in_years(F.col("date_of_birth"), as_of)
    )


def age_out_of_bounds(master: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    aged = with_age(master, as_of)
    return aged.where((F.col("age_years") < AGE_MIN_YEARS) | (F.col("age_years") > AGE_MAX_YEARS)).select(
        "patient_id", "date_of_birth", "age_years", "site"
    )


def discharge_before_admission(master: DataFrame) -> DataFrame:
    return master.where(
        F.col("has_patient_demographics") & (F.col("discharge_date") < F.col("admission_date"))
    ).select("patient_id", "admission_date", "discharge_date", "site")


def flagged_records(
    ages: DataFrame, stays: DataFrame, negatives: DataFrame, criticals: DataFrame
) -> DataFrame:
    """Distinct (record_id, record_type) over the four rules."""
    patient = F.lit("patient").alias("record_type")
    lab = F.lit("lab").alias("record_type")
    return (
        ages.select(F.col("patient_id").alias("record_id"), patient)
        .unionByName(stays.select(F.col("patient_id").alias("record_id"), patient))
        .unionByName(negatives.select(F.col("lab_result_id").alias("record_id"), lab))
        .unionByName(criticals.select(F.col("lab_result_id").alias("record_id"), lab))
        .distinct()
    )


def anomaly_summary(
    ages: DataFrame, stays: DataFrame, negatives: DataFrame, criticals: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Each rule with its description and hit count, plus the distinct flagged total."""
    descriptions = dict(ANOMALY_RULES)
    frames = {
        "age_out_of_bounds": ages,
        "discharge_before_admission": stays,
        "negative_lab_value": negatives,
        "lab_outside_critical_bounds": criticals,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("rule_name"), F.lit(descriptions[name]).alias("description"), "record_count"
        )
        for name, df in frames.items()
    ]
    parts.append(
        flagged.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit("total_flagged_records").alias("rule_name"),
            F.lit("Distinct records flagged by any rule.").alias("description"),
            "record_count",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def patient_risk_flags(
    master: DataFrame,
    diabetes: DataFrame,
    oncology: DataFrame,
    ages: DataFrame,
    stays: DataFrame,
    negatives: DataFrame,
    criticals: DataFrame,
) -> DataFrame:
    """One row per master patient: cohort membership and anomaly counts, never NULL."""
    lab_flags = (
        negatives.select("lab_result_id", "patient_id")
        .unionByName(criticals.select("lab_result_id", "patient_id"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count_distinct("lab_result_id").alias("lab_flags"))
    )
    patient_flags = (
        ages.select("patient_id", F.lit(1).alias("f"))
        .unionByName(stays.select("patient_id", F.lit(1).alias("f")))
        .groupBy("patient_id")
        .agg(F.sum("f").cast("int").alias("patient_flags"))
    )
    return (
        master.select("patient_id")
        .join(diabetes.select("patient_id", F.lit(True).alias("diabetes_risk")), "patient_id", "left")
        .join(oncology.select("patient_id", F.lit(True).alias("oncology_risk")), "patient_id", "left")
        .join(patient_flags, "patient_id", "left")
        .join(lab_flags, "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce(F.col("diabetes_risk"), F.lit(False)).alias("diabetes_risk"),
            F.coalesce(F.col("oncology_risk"), F.lit(False)).alias("oncology_risk"),
            F.coalesce(F.col("patient_flags"), F.lit(0)).alias("patient_flags"),
            F.coalesce(F.col("lab_flags"), F.lit(0)).cast("bigint").alias("lab_flags"),
        )
    )
