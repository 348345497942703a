"""Per-patient roll-ups and the one-row-per-patient master table.

Every roll-up is one `groupBy("patient_id")`, so Spark pre-aggregates on the map side
(a patient with a tenth of all lab rows reaches the reducers as one partial row per
task). Record ids are unique in the cleaned tables, so "distinct non-null ids" is the
plain count of non-null ids, which avoids a distinct-aggregation rewrite. The master is
a spine of ids left-joined to the patients and to the four roll-ups; all sides come out
of aggregations on `patient_id`, so the joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.functions.values import pipe_join_distinct
from clinical_lake.operators.survivorship import null_count
from clinical_lake.settings import PATHOGENIC_SIGNIFICANCE, PATIENT_COLUMNS

LAB_ROLLUP_COLUMNS = ["lab_result_count", "distinct_lab_tests", "avg_lab_value", "latest_lab_date", "lab_sites"]
DIAGNOSIS_ROLLUP_COLUMNS = ["diagnosis_count", "primary_diagnosis_count", "latest_diagnosis_date", "diagnosis_codes"]
MEDICATION_ROLLUP_COLUMNS = ["medication_count", "active_medication_count", "latest_medication_start_date", "medications"]
VARIANT_ROLLUP_COLUMNS = ["reliable_variant_count", "pathogenic_variant_count", "latest_genomics_sample_date", "genes_detected"]

MASTER_COLUMNS = (
    list(PATIENT_COLUMNS)
    + LAB_ROLLUP_COLUMNS
    + DIAGNOSIS_ROLLUP_COLUMNS
    + MEDICATION_ROLLUP_COLUMNS
    + VARIANT_ROLLUP_COLUMNS
    + ["has_patient_demographics"]
)


def lab_rollup(labs: DataFrame) -> DataFrame:
    """Per patient: result count, distinct tests, mean value, latest date, sites."""
    return labs.groupBy("patient_id").agg(
        F.count("lab_result_id").alias("lab_result_count"),
        F.size(F.collect_set("test_name")).cast("bigint").alias("distinct_lab_tests"),
        F.avg("test_value").alias("avg_lab_value"),
        F.max("collection_date").alias("latest_lab_date"),
        pipe_join_distinct(F.collect_set("site")).alias("lab_sites"),
    )


def diagnosis_rollup(diagnoses: DataFrame) -> DataFrame:
    """Per patient: diagnosis count, primary count, latest date, codes."""
    return diagnoses.groupBy("patient_id").agg(
        F.count("diagnosis_id").alias("diagnosis_count"),
        F.count_if(F.coalesce(F.col("is_primary"), F.lit(False))).alias("primary_diagnosis_count"),
        F.max("diagnosis_date").alias("latest_diagnosis_date"),
        pipe_join_distinct(F.collect_set("icd10_code")).alias("diagnosis_codes"),
    )


def medication_rollup(medications: DataFrame) -> DataFrame:
    """Per patient: order count, active count, latest start, medication names."""
    return medications.groupBy("patient_id").agg(
        F.count("medication_id").alias("medication_count"),
        F.count_if(F.coalesce(F.col("status") == "active", F.lit(False))).alias("active_medication_count"),
        F.max("start_date").alias("latest_medication_start_date"),
        pipe_join_distinct(F.collect_set("medication_name")).alias("medications"),
    )


def variant_rollup(variants: DataFrame) -> DataFrame:
    """Per patient over reliable calls: count, pathogenic count, latest sample, genes."""
    pathogenic = F.col("clinical_significance").isin(list(PATHOGENIC_SIGNIFICANCE))
    return variants.groupBy("patient_id").agg(
        F.count("variant_id").alias("reliable_variant_count"),
        F.count_if(F.coalesce(pathogenic, F.lit(False))).alias("pathogenic_variant_count"),
        F.max("sample_date").alias("latest_genomics_sample_date"),
        pipe_join_distinct(F.collect_set("gene")).alias("genes_detected"),
    )


def master_ids(*tables: DataFrame) -> DataFrame:
    """The patient ids that the master has, without its other columns."""
    ids = None
    for t in tables:
        own = t.where(F.col("patient_id").isNotNull()).select("patient_id")
        ids = own if ids is None else ids.unionByName(own)
    return ids.distinct()


def patient_master(
    patients: DataFrame,
    labs: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """One row per non-null patient id seen in any of the five tables.

    The patients table and the four roll-ups each hold at most one row per id; they are
    stacked into one wide frame (each row filling only its own columns) and collapsed
    with one `groupBy("patient_id")`, where every column has at most one non-null
    candidate. Each input is computed once and only per-patient rows are shuffled. A
    patient without rows in a domain gets NULL roll-up values for it, not zeros.
    """
    parts = [patients.select(*PATIENT_COLUMNS)] + [
        lab_rollup(labs),
        diagnosis_rollup(diagnoses),
        medication_rollup(medications),
        variant_rollup(variants),
    ]
    schema = {f.name: f.dataType for p in parts for f in p.schema.fields}
    value_columns = [c for c in MASTER_COLUMNS if c not in ("patient_id", "has_patient_demographics")]
    stacked = None
    for p in parts:
        own = set(p.columns)
        widened = p.where(F.col("patient_id").isNotNull()).select(
            "patient_id",
            *[(F.col(c) if c in own else F.lit(None).cast(schema[c])).alias(c) for c in value_columns],
        )
        stacked = widened if stacked is None else stacked.unionByName(widened)
    merged = stacked.groupBy("patient_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in value_columns])
    return merged.select(
        "patient_id",
        *value_columns,
        F.col("source_dataset").isNotNull().alias("has_patient_demographics"),
    )


def master_audit(master: DataFrame) -> DataFrame:
    """Audit of the master: row count, null cells over all columns, ids without demographics."""
    agg = master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(null_count(MASTER_COLUMNS)), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(~F.col("has_patient_demographics")).alias("patients_without_demographics"),
    )
    return agg.select(
        F.lit("patient_master").alias("dataset"),
        F.col("rows").alias("rows_in"),
        F.col("rows").alias("rows_out"),
        F.lit(0).cast("bigint").alias("duplicates"),
        "nulls",
        "patients_without_demographics",
    )


def orphan_patient_ids(master: DataFrame) -> DataFrame:
    """Master ids without demographics, with the clinical domains they occur in."""
    domains = F.array(
        F.when(F.col("lab_result_count").isNotNull(), F.lit("labs")),
        F.when(F.col("diagnosis_count").isNotNull(), F.lit("diagnoses")),
        F.when(F.col("medication_count").isNotNull(), F.lit("medications")),
        F.when(F.col("reliable_variant_count").isNotNull(), F.lit("variants")),
    )
    return master.where(~F.col("has_patient_demographics")).select(
        "patient_id", F.filter(domains, lambda d: d.isNotNull()).alias("domains")
    )


def cross_site_patients(alpha: DataFrame, beta: DataFrame, unified: DataFrame) -> DataFrame:
    """Ids recorded at both sites: each site's filled cells, the unification winner,
    and whether the birth dates agree."""
    cols = list(PATIENT_COLUMNS)

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(F.col("patient_id").isNotNull()).select(
            "patient_id",
            (F.lit(len(cols)) - null_count(cols)).cast("int").alias(f"{prefix}_filled"),
            F.col("date_of_birth").alias(f"{prefix}_dob"),
        )

    both = side(alpha, "alpha").join(side(beta, "beta"), "patient_id", "inner")
    winners = unified.select("patient_id", F.col("source_dataset").alias("winner"))
    return both.join(winners, "patient_id", "left").select(
        "patient_id",
        "alpha_filled",
        "beta_filled",
        "winner",
        F.coalesce(F.col("alpha_dob") == F.col("beta_dob"), F.lit(False)).alias("same_birth_date"),
    )
