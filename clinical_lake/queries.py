"""The lake's queries, one function per query, each taking (spark, source_dir).

`source_dir` holds the raw feeds and lookups (`<name>.parquet`). Queries that only read
return a lazy DataFrame. Jobs that keep results (refined tables, audits, reports,
manifests) write below the lake root of the session (see `clinical_lake.session`) and
return what they wrote, read back from the lake.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinical_lake.operators.materialize import materialize
from clinical_lake.plans import associations, charts, coding, courses, ingest, master, profiling, release, risk, stats
from clinical_lake.plans import cleaning as C
from clinical_lake.plans import lake as L
from clinical_lake.plans import identity as ID
from clinical_lake.plans import refresh as R
from clinical_lake.plans.tables import ClinicalTables
from clinical_lake.session import lake_root, release_secret
from clinical_lake.sources import feeds as S
from clinical_lake.sources import files as FS
from clinical_lake.streaming import labs as ST


def _zones(spark: SparkSession) -> L.LakeZones:
    return L.LakeZones(lake_root(spark))


def _master(t: ClinicalTables) -> DataFrame:
    return t.master


def _shared(spark: SparkSession, source_dir: str, *tables: str) -> ClinicalTables:
    """Cleaned tables (the named ones, else all) for a query that reads them more than once: each is computed once."""
    t = ClinicalTables(spark, source_dir, reuse=True)
    return t.preload(tables) if tables else t.preload()


def _with_demographics(patients: DataFrame) -> DataFrame:
    """The master's rows with demographics: the unified patients that have an id."""
    return patients.where(F.col("patient_id").isNotNull()).withColumn("has_patient_demographics", F.lit(True))


def _demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _with_demographics(ClinicalTables(spark, source_dir).patients)


# Demographics and patients


def demographic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.demographic_counts(_demographics(spark, source_dir))


def site_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.site_share(demographic_counts(spark, source_dir))


def length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.length_of_stay(_demographics(spark, source_dir))


def cross_site_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _shared(spark, source_dir, "patients")
    return master.cross_site_patients(t.alpha.table, t.beta.table, t.patients)


def orphan_patient_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.orphan_patient_ids(_master(ClinicalTables(spark, source_dir)))


# Labs


def lab_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return stats.lab_statistics(t.labs, t.lab_ranges)


def lab_box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.lab_box_summary(lab_statistics(spark, source_dir))


def approx_lab_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return stats.approx_lab_quantiles(t.labs, t.lab_ranges)


def approx_distinct_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.approx_distinct_patients(ClinicalTables(spark, source_dir).labs)


def lab_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.lab_pivot(ClinicalTables(spark, source_dir).labs)


def lab_trend_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each patient's key lab values rise or fall over the years."""
    return stats.lab_trends(ClinicalTables(spark, source_dir).labs)


def monthly_lab_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return stats.monthly_lab_trends(t.labs, t.lab_ranges)


def latest_lab_per_patient_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.latest_lab_per_patient_test(ClinicalTables(spark, source_dir).labs)


def lab_unit_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return stats.lab_unit_consistency(t.labs, t.lab_ranges)


def physician_critical_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return stats.physician_critical_rates(t.labs, t.lab_ranges)


# Roll-ups and master


def lab_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.lab_rollup(ClinicalTables(spark, source_dir).labs)


def diagnosis_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.diagnosis_rollup(ClinicalTables(spark, source_dir).diagnoses)


def medication_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.medication_rollup(ClinicalTables(spark, source_dir).medications)


def variant_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.variant_rollup(ClinicalTables(spark, source_dir).variants)


def build_patient_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the master sorted by patient id, with its integration audit."""
    zones = _zones(spark)
    t = ClinicalTables(spark, source_dir, reuse=True).preload()
    t.reuse = False  # the master itself goes straight to its table
    L.write_sorted(_master(t), f"{zones.refined}/patient_master", ["patient_id"])
    stored = spark.read.parquet(f"{zones.refined}/patient_master")
    L.write_audit_frame(master.master_audit(stored), zones, "patient_master")
    return stored


def integration_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    unified = materialize(C.unified_rows(t.alpha.table, t.beta.table))  # the only table that is read twice
    built = master.patient_master(unified, t.labs, t.diagnoses, t.medications, t.variants)
    return C.unify_audit(unified).unionByName(master.master_audit(built))


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _shared(spark, source_dir)
    return stats.source_row_counts(t.patients, _master(t), t.labs, t.diagnoses, t.variants)


# Coding


def icd_chapter_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return coding.map_icd_chapters(t.diagnoses, t.chapters)


def chapter_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return coding.chapter_distribution(icd_chapter_mapping(spark, source_dir))


def patient_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    return coding.patient_chapters(icd_chapter_mapping(spark, source_dir))


def chapter_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return coding.chapter_by_site(coding.map_icd_chapters(t.diagnoses, t.chapters), t.patients)


def approx_top_diagnosis_codes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return coding.top_diagnosis_categories(icd_chapter_mapping(spark, source_dir), k)


# Risk and anomalies


def diabetes_risk_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return risk.diabetes_risk_cohort(t.labs, t.lab_ranges)


def oncology_risk_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return risk.oncology_risk_cohort(t.variants, t.genes)


def combined_risk_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return risk.combined_risk_patients(
        risk.diabetes_risk_cohort(t.labs, t.lab_ranges), risk.oncology_risk_cohort(t.variants, t.genes)
    )


def discharge_before_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.discharge_before_admission(_demographics(spark, source_dir))


def negative_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.negative_lab_values(ClinicalTables(spark, source_dir).labs)


def critical_lab_values(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ClinicalTables(spark, source_dir)
    return risk.critical_lab_values(t.labs, t.lab_ranges)


def _rule_hits(t: ClinicalTables, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    m = _with_demographics(t.patients)
    return (
        risk.age_out_of_bounds(m, as_of),
        risk.discharge_before_admission(m),
        risk.negative_lab_values(t.labs),
        risk.critical_lab_values(t.labs, t.lab_ranges),
    )


# Courses of care


def medication_lab_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """How key lab values differ shortly before and after patients start each drug."""
    t = ClinicalTables(spark, source_dir)
    return courses.medication_lab_response(t.medications, t.labs)


def critical_result_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether and how soon each critical lab result was followed by another test."""
    t = _shared(spark, source_dir, "labs")
    return courses.critical_result_follow_up(t.labs, t.lab_ranges)


def medication_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active medication orders of a patient that run at the same time."""
    return courses.medication_overlap(_shared(spark, source_dir, "medications").medications)


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's records of all clinical feeds, grouped into episodes of care."""
    dates = {
        "labs": "collection_date",
        "diagnoses": "diagnosis_date",
        "medications": "start_date",
        "variants": "sample_date",
        "notes": "note_date",
    }
    t = ClinicalTables(spark, source_dir, columns={name: ("patient_id", date) for name, date in dates.items()})
    return courses.care_episodes(
        {
            "lab_count": (t.labs, dates["labs"]),
            "diagnosis_count": (t.diagnoses, dates["diagnoses"]),
            "medication_count": (t.medications, dates["medications"]),
            "variant_count": (t.variants, dates["variants"]),
            "note_count": (t.notes, dates["notes"]),
        }
    )


def readmission_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between each discharge and the patient's next admission at either site."""
    t = ClinicalTables(spark, source_dir)
    # Stored first: Spark would push filters on parsed dates down into the cleaning and repeat it many times.
    visits = materialize(C.patient_visits(t.raw("site_alpha_patients"), t.raw("site_beta_patients")))
    return courses.readmission_intervals(visits)


# Associations and releases


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis categories that occur in the same patients, and how much more often than by chance."""
    return associations.comorbidity_pairs(icd_chapter_mapping(spark, source_dir))


def gene_chapter_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which tracked cancer genes and disease chapters occur together in patients."""
    t = _shared(spark, source_dir, "variants", "diagnoses")
    mapped = coding.map_icd_chapters(t.diagnoses, t.chapters)
    return associations.gene_chapter_association(t.variants, mapped, risk.oncology_risk_cohort(t.variants, t.genes))


# Chart tables


def variant_quality_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.variant_quality_points(ClinicalTables(spark, source_dir).variants)


# Raw-feed profiles


def _raws(t: ClinicalTables) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in S.FEEDS}


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_keys(_raws(ClinicalTables(spark, source_dir)))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_null_profile(_raws(ClinicalTables(spark, source_dir)))


def encoding_repair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.encoding_repair_counts(_raws(ClinicalTables(spark, source_dir)))


def date_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_shape_profile(_raws(ClinicalTables(spark, source_dir)))


def normalize_note_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.normalize_note_text(ClinicalTables(spark, source_dir).raw("diagnoses_icd10"))


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = []
    for name in S.FEEDS:
        schema = S.file_schema(spark, S.find_table(spark, source_dir, name))
        rows.extend((name, column, present) for column, present in S.check_required_columns(name, schema))
    return spark.createDataFrame(rows, "dataset string, column_name string, present boolean")


def schema_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = []
    for name in S.FEEDS + S.LOOKUPS:
        rows.extend(profiling.schema_rows(name, S.file_schema(spark, S.find_table(spark, source_dir, name))))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every table of a source folder, whatever formats it mixes, and count the cells of each column."""
    return ingest.reconcile_sources(spark, source_dir)


def file_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = [S.find_table(spark, source_dir, name).path for name in S.FEEDS + S.LOOKUPS]
    return FS.file_checksums(spark, paths)


# Cleaning jobs that write the refined zone


def _write_clean(spark: SparkSession, cleaned: C.Cleaned) -> DataFrame:
    zones = _zones(spark)
    L.write_cleaned(spark, cleaned, zones)
    return L.read_refined(spark, zones, L.REFINED_NAMES[cleaned.dataset])


def clean_alpha_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).alpha)


def clean_beta_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).beta)


def clean_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).lab_cleaned)


def clean_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).diagnosis_cleaned)


def clean_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).medication_cleaned)


def clean_genomics_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).variant_cleaned)


def clean_notes_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return _write_clean(spark, ClinicalTables(spark, source_dir).note_cleaned)


def rejected_variant_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the variant survivors that fail the reliable-call rule."""
    zones = _zones(spark)
    rejected = profiling.rejected_variant_calls(ClinicalTables(spark, source_dir).variant_cleaned.survivors)
    path = f"{zones.quarantine}/genomics_variants"
    L.write_sorted(rejected, path, ["variant_id"])
    return spark.read.parquet(path)


def unify_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the unified patients table sorted by id, with its integration audit."""
    t = ClinicalTables(spark, source_dir)
    return L.write_unified(spark, t.alpha.table, t.beta.table, _zones(spark))


def lab_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lab table by collection year, read it back and count each partition."""
    zones = _zones(spark)
    L.write_cleaned(spark, ClinicalTables(spark, source_dir).lab_cleaned, zones)
    stored = L.read_labs_partitioned(spark, f"{zones.refined}/lab_results")
    return stored.groupBy("collection_year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("collection_date").alias("min_date"),
        F.max("collection_date").alias("max_date"),
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit every feed's cleaning, write the report with the rule, and return its rows.

    The seven audits are independent one-row aggregations; they run side by side and
    only their rows (one per feed) come back to the driver.
    """
    zones = _zones(spark)
    t = ClinicalTables(spark, source_dir)
    rows = L.run_concurrently({name: (lambda c=c: c.audit().first()) for name, c in t.cleaned.items()})
    audits = spark.createDataFrame(
        [tuple(rows[name]) for name in t.cleaned],
        "dataset string, rows_in bigint, rows_out bigint, duplicates bigint, nulls bigint, encoding bigint",
    )
    L.write_quality_report(L.quality_report_frame(audits), zones, L.utc_now())
    return spark.read.json(f"{zones.consumption}/quality_report", schema=L.QUALITY_REPORT_SCHEMA).select(
        "dataset", "rows_in", "rows_out", "duplicates", "nulls", "encoding"
    )


# Lake-wide jobs


def land_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the seven raw feeds into the raw zone, skipping feeds already landed."""
    return R.land_raw(spark, source_dir, _zones(spark))


def zone_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue the raw zone (landing what is missing first) and write its manifest."""
    zones = _zones(spark)
    R.land_raw(spark, source_dir, zones)
    return R.write_manifest(spark, zones.raw, L.utc_now())


# Streams and incremental maintenance


def _run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job (its tables, staging, checkpoints)."""
    return f"{lake_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def _lab_feed(spark: SparkSession, source_dir: str) -> ST.FeedFiles:
    return ST.table_files(spark, source_dir, "site_gamma_lab_results")


def stream_lab_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the lab feed into the keyed lab table with cross-batch survivorship."""
    paths = ST.StreamPaths(_run_root(spark, "stream_lab_ingest"))
    return ST.stream_lab_ingest(spark, _lab_feed(spark, source_dir), paths)


def stream_critical_lab_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raise one alert per lab result whose first version breaks its critical bounds."""
    paths = ST.StreamPaths(_run_root(spark, "stream_critical_lab_alerts"))
    t = ClinicalTables(spark, source_dir)
    return ST.stream_critical_lab_alerts(
        spark, _lab_feed(spark, source_dir), t.lab_ranges, paths
    )


def stream_patient_lab_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep per-patient lab roll-ups current while the lab feed streams in."""
    paths = ST.StreamPaths(_run_root(spark, "stream_patient_lab_rollup"))
    return ST.stream_patient_lab_rollup(spark, _lab_feed(spark, source_dir), paths)


# Linkage and models


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ID.identity_clusters(ClinicalTables(spark, source_dir).patients)
