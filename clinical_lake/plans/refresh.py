"""Full refresh of the lake and the analytics it publishes.

The refresh lands the raw feeds, writes the seven refined tables (each with its audit),
unifies patients, builds the master from the refined tables read back (which cuts the
lineage and avoids cleaning twice), writes the quality report, publishes the analytics
and catalogues the raw and refined zones, with one as-of date and one processing time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clinical_lake.operators.materialize import materialize
from clinical_lake.plans import charts, coding, master, risk, stats
from clinical_lake.plans import cleaning as C
from clinical_lake.plans import lake as L
from clinical_lake.plans.tables import ClinicalTables
from clinical_lake.settings import DEFAULT_AS_OF
from clinical_lake.sources import feeds as S
from clinical_lake.sources import files as FS

REFINED_TABLES = (
    "patients",
    "lab_results",
    "diagnoses",
    "medications",
    "genomics_variants",
    "clinical_notes_metadata",
    "patient_master",
)


def land_raw(spark: SparkSession, source_dir: str, zones: L.LakeZones) -> DataFrame:
    """Land the seven feeds into the raw zone; already landed feeds are skipped."""
    found = {name: S.find_table(spark, source_dir, name) for name in S.FEEDS}
    # Parquet keeps every column it has; text formats get their types from the declared schema.
    read = lambda name, at: S.read_table(spark, at, None if at.fmt == "parquet" else S.RAW_SCHEMAS[name])
    return FS.land_tables(spark, {name: (at.path, read(name, at)) for name, at in found.items()}, zones.raw)


def write_manifest(spark: SparkSession, zone_root: str, processing_timestamp: dt.datetime) -> DataFrame:
    """Catalogue a zone's data files and write the catalogue into the zone root."""
    manifest = FS.zone_manifest(spark, zone_root, processing_timestamp.isoformat(sep=" "))
    manifest.write.mode("overwrite").json(f"{zone_root}/manifest.json")
    return spark.read.schema(manifest.schema).json(f"{zone_root}/manifest.json")


def refresh_refined(
    spark: SparkSession, source_dir: str, zones: L.LakeZones, processing_timestamp: dt.datetime
) -> list[dict]:
    """Write the seven refined tables, unified patients and the master; return the feed audits."""
    t = ClinicalTables(spark, source_dir)
    written = L.run_concurrently(
        {name: (lambda c=c: L.write_cleaned(spark, c, zones, processing_timestamp)) for name, c in t.cleaned.items()}
    )
    audits = [written[name] for name in t.cleaned]
    alpha = L.read_refined(spark, zones, "site_alpha_patients")
    beta = L.read_refined(spark, zones, "site_beta_patients")
    patients = L.write_unified(spark, alpha, beta, zones)
    built = master.patient_master(
        patients,
        L.read_refined(spark, zones, "lab_results"),
        L.read_refined(spark, zones, "diagnoses"),
        L.read_refined(spark, zones, "medications"),
        L.read_refined(spark, zones, "genomics_variants"),
    )
    L.write_sorted(built, f"{zones.refined}/patient_master", ["patient_id"])
    L.write_audit_frame(master.master_audit(L.read_refined(spark, zones, "patient_master")), zones, "patient_master")
    return audits


def analytics_tables(
    spark: SparkSession, zones: L.LakeZones, source_dir: str, as_of: dt.datetime
) -> dict[str, DataFrame]:
    """The published analytics, computed from the refined tables."""
    patients = L.read_refined(spark, zones, "patients")
    labs = L.read_refined(spark, zones, "lab_results")
    diagnoses = L.read_refined(spark, zones, "diagnoses")
    variants = L.read_refined(spark, zones, "genomics_variants")
    built = L.read_refined(spark, zones, "patient_master")
    lookups = ClinicalTables(spark, source_dir)
    ranges, genes, chapters = lookups.lab_ranges, lookups.genes, lookups.chapters
    hits = {
        "ages": risk.age_out_of_bounds(built, as_of),
        "stays": risk.discharge_before_admission(built),
        "negatives": risk.negative_lab_values(labs),
        "criticals": risk.critical_lab_values(labs, ranges),
    }
    # Each rule's few hits are published, flagged and counted: found once, not once per use.
    found = L.run_concurrently({name: (lambda h=h: materialize(h)) for name, h in hits.items()})
    ages, stays, negatives, criticals = (found[name] for name in hits)
    flagged = materialize(risk.flagged_records(ages, stays, negatives, criticals))
    lab_stats = stats.lab_statistics(labs, ranges)
    counts = stats.demographic_counts(built)
    mapped = coding.map_icd_chapters(diagnoses, chapters)
    return {
        "demographics_summary": stats.demographics_summary(built, as_of),
        "demographic_counts": counts,
        "site_share": stats.site_share(counts),
        "lab_statistics": lab_stats,
        "lab_box_summary": charts.lab_box_summary(lab_stats),
        "chapter_distribution": coding.chapter_distribution(mapped),
        "patient_chapters": coding.patient_chapters(mapped),
        "diabetes_risk_cohort": risk.diabetes_risk_cohort(labs, ranges),
        "oncology_risk_cohort": risk.oncology_risk_cohort(variants, genes),
        "age_out_of_bounds": ages,
        "discharge_before_admission": stays,
        "negative_lab_values": negatives,
        "critical_lab_values": criticals,
        "flagged_records": flagged,
        "anomaly_summary": risk.anomaly_summary(ages, stays, negatives, criticals, flagged),
        "source_row_counts": stats.source_row_counts(patients, built, labs, diagnoses, variants),
    }


def publish_chart_tables(spark: SparkSession, t: ClinicalTables, zones: L.LakeZones, as_of: dt.datetime) -> DataFrame:
    """Write the tables behind all charts as one bundle; one row per table with its stored row count."""
    people = t.patients.where("patient_id IS NOT NULL").withColumn("has_patient_demographics", F.lit(True))
    tables = {
        "age_histogram": lambda: charts.age_histogram(people, as_of),
        "chapter_distribution": lambda: coding.chapter_distribution(coding.map_icd_chapters(t.diagnoses, t.chapters)),
        "lab_box_summary": lambda: charts.lab_box_summary(stats.lab_statistics(t.labs, t.lab_ranges)),
        "variant_quality_points": lambda: charts.variant_quality_points(t.variants),
        "site_share": lambda: stats.site_share(stats.demographic_counts(people)),
        "age_lab_correlation": lambda: charts.age_lab_correlation(people, stats.lab_pivot(t.labs), as_of),
    }

    def write(name: str, table: Callable[[], DataFrame]) -> int:
        path = f"{zones.consumption}/charts/{name}"
        table().write.parquet(path)
        return spark.read.parquet(path).count()

    counts = L.run_concurrently({name: (lambda n=name, f=table: write(n, f)) for name, table in tables.items()})
    L.release(spark, zones, "chart_tables")
    return spark.createDataFrame([(name, counts[name]) for name in tables], "chart_table string, row_count bigint")


def publish(
    spark: SparkSession, zones: L.LakeZones, source_dir: str, generated_at: dt.datetime, as_of: dt.datetime
) -> DataFrame:
    """Write every analytics table with its generation time; return (table, rows, time)."""
    def write(name: str, df: DataFrame) -> int:
        obs = Observation(f"published_{name}")
        df.withColumn("generated_at", F.lit(generated_at).cast("timestamp")).observe(
            obs, F.count(F.lit(1)).alias("n")
        ).write.mode("overwrite").parquet(f"{zones.consumption}/analytics/{name}")
        return int(obs.get["n"])

    tables = analytics_tables(spark, zones, source_dir, as_of)
    counts = L.run_concurrently({name: (lambda n=name, d=frame: write(n, d)) for name, frame in tables.items()})
    return spark.createDataFrame(
        [(name, counts[name], generated_at) for name in tables],
        "table_name string, row_count bigint, generated_at timestamp",
    )


def lake_refresh(
    spark: SparkSession, source_dir: str, zones: L.LakeZones, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the whole refresh and return the row count of every refined table written."""
    processing_timestamp = L.utc_now()
    land_raw(spark, source_dir, zones)
    audits = refresh_refined(spark, source_dir, zones, processing_timestamp)
    report = L.quality_report_frame(L.audit_frame(spark, audits))
    L.write_quality_report(report, zones, processing_timestamp)
    publish(spark, zones, source_dir, processing_timestamp, as_of)
    L.run_concurrently(
        {
            "raw": lambda: write_manifest(spark, zones.raw, processing_timestamp),
            "refined": lambda: write_manifest(spark, zones.refined, processing_timestamp),
        }
    )
    L.release(spark, zones, "lake")
    parts = [
        L.read_refined(spark, zones, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in REFINED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
