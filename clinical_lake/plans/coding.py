"""ICD-10 chapter mapping and the diagnosis counts built on it.

A diagnosis code maps to a chapter through its category: the first three letters and
digits of the upper-cased code, valid only as one letter and two digits. Chapters are
inclusive category ranges; the last matching range in file order wins. A range whose
bounds are not letter-plus-two-digits (such as O00-O9A) covers nothing.

The range join is rewritten as an equi-join: the category domain has 26 x 100 = 2,600
values, so the ranges are expanded to one row per category (at most 2,600 rows, the
winning chapter already chosen) and broadcast. No nested-loop join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clinical_lake.functions.values import ICD_CATEGORY, icd_category
from clinical_lake.operators.lookup import bounded_broadcast
from clinical_lake.sources.feeds import ORDINAL_FILE, ORDINAL_ROW

UNMAPPED = "Unmapped"


def _category_index(cat: Column) -> Column:
    """Letter-plus-two-digits category to 0..2599 in text order."""
    return (F.ascii(F.substring(cat, 1, 1)) - F.lit(65)) * 100 + F.substring(cat, 2, 2).cast("int")


def _category_text(idx: Column) -> Column:
    return F.concat(F.char(F.floor(idx / 100) + 65), F.lpad((idx % 100).cast("string"), 2, "0"))


def chapter_lookup(chapters: DataFrame) -> DataFrame:
    """One row per category covered by some chapter: (icd_category, chapter_name)."""
    bounds = F.split(F.col("code_range"), "-")
    start = F.upper(F.trim(bounds.getItem(0)))
    end = F.upper(F.trim(bounds.getItem(1)))
    ordinal = F.struct(F.col(ORDINAL_FILE), F.col(ORDINAL_ROW)) if ORDINAL_FILE in chapters.columns else F.monotonically_increasing_id()
    ranges = chapters.select(
        start.alias("start"), end.alias("end"), "chapter_name", ordinal.alias("ord")
    ).where(F.col("start").rlike(ICD_CATEGORY) & F.col("end").rlike(ICD_CATEGORY))
    expanded = ranges.select(
        "chapter_name",
        "ord",
        F.explode(
            F.when(
                _category_index(F.col("start")) <= _category_index(F.col("end")),
                F.sequence(_category_index(F.col("start")), _category_index(F.col("end"))),
            ).otherwise(F.array().cast("array<int>"))
        ).alias("idx"),
    )
    return expanded.groupBy("idx").agg(F.max_by("chapter_name", "ord").alias("chapter_name")).select(
        _category_text(F.col("idx")).alias("icd_category"), "chapter_name"
    )


def map_icd_chapters(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Every diagnosis with its category and chapter ('Unmapped' when none)."""
    lookup = bounded_broadcast(chapter_lookup(chapters))  # at most 2,600 rows
    with_cat = diagnoses.select(
        "diagnosis_id", "patient_id", "icd10_code", icd_category(F.col("icd10_code")).alias("icd_category")
    )
    return with_cat.join(lookup, "icd_category", "left").select(
        "diagnosis_id",
        "patient_id",
        "icd10_code",
        "icd_category",
        F.coalesce(F.col("chapter_name"), F.lit(UNMAPPED)).alias("chapter_name"),
    )


def chapter_distribution(mapped: DataFrame) -> DataFrame:
    """Diagnoses per chapter, ranked by count (ties by name).

    The ranking window runs over the aggregated rows, one per chapter (22 at most).
    """
    counts = mapped.groupBy("chapter_name").agg(F.count(F.lit(1)).alias("diagnosis_count"))
    order = Window.orderBy(F.desc("diagnosis_count"), F.asc("chapter_name"))
    return counts.select("chapter_name", "diagnosis_count", F.row_number().over(order).alias("rank"))


def patient_chapters(mapped: DataFrame) -> DataFrame:
    """Sorted distinct chapters per patient (NULL id is one row)."""
    return mapped.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("chapter_name")).alias("chapters")
    ).select("patient_id", "chapters", F.size("chapters").alias("chapter_count"))


def chapter_by_site(mapped: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnoses and distinct patients per patient site and chapter."""
    sites = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "site")
    joined = mapped.join(sites, "patient_id", "left")
    return joined.groupBy(F.coalesce(F.col("site"), F.lit("Unknown")).alias("site"), "chapter_name").agg(
        F.count(F.lit(1)).alias("diagnosis_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    )


def chapter_by_age_band(mapped: DataFrame, ages: DataFrame) -> DataFrame:
    """Diagnoses per decade of patient age and chapter, with the chapter's share of the decade.

    A null decade holds the diagnoses of patients whose age is unknown. The shares' window runs over
    the counted rows, one per decade and chapter.
    """
    bands = ages.where("patient_id IS NOT NULL").select("patient_id", (F.floor(F.col("age_years") / 10) * 10).cast("int").alias("age_band"))
    counts = mapped.join(bands, "patient_id", "left").groupBy("age_band", "chapter_name").agg(
        F.count(F.lit(1)).alias("diagnosis_count"), F.count_distinct("patient_id").alias("patient_count")
    )
    of_band = F.sum("diagnosis_count").over(Window.partitionBy("age_band"))
    return counts.withColumn("band_share", F.col("diagnosis_count") / of_band)


def top_diagnosis_categories(mapped: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent valid categories with their counts.

    The category domain is bounded (2,600 values), so the counts are exact: each map
    task pre-aggregates to at most 2,600 rows, which is cheaper than any sketch.
    """
    counts = mapped.where(F.col("icd_category").isNotNull()).groupBy("icd_category").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    return counts.orderBy(F.desc("approx_count"), F.asc("icd_category")).limit(k)
