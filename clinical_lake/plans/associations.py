"""What occurs together in the same patients more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.operators.materialize import materialize
from clinical_lake.plans.coding import UNMAPPED


def comorbidity_pairs(mapped: DataFrame) -> DataFrame:
    """Pairs of diagnosis categories that share patients, with counts and lift.

    A patient's pairs come from their distinct categories, of which there are 2,600 at most, and
    are added up within each task before they are shuffled.
    """
    coded = mapped.dropna(subset=["patient_id", "icd_category"])
    patients = materialize(coded.groupBy("patient_id").agg(F.collect_set("icd_category").alias("categories")))
    single = patients.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    total = patients.count()
    first = patients.select("categories", F.explode("categories").alias("category_a"))
    pairs = first.select("category_a", F.explode(F.filter("categories", lambda c: c > F.col("category_a"))).alias("category_b"))
    counts = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("patient_count"))
    side = lambda s: single.select(F.col("category").alias(f"category_{s}"), F.col("n").alias(f"count_{s}"))
    lift = F.col("patient_count") * F.lit(float(total)) / (F.col("count_a").cast("double") * F.col("count_b"))
    return counts.join(side("a"), "category_a").join(side("b"), "category_b").select(
        "category_a", "category_b", "patient_count", "count_a", "count_b", lift.alias("lift")
    )


def gene_chapter_association(variants: DataFrame, mapped: DataFrame, oncology: DataFrame) -> DataFrame:
    """Four-field table, odds ratio and chi-square of every gene carried and disease chapter had.

    The population is the patients with both reliable calls and diagnoses. Each patient adds one to
    their genes, chapters and pairs of both; cells without any patient follow from the totals.
    """
    had = F.collect_set(F.when(F.col("chapter_name") != UNMAPPED, F.col("chapter_name"))).alias("chapters")
    chapters = mapped.where("patient_id IS NOT NULL").groupBy("patient_id").agg(had)
    population = variants.where("patient_id IS NOT NULL").select("patient_id").distinct().join(chapters, "patient_id")
    carried = oncology.select("patient_id", F.col("pathogenic_genes").alias("genes"))
    # A null beside the genes and chapters stands for "any", which gives the totals.
    any_of = lambda c: F.concat(F.coalesce(c, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    people = population.join(carried, "patient_id", "left").select(any_of(F.col("genes")).alias("genes"), any_of(F.col("chapters")).alias("chapters"))
    cells = people.select("chapters", F.explode("genes").alias("gene")).select("gene", F.explode("chapters").alias("chapter_name"))
    counts = materialize(cells.groupBy("gene", "chapter_name").agg(F.count(F.lit(1)).alias("n")))
    # One row per tracked gene, each with all chapters (22 at most) and the population's size.
    whole = Window.partitionBy()
    is_total = F.col("gene").isNull()
    totals = F.collect_list(F.when(is_total & F.col("chapter_name").isNotNull(), F.struct("chapter_name", F.col("n").alias("with_chapter"))))
    genes = counts.where("gene IS NULL OR chapter_name IS NULL").select(
        "gene", "chapter_name", F.col("n").alias("with_gene"), totals.over(whole).alias("chapters"),
        F.max(F.when(is_total & F.col("chapter_name").isNull(), F.col("n"))).over(whole).alias("people"),
    )
    grid = genes.where("gene IS NOT NULL").select("gene", "with_gene", "people", F.inline("chapters"))
    a, b = F.coalesce("n", F.lit(0)), F.col("with_gene") - F.coalesce("n", F.lit(0))
    cell = grid.join(counts.dropna(subset=["gene", "chapter_name"]), ["gene", "chapter_name"], "left").select(
        "gene", "chapter_name", "people", a.alias("both_count"), b.alias("gene_only_count"),
        (F.col("with_chapter") - a).alias("chapter_only_count"), (F.col("people") - F.col("with_chapter") - b).alias("neither_count"),
    )
    a, b, c, d, n = (F.col(x).cast("double") for x in ("both_count", "gene_only_count", "chapter_only_count", "neither_count", "people"))
    divisor = (a + b) * (c + d) * (a + c) * (b + d)
    return cell.select(
        "gene", "chapter_name", "both_count", "gene_only_count", "chapter_only_count", "neither_count",
        ((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))).alias("odds_ratio"),
        F.when(divisor != 0, n * (a * d - b * c) * (a * d - b * c) / F.nullif(divisor, F.lit(0.0))).alias("chi_square"),
    )
