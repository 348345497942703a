"""Tables behind the lake's charts: age histogram, box summaries, variant quality points
and the age-to-lab correlation matrix. Drawing is left to whatever reads them."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.plans.risk import with_age
from clinical_lake.settings import AGE_HISTOGRAM_BINS, DEFAULT_AS_OF, KEY_LAB_TESTS


def age_histogram(master: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, bins: int = AGE_HISTOGRAM_BINS) -> DataFrame:
    """Equal-width age bins from the smallest to the largest age; the last bin is closed.

    The two range ends are one aggregate collected to the driver (two numbers); the
    binning itself is a per-row expression and a `groupBy` with at most `bins` groups.
    """
    spark = master.sparkSession
    ages = with_age(master, as_of).where(F.col("age_years").isNotNull()).select("age_years")
    lo, hi = ages.agg(F.min("age_years"), F.max("age_years")).first()
    schema = "bin int, bin_low double, bin_high double, patient_count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    age = F.col("age_years")
    guess = F.floor((age - F.lit(lo)) / F.lit(width)).cast("int") + 1

    def low_edge(k):
        return F.lit(lo) + (k - 1) * F.lit(width)

    # Correct a floating-point guess by one bin so that bin k is exactly [low(k), low(k+1)).
    k = (
        F.when(age < low_edge(guess), guess - 1)
        .when(age >= low_edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    k = F.least(F.greatest(k, F.lit(1)), F.lit(bins))
    counts = ages.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("patient_count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
        F.coalesce(F.col("patient_count"), F.lit(0)).cast("bigint").alias("patient_count"),
    )


def lab_box_summary(lab_stats: DataFrame, tests: tuple[str, ...] = KEY_LAB_TESTS) -> DataFrame:
    """Five points per key test from the rounded lab statistics (not true quartiles)."""
    return lab_stats.where(F.col("test_name").isin(list(tests))).select(
        "test_name",
        F.col("percentile_10").alias("low"),
        ((F.col("percentile_10") + F.col("median")) / 2).alias("lower_mid"),
        "median",
        ((F.col("median") + F.col("percentile_90")) / 2).alias("upper_mid"),
        F.col("percentile_90").alias("high"),
    )


def variant_quality_points(variants: DataFrame) -> DataFrame:
    """Depth and frequency of reliable calls; pathogenic when the text contains it in any case."""
    loose = F.coalesce(F.lower(F.col("clinical_significance")).contains("pathogenic"), F.lit(False))
    return variants.where(F.col("read_depth").isNotNull() & F.col("allele_frequency").isNotNull()).select(
        "variant_id", "read_depth", "allele_frequency", loose.alias("is_pathogenic")
    )


def age_lab_correlation(master: DataFrame, pivot: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pairwise-complete Pearson correlation of age and the six key test means.

    One aggregation computes co-moments for every unordered pair (`regr_sxx`, `regr_syy`,
    `regr_sxy` use only rows where both values exist); the matrix rows are then
    unpivoted. A constant variable or fewer than two rows gives NULL, not an error.
    """
    names = ["age_years"] + [t.lower() for t in KEY_LAB_TESTS]
    aged = with_age(master, as_of).where(F.col("age_years").isNotNull()).select("patient_id", "age_years")
    data = aged.join(pivot, "patient_id", "inner")
    aggs = [F.count(n).alias(f"n__{n}") for n in names]
    pairs = list(itertools.combinations_with_replacement(range(len(names)), 2))
    for i, j in pairs:
        x, y = F.col(names[i]), F.col(names[j])
        aggs += [
            F.regr_count(y, x).alias(f"c__{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx__{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy__{i}_{j}"),
            F.regr_sxy(y, x).alias(f"sxy__{i}_{j}"),
        ]
    moments = data.agg(*aggs)
    present = F.lit(0)
    for n in names:
        present = present + (F.col(f"n__{n}") > 0).cast("int")
    rows = []
    for i, j in pairs:
        c, sxx, syy, sxy = (F.col(f"{p}__{i}_{j}") for p in ("c", "sxx", "syy", "sxy"))
        usable = (c >= 2) & (sxx > 0) & (syy > 0)
        if i == j:
            r = F.when(usable, F.lit(1.0))
        else:
            r = F.when(usable, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        keep = (F.col(f"n__{names[i]}") > 0) & (F.col(f"n__{names[j]}") > 0)
        rows.append(F.struct(F.lit(names[i]).alias("x"), F.lit(names[j]).alias("y"), r.alias("r"), keep.alias("keep")))
        if i != j:
            rows.append(F.struct(F.lit(names[j]).alias("x"), F.lit(names[i]).alias("y"), r.alias("r"), keep.alias("keep")))
    exploded = moments.select(present.alias("present"), F.explode(F.array(*rows)).alias("m"))
    return exploded.where((F.col("present") >= 2) & F.col("m.keep")).select("m.x", "m.y", "m.r")
