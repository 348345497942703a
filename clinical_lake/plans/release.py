"""Release of patient data for research, without identifiers and without rare combinations."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.functions.values import age_in_years
from clinical_lake.settings import DEFAULT_AS_OF

COUNTS = ("lab_result_count", "diagnosis_count", "medication_count", "reliable_variant_count")


def pseudonym(patient_id: Column, secret: bytes) -> Column:
    """Keyed digest of an id: stable for one secret, and not to be guessed without it.

    It runs in Python so that the secret stays out of query plans, which Spark writes to its logs.
    """

    @F.pandas_udf(T.StringType())
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest())

    return digest(patient_id)


def _at_least(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Adds `frequent`: whether at least `k` rows share the keys; nulls are equal. Groups are few, rows are not moved for them."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).toDF(*[f"__{c}" for c in keys], "size")
    same = [df[c].eqNullSafe(sizes[f"__{c}"]) for c in keys]
    return df.join(sizes, same).withColumn("frequent", F.col("size") >= k).drop("size", *[f"__{c}" for c in keys])


def deidentify(master: DataFrame, chapters: DataFrame, secret: bytes, k: int = 5, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Patients by age band, sex and site, such that at least `k` share every combination.

    Patients in a rarer combination lose their site; those who then still stand out by age band and
    sex among the ones without a site are left out. `master` is read twice: pass a stored table.
    """
    age = age_in_years(F.col("date_of_birth"), as_of)
    people = master.where("has_patient_demographics").select(
        "patient_id", (F.floor(age / 10) * 10).cast("int").alias("age_band"), "sex", F.coalesce("site", F.lit("Unknown")).alias("site"), *COUNTS
    )
    sited = _at_least(people, ["age_band", "sex", "site"], k)
    masked = sited.withColumn("site", F.when(F.col("frequent"), F.col("site"))).drop("frequent")
    kept = _at_least(masked, ["age_band", "sex", "site"], k).where("frequent")
    told = chapters.where("patient_id IS NOT NULL").select("patient_id", "chapters")
    return kept.join(told, "patient_id", "left").select(
        pseudonym(F.col("patient_id"), secret).alias("research_id"), "age_band", "sex", "site", "chapters", *COUNTS
    )
