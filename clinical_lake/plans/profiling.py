"""Profiles of the raw feeds: duplicate keys, null cells, encoding repairs, date shapes,
schema checks and rejected variant calls. They explain what the cleaners will do and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinical_lake.functions.dates import DASH_DAY_FIRST, MONTH_FIRST, DateRules, date_shape, parse_date
from clinical_lake.functions.text import clean_text_columns, string_columns
from clinical_lake.plans.cleaning import RELIABLE, flatten_beta_patients, null_tokens_for, rejection_reasons
from clinical_lake.sources.feeds import ORDINAL_COLUMNS, RAW_KEYS, drop_ordinal


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(raws: dict[str, DataFrame]) -> DataFrame:
    """Keys held by two or more raw rows, with row count and distinct raw row versions.

    The key is text-cleaned first; the versions compare the exact raw values of all
    columns. Grouping by (key, version) first keeps a hot key's work spread out.
    """
    frames = []
    for dataset, raw in raws.items():
        raw = drop_ordinal(raw)
        key = RAW_KEYS[dataset]
        version = F.struct(*[F.col(c) for c in raw.columns])
        with_key = raw.select(F.col(key).alias("__raw_key"), version.alias("__version"))
        cleaned = clean_text_columns(with_key, ["__raw_key"], null_tokens_for(dataset))
        per_version = cleaned.groupBy(F.col("__raw_key").alias("key_value"), "__version").agg(
            F.count(F.lit(1)).alias("n")
        )
        per_key = per_version.groupBy("key_value").agg(
            F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions")
        )
        frames.append(
            per_key.where(F.col("row_count") >= 2).select(
                F.lit(dataset).alias("dataset"), "key_value", "row_count", "distinct_versions"
            )
        )
    return _union(frames)


def column_null_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed and top-level column: raw NULL cells and NULL cells after text cleaning."""
    frames = []
    for dataset, raw in raws.items():
        raw = drop_ordinal(raw)
        text = string_columns(raw)
        renamed = raw.select(*[F.col(c).alias(f"__raw__{c}") for c in raw.columns], *[F.col(c) for c in text])
        cleaned = clean_text_columns(renamed, text, null_tokens_for(dataset))
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in raw.columns:
            raw_col = F.col(f"__raw__{c}")
            aggs.append(F.count_if(raw_col.isNull()).alias(f"r__{c}"))
            if c in text:
                after = F.col(c).isNull()
            elif isinstance(raw.schema[c].dataType, (T.DoubleType, T.FloatType)):
                after = raw_col.isNull() | F.isnan(raw_col)
            else:
                after = raw_col.isNull()
            aggs.append(F.count_if(after).alias(f"c__{c}"))
        counts = cleaned.agg(*aggs)
        rows = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"r__{c}").alias("raw_nulls"), F.col(f"c__{c}").alias("cleaned_nulls"))
                for c in raw.columns
            ]
        )
        frames.append(
            counts.select(F.lit(dataset).alias("dataset"), F.col("__rows").alias("row_count"), F.explode(rows).alias("p")).select(
                "dataset", "p.column_name", "row_count", "p.raw_nulls", "p.cleaned_nulls"
            )
        )
    return _union(frames)


def _text_view(raw: DataFrame, dataset: str) -> DataFrame:
    """The feed's text columns as the cleaner sees them (site Beta flattened)."""
    if dataset == "site_beta_patients":
        return drop_ordinal(flatten_beta_patients(raw))
    return drop_ordinal(raw)


def encoding_repair_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed and text column, how many cells the mojibake repair changed."""
    frames = []
    for dataset, raw in raws.items():
        view = _text_view(raw, dataset)
        text = string_columns(view)
        flagged = clean_text_columns(view, text, null_tokens_for(dataset), fix_flag_prefix="__fixed__")
        counts = flagged.agg(*[F.count_if(F.col(f"__fixed__{c}")).alias(c) for c in text])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("repaired_cells")) for c in text])
        frames.append(
            counts.select(F.explode(rows).alias("p"))
            .select(F.lit(dataset).alias("dataset"), "p.column_name", "p.repaired_cells")
            .where(F.col("repaired_cells") > 0)
        )
    return _union(frames)


# Raw date columns per feed and the parsing rules their cleaner applies.
DATE_COLUMNS: dict[str, dict[str, DateRules]] = {
    "site_alpha_patients": {"date_of_birth": MONTH_FIRST, "admission_dt": MONTH_FIRST, "discharge_dt": MONTH_FIRST},
    "site_beta_patients": {
        "birthDate": MONTH_FIRST,
        "encounter.admissionDate": DASH_DAY_FIRST,
        "encounter.dischargeDate": DASH_DAY_FIRST,
    },
    "site_gamma_lab_results": {"collection_date": MONTH_FIRST},
    "diagnoses_icd10": {"diagnosis_date": MONTH_FIRST},
    "medications_log": {"start_date": MONTH_FIRST, "end_date": MONTH_FIRST},
    "genomics_variants": {"sample_date": MONTH_FIRST},
    "clinical_notes_metadata": {"note_date": MONTH_FIRST},
}


def date_shape_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Per feed, raw date column and text shape: values and how many parse."""
    frames = []
    for dataset, raw in raws.items():
        columns = DATE_COLUMNS[dataset]
        names = [f"d{i}" for i in range(len(columns))]
        view = raw.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
        cleaned = clean_text_columns(view, names, null_tokens_for(dataset))
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    date_shape(F.col(n)).alias("shape"),
                    parse_date(F.col(n), rules).isNotNull().alias("parsed"),
                )
                for (c, rules), n in zip(columns.items(), names)
            ]
        )
        exploded = cleaned.select(F.explode(cells).alias("c")).select("c.*")
        frames.append(
            exploded.groupBy("column_name", "shape")
            .agg(F.count(F.lit(1)).alias("value_count"), F.count_if("parsed").alias("parsed_count"))
            .select(F.lit(dataset).alias("dataset"), "column_name", "shape", "value_count", "parsed_count")
        )
    return _union(frames)


def normalize_note_text(raw_diagnoses: DataFrame) -> DataFrame:
    """Raw and cleaned diagnosis notes side by side, with whether the repair changed them."""
    rows = raw_diagnoses.where(F.col("notes").isNotNull()).select(
        "diagnosis_id", "notes", F.col("notes").alias("clean_notes")
    )
    cleaned = clean_text_columns(rows, ["clean_notes"], null_tokens_for("diagnoses_icd10"), fix_flag_prefix="__fixed__")
    return cleaned.select("diagnosis_id", "notes", "clean_notes", F.col("__fixed__clean_notes").alias("repaired"))


def rejected_variant_calls(variant_survivors: DataFrame) -> DataFrame:
    """Survivors of variant cleaning that fail the reliable-call rule, with every reason."""
    return variant_survivors.where(~F.col(RELIABLE)).select(
        "variant_id", "patient_id", "gene", "chromosome", "read_depth", "allele_frequency",
        rejection_reasons().alias("reasons"),
    )


def schema_rows(table_name: str, schema: T.StructType) -> list[tuple]:
    """(table, 1-based position, column, Spark SQL type) for each top-level column."""
    return [
        (table_name, i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(f for f in schema.fields if f.name not in ORDINAL_COLUMNS)
    ]
