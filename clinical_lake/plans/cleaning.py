"""Standardizers for the seven raw feeds, and the unification of the two patient sites.

Every cleaner follows one order: text cleaning of all string cells, renames and type
conversion, counting of null cells, fills, then survivorship (one row per key). Each
returns a `Cleaned` bundle: the cleaned table, the survivors with their per-key counters,
and a lazily computed one-row audit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinical_lake.functions.dates import DASH_DAY_FIRST, MONTH_FIRST, parse_date
from clinical_lake.functions.text import clean_text_columns, string_columns
from clinical_lake.functions.values import finite_double, parse_boolean, parse_decimal
from clinical_lake.operators.survivorship import ROWS_COLUMN, most_complete_per_key, null_count
from clinical_lake.settings import (
    CSV_EXTRA_NULL_TOKENS,
    NULL_TOKENS,
    PATIENT_COLUMNS,
    RELIABLE_CALL_RULE,
)
from clinical_lake.sources.feeds import CSV_FEEDS, ORDINAL_COLUMNS, ORDINAL_FILE, ORDINAL_ROW, ensure_ordinal

NULLS = "__nulls"
FIXES = "__fixes"
RELIABLE = "__reliable"


@dataclass
class Cleaned:
    """Output of one cleaner.

    `survivors` has one row per key with the output columns plus `__rows` (raw rows of
    the key), `__nulls` and `__fixes` (null and repaired cells over those rows), and for
    variants `__reliable`. `table` is the cleaned table itself. `rows` are the cleaned rows
    among which the survivors were chosen.
    """

    dataset: str
    key: str
    columns: list[str]
    survivors: DataFrame
    table: DataFrame
    rows: DataFrame
    metadata: dict = field(default_factory=dict)

    def only(self, *columns: str) -> DataFrame:
        """These columns of `table`, made without sorting and shuffling the others."""
        reliable = [RELIABLE] if RELIABLE in self.rows.columns else []
        kept = most_complete_per_key(
            self.rows, self.key, [*columns, *reliable], [ORDINAL_FILE, ORDINAL_ROW], score_columns=self.columns
        )
        return (kept.where(RELIABLE) if reliable else kept).select(*columns)

    def audit(self) -> DataFrame:
        """One row: dataset, rows_in, rows_out, duplicates, nulls, encoding."""
        rows_out = (
            F.count_if(F.col(RELIABLE)) if RELIABLE in self.survivors.columns else F.count(F.lit(1))
        )
        agg = self.survivors.agg(
            F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).cast("bigint").alias("rows_in"),
            rows_out.cast("bigint").alias("rows_out"),
            F.count(F.lit(1)).cast("bigint").alias("__keys"),
            F.coalesce(F.sum(NULLS), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.sum(FIXES), F.lit(0)).cast("bigint").alias("encoding"),
        )
        return agg.select(
            F.lit(self.dataset).alias("dataset"),
            "rows_in",
            "rows_out",
            (F.col("rows_in") - F.col("__keys")).alias("duplicates"),
            "nulls",
            "encoding",
        )


def null_tokens_for(dataset: str) -> tuple[str, ...]:
    return NULL_TOKENS + CSV_EXTRA_NULL_TOKENS if dataset in CSV_FEEDS else NULL_TOKENS


def prepare_text(raw: DataFrame, dataset: str) -> DataFrame:
    df = ensure_ordinal(raw)
    text = [c for c in string_columns(df) if c not in ORDINAL_COLUMNS]
    return clean_text_columns(df, text, null_tokens_for(dataset), fix_count_column=FIXES)


def _finish(
    dataset: str,
    key: str,
    typed: DataFrame,
    null_columns: Sequence[str],
    fills: dict[str, Column],
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Count nulls over `null_columns` and apply `fills`; return the rows and, of them, one per key."""
    counted = typed.withColumn(NULLS, null_count(list(null_columns)))
    filled = counted.withColumns(fills) if fills else counted
    survivors = most_complete_per_key(
        filled,
        key,
        value_columns=list(columns),
        order_columns=[ORDINAL_FILE, ORDINAL_ROW],
        sums={NULLS: NULLS, FIXES: FIXES},
    )
    return filled, survivors


def _extras(raw: DataFrame, known: Sequence[str]) -> list[str]:
    """Columns a feed carries beyond the ones its cleaner knows; they pass through."""
    return [c for c in raw.columns if c not in known and c not in ORDINAL_COLUMNS]


def _patients(dataset: str, flat: DataFrame, sex: Column) -> Cleaned:
    """Shared tail of both patient cleaners, from the flattened, text-cleaned frame."""
    typed = flat.select(
        "patient_id",
        "first_name",
        "last_name",
        parse_date(F.col("date_of_birth"), MONTH_FIRST).alias("date_of_birth"),
        "sex",
        "blood_group",
        "admission_date",
        "discharge_date",
        "contact_phone",
        "contact_email",
        "site",
        *ORDINAL_COLUMNS,
        FIXES,
    )
    fills = {
        "sex": sex,
        "blood_group": F.coalesce(F.col("blood_group"), F.lit("Unknown")),
        "contact_phone": F.coalesce(F.col("contact_phone"), F.lit("Not Available")),
        "contact_email": F.coalesce(F.col("contact_email"), F.lit("Not Available")),
        "source_dataset": F.lit(dataset),
    }
    null_columns = [c for c in PATIENT_COLUMNS if c != "source_dataset"]
    columns = list(PATIENT_COLUMNS)
    rows, survivors = _finish(dataset, "patient_id", typed, null_columns, fills, columns)
    return Cleaned(dataset, "patient_id", columns, survivors, survivors.select(*columns), rows)


def _alpha_rows(raw: DataFrame) -> DataFrame:
    return prepare_text(raw, "site_alpha_patients").select(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "sex",
        "blood_group",
        parse_date(F.col("admission_dt"), MONTH_FIRST).alias("admission_date"),
        parse_date(F.col("discharge_dt"), MONTH_FIRST).alias("discharge_date"),
        "contact_phone",
        "contact_email",
        "site",
        *ORDINAL_COLUMNS,
        FIXES,
    )


def clean_alpha_patients(raw: DataFrame) -> Cleaned:
    """Site Alpha: flat rows; sex is 'M' or 'F' only when exactly so."""
    sex = F.when(F.col("sex").isin("M", "F"), F.col("sex")).otherwise(F.lit("U"))
    return _patients("site_alpha_patients", _alpha_rows(raw), sex)


def flatten_beta_patients(raw: DataFrame) -> DataFrame:
    """Site Beta nested records as flat patient columns; a NULL struct gives NULL fields."""
    return ensure_ordinal(raw).select(
        F.col("patientID").alias("patient_id"),
        F.col("name.given").alias("first_name"),
        F.col("name.family").alias("last_name"),
        F.col("birthDate").alias("date_of_birth"),
        F.col("gender").alias("sex"),
        F.col("bloodType").alias("blood_group"),
        F.col("encounter.admissionDate").alias("admission_date"),
        F.col("encounter.dischargeDate").alias("discharge_date"),
        F.col("contact.phone").alias("contact_phone"),
        F.col("contact.email").alias("contact_email"),
        F.col("encounter.facility").alias("site"),
        *ORDINAL_COLUMNS,
    )


def _beta_rows(raw: DataFrame) -> DataFrame:
    return prepare_text(flatten_beta_patients(raw), "site_beta_patients").withColumns(
        {
            "admission_date": parse_date(F.col("admission_date"), DASH_DAY_FIRST),
            "discharge_date": parse_date(F.col("discharge_date"), DASH_DAY_FIRST),
        }
    )


def patient_visits(raw_alpha: DataFrame, raw_beta: DataFrame) -> DataFrame:
    """Cleaned (patient_id, admission_date, discharge_date) of every record that either site sent."""
    columns = ["patient_id", "admission_date", "discharge_date"]
    return _alpha_rows(raw_alpha).select(*columns).unionByName(_beta_rows(raw_beta).select(*columns))


def clean_beta_patients(raw: DataFrame) -> Cleaned:
    """Site Beta: nested rows; dashed encounter dates are day-first; sex from 'male'/'female'."""
    lowered = F.lower(F.col("sex"))
    sex = F.when(lowered == "male", F.lit("M")).when(lowered == "female", F.lit("F")).otherwise(F.lit("U"))
    return _patients("site_beta_patients", _beta_rows(raw), sex)


LAB_COLUMNS = [
    "lab_result_id", "patient_id", "test_name", "test_value", "test_unit",
    "collection_date", "ordering_physician", "site",
]


def clean_lab_results(raw: DataFrame) -> Cleaned:
    """Lab results: upper-case test names, decimal values, 'Unknown' physician and site."""
    dataset = "site_gamma_lab_results"
    known = ["lab_result_id", "patient_ref", "test_name", "test_value", "test_unit",
             "collection_date", "ordering_physician", "site_name"]
    extras = _extras(raw, known)
    df = prepare_text(raw, dataset)
    typed = df.select(
        "lab_result_id",
        F.col("patient_ref").alias("patient_id"),
        F.upper(F.col("test_name")).alias("test_name"),
        parse_decimal(F.col("test_value")).alias("test_value"),
        "test_unit",
        parse_date(F.col("collection_date"), MONTH_FIRST).alias("collection_date"),
        "ordering_physician",
        F.col("site_name").alias("site"),
        *extras,
        *ORDINAL_COLUMNS,
        FIXES,
    )
    columns = LAB_COLUMNS + extras
    fills = {
        "ordering_physician": F.coalesce(F.col("ordering_physician"), F.lit("Unknown")),
        "site": F.coalesce(F.col("site"), F.lit("Unknown")),
    }
    rows, survivors = _finish(dataset, "lab_result_id", typed, columns, fills, columns)
    return Cleaned(dataset, "lab_result_id", columns, survivors, survivors.select(*columns), rows)


DIAGNOSIS_COLUMNS = [
    "diagnosis_id", "patient_id", "icd10_code", "diagnosis_date", "is_primary",
    "severity", "status", "notes",
]


def clean_diagnoses(raw: DataFrame) -> Cleaned:
    """Diagnoses: boolean is_primary; empty notes, 'unknown' severity and status."""
    dataset = "diagnoses_icd10"
    extras = _extras(raw, DIAGNOSIS_COLUMNS)
    df = prepare_text(raw, dataset)
    typed = df.withColumns(
        {
            "diagnosis_date": parse_date(F.col("diagnosis_date"), MONTH_FIRST),
            "is_primary": parse_boolean(F.col("is_primary")),
        }
    )
    columns = DIAGNOSIS_COLUMNS + extras
    fills = {
        "notes": F.coalesce(F.col("notes"), F.lit("")),
        "severity": F.coalesce(F.col("severity"), F.lit("unknown")),
        "status": F.coalesce(F.col("status"), F.lit("unknown")),
    }
    rows, survivors = _finish(dataset, "diagnosis_id", typed, columns, fills, columns)
    return Cleaned(dataset, "diagnosis_id", columns, survivors, survivors.select(*columns), rows)


MEDICATION_COLUMNS = [
    "medication_id", "patient_id", "medication_name", "route", "frequency",
    "start_date", "end_date", "status",
]


def clean_medications(raw: DataFrame) -> Cleaned:
    """Medication orders: lower-case route, frequency and status; 'unknown' status."""
    dataset = "medications_log"
    extras = _extras(raw, MEDICATION_COLUMNS)
    df = prepare_text(raw, dataset)
    typed = df.withColumns(
        {
            "start_date": parse_date(F.col("start_date"), MONTH_FIRST),
            "end_date": parse_date(F.col("end_date"), MONTH_FIRST),
        }
    )
    columns = MEDICATION_COLUMNS + extras
    fills = {
        "route": F.lower(F.col("route")),
        "frequency": F.lower(F.col("frequency")),
        "status": F.coalesce(F.lower(F.col("status")), F.lit("unknown")),
    }
    rows, survivors = _finish(dataset, "medication_id", typed, columns, fills, columns)
    return Cleaned(dataset, "medication_id", columns, survivors, survivors.select(*columns), rows)


VARIANT_COLUMNS = [
    "variant_id", "patient_id", "gene", "chromosome", "position", "ref_allele",
    "alt_allele", "variant_type", "allele_frequency", "read_depth",
    "clinical_significance", "sample_date",
]


def reliable_call(rule: dict = RELIABLE_CALL_RULE) -> Column:
    """The reliable-call predicate of a rule version (v1 by default)."""
    criteria = rule["criteria"]
    cond = F.lit(True)
    for name in criteria["required_fields"]:
        cond = cond & F.col(name).isNotNull()
    cond = cond & (F.col("read_depth") >= F.lit(float(criteria["read_depth_min"])))
    cond = cond & F.col("allele_frequency").between(
        criteria["allele_frequency_min"], criteria["allele_frequency_max"]
    )
    cond = cond & F.col("chromosome").isin(criteria["valid_chromosomes"])
    return F.coalesce(cond, F.lit(False))


def rejection_reasons(rule: dict = RELIABLE_CALL_RULE) -> Column:
    """Every reason a call fails the rule, in a fixed order; empty for reliable calls."""
    criteria = rule["criteria"]
    missing = F.lit(False)
    for name in criteria["required_fields"]:
        missing = missing | F.col(name).isNull()
    depth = F.col("read_depth")
    freq = F.col("allele_frequency")
    low_depth = depth.isNull() | (depth < F.lit(float(criteria["read_depth_min"])))
    bad_freq = freq.isNull() | ~freq.between(criteria["allele_frequency_min"], criteria["allele_frequency_max"])
    bad_chrom = F.coalesce(~F.col("chromosome").isin(criteria["valid_chromosomes"]), F.lit(True))
    reasons = F.array(
        F.when(missing, F.lit("missing_field")),
        F.when(low_depth, F.lit("low_depth")),
        F.when(bad_freq, F.lit("frequency_out_of_range")),
        F.when(bad_chrom, F.lit("invalid_chromosome")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def clean_genomics_variants(raw: DataFrame, rule: dict = RELIABLE_CALL_RULE) -> Cleaned:
    """Variant calls: one survivor per id first, then only reliable survivors are kept."""
    dataset = "genomics_variants"
    known = ["variant_id", "patient_ref", "gene", "chromosome", "position", "ref_allele",
             "alt_allele", "variant_type", "allele_frequency", "read_depth",
             "clinical_significance", "sample_date"]
    extras = _extras(raw, known)
    df = prepare_text(raw, dataset)
    typed = df.select(
        "variant_id",
        F.col("patient_ref").alias("patient_id"),
        "gene",
        "chromosome",
        F.col("position").cast("bigint").alias("position"),
        "ref_allele",
        "alt_allele",
        "variant_type",
        finite_double(F.col("allele_frequency")).alias("allele_frequency"),
        finite_double(F.col("read_depth")).alias("read_depth"),
        "clinical_significance",
        parse_date(F.col("sample_date"), MONTH_FIRST).alias("sample_date"),
        *extras,
        *ORDINAL_COLUMNS,
        FIXES,
    )
    columns = VARIANT_COLUMNS + extras
    fills = {"clinical_significance": F.coalesce(F.col("clinical_significance"), F.lit("Unknown"))}
    rows, survivors = _finish(dataset, "variant_id", typed, columns, fills, columns)
    survivors = survivors.withColumn(RELIABLE, reliable_call(rule))
    table = survivors.filter(F.col(RELIABLE)).select(*columns)
    return Cleaned(
        dataset, "variant_id", columns, survivors, table, rows.withColumn(RELIABLE, reliable_call(rule)),
        metadata={"reliable_call_rule": rule["rule_version"]},
    )


NOTE_COLUMNS = ["note_id", "patient_id", "note_date", "is_addendum"]


def clean_notes_metadata(raw: DataFrame) -> Cleaned:
    """Clinical note headers: note date and boolean is_addendum; no fills."""
    dataset = "clinical_notes_metadata"
    extras = _extras(raw, NOTE_COLUMNS)
    df = prepare_text(raw, dataset)
    typed = df.withColumns(
        {
            "note_date": parse_date(F.col("note_date"), MONTH_FIRST),
            "is_addendum": parse_boolean(F.col("is_addendum")),
        }
    )
    columns = NOTE_COLUMNS + extras
    rows, survivors = _finish(dataset, "note_id", typed, columns, {}, columns)
    return Cleaned(dataset, "note_id", columns, survivors, survivors.select(*columns), rows)


def unified_rows(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    """`unify_patients` with `__rows`, the number of rows that each patient had."""
    stacked = alpha.select(*PATIENT_COLUMNS, F.lit(0).alias("__site_rank")).unionByName(
        beta.select(*PATIENT_COLUMNS, F.lit(1).alias("__site_rank"))
    )
    return most_complete_per_key(
        stacked,
        "patient_id",
        value_columns=list(PATIENT_COLUMNS),
        order_columns=["__site_rank"],
    )


def unify_patients(alpha: DataFrame, beta: DataFrame) -> DataFrame:
    """Stack both sites' cleaned patients; per id the fuller row wins, site Alpha on ties."""
    return unified_rows(alpha, beta).select(*PATIENT_COLUMNS)


def unify_audit(unified: DataFrame) -> DataFrame:
    """Audit of unification, from `unified_rows`: rows in (both sites), rows out, duplicates, null cells."""
    agg = unified.agg(
        F.coalesce(F.sum(ROWS_COLUMN), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.coalesce(F.sum(null_count(list(PATIENT_COLUMNS))), F.lit(0)).cast("bigint").alias("nulls"),
    )
    return agg.select(
        F.lit("unified_patients").alias("dataset"),
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates"),
        "nulls",
        F.lit(None).cast("bigint").alias("patients_without_demographics"),
    )
