"""Readers for the raw clinical feeds and the lookups.

Every feed is read with a declared schema, so that a drifting file cannot silently change
column types, and with a row ordinal taken at the scan. The ordinal (file path, position
of the row in its file) is what "earliest row" means when survivorship breaks ties.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

ORDINAL_FILE = "_ord_file"
ORDINAL_ROW = "_ord_row"
ORDINAL_COLUMNS = (ORDINAL_FILE, ORDINAL_ROW)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "site_alpha_patients": T.StructType(
        _strings(
            "patient_id", "first_name", "last_name", "date_of_birth", "sex", "blood_group",
            "admission_dt", "discharge_dt", "contact_phone", "contact_email", "site",
        )
    ),
    "site_beta_patients": T.StructType(
        [
            T.StructField("patientID", S),
            T.StructField("name", T.StructType(_strings("given", "family"))),
            T.StructField("birthDate", S),
            T.StructField("gender", S),
            T.StructField("bloodType", S),
            T.StructField(
                "encounter", T.StructType(_strings("admissionDate", "dischargeDate", "facility"))
            ),
            T.StructField("contact", T.StructType(_strings("phone", "email"))),
        ]
    ),
    "site_gamma_lab_results": T.StructType(
        _strings(
            "lab_result_id", "patient_ref", "test_name", "test_value", "test_unit",
            "collection_date", "ordering_physician", "site_name",
        )
    ),
    "diagnoses_icd10": T.StructType(
        _strings(
            "diagnosis_id", "patient_id", "icd10_code", "diagnosis_date", "is_primary",
            "severity", "status", "notes",
        )
    ),
    "medications_log": T.StructType(
        _strings(
            "medication_id", "patient_id", "medication_name", "route", "frequency",
            "start_date", "end_date", "status",
        )
    ),
    "genomics_variants": T.StructType(
        _strings("variant_id", "patient_ref", "gene", "chromosome")
        + [T.StructField("position", T.LongType())]
        + _strings("ref_allele", "alt_allele", "variant_type")
        + [T.StructField("allele_frequency", T.DoubleType()), T.StructField("read_depth", T.LongType())]
        + _strings("clinical_significance", "sample_date")
    ),
    "clinical_notes_metadata": T.StructType(
        _strings("note_id", "patient_id", "note_date", "is_addendum")
    ),
}

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "lab_test_ranges": T.StructType(
        _strings("test_name", "unit")
        + [T.StructField(n, T.DoubleType()) for n in ("normal_low", "normal_high", "critical_low", "critical_high")]
    ),
    "gene_reference": T.StructType(
        [
            T.StructField("gene", S),
            T.StructField("full_name", S),
            T.StructField("associated_cancers", T.ArrayType(S)),
            T.StructField("chromosome", S),
        ]
    ),
    "icd10_chapters": T.StructType(_strings("code_range", "chapter_name")),
}

# Raw feeds, their keys, and how they arrive at the hospital.
FEEDS = (
    "site_alpha_patients",
    "site_beta_patients",
    "site_gamma_lab_results",
    "diagnoses_icd10",
    "medications_log",
    "genomics_variants",
    "clinical_notes_metadata",
)
LOOKUPS = ("lab_test_ranges", "gene_reference", "icd10_chapters")

RAW_KEYS = {
    "site_alpha_patients": "patient_id",
    "site_beta_patients": "patientID",
    "site_gamma_lab_results": "lab_result_id",
    "diagnoses_icd10": "diagnosis_id",
    "medications_log": "medication_id",
    "genomics_variants": "variant_id",
    "clinical_notes_metadata": "note_id",
}

# Feeds that come from CSV exports, where '#N/A' and '<NA>' also mean missing.
CSV_FEEDS = ("site_alpha_patients", "diagnoses_icd10", "clinical_notes_metadata")


@dataclass(frozen=True)
class TableLocation:
    """Where one table lives: a directory of files, or one file, in a given format.

    JSON is read as JSON Lines (one record per line, splittable) unless `multiline` says
    each file is one document: an array of records, or for a lookup one object with an
    entry per key.
    """

    path: str
    fmt: str = "parquet"
    multiline: bool = False


def table_location(source_dir: str, name: str, fmt: str = "parquet") -> TableLocation:
    return TableLocation(f"{source_dir.rstrip('/')}/{name}.{fmt}", fmt)


def _file_in_table(location: TableLocation) -> Column:
    """The path of a row's file after the name of its table: shorter, and in the same order as whole paths."""
    path, name = F.col("_metadata.file_path"), location.path.rstrip("/").rpartition("/")[2]
    at = F.locate(name, path)
    return F.when(at > 0, F.substring(path, at + len(name), F.length(path))).otherwise(path)


def read_table(
    spark: SparkSession,
    location: TableLocation,
    schema: T.StructType | None = None,
    with_ordinal: bool = False,
) -> DataFrame:
    """Read a CSV, JSON or Parquet table, optionally with a row ordinal.

    Parquet carries an exact per-file row index. Text formats have none, so their
    ordinal is the block start within the file plus an id that grows with the row
    position inside the block.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    fmt = location.fmt.lower()
    if fmt == "parquet":
        df = reader.parquet(location.path)
    elif fmt == "csv":
        df = spark.read.options(header=True, escape='"', multiLine=True).csv(location.path)
    elif fmt == "json":
        df = reader.option("multiLine", location.multiline).json(location.path)
    else:
        raise ValueError(f"unsupported format {location.fmt!r}")
    # CSV columns are found by their names in the header, in whatever order they come.
    columns = [F.col(f.name).cast(f.dataType) for f in schema] if fmt == "csv" and schema is not None else ["*"]
    if not with_ordinal:
        return df.select(*columns)
    if fmt == "parquet":
        df = df.select(*columns, _file_in_table(location).alias(ORDINAL_FILE), F.col("_metadata.row_index").alias(ORDINAL_ROW))
    else:
        df = df.select(
            *columns,
            _file_in_table(location).alias(ORDINAL_FILE),
            (F.col("_metadata.file_block_start") * F.lit(1 << 20) + F.monotonically_increasing_id()).alias(ORDINAL_ROW),
        )
    return spread_small_scan(df)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Cleaning is CPU-bound per row; a feed that arrives as a few unsplittable files
    would otherwise be cleaned by a few tasks. The rows are hash-partitioned on their
    ordinal, which is deterministic, so a retried task sees the same rows. Large
    inputs already have many splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.col(ORDINAL_FILE), F.col(ORDINAL_ROW))


def read_feed(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """A raw feed with its declared schema and row ordinal, in the format it is found in."""
    return read_table(spark, find_table(spark, source_dir, name, fmt), RAW_SCHEMAS[name], with_ordinal=True)


def read_lookup(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """A lookup table with its declared schema and row ordinal (lookups keep file order)."""
    location, schema = find_table(spark, source_dir, name, fmt), LOOKUP_SCHEMAS[name]
    if _is_keyed_object(spark, location):
        entries = read_keyed_json_lookup(spark, location.path, T.StructType(schema.fields[1:]), schema.fields[0].name)
        return ensure_ordinal(entries)
    return read_table(spark, location, schema, with_ordinal=True)


def ensure_ordinal(df: DataFrame) -> DataFrame:
    """Add a row ordinal to a frame that was not read through `read_table`."""
    if ORDINAL_FILE in df.columns and ORDINAL_ROW in df.columns:
        return df
    return df.select("*", F.lit("").alias(ORDINAL_FILE), F.monotonically_increasing_id().alias(ORDINAL_ROW))


def drop_ordinal(df: DataFrame) -> DataFrame:
    return df.drop(*ORDINAL_COLUMNS)


def file_schema(spark: SparkSession, location: TableLocation) -> T.StructType:
    """The schema a table's files carry (read from file metadata, no rows scanned)."""
    return read_table(spark, location).schema


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
_NUMERIC_COLUMNS = ("position", "read_depth", "allele_frequency")


def required_columns(dataset: str) -> list[str]:
    """Columns a feed's cleaner needs: top-level names, plus 'struct.field' for nested ones."""
    names = []
    for f in RAW_SCHEMAS[dataset].fields:
        names.append(f.name)
        if isinstance(f.dataType, T.StructType):
            names.extend(f"{f.name}.{sub.name}" for sub in f.dataType.fields)
    return names


def _lookup_field(schema: T.StructType, dotted: str) -> T.DataType | None:
    current: T.DataType = schema
    for part in dotted.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def check_required_columns(dataset: str, schema: T.StructType) -> list[tuple[str, bool]]:
    """(column, present with a compatible type) for every required column of a feed."""
    out = []
    for name in required_columns(dataset):
        found = _lookup_field(schema, name)
        expected = _lookup_field(RAW_SCHEMAS[dataset], name)
        if found is None:
            ok = False
        elif name.split(".")[-1] in _NUMERIC_COLUMNS:
            ok = isinstance(found, _NUMERIC)
        elif isinstance(expected, T.StructType):
            ok = isinstance(found, T.StructType) and all(
                sub in found.fieldNames() for sub in expected.fieldNames()
            )
        else:
            ok = isinstance(found, T.StringType)
        out.append((name, ok))
    return out


class MissingColumnsError(ValueError):
    """A raw feed lacks columns its cleaner requires."""


def validated_feed(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """`read_feed`, after checking the files carry every required column; raises otherwise."""
    location = find_table(spark, source_dir, name, fmt)
    found = file_schema(spark, location)
    if location.fmt == "csv":  # every CSV column is text until it is read with its type
        missing = [f.name for f in RAW_SCHEMAS[name] if f.name not in found.fieldNames()]
    else:
        missing = [c for c, ok in check_required_columns(name, found) if not ok]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return read_table(spark, location, RAW_SCHEMAS[name], with_ordinal=True)


SUPPORTED_FORMATS = ("csv", "json", "parquet")


def _file_system(spark: SparkSession, path: str):
    """The file system of a path and the path as that system knows it; works for any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _first_character(spark: SparkSession, path: str) -> str:
    """First character that is not white space, of a file or of the first file in a folder."""
    files, place = _file_system(spark, path)
    if files.getFileStatus(place).isDirectory():
        inside = sorted((f.getPath() for f in files.listStatus(place)), key=lambda p: p.getName())
        place = next((p for p in inside if not p.getName().startswith(("_", "."))), None)
    if place is None:
        return ""
    stream = files.open(place)
    try:
        while (byte := stream.read()) >= 0:
            if not chr(byte).isspace():
                return chr(byte)
        return ""
    finally:
        stream.close()


def discover_tables(spark: SparkSession, directory: str) -> dict[str, TableLocation]:
    """The CSV, JSON and Parquet tables directly inside `directory`, keyed by file stem.

    A table is a file, or a folder of files, named `<table>.<format>`; suffixes match in any
    case and everything else is skipped. When two share a stem the last name in sorted order
    wins. Only the names in `directory` itself are listed, not the files of its folders.
    """
    files, place = _file_system(spark, directory)
    found: dict[str, TableLocation] = {}
    for path in sorted(status.getPath().toString() for status in files.listStatus(place)):
        stem, _, suffix = path.rpartition("/")[2].rpartition(".")
        if stem and suffix.lower() in SUPPORTED_FORMATS:
            found[stem] = TableLocation(path, suffix.lower())
    return found


def find_table(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> TableLocation:
    """Where a table of `source_dir` lies and how to read it, in `fmt` or whatever format it has."""
    location = table_location(source_dir, name, fmt) if fmt else discover_tables(spark, source_dir).get(name)
    if location is None:
        raise FileNotFoundError(f"{source_dir} has no table {name} in any of the formats {', '.join(SUPPORTED_FORMATS)}")
    if location.fmt == "json":
        return replace(location, multiline=_first_character(spark, location.path) == "[")
    return location


def _is_keyed_object(spark: SparkSession, location: TableLocation) -> bool:
    return location.fmt == "json" and not location.multiline and _first_character(spark, location.path) == "{"


def read_keyed_json_lookup(
    spark: SparkSession, path: str, value_schema: T.StructType, key_name: str
) -> DataFrame:
    """A lookup stored as one JSON object keyed by name, as one row per key.

    The file is read whole, parsed to a map and exploded: `{"BRCA1": {...}}` becomes a
    row with `key_name` = 'BRCA1' and the value's fields as columns.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), value_schema)).alias("m"))
    return parsed.select(F.explode("m").alias(key_name, "v")).select(key_name, "v.*")
