"""The cleaned clinical tables of one source folder, built lazily and shared by the queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clinical_lake.operators.materialize import materialize, run_concurrently
from clinical_lake.plans import cleaning as C
from clinical_lake.plans.master import patient_master
from clinical_lake.sources.feeds import read_lookup, validated_feed


class ClinicalTables:
    """Lazily cleaned tables of the raw feeds found in `source_dir`.

    Nothing runs until an action; each property is a DataFrame plan (or a `Cleaned`
    bundle) that later queries compose. `columns` names, per table, the ones that a query
    needs; of tables it leaves out all are made.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str | None = None,
        reuse: bool = False,
        columns: dict[str, tuple[str, ...]] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.reuse = reuse
        self.columns = columns or {}

    def _kept(self, df: DataFrame) -> DataFrame:
        """With `reuse`, compute a table once into the checkpoint folder and read it from there.

        Queries that consume a table several ways would otherwise clean the feed once per
        way, because each consumer prunes the plan differently and Spark cannot share it.
        """
        return materialize(df) if self.reuse else df

    def _table(self, name: str, cleaned: C.Cleaned) -> DataFrame:
        return cleaned.only(*self.columns[name]) if name in self.columns else cleaned.table

    def raw(self, name: str) -> DataFrame:
        return validated_feed(self.spark, self.source_dir, name, self.fmt)

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.source_dir, name, self.fmt)

    def preload(self, names: tuple[str, ...] = ("patients", "labs", "diagnoses", "medications", "variants")) -> "ClinicalTables":
        """Compute the named tables now, side by side (with `reuse`, into the checkpoint folder)."""
        run_concurrently({name: (lambda n=name: getattr(self, n)) for name in names})
        return self

    @cached_property
    def alpha(self) -> C.Cleaned:
        return C.clean_alpha_patients(self.raw("site_alpha_patients"))

    @cached_property
    def beta(self) -> C.Cleaned:
        return C.clean_beta_patients(self.raw("site_beta_patients"))

    @cached_property
    def lab_cleaned(self) -> C.Cleaned:
        return C.clean_lab_results(self.raw("site_gamma_lab_results"))

    @cached_property
    def diagnosis_cleaned(self) -> C.Cleaned:
        return C.clean_diagnoses(self.raw("diagnoses_icd10"))

    @cached_property
    def medication_cleaned(self) -> C.Cleaned:
        return C.clean_medications(self.raw("medications_log"))

    @cached_property
    def variant_cleaned(self) -> C.Cleaned:
        return C.clean_genomics_variants(self.raw("genomics_variants"))

    @cached_property
    def note_cleaned(self) -> C.Cleaned:
        return C.clean_notes_metadata(self.raw("clinical_notes_metadata"))

    @property
    def cleaned(self) -> dict[str, C.Cleaned]:
        """All seven cleaner outputs keyed by raw feed name."""
        return {
            "site_alpha_patients": self.alpha,
            "site_beta_patients": self.beta,
            "site_gamma_lab_results": self.lab_cleaned,
            "diagnoses_icd10": self.diagnosis_cleaned,
            "medications_log": self.medication_cleaned,
            "genomics_variants": self.variant_cleaned,
            "clinical_notes_metadata": self.note_cleaned,
        }

    @cached_property
    def patients(self) -> DataFrame:
        return self._kept(C.unify_patients(self.alpha.table, self.beta.table))

    @cached_property
    def labs(self) -> DataFrame:
        return self._kept(self._table("labs", self.lab_cleaned))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self._kept(self._table("diagnoses", self.diagnosis_cleaned))

    @cached_property
    def medications(self) -> DataFrame:
        return self._kept(self._table("medications", self.medication_cleaned))

    @cached_property
    def variants(self) -> DataFrame:
        return self._kept(self._table("variants", self.variant_cleaned))

    @cached_property
    def master(self) -> DataFrame:
        """The one-row-per-patient master over the cleaned tables."""
        return self._kept(
            patient_master(self.patients, self.labs, self.diagnoses, self.medications, self.variants)
        )

    @property
    def notes(self) -> DataFrame:
        return self._table("notes", self.note_cleaned)

    @property
    def lab_ranges(self) -> DataFrame:
        return self.lookup("lab_test_ranges")

    @property
    def genes(self) -> DataFrame:
        return self.lookup("gene_reference")

    @property
    def chapters(self) -> DataFrame:
        return self.lookup("icd10_chapters")
