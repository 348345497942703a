from __future__ import annotations

import os

import pandas as pd
import pytest
from clinical_lake.plans import cleaning as C
from clinical_lake.sources.feeds import read_feed

CLEANERS = {
    "site_alpha_patients": C.clean_alpha_patients,
    "site_beta_patients": C.clean_beta_patients,
    "site_gamma_lab_results": C.clean_lab_results,
    "diagnoses_icd10": C.clean_diagnoses,
    "medications_log": C.clean_medications,
    "genomics_variants": C.clean_genomics_variants,
    "clinical_notes_metadata": C.clean_notes_metadata,
}


def test_keys_unique_after_cleaning(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    for dataset, fn in CLEANERS.items():
        c = fn(read_feed(spark, source, dataset))
        n = c.table.count()
        assert c.table.select(c.key).distinct().count() == n
