"""Labelled hourly intensive-care datasets for early sepsis prediction, on Apache Spark."""

from wardclock.catalogue import STANDARD_CATALOGUE, FeatureCatalogue, FeatureRule
from wardclock.plans.extraction import sepsis_dataset
from wardclock.plans.run import StageStore, run_extraction
from wardclock.settings import Settings
from wardclock.sources.tables import SourceError
from wardclock.storage.workspace import work_folder

__all__ = [
    "STANDARD_CATALOGUE",
    "FeatureCatalogue",
    "FeatureRule",
    "Settings",
    "SourceError",
    "StageStore",
    "run_extraction",
    "sepsis_dataset",
    "work_folder",
]
