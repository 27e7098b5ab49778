"""Strict and permissive readers for delivered CSV files, and readers for related Parquet tables."""

from tallydock.sources.deliveries import CsvSource, LandingFolder, LineArchive
from tallydock.sources.strict import read_strict, require_well_formed

__all__ = [
    "CsvSource",
    "LandingFolder",
    "LineArchive",
    "read_strict",
    "require_well_formed",
]
