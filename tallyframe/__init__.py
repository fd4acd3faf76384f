"""Categorical frequency analysis on Spark: count records by column, then report, cache and save the results."""

from tallyframe.categories import CategorySet, InvalidCategory
from tallyframe.jobs.curation import curate_report
from tallyframe.jobs.report import read_report, write_csv_report
from tallyframe.operators.cleaning import clean_records
from tallyframe.operators.counts import (
    count_by,
    count_sets,
    labeled_counts,
    rank_counts,
    sort_counts,
)
from tallyframe.sources.csv_files import (
    CsvDataset,
    MissingHeader,
    MixedHeaders,
    read_csv,
    read_lines,
)
from tallyframe.sources.jdbc import Database
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.history import CountHistory

__all__ = [
    "CategorySet",
    "CountHistory",
    "CsvDataset",
    "Database",
    "InvalidCategory",
    "MissingHeader",
    "MixedHeaders",
    "VersionedFolder",
    "clean_records",
    "count_by",
    "count_sets",
    "curate_report",
    "labeled_counts",
    "rank_counts",
    "read_csv",
    "read_lines",
    "read_report",
    "sort_counts",
    "write_csv_report",
]
