"""Approximate queries that use sketches and samples when exact counts are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators import sketches
from tallyframe.operators.cleaning import clean_records
from tallyframe.plans.scratch import create_scratch_folder
from tallyframe.sources.crime_tables import (
    COLUMNS,
    STANDARD_HEADER,
    clean_changes,
    read_crime_records,
    read_table,
)
from tallyframe.sources.versions import VersionedFolder


def approx_result_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each category, alone and paired with offense type."""
    column_pairs = [
        ("primary_type", column) for column in COLUMNS if column != "primary_type"
    ]
    return sketches.estimate_result_sizes(
        read_crime_records(spark, data_dir), [*COLUMNS, *column_pairs]
    )


def approx_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pairs of block and offense type that account for at least 0.1% of records."""
    return sketches.find_frequent_groups(
        read_crime_records(spark, data_dir), ["block", "primary_type"], one_in=1000
    )


def approx_count_lookup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate historical counts of the change feed's (block, offense code) pairs from a stored count-min sketch."""
    sketch = sketches.CountMinSketch()
    categories = ["block", "iucr"]
    output_folder = VersionedFolder(spark, folder or create_scratch_folder(spark))
    sketch_df = output_folder.replace(
        "summary", sketch.summarize(read_crime_records(spark, data_dir), categories)
    )
    changes_df = clean_changes(read_table(spark, data_dir, "crime_updates"))
    return sketch.look_up(
        sketch_df,
        changes_df.filter((col("block") != "") & (col("iucr") != "")),
        categories,
    )


def approx_distinct_cases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct case counts by year and district, merging stored sketches to compute totals."""
    sketches_df = sketches.build_distinct_sketches(
        read_crime_records(spark, data_dir), "case_number", ["crime_year", "district"]
    )
    stored_sketches_df = VersionedFolder(
        spark, folder or create_scratch_folder(spark)
    ).replace("summaries", sketches_df)
    return sketches.estimate_distinct_totals(stored_sketches_df).withColumnRenamed(
        "est_distinct", "est_cases"
    )


def sampled_pair_counts(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Estimate counts by location type and offense type from a reproducible random sample."""
    raw_sample_df = sketches.sample_rows(
        read_table(spark, data_dir, "crimes"), one_in, seed
    )
    cleaned_sample_df = clean_records(raw_sample_df, STANDARD_HEADER[0])
    return sketches.scale_up_counts(
        cleaned_sample_df, ["primary_type", "location_description"], one_in
    )
