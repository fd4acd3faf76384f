"""Streaming counts over incoming CSV export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.categories import CategorySet, Request
from tallyframe.operators.counts import count_by
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.sources.csv_files import CsvDataset, validate_file_headers
from tallyframe.sources.versions import VersionedFolder
from tallyframe.store.totals import merge_batch
from tallyframe.streaming.runner import start_foreach_batch

COUNTS_TABLE = "counts"


def watch_csv_folder(
    spark: SparkSession, path: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream each ``line`` of every file in a folder, including files moved there later.

    The ``opens`` column holds the file path for lines in a file's first split, and is null otherwise.
    """
    raw_lines = spark.readStream.option(
        "maxFilesPerTrigger", max_files_per_trigger
    ).text(str(path))
    return raw_lines.selectExpr(
        "value AS line",
        "IF(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS opens",
    )


def start_csv_counts(
    lines: DataFrame,
    header: Sequence[str],
    categories: Request,
    folder: VersionedFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the folder's ``counts`` table so that it matches a batch count of all CSV lines received.

    A header mismatch in a watched file fails the query before any rows in that micro-batch are counted.
    """
    keys = CategorySet.of(categories, header)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if "opens" in batch.columns:
            validate_file_headers(_read_first_lines(batch), header)
        counts = count_by(CsvDataset(batch, header).records(keys), keys)
        merge_batch(
            folder, COUNTS_TABLE, counts, {keys.free_name("cnt"): F.sum}, batch_id
        )

    return start_foreach_batch(lines, process_batch, folder, COUNTS_TABLE, interval)


def _read_first_lines(batch: DataFrame) -> DataFrame:
    """Return each file's first line. A micro-batch's splits are fixed, so both scans generate the same row IDs."""
    numbered = batch.selectExpr(
        "opens AS file_name", "line", "monotonically_increasing_id() AS serial"
    ).dropna()
    first_line_ids = materialize_lookup(
        numbered.groupBy("file_name")
        .agg(F.min("serial").alias("serial"))
        .select("serial")
    )
    return lookup_join(numbered, first_line_ids, ["serial"], "left_semi")
