"""Build a report from a raw CSV export, deduplicating records and normalizing category values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, struct, transform, when

from tallyframe.categories import CategorySet, Request, validate_categories
from tallyframe.functions.csv import unquote
from tallyframe.functions.text import normalize_text, trim_array_elements
from tallyframe.functions.values import to_local_time
from tallyframe.jobs.loading import LINE_COLUMNS, QUARANTINE_TABLE, RECORDS_TABLE
from tallyframe.jobs.report import REPORT_TABLE, stage_report
from tallyframe.operators.counts import VALUE_COLUMNS, count_groups, build_label
from tallyframe.operators.parsing import classify_lines, fields_to_columns
from tallyframe.plans.ordering import with_position
from tallyframe.plans.scratch import materialize, scratch_scope
from tallyframe.sources.csv_files import CsvDataset
from tallyframe.sources.versions import VersionedFolder

GROUPS_TABLE = "groups"


def curate_report(
    dataset: CsvDataset,
    categories: Request,
    output: str,
    id_col: str = "ID",
    timestamp_col: str = "Updated On",
) -> DataFrame:
    """Quarantine invalid lines, keep the latest record per id, normalize category values and write the report.

    The dataset must have line numbers (:meth:`CsvDataset.numbered`). Values are unquoted. If timestamps tie or
    none is valid, the record whose fields sort highest is kept. Four tables are overwritten atomically:
    ``quarantine`` and ``records`` (use the readers in :mod:`.loading`), the text ``report``, and ``groups``.

    Returns one row per group: ``pos``, the normalized categories, the deduplicated record count ``cnt`` and the
    valid line count ``n_lines``.
    """
    columns = dataset.decoded_header()
    keys = CategorySet.of(categories, columns)
    column_indices = {name: index for index, name in enumerate(columns)}
    validate_categories([id_col, timestamp_col], columns)
    group_columns = dict(zip(VALUE_COLUMNS, keys))
    folder = VersionedFolder(dataset.lines.sparkSession, output)
    base_version = folder.latest()

    lines_df = _classify_export_lines(dataset, column_indices[id_col], id_col)
    quarantine_path = folder.stage(
        lines_df.filter(~col("status").isin("ok", "header", "blank")).select(
            *LINE_COLUMNS
        )
    )
    valid_df = lines_df.filter(col("status") == "ok").select("fields")
    fields = col("fields")
    sort_key = struct(to_local_time(fields[column_indices[timestamp_col]]), "fields")
    latest_df = valid_df.groupBy(fields[column_indices[id_col]]).agg(
        F.max(sort_key)["fields"].alias("fields")
    )
    deduped_df = fields_to_columns(latest_df.select("fields"), columns)
    records_path = folder.stage(deduped_df)

    with scratch_scope():
        record_counts = count_groups(
            folder.scan([records_path], deduped_df.schema), **group_columns
        )
        line_counts = count_groups(
            fields_to_columns(valid_df, columns), **group_columns
        )
        ranked_df = with_position(
            _count_normalized_groups(record_counts, line_counts, list(group_columns)),
            [desc("cnt"), *group_columns],
        )
        report_path = stage_report(
            folder,
            ranked_df.filter("cnt > 0")
            .orderBy("pos")
            .select(build_label(group_columns), "cnt"),
        )
        groups_path = folder.stage(
            ranked_df.select("pos", *group_columns, "cnt", "n_lines")
        )
    tables = {
        QUARANTINE_TABLE: quarantine_path,
        RECORDS_TABLE: records_path,
        REPORT_TABLE: report_path,
        GROUPS_TABLE: groups_path,
    }
    folder.publish(
        base_version,
        {name: [path] for name, path in tables.items()},
        {"columns": columns},
    )
    return folder.scan([groups_path]).toDF(
        keys.free_name("pos"), *keys.columns, *map(keys.free_name, ("cnt", "n_lines"))
    )


def _classify_export_lines(
    dataset: CsvDataset, id_index: int, id_col: str
) -> DataFrame:
    """Add decoded ``fields`` and a ``status`` to each line. Well-formed lines with an empty id get ``no_id``."""

    def decode_field(field: Column) -> Column:
        return when(field.endswith('"'), unquote(field)).otherwise(field)

    lines_df = classify_lines(dataset.lines, dataset.header)
    record_id = get("fields", id_index)
    parse_status = col("status")
    status = (
        when(record_id == id_col, "header")
        .when((parse_status == "ok") & (record_id == ""), "no_id")
        .otherwise(parse_status)
    )
    return lines_df.withColumn(
        "fields", transform(trim_array_elements(col("fields")), decode_field)
    ).withColumn("status", status)


def _count_normalized_groups(
    record_counts: DataFrame, line_counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Sum record and line counts by normalized key. Normalization runs on aggregated groups, not on every record."""
    combined_df = record_counts.withColumn("n_lines", lit(0)).union(
        line_counts.select(*group_columns, lit(0), "cnt")
    )
    normalized_df = combined_df.withColumns(
        {column: normalize_text(col(column)) for column in group_columns}
    )
    return materialize(
        normalized_df.groupBy(*group_columns).agg(
            F.sum("cnt").alias("cnt"), F.sum("n_lines").alias("n_lines")
        )
    )
