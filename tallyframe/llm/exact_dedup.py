"""Exact deduplication against a persistent index of SHA-256 digests, using only DataFrame operations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from tallyframe.llm.corpus import ROW_KEY, filter_by_decisions, select_keyed_texts
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.scratch import materialize, create_scratch_folder
from tallyframe.plans.settings import session_settings
from tallyframe.sources.filesystem import Location
from tallyframe.sources.versions import Version, VersionedFolder

_TABLE = "digests"
# Each append needs a separate join against incoming digests, so the index is compacted at this many appends.
_MAX_APPENDS = 16
# Without these settings, Spark re-sorts already sorted buckets and uses bucketed scans only for joins.
_BUCKETED_SCAN_CONFIG = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class DigestIndex:
    """A persistent index that maps the digest of every text seen so far to the id of its retained row.

    Files are bucketed and sorted by digest. New documents are checked with a sort-merge anti-join that shuffles and
    sorts only their digests, never the index or the text, and unseen digests are appended. Appends are atomic and
    idempotent: adding the same documents again returns the same result, so an interrupted job can safely be
    rerun.

    ``buckets`` is fixed by the first append and defaults to the session's shuffle partition count. Allow one bucket
    for every few million texts that the index will eventually hold.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, Location(spark, path).absolute())
        stored_buckets = self._folder.latest().notes.get("buckets")
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"the index in {path} has {stored_buckets} buckets, not {buckets}"
            )
        self.buckets = (
            stored_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents to the index and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

        Texts are compared byte for byte, with null treated as empty. An indexed text keeps its existing ``keep_id``.
        For a new text, the row with the largest id is retained, with null ids ranked lowest. At most one of several
        identical rows is marked ``kept``. ``group_size`` counts the rows in ``docs`` with the same text.
        """
        return self._add(docs).drop(*ROW_KEY)

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`add`, but return the deduplicated rows, preserving all columns."""
        return filter_by_decisions(docs, self._add(docs))

    def entries(self) -> DataFrame:
        """Return the index entries as ``digest, keep_id``."""
        return self._folder.read(_TABLE, "digest binary, keep_id bigint")

    def compact(self) -> None:
        """Compact all appends into one file per bucket without a shuffle. :meth:`add` does this at the append limit."""
        base_version = self._folder.latest()
        with self._bucketed(base_version.folders(_TABLE)) as index_df:
            self._publish(base_version, [self._stage(index_df.drop("part"))])

    def _add(self, docs: DataFrame) -> DataFrame:
        digest = unhex(sha2("text", 256)).alias("digest")
        rank = struct("doc_id", monotonically_increasing_id().alias("row")).alias(
            "rank"
        )
        hashed_df = materialize(select_keyed_texts(docs).select(*ROW_KEY, digest, rank))
        groups_df = materialize(
            hashed_df.groupBy("digest").agg(
                F.max("rank").alias("best"), count("*").alias("group_size")
            )
        )

        if len(self._folder.latest().folders(_TABLE)) >= _MAX_APPENDS:
            self.compact()
        base_version = self._folder.latest()
        with self._bucketed(base_version.folders(_TABLE)) as index_df:
            unmatched_df, matched_df = _match_against_index(
                groups_df, index_df, len(base_version.folders(_TABLE))
            )
            entries_df = unmatched_df.select(
                "digest", col("best.doc_id").alias("keep_id")
            )
            staged_folder, matched_df = self._stage(
                entries_df.repartition(self.buckets, "digest")
            ), materialize(matched_df)
        self._publish(base_version, [*base_version.folders(_TABLE), staged_folder])
        return _build_dedup_decisions(hashed_df, groups_df, matched_df)

    @contextmanager
    def _bucketed(self, folders: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the index as a table with one partition per append. Spark uses bucketing only for catalog tables."""
        with self._external_table() as table_name, session_settings(
            self._spark, _BUCKETED_SCAN_CONFIG
        ):
            self._spark.sql(
                f"""CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, part INT) USING parquet
                PARTITIONED BY (part) CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION {_quote_sql_string(create_scratch_folder(self._spark))}"""
            )
            if folders:
                partitions = (
                    f"PARTITION (part = {n}) LOCATION {_quote_sql_string(folder)}"
                    for n, folder in enumerate(folders)
                )
                self._spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
            yield self._spark.table(table_name)

    def _stage(self, entries_df: DataFrame) -> str:
        """Write one sorted file per bucket to a new folder. The entries must already be partitioned by bucket."""
        folder = self._folder.new_folder()
        with self._external_table() as table_name:
            writer = entries_df.write.bucketBy(self.buckets, "digest").sortBy("digest")
            writer.saveAsTable(table_name, format="parquet", mode="append", path=folder)
        return folder

    def _publish(self, base_version: Version, folders: Sequence[str]) -> None:
        self._folder.publish(base_version, {_TABLE: folders}, {"buckets": self.buckets})

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit. Dropping an external table leaves its files intact."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _match_against_index(
    groups_df: DataFrame, index_df: DataFrame, n_appends: int
) -> tuple[DataFrame, DataFrame]:
    """Return the groups missing from the index, and ``digest, keep_id`` for those already indexed.

    Buckets are sorted only within an append, so the sorted groups are joined against each append in turn.
    """
    unmatched_df = groups_df
    joined_df = groups_df.select("digest")
    entry_cols = [f"entry_{partition_id}" for partition_id in range(max(n_appends, 1))]
    for partition_id, entry_col in enumerate(entry_cols):
        append_df = (
            index_df.filter(col("part") == partition_id)
            .select("digest", struct("keep_id").alias(entry_col))
            .hint("merge")
        )
        unmatched_df = unmatched_df.join(append_df, "digest", "left_anti")
        joined_df = joined_df.join(append_df, "digest", "left")
    matched_df = joined_df.withColumn("entry", coalesce(*entry_cols)).filter(
        "entry IS NOT NULL"
    )
    return unmatched_df, matched_df.select("digest", "entry.keep_id")


def _build_dedup_decisions(
    hashed_df: DataFrame, groups_df: DataFrame, matched_df: DataFrame
) -> DataFrame:
    """Return a keep/drop decision per row. Most texts are new and unique, so the lookup holds only the rest."""
    # An indexed text is kept only if its original document id reappears, as it does in a rerun.
    matched_groups = lookup_join(hashed_df, matched_df, ["digest"]).groupBy(
        "digest", "keep_id"
    )
    indexed_df = materialize(
        matched_groups.agg(
            F.max(when(expr("rank.doc_id <=> keep_id"), col("rank"))).alias("best"),
            count("*").alias("group_size"),
        )
    )
    duplicates_df = groups_df.filter("group_size > 1").withColumn(
        "keep_id", col("best.doc_id")
    )
    lookup_df = indexed_df.unionByName(
        lookup_join(duplicates_df, matched_df, ["digest"], "left_anti")
    )
    return lookup_join(hashed_df, lookup_df, ["digest"], "left").selectExpr(
        "rank.doc_id",
        "IF(group_size IS NULL, rank.doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR rank.row <=> best.row AS kept",
        "lower(hex(digest)) AS text_sha256",
        *ROW_KEY,
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
