"""Serve count requests from a command stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count
from pyspark.sql.streaming import StreamingQuery

from tallyframe.categories import NAME_SEPARATOR, get_category_names
from tallyframe.operators.commands import collect_sets, valid_requests
from tallyframe.sources.csv_files import CsvDataset
from tallyframe.store.counts import CountStore
from tallyframe.store.totals import merge_batch
from tallyframe.streaming.runner import start_foreach_batch

REQUESTS_TABLE = "requests"
_REQUESTS_SCHEMA = "names array<string>, n_requests bigint, first_sent_at timestamp_ntz"


def start_request_service(
    commands: DataFrame,
    dataset: CsvDataset,
    store: CountStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Store each category set's counts in the batch that first requests it, and track request statistics.

    All new category sets in a batch share one scan of the dataset; a batch with none skips the scan.
    Invalid requests and other commands are ignored.
    """

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        request_stats = requests.groupBy("names").agg(count("*"), F.min("sent_at"))
        merge_aggs = {"n_requests": F.sum, "first_sent_at": F.min}
        merge_batch(
            store.folder,
            REQUESTS_TABLE,
            request_stats.toDF("names", *merge_aggs),
            merge_aggs,
            batch_id,
        )
        category_sets = collect_sets(
            store.folder.read(REQUESTS_TABLE, _REQUESTS_SCHEMA)
        )
        store.ensure(dataset.records(get_category_names(category_sets)), category_sets)

    return start_foreach_batch(
        valid_requests(commands, dataset.header),
        process_batch,
        store.folder,
        REQUESTS_TABLE,
        interval,
    )


def read_request_catalogue(store: CountStore) -> DataFrame:
    """Return ``categories``, ``n_groups``, ``n_requests`` and ``first_sent_at`` for each requested set with a result."""
    catalogue = store.sizes().join(
        store.folder.read(REQUESTS_TABLE, _REQUESTS_SCHEMA), "names"
    )
    categories = array_join("names", NAME_SEPARATOR).alias("categories")
    return catalogue.select(categories, "n_groups", "n_requests", "first_sent_at")
