"""Save labelled counts to SQL tables over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyframe.categories import CategorySet, Request

SETTINGS_PREFIX = "spark.tallyframe.jdbc."

_CONNECTION_SETTINGS = ("url", "driver", "user", "password")
_PLAIN_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_BACKTICK_DIALECTS = ("jdbc:mysql", "jdbc:mariadb")
_BATCH_SIZE = 10_000
_MAX_WRITE_ATTEMPTS = 3

log = logging.getLogger(__name__)


class SaveVerificationError(RuntimeError):
    """Raised when a saved table has an unexpected row count. Saving again repairs the table."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the number of concurrent write tasks per table."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.tallyframe.jdbc.{url,driver,user,password}``, if any."""
        settings = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in _CONNECTION_SETTINGS
        }
        return cls(**settings) if settings["url"] else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Return a new in-memory database for local experiments, using the Derby engine bundled with Spark."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an in-memory database; set {SETTINGS_PREFIX}url"
            )
        # Derby appends to one page at a time, so more connections per table would only add contention.
        return cls(
            f"jdbc:derby:memory:counts_{uuid.uuid4().hex};create=true", connections=1
        )

    @property
    def options(self) -> dict[str, str]:
        """Connection options for Spark's JDBC reader and writer."""
        settings = {name: getattr(self, name) for name in _CONNECTION_SETTINGS}
        return {name: value for name, value in settings.items() if value is not None}

    def quote(self, identifier: str) -> str:
        """Quote a plain identifier, since categories such as ``Year`` are reserved words."""
        quote_char = "`" if self.url.startswith(_BACKTICK_DIALECTS) else '"'
        return f"{quote_char}{identifier}{quote_char}"


def validate_table_names(category_sets: Iterable[CategorySet]) -> None:
    """Raise unless every category set maps to a unique table name that is a plain identifier."""
    keys_by_table: dict[str, CategorySet] = {}
    for keys in category_sets:
        if not _PLAIN_IDENTIFIER.fullmatch(keys.table_name):
            raise ValueError(
                f"table name {keys.table_name!r} is not a plain identifier"
            )
        existing_keys = keys_by_table.setdefault(keys.table_name.lower(), keys)
        if existing_keys != keys:
            raise ValueError(
                f"{list(existing_keys)} and {list(keys)} would share the table {keys.table_name!r}"
            )


def save_counts(
    counts: DataFrame,
    categories: Request,
    database: Database,
    n_rows: int | None = None,
) -> int:
    """Overwrite the category set's table with ``label`` and ``cnt`` from ``counts``, and return the row count.

    The table ``<name>`` has the columns ``<name>_category`` and ``<name>_count``. Each task commits independently,
    so a task retried after its commit would write duplicates. The row count is therefore verified afterwards,
    and the write is retried on a mismatch. Pass ``n_rows`` if the row count of ``counts`` is known.
    """
    keys = CategorySet.of(categories)
    validate_table_names([keys])
    table_name = keys.table_name
    quoted_table = database.quote(keys.table_name)
    output_df = counts.select("label", "cnt").toDF(
        f"{table_name}_category", f"{table_name}_count"
    )
    expected_count = output_df.count() if n_rows is None else n_rows
    writer = (
        output_df.write.format("jdbc").mode("overwrite").options(**database.options)
    )
    for _ in range(_MAX_WRITE_ATTEMPTS):
        writer.save(
            dbtable=quoted_table,
            batchsize=_BATCH_SIZE,
            numPartitions=database.connections,
        )
        actual_count = _count_table_rows(counts.sparkSession, quoted_table, database)
        if actual_count == expected_count:
            return actual_count
        log.warning(
            "table %s holds %d rows instead of %d",
            table_name,
            actual_count,
            expected_count,
        )
    raise SaveVerificationError(
        f"table {table_name} holds {actual_count} rows instead of {expected_count}"
    )


def read_saved_counts(
    spark: SparkSession, categories: Request, database: Database
) -> DataFrame:
    """Read the category set's saved table.

    The read uses one connection because the table has no partition column. Use the count store for parallel reads.
    """
    keys = CategorySet.of(categories)
    validate_table_names([keys])
    reader = spark.read.format("jdbc").options(**database.options)
    return reader.load(dbtable=database.quote(keys.table_name), fetchsize=_BATCH_SIZE)


def _count_table_rows(spark: SparkSession, table: str, database: Database) -> int:
    reader = spark.read.format("jdbc").options(**database.options)
    return int(reader.load(query=f"SELECT COUNT(*) AS n FROM {table}").first()[0])
