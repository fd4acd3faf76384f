"""String trimming, text normalization and column name quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    expr,
    lit,
    pandas_udf,
    regexp_replace,
    substring,
    transform,
    trim,
    when,
)

# Padding is every character from U+0000 to U+0020: the space and the control characters below it.
PADDING = "".join(map(chr, range(0x21)))
PADDING_PATTERN = r"[\x00-\x20]"


def quote_name(name: str) -> str:
    """Quote a column name so that its dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def trim_padding(name: str, null_as_empty: bool = False) -> Column:
    """Trim leading and trailing padding from the named string column.

    Trimming by a character set copies the value even if nothing is removed. Few values are padded, so
    the first and last bytes are checked before trimming, which halves the time to clean a wide table.
    """
    quoted_name = quote_name(name)
    is_unpadded_sql = (
        f"{quoted_name} >= '!' AND substring(CAST({quoted_name} AS BINARY), -1) > X'20'"
    )
    trimmed_sql = (
        f"IF({is_unpadded_sql}, {quoted_name}, btrim({quoted_name}, '{PADDING}'))"
    )
    return expr(f"coalesce({trimmed_sql}, '')" if null_as_empty else trimmed_sql)


def trim_array_elements(texts: Column) -> Column:
    """Trim every element of a string array using the same rules as :func:`trim_padding`."""

    def trim_element(text: Column) -> Column:
        is_unpadded = (text >= "!") & (
            substring(text.cast("binary"), -1, 1) > lit(b" ")
        )
        return when(is_unpadded, text).otherwise(btrim(text, lit(PADDING)))

    return transform(texts, trim_element)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only padding."""
    return (text < "!") & (btrim(text, lit(PADDING)) == "")


def as_key_text(name: str) -> Column:
    """Cast the named column, of any type, to a string grouping key. Null becomes the empty string."""
    return expr(f"coalesce(CAST({quote_name(name)} AS STRING), '')")


def normalize_text(text: Column) -> Column:
    """Normalize text to a canonical form: NFKC, uppercase, and single spaces between words.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF on Arrow batches.
    """
    normalize_udf = pandas_udf(
        lambda texts: texts.str.normalize("NFKC").map(str.upper, na_action="ignore"),
        "string",
    )
    return trim(regexp_replace(normalize_udf(text), f"{PADDING_PATTERN}+", " "))
