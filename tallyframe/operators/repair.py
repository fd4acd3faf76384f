"""Repair CSV lines whose fields were shifted by unquoted commas or stray quotes.

Quoting in a malformed line is unreliable, so the line is split into tokens at *every* comma. Each token either
starts the next column, continues the current one, or is surplus after the last column. Valid lines provide the
frequency of each token, and of its shape pattern, in each of these *roles*. The Viterbi algorithm then finds the
most likely of all possible token-to-column alignments in time linear in the number of tokens.

Role ``2 * c`` starts column ``c``, and role ``2 * c + 1`` continues it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    ln,
    map_from_entries,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyframe.functions.csv import has_odd_quotes, split_fields
from tallyframe.functions.text import PADDING, PADDING_PATTERN, trim_array_elements
from tallyframe.operators.parsing import (
    MALFORMED_STATUSES,
    classify_lines,
    fields_to_columns,
)
from tallyframe.plans.joins import LookupTable, lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

# Evidence is the share of valid lines with the token in a role, plus this weight times the share with its shape.
_SHAPE_WEIGHT = 1e-3
# Default evidence for a token whose shape was never observed in a role, and for a surplus token.
_UNSEEN_START = 1e-10
_UNSEEN_CONTINUATION = 1e-12
_SURPLUS = 1e-8
# A token with less evidence than the default is a misfit. Valid records occasionally have some, up to this limit.
_MAX_MISFITS = 2
_IMPOSSIBLE = float("-inf")

_ENDS_IN_OPEN_VALUE = rf',{PADDING_PATTERN}*+"[^"]*+(?:""[^"]*+)*+\z'
_LINE_KEY = ["file_name", "line_no"]


def repair_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return one repair result per malformed line in a table of ``file_name``, ``line_no`` and ``line``.

    ``status`` identifies the parsing error, and ``outcome`` gives the result of the repair:

    - ``repaired``: the values were realigned with their columns, and ``surplus`` holds any text after the last one.
      Values containing commas are quoted, as they would be in a valid line.
    - ``rejoined``: the values come from the valid record formed by merging it with the next line, the ``continuation``.
    - ``incomplete``: the line was truncated. ``implausible``: its best alignment was rejected. Both have null values.
    """
    width = len(header)
    classified = classify_lines(lines, header)
    malformed_lines = materialize(
        classified.filter(col("status").isin(*MALFORMED_STATUSES)).drop("fields")
    )
    realigned = materialize(
        _realign_fields(
            malformed_lines, classified.filter(col("status") == "ok"), width
        )
    )
    outcomes = realigned.join(
        _rejoin_split_records(realigned.filter(col("fields").isNull()), width),
        _LINE_KEY,
        "left",
    ).select(
        *_LINE_KEY,
        "status",
        coalesce("half", "outcome").alias("outcome"),
        "surplus",
        coalesce("joint_fields", "fields").alias("fields"),
    )
    return fields_to_columns(outcomes, header)


def _realign_fields(
    malformed_lines: DataFrame, valid_lines: DataFrame, width: int
) -> DataFrame:
    """Realign each malformed line independently, adding ``outcome``, ``surplus`` and ``fields``."""
    tokenized = malformed_lines.withColumn("pieces", split("line", ","))
    tokens = tokenized.filter(size("pieces") >= width).select(
        *_LINE_KEY, posexplode("pieces").alias("place", "piece")
    )
    tokens = tokens.withColumn("piece", _trim_padding_and_quotes(col("piece")))
    evidence = _gather_evidence(valid_lines, tokens.select("piece").distinct(), width)
    ordered_evidence = sort_array(collect_list(struct("place", "evidence")))
    scored = (
        lookup_join(tokens, evidence, ["piece"])
        .groupBy(_LINE_KEY)
        .agg(ordered_evidence.alias("weighed"))
    )
    alignments = scored.select(
        *_LINE_KEY, _find_best_alignment(col("weighed"), width).alias("reading")
    )

    def extract_field(index: Column) -> Column:
        start = get("reading.starts", index)
        end = coalesce(get("reading.starts", index + 1), size("pieces"))
        return concat_ws(",", F.slice("pieces", start + 1, end - start))

    last_value = extract_field(lit(width - 1))
    is_truncated = col("reading").isNull() | (
        last_value.startswith('"') & has_odd_quotes(last_value)
    )
    outcome = when(is_truncated, "incomplete").when(
        col("reading.misfits") > _MAX_MISFITS, "implausible"
    )
    aligned = tokenized.join(alignments, _LINE_KEY, "left").withColumn(
        "outcome", outcome.otherwise("repaired")
    )

    is_repaired = col("outcome") == "repaired"
    values = trim_array_elements(
        transform(sequence(lit(0), lit(width - 1)), extract_field)
    )
    return aligned.select(
        *malformed_lines.columns,
        "outcome",
        when(
            is_repaired & (size("reading.starts") > width), extract_field(lit(width))
        ).alias("surplus"),
        when(is_repaired, transform(values, _requote_field)).alias("fields"),
    )


def _rejoin_split_records(unrepaired: DataFrame, width: int) -> DataFrame:
    """Merge adjacent lines that form a valid record, labelling each in ``half``. The first gets ``joint_fields``."""
    candidates = unrepaired.filter(col("status") == "odd_quotes").select(
        *_LINE_KEY, "line"
    )
    has_open_quote = col("line").rlike(_ENDS_IN_OPEN_VALUE)
    continuations = (
        candidates.filter(~has_open_quote)
        .select("file_name", col("line_no") - 1, "line")
        .toDF(*_LINE_KEY, "rest")
    )
    joined = candidates.filter(has_open_quote).join(continuations, _LINE_KEY)
    records = joined.withColumn(
        "fields", trim_array_elements(split_fields(concat_ws("\n", "line", "rest")))
    )
    stacked = expr(
        "stack(2, line_no, 'rejoined', fields, line_no + 1, 'continuation', NULL)"
    )
    return records.filter(size("fields") == width).select(
        "file_name", stacked.alias("line_no", "half", "joint_fields")
    )


def _gather_evidence(
    valid_lines: DataFrame, target_tokens: DataFrame, width: int
) -> LookupTable:
    """Build a lookup from each target token (``piece``) to its ``evidence``, an array with one entry per role."""
    target_lookup = materialize_lookup(target_tokens.withColumn("is_wanted", lit(True)))
    fields = valid_lines.select(posexplode("fields").alias("column", "field"))
    tokens = fields.select(
        "column", posexplode(split("field", ",")).alias("place", "piece")
    )
    role = 2 * col("column") + least("place", lit(1))
    shape = _to_shape_pattern(col("piece")).alias("shape")
    tokens = tokens.select(
        _trim_padding_and_quotes(col("piece")).alias("piece"), role.alias("role")
    )
    # Count non-target tokens by shape only, so IDs and dates aggregate into a few rows before any shuffle.
    target_token = when(col("is_wanted"), col("piece"))
    other_shape = when(isnull("is_wanted"), shape)
    flagged = lookup_join(tokens, target_lookup, ["piece"], "left")
    role_counts = materialize(
        flagged.groupBy(
            target_token.alias("piece"), other_shape.alias("shape"), "role"
        ).count()
    )
    num_valid_lines = (
        role_counts.filter(col("role") == 0).agg(F.sum("count")).first()[0] or 1
    )

    def count_by_role(df: DataFrame, key: str, alias: str) -> DataFrame:
        totals = df.groupBy(key, "role").agg(F.sum("count").alias("count"))
        return totals.groupBy(key).agg(
            map_from_entries(collect_list(struct("role", "count"))).alias(alias)
        )

    token_counts = count_by_role(
        role_counts.filter(col("piece").isNotNull()), "piece", "as_is"
    )
    shape_counts = count_by_role(
        role_counts.withColumn("shape", coalesce("shape", shape)), "shape", "in_shape"
    )
    token_stats = lookup_join(
        target_lookup.table.select("piece", shape),
        materialize_lookup(shape_counts),
        ["shape"],
        "left",
    )
    token_stats = token_stats.join(token_counts, "piece", "left")

    def compute_evidence(role: Column) -> Column:
        token_count, shape_count = (
            coalesce(try_element_at(name, role), lit(0))
            for name in ("as_is", "in_shape")
        )
        return (token_count + shape_count * _SHAPE_WEIGHT) / num_valid_lines

    roles = sequence(lit(0), lit(2 * width - 1))
    return materialize_lookup(
        token_stats.select(
            "piece", transform(roles, compute_evidence).alias("evidence")
        )
    )


def _find_best_alignment(tokens: Column, width: int) -> Column:
    """Return the best alignment as ``score``, ``misfits`` and ``starts``, the index of each column's first token.

    The fold keeps the best partial alignment for each number of columns started, from 0 to ``width + 1``. The
    last state represents an alignment with surplus tokens.
    """

    def build_alignment(score: Column, misfits: Column, starts: Column) -> Column:
        return struct(
            score.alias("score"), misfits.alias("misfits"), starts.alias("starts")
        )

    def consume_token(states: Column, token: Column) -> Column:
        def extend(
            previous: Column, role: Column, smoothing: float, starts: Column
        ) -> Column:
            evidence = coalesce(get(token["evidence"], role), lit(_SURPLUS))
            misfits = previous["misfits"] + (evidence < smoothing).cast("int")
            return build_alignment(
                previous["score"] + ln(evidence + smoothing), misfits, starts
            )

        def choose_transition(state: Column, num_started: Column) -> Column:
            prev_state = get(states, num_started - 1)
            starting = extend(
                prev_state,
                2 * num_started - 2,
                _UNSEEN_START,
                array_append(prev_state["starts"], token["place"]),
            )
            continuing = extend(
                state, 2 * num_started - 1, _UNSEEN_CONTINUATION, state["starts"]
            )
            # Each started column needs a consumed token, and enough tokens must remain to fill the other columns.
            num_consumed = token["place"] + 1
            is_feasible = num_started.between(1, num_consumed) & (
                width - num_started <= size(tokens) - num_consumed
            )
            return when(is_feasible, greatest(starting, continuing)).otherwise(
                infeasible_state
            )

        return transform(states, choose_transition)

    empty_starts = array().cast("array<int>")
    infeasible_state = build_alignment(lit(_IMPOSSIBLE), lit(0), empty_starts)
    initial = concat(
        array(build_alignment(lit(0.0), lit(0), empty_starts)),
        array_repeat(infeasible_state, width + 1),
    )
    return aggregate(
        tokens,
        initial,
        consume_token,
        lambda states: greatest(states[width], states[width + 1]),
    )


def _trim_padding_and_quotes(token: Column) -> Column:
    return btrim(token, lit(PADDING + '"'))


def _to_shape_pattern(token: Column) -> Column:
    """Replace each digit with 9 and each run of words with A, so ``061XX S ELM WALK`` becomes ``999A``."""
    return regexp_replace(
        translate(token, "012345678", "9" * 9), r"\p{L}[\p{L} ]*", "A"
    )


def _requote_field(value: Column) -> Column:
    """Normalize a field's quoting: strip an unmatched leading or trailing quote, and quote it if it has commas."""
    starts_with_quote = value.startswith('"')
    ends_with_quote = value.endswith('"')
    stripped = when(
        has_odd_quotes(value), regexp_replace(value, r'^"|"\z', "")
    ).otherwise(value)
    quoted = concat(lit('"'), replace(stripped, lit('"'), lit('""')), lit('"'))
    return (
        when(starts_with_quote & ends_with_quote, value)
        .when(value.contains(","), quoted)
        .otherwise(stripped)
    )
