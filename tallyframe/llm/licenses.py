"""Detect the license of every file in a directory tree using only DataFrame operations.

A license header can appear anywhere in a file, so the full text and each paragraph, sentence and line are treated as
*passages*. Passages are compared with templates by TF-IDF cosine similarity. A file with no direct match inherits
from the license file in its nearest ancestor folder.

A term is a lowercased run of letters or a number such as ``2.0``. Its weight is ``(1 + ln tf) * idf``, with
``idf = 1 + ln((1 + n) / (1 + df))`` over all ``n`` files and templates.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from math import hypot, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring_index,
    unhex,
    when,
)

from tallyframe.functions.literals import array_literal, create_literal_df
from tallyframe.llm.corpus import select_and_cast
from tallyframe.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyframe.plans.joins import lookup_join, materialize_lookup
from tallyframe.plans.scratch import materialize

# SPDX value for a license that could not be determined.
UNRECOGNISED = "NOASSERTION"

_TERM_PATTERN = r"\p{L}+|[0-9]+(?:[.][0-9]+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*)?(?:[.](?:txt|md|rst))?$"
)
# Delimiters for paragraphs (a line with no letters or digits), sentences and lines.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"[.!?]\s++(?![0-9])", r"\n")
_ROUNDING_TOLERANCE = 1e-6

# A template's license id and L2-normalized TF-IDF vector.
_Template = tuple[str, dict[str, float]]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, path, license, similarity, inherited_from`` for each ``doc_id, path, text`` input row.

    ``templates`` holds ``(license id, text)`` pairs. A file's direct match is its most similar passage-template
    pair, with ties broken by ascending license id. Unmatched files inherit from the nearest license file
    (``LICENSE``, ``COPYING``, etc.), whose path is given in ``inherited_from``. If there is none, the last three
    columns are null. A license file that matches no template is :data:`UNRECOGNISED` and still overrides those in
    ancestor folders.

    Paths are slash-separated. A null path belongs to no folder, null text is treated as empty, and duplicate rows
    are preserved.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    spark = files.sparkSession
    files_df = select_and_cast(
        files, doc_id="bigint", path="string", text="string"
    ).fillna({"text": ""})
    templates_df = create_literal_df(
        spark,
        ({"license": license_id, "text": text} for license_id, text in templates),
        "license string, text string",
    )
    idf = _compute_idf(files_df.select("text").union(templates_df.select("text")))
    vectors = _build_template_vectors(templates_df, idf)
    is_candidate = _build_overlap_filter(vectors, min_similarity)

    # Filter to candidate passages during the scan, then deduplicate so each is compared only once.
    candidates = when(
        is_candidate(col("text")), F.filter(_split_passages(col("text")), is_candidate)
    )
    scanned = materialize(
        files_df.withColumns(
            {"found": candidates, "row": monotonically_increasing_id()}
        ).drop("text")
    )
    passages = scanned.selectExpr("row", "explode(found) AS text").withColumn(
        "passage", unhex(sha2("text", 256))
    )
    matches = _find_best_matches(
        passages.drop("row").distinct(),
        idf,
        _build_postings(spark, vectors),
        min_similarity,
    )
    matched_passages = lookup_join(
        passages.drop("text"), materialize_lookup(matches), ["passage"]
    )
    direct_matches = matched_passages.groupBy("row").agg(F.min("match").alias("own"))
    return _inherit_folder_licenses(
        materialize(scanned.drop("found").join(direct_matches, "row", "left"))
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _split_passages(text: Column) -> Column:
    return array_distinct(
        concat(
            array(text), *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        )
    )


def _compute_idf(texts: DataFrame) -> DataFrame:
    doc_freqs = (
        texts.select(explode(array_distinct(_extract_terms(col("text")))).alias("term"))
        .groupBy("term")
        .count()
    )
    return materialize(
        doc_freqs.select(
            "term", (1 + F.log((1 + texts.count()) / (1 + col("count")))).alias("idf")
        )
    )


def _build_template_vectors(templates_df: DataFrame, idf: DataFrame) -> list[_Template]:
    term_counts = [
        (license_id, Counter(terms))
        for license_id, terms in templates_df.select(
            "license", _extract_terms(col("text"))
        ).collect()
    ]
    idf_by_term = dict(
        idf.filter(
            col("term").isin(
                sorted({term for _, terms in term_counts for term in terms})
            )
        ).collect()
    )
    vectors = []
    for license_id, terms in term_counts:
        weights = {
            term: (1 + log(count)) * idf_by_term[term] for term, count in terms.items()
        }
        norm = hypot(*weights.values())
        vectors.append(
            (license_id, {term: weight / norm for term, weight in weights.items()})
        )
    return vectors


def _build_overlap_filter(
    vectors: Sequence[_Template], min_similarity: float
) -> Callable[[Column], Column]:
    """Build a prefilter with no false negatives: cosine similarity is at most the template's norm over shared terms."""
    entries = (
        [{"term": term, "square": weight**2} for term, weight in vector.items()]
        for _, vector in vectors
    )
    squared_weights = array_literal(
        entries, "array<struct<term string, square double>>"
    )
    vocabulary = sorted({term for _, vector in vectors for term in vector})
    template_ids_by_term = defaultdict(list)
    for template_id, (_, vector) in enumerate(vectors):
        for term in _select_prefix_filter_terms(vector, min_similarity):
            template_ids_by_term[term].append(template_id)
    prefix_index = array_literal([template_ids_by_term], "map<string, array<int>>")[0]

    def overlaps_any_template(text_terms: Column) -> Column:
        def meets_threshold(template_id: Column) -> Column:
            overlap = F.filter(
                squared_weights[template_id],
                lambda entry: array_contains(text_terms, entry["term"]),
            )
            return (
                aggregate(
                    overlap["square"], lit(_ROUNDING_TOLERANCE), lambda acc, x: acc + x
                )
                >= min_similarity**2
            )

        return exists(
            text_terms, lambda term: exists(prefix_index[term], meets_threshold)
        )

    def is_candidate(text: Column) -> Column:
        text_terms = array_distinct(
            F.filter(_extract_terms(text), lambda term: term.isin(vocabulary))
        )
        return exists(array(text_terms), overlaps_any_template)

    return is_candidate


def _select_prefix_filter_terms(
    vector: Mapping[str, float], min_similarity: float
) -> list[str]:
    """Select top-weighted terms until the rest alone cannot reach ``min_similarity`` (Bayardo et al., WWW 2007)."""
    terms, remaining_squared_norm = [], 1.0
    for term in sorted(vector, key=vector.get, reverse=True):
        if remaining_squared_norm < min_similarity**2 - _ROUNDING_TOLERANCE:
            break
        terms.append(term)
        remaining_squared_norm -= vector[term] ** 2
    return terms


def _build_postings(spark: SparkSession, vectors: Sequence[_Template]) -> DataFrame:
    entries = (
        {
            "term": term,
            "template": template_id,
            "license": license_id,
            "template_weight": weight,
        }
        for template_id, (license_id, vector) in enumerate(vectors)
        for term, weight in vector.items()
    )
    return create_literal_df(
        spark,
        entries,
        "term string, template int, license string, template_weight double",
    )


def _find_best_matches(
    passages: DataFrame, idf: DataFrame, postings: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ``passage, match`` with each passage's best match that meets the threshold. Better matches sort first."""
    terms = passages.select(
        "passage", explode(_extract_terms(col("text"))).alias("term")
    )
    term_counts = lookup_join(
        materialize(terms.groupBy("passage", "term").count()), idf, ["term"]
    )
    weights = materialize(
        term_counts.selectExpr("passage", "term", "(1 + ln(count)) * idf AS weight")
    )
    norms = weights.groupBy("passage").agg(expr("sqrt(sum(weight * weight)) AS length"))
    pairs = lookup_join(weights, postings, ["term"]).groupBy(
        "passage", "template", "license"
    )
    dot_products = pairs.agg(expr("sum(weight * template_weight) AS product")).join(
        norms, "passage"
    )
    similarities = dot_products.withColumn(
        "similarity", F.round(col("product") / col("length"), 9)
    )
    match = _build_match_struct(
        (col("license") == ALL_RIGHTS_RESERVED).cast("int"),
        col("license"),
        col("similarity"),
    )
    return (
        similarities.filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _build_match_struct(rank: Column, license_id: Column, similarity: Column) -> Column:
    sort_keys = [rank.alias("weakness"), (1 - similarity).alias("distance")]
    return struct(
        *sort_keys, license_id.alias("license"), similarity.alias("similarity")
    )


def _inherit_folder_licenses(files: DataFrame) -> DataFrame:
    """Resolve inherited licenses once per distinct folder by joining its ancestors to folders with a license file."""
    is_license_file = substring_index("path", "/", -1).rlike(_LICENSE_FILE_PATTERN)
    fallback_match = when(
        is_license_file,
        _build_match_struct(lit(2), lit(UNRECOGNISED), lit(None).cast("double")),
    )
    folder = expr("left(path, length(path) - length(substring_index(path, '/', -1)))")
    files = files.withColumns(
        {"own": coalesce("own", fallback_match), "folder": folder}
    )
    folder_licenses = files.filter(is_license_file).groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = materialize_lookup(
        folder_licenses.agg(F.min(struct("own", "path")).alias("source"))
    )

    ancestors = "transform(split(folder, '/'), (_, n) -> IF(n = 0, '', substring_index(folder, '/', n) || '/'))"
    folder_ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", f"posexplode({ancestors}) AS (depth, ancestor)")
    )
    ancestor_licenses = lookup_join(
        folder_ancestors, folder_licenses, ["ancestor"]
    ).groupBy("folder")
    nearest_licenses = materialize_lookup(
        ancestor_licenses.agg(max_by("source", "depth").alias("source"))
    )
    return lookup_join(files, nearest_licenses, ["folder"], "left").selectExpr(
        "doc_id",
        "path",
        "coalesce(own, source.own).license AS license",
        "coalesce(own, source.own).similarity AS similarity",
        "IF(own IS NULL, source.path, NULL) AS inherited_from",
    )
