"""Detect the licence of each file in a directory tree using only built-in Spark functions.

Each file is split into candidate *passages* so that a header is detected at any position:
sentences, lines, paragraphs, comment blocks, consecutive paragraphs of licence-like text and, for
licence files, the full text. Passages are compared with licence templates by cosine similarity of
sparse TF-IDF vectors, with document frequencies computed over all files.
A file with no direct match inherits from the nearest licence file in its own or a parent directory.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from crustline.llm.frames import unique_column_name, let, materialize_lookup
from crustline.llm.license_templates import RIGHTS_RESERVED, build_standard_templates
from crustline.sources.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}+)?"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*\n|\*/"
COMMENT_LINES_PATTERN = r"(?md)(?:^[ \t]*+(?:#(?![a-z])|//|--|;|%).*+\n?)++"
# Applied to lines prefixed with a label: licence-like wording (w), no terms (b) or other (o).
LICENSE_LINES_PATTERN = r"(?md)^w.*+(?:(?:\nb.*+)*+(?:\no.*+(?:\nb.*+)*+)?+\nw.*+)++"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
# SPDX value for a licence that is present but could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.8,
) -> DataFrame:
    """Detect each file's licence from its ``path`` and ``text``, replacing ``text`` with the results.

    ``license`` is the matched template's identifier, ``cosine`` the similarity score, and
    ``license_path`` the file containing the match. ``origin`` is ``header``, ``license_file`` or
    ``inherited``. All four are null if no licence applies, and overwrite columns of the same name.
    A licence file that matches no template gets ``UNKNOWN_LICENSE`` and still overrides licence
    files in parent directories.

    If a file or directory has multiple matches, an actual licence takes precedence over a plain
    "All rights reserved" notice, followed by the highest match weight, with ties broken by
    identifier and path. Null or empty texts have no match, texts are never truncated, and files
    with a null path inherit nothing. All rows, including duplicates, and all other columns are
    kept; empty input gives empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    texts_df = files_df.select("path", "text")
    idf_df, default_idf = _compute_idf(texts_df)
    templates = templates or build_standard_templates()
    vectors_df = _build_template_vectors(templates, idf_df, default_idf)
    template_texts = [text for _, text in templates]
    passages_df = materialize(
        _extract_candidate_passages(
            texts_df, _select_key_terms(vectors_df, min_cosine), template_texts
        ),
        "passages",
    )
    matches_df = materialize_lookup(
        _find_best_matches(passages_df, idf_df, vectors_df, min_cosine),
        "matches",
        width=4,
    )
    content_matches_df = (
        passages_df.join(matches_df, "passage").groupBy("content").agg(F.min("match"))
    )

    content_col = unique_column_name(files_df, "content")
    direct_col = unique_column_name(files_df, "own")
    lookup_df = materialize_lookup(
        content_matches_df.toDF(content_col, direct_col), "own_licenses", width=4
    )
    keyed_df = files_df.withColumn(content_col, _content_key()).drop("text")
    matched_df = materialize(
        keyed_df.join(lookup_df, content_col, "left").drop(content_col), "matched_files"
    )

    directory_col = unique_column_name(files_df, "directory")
    inherited_col = unique_column_name(files_df, "above")
    nearest_df = _find_nearest_license_files(
        matched_df.select("path", col(direct_col).alias("match"))
    )
    lookup_df = materialize_lookup(
        nearest_df.toDF(directory_col, inherited_col), "inherited_licenses", width=10
    )
    joined_df = matched_df.join(
        lookup_df, _normalized_directory() == col(directory_col), "left"
    )
    return joined_df.withColumns(
        _resolve_license_columns(col(direct_col), col(inherited_col))
    ).drop(direct_col, directory_col, inherited_col)


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _is_license_file() -> Column:
    return coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))


def _content_key() -> Column:
    return concat(unhex(md5("text")), _is_license_file().cast("string").cast("binary"))


def _compute_idf(files_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the ``idf`` of each ``term`` across all files, and the default IDF for unseen terms."""
    num_files = files_df.count()
    doc_freq_df = files_df.select(
        explode(array_distinct(_extract_terms("text"))).alias("term")
    )
    doc_freq_df = doc_freq_df.groupBy("term").count()

    def smoothed_idf(doc_freq: Column) -> Column:
        return 1 + log((1 + num_files) / (1 + doc_freq))

    idf_df = doc_freq_df.select("term", smoothed_idf(col("count")).alias("idf"))
    return materialize_lookup(idf_df, "term_weights", width=4), smoothed_idf(lit(0))


def _compute_tf_idf(
    texts_df: DataFrame, key_cols: list[str], idf_df: DataFrame, default_idf: Column
) -> DataFrame:
    grouped_terms = texts_df.select(
        *key_cols, explode(_extract_terms("text")).alias("term")
    ).groupBy(*key_cols, "term")
    term_stats_df = (
        grouped_terms.count()
        .join(idf_df, "term", "left")
        .withColumn("idf", coalesce("idf", default_idf))
    )
    return term_stats_df.withColumn("weight", (1 + log("count")) * col("idf")).drop(
        "count"
    )


def _build_template_vectors(
    templates: Sequence[tuple[str, str]], idf_df: DataFrame, default_idf: Column
) -> DataFrame:
    """Return one row per ``template`` and ``term``, with the L2-normalised weight in ``unit``."""
    templates_json = json.dumps(
        [{"license": license_id, "text": text} for license_id, text in templates]
    )
    entries = from_json(
        lit(templates_json), "array<struct<license: string, text: string>>"
    )
    templates_df = idf_df.sparkSession.range(1).select(
        posexplode(entries).alias("template", "entry")
    )
    templates_df = templates_df.select("template", "entry.*")
    tf_idf_df = _compute_tf_idf(
        templates_df, ["template", "license"], idf_df, default_idf
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    vectors_df = tf_idf_df.withColumn("unit", col("weight") / norm).drop("weight")
    return materialize_lookup(vectors_df, "template_vectors", width=4)


def _select_key_terms(vectors_df: DataFrame, min_cosine: float) -> list[str]:
    """Return the templates' rarest terms; a passage needs at least one to reach ``min_cosine``.

    Cosine similarity is bounded by the norm of the template's weights on the shared terms, and
    the norm of each template's remaining terms is below the threshold.
    """
    idf_window = Window.partitionBy("template").orderBy("idf", "term")
    cumulative_df = vectors_df.withColumn(
        "mass", F.sum(col("unit") ** 2).over(idf_window)
    )
    return (
        cumulative_df.filter(col("mass") >= min_cosine**2)
        .agg(collect_set("term"))
        .first()[0]
    )


def _extract_candidate_passages(
    files_df: DataFrame, key_terms: list[str], template_texts: list[str]
) -> DataFrame:
    """Return the ``text``, hash and file ``content`` key of each passage containing a key term."""

    def has_key_term(text: Column) -> Column:
        return exists(_extract_terms(text), lambda term: term.isin(key_terms))

    def expand_line(line: Column) -> Column:
        return array_append(split(line, SENTENCE_BREAK_PATTERN), line)

    full_text = when(_is_license_file(), array("text")).otherwise(array())
    lines = F.filter(split("text", "\n"), has_key_term)
    candidates = concat(
        flatten(transform(lines, expand_line)),
        split("text", PARAGRAPH_BREAK_PATTERN),
        regexp_extract_all("text", lit(COMMENT_LINES_PATTERN), 0),
        _extract_multi_paragraph_passages(template_texts),
        full_text,
    )
    passages_df = files_df.filter(has_key_term(col("text"))).select(
        _content_key().alias("content"),
        explode(F.filter(array_distinct(candidates), has_key_term)).alias("text"),
    )
    return passages_df.withColumn("passage", unhex(md5("text")))


def _extract_multi_paragraph_passages(template_texts: list[str]) -> Column:
    """Extract passages from ``text`` that can cross blank lines.

    A span is a sequence of lines whose terms are mostly in the template vocabulary. It may include
    blank lines and isolated non-matching lines, such as a copyright holder's name. Each span is a
    passage regardless of length. Because a span may contain multiple licences, each sliding window
    of its paragraphs is also a passage, up to the largest paragraph count of any template.
    """
    vocabulary = sorted(set(re.findall(r"[^\W_]+", " ".join(template_texts).lower())))
    max_paragraphs = max(
        len(re.split(PARAGRAPH_BREAK_PATTERN, text)) for text in template_texts
    )

    def classify_line(terms: Column) -> Column:
        in_vocab_count = F.size(F.filter(terms, lambda term: term.isin(vocabulary)))
        return (
            when(F.size(terms) == 0, "b")
            .when(2 * in_vocab_count > F.size(terms), "w")
            .otherwise("o")
        )

    def build_sliding_windows(paragraphs: Column) -> Column:
        def build_windows_at(_: Column, index: Column) -> Column:
            windows = (
                F.slice(paragraphs, index + 1, size)
                for size in range(1, max_paragraphs + 1)
            )
            return array(*(array_join(window, "\n\n") for window in windows))

        return flatten(transform(paragraphs, build_windows_at))

    def expand_span(span: Column) -> Column:
        paragraphs = F.filter(
            split(span, PARAGRAPH_BREAK_PATTERN), lambda text: text.rlike(TERM_PATTERN)
        )
        return array_append(let(paragraphs, build_sliding_windows), span)

    labelled_lines = transform(
        split("text", "\n"),
        lambda line: concat(let(_extract_terms(line), classify_line), line),
    )
    labelled_spans = regexp_extract_all(
        array_join(labelled_lines, "\n"), lit(LICENSE_LINES_PATTERN), 0
    )
    spans = transform(labelled_spans, lambda span: regexp_replace(span, "(?md)^.", ""))
    return flatten(transform(spans, expand_span))


def _find_best_matches(
    passages_df: DataFrame, idf_df: DataFrame, vectors_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template ``match`` for each distinct ``passage`` that reaches ``min_cosine``."""
    distinct_df = passages_df.select("passage", "text").distinct()
    tf_idf_df = _compute_tf_idf(distinct_df, ["passage"], idf_df, lit(0.0)).drop("idf")
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("passage")))
    shared_terms_df = tf_idf_df.withColumn("norm", norm).join(vectors_df, "term")
    dot_products_df = shared_terms_df.groupBy(
        "passage", "norm", "template", "license"
    ).agg(F.sum(col("weight") * col("unit")).alias("product"))
    # Round so that results do not depend on floating-point summation order.
    cosine = F.round(col("product") / col("norm"), 9)
    weight = F.round("product", 6)
    match = _build_match_struct(col("license"), weight, cosine)
    return (
        dot_products_df.filter(cosine >= min_cosine)
        .groupBy("passage")
        .agg(F.min(match).alias("match"))
    )


def _build_match_struct(license_id: Column, weight: Column, cosine: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    return struct(
        license_id.isin(RIGHTS_RESERVED, UNKNOWN_LICENSE).alias("is_weak"),
        (-weight).alias("rank"),
        license_id.alias("license"),
        cosine.alias("cosine"),
    )


def _match_or_unknown(match: Column) -> Column:
    unknown_match = _build_match_struct(
        lit(UNKNOWN_LICENSE), lit(0.0), lit(None).cast("double")
    )
    return coalesce(match, when(_is_license_file(), unknown_match))


def _normalized_directory() -> Column:
    """Return the directory of ``path`` with a trailing slash, dropping empty and ``.`` segments."""
    segments = regexp_extract_all("path", lit(r"(?<![^/])(?!\./)[^/]++/"), 0)
    return array_join(segments, "")


def _find_nearest_license_files(files_df: DataFrame) -> DataFrame:
    """Return the nearest licence file and its match for each directory with one at or above it."""
    license_file = struct(_match_or_unknown(col("match")).alias("match"), "path")
    licenses_by_dir = files_df.filter(_is_license_file()).groupBy(
        _normalized_directory().alias("ancestor")
    )
    licenses_by_dir = materialize_lookup(
        licenses_by_dir.agg(F.min(license_file).alias("found")),
        "license_files",
        width=10,
    )

    # Deduplicate first so that ancestors are exploded once per directory rather than once per file.
    directories_df = (
        files_df.select(_normalized_directory().alias("directory")).dropna().distinct()
    )
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    segments = F.slice(split("directory", "(?<=/)"), 1, col("depth"))
    ancestors_df = directories_df.withColumn("depth", explode(depths))
    candidates_df = ancestors_df.withColumn("ancestor", array_join(segments, "")).join(
        licenses_by_dir, "ancestor"
    )
    return candidates_df.groupBy("directory").agg(max_by("found", "depth"))


def _resolve_license_columns(
    direct_match: Column, inherited: Column
) -> dict[str, Column]:
    file_match = _match_or_unknown(direct_match)
    match = coalesce(file_match, inherited.match)
    origin = when(_is_license_file(), "license_file").when(
        file_match.isNotNull(), "header"
    )
    return {
        "license": match.license,
        "cosine": match.cosine,
        "origin": origin.when(inherited.isNotNull(), "inherited"),
        "license_path": when(file_match.isNotNull(), col("path")).otherwise(
            inherited.path
        ),
    }
