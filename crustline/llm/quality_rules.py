"""Rule-based quality filtering using only built-in Spark functions.

The base rules reject very short or repetitive texts. The corpus-level rule detects boilerplate:
lines shared by many documents from the same host, such as menus and notices. Boilerplate lines are
removed, and documents with too little remaining text are rejected.

Boilerplate detection shuffles only line hashes and always partitions them by (host, line), so
neither a large host nor a very common line causes task skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from crustline.llm.frames import (
    unique_column_name,
    let,
    materialize_lookup,
    replace_text,
)
from crustline.operators.joins import disable_broadcast
from crustline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's
    documents, and that count also exceeds either ``line_percent`` of the host's documents or
    ``line_ceiling``. Exact duplicates count once, so a copied article is not marked as boilerplate.

    A document is rejected if fewer than ``min_words`` words, or less than ``left_percent`` of its
    words, remain after boilerplate removal.
    """

    min_words: int = 10
    repeat_percent: int = 20
    line_documents: int = 5
    line_percent: float = 2.0
    line_ceiling: int = 10_000
    left_percent: int = 30


def build_rule_report(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``doc_id``, full-text metrics and filter result for each row.

    ``n_words`` counts words delimited by ASCII whitespace, ``word_chars`` their characters, and
    ``n_symbols`` the characters matching ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated 5-grams.
    These are followed by ``base_failed``, ``kept``, ``n_boilerplate_lines`` and
    ``n_boilerplate_words``.

    Texts are never truncated; null text is treated as empty and rejected. Rows with a null host are
    grouped as one host. Boilerplate matching compares only lowercased letters, and a line without
    letters is never boilerplate. A value equal to a threshold passes. Rows with null or duplicate
    ids are evaluated normally. Other columns are dropped, and empty input returns no rows.
    """
    metrics_df = docs_df.select(
        _row_key(host_col).alias("key"), _compute_text_metrics().alias("measures")
    )
    # Compute the metrics before the join to avoid shuffling the text.
    joined_df = metrics_df.join(
        _find_boilerplate_lines(docs_df, host_col, limits), "key", "left"
    )
    metrics = col("measures")
    boilerplate = col("boilerplate")
    return joined_df.select(
        "key.doc_id",
        "measures.*",
        _fails_base_rules(metrics, limits).alias("base_failed"),
        _passes_rules(metrics, boilerplate, limits).alias("kept"),
        zeroifnull(array_size(boilerplate.positions))
        .cast("long")
        .alias("n_boilerplate_lines"),
        zeroifnull(boilerplate.n_words).alias("n_boilerplate_words"),
    )


def apply_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows ``build_rule_report`` keeps, with all columns and boilerplate removed."""
    key_col = unique_column_name(docs_df, "key")
    boilerplate_col = unique_column_name(docs_df, "boilerplate")
    lookup_df = _find_boilerplate_lines(docs_df, host_col, limits).toDF(
        key_col, boilerplate_col
    )
    joined_df = docs_df.join(lookup_df, _row_key(host_col) == col(key_col), "left")
    boilerplate = col(boilerplate_col)
    filtered_df = joined_df.filter(
        let(
            _compute_text_metrics(),
            lambda metrics: _passes_rules(metrics, boilerplate, limits),
        )
    )

    def remove_boilerplate(lines: Column) -> Column:
        positions = array_except(
            sequence(lit(0), size(lines) - 1), boilerplate.positions
        )
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    cleaned_text = when(
        boilerplate.isNotNull(), let(split("text", "\n"), remove_boilerplate)
    )
    return replace_text(filtered_df, cleaned_text).drop(key_col, boilerplate_col)


def _fails_base_rules(metrics: Column, limits: QualityThresholds) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > limits.repeat_percent * metrics.n_words
    )
    return (metrics.n_words < limits.min_words) | is_repetitive


def _passes_rules(
    metrics: Column, boilerplate: Column, limits: QualityThresholds
) -> Column:
    n_remaining = metrics.n_words - coalesce(boilerplate.n_words, lit(0))
    has_too_few_words = (n_remaining < limits.min_words) | (
        100 * n_remaining < limits.left_percent * metrics.n_words
    )
    return ~_fails_base_rules(metrics, limits) & ~has_too_few_words


def _compute_text_metrics() -> Column:
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts skip the sort because their n-gram hashes
    are all distinct.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(ngrams, index - 1)
            next_ngram = get(ngrams, index + 1)
            return ngram.text.eqNullSafe(prev_ngram.text) | ngram.text.eqNullSafe(
                next_ngram.text
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        # The first n-gram has no predecessor; ``least`` ignores the resulting null.
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )


def _row_key(host_col: str) -> Column:
    """Build a join key that separates rows whose results can differ, even with null or duplicate ids."""
    return struct(
        "doc_id", xxhash64(host_col).alias("host"), xxhash64("text").alias("content")
    )


def _hash_lines(text_col: str) -> Column:
    def build_line_struct(line: Column, position: Column) -> Column:
        letters = regexp_replace(lower(line), r"\P{L}+", "")
        return struct(
            xxhash64(letters).alias("line"),
            position.alias("position"),
            regexp_count(line, lit(WORD_PATTERN)).alias("n_words"),
        )

    lines = transform(split(text_col, "\n"), build_line_struct)
    return F.filter(lines, lambda entry: entry.line != xxhash64(lit("")))


def _find_boilerplate_lines(
    docs_df: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return ``key`` and ``boilerplate`` (line positions and word count) for rows with boilerplate."""
    hashed_df = docs_df.select(
        _row_key(host_col).alias("key"), _hash_lines("text").alias("lines")
    )
    hashed_df = materialize(hashed_df, "line_hashes").withColumn(
        "host", col("key.host")
    )
    lines_df = hashed_df.select("key", "host", inline("lines"))

    def count_distinct_documents(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts_df = df.groupBy(*keys).agg(
            count_distinct("key.content").alias(count_col)
        )
        return counts_df.filter(col(count_col) > limits.line_documents)

    host_counts_df = materialize_lookup(
        count_distinct_documents(hashed_df, ["host"], "on_host"), "host_sizes"
    )
    line_counts_df = count_distinct_documents(
        lines_df, ["host", "line"], "with_line"
    ).join(host_counts_df, "host")
    threshold = least(
        col("on_host") * limits.line_percent / 100, lit(limits.line_ceiling)
    )
    frequent_lines_df = line_counts_df.filter(col("with_line") > threshold).select(
        "host", "line"
    )

    matched_df = lines_df.join(
        materialize_lookup(frequent_lines_df, "frequent_lines"), ["host", "line"]
    )
    grouped_df = matched_df.groupBy("key").agg(
        collect_set(struct("position", "n_words")).alias("own")
    )
    n_words = aggregate("own.n_words", lit(0).cast("long"), lambda acc, x: acc + x)
    summary = struct(col("own.position").alias("positions"), n_words.alias("n_words"))
    boilerplate_df = materialize(
        grouped_df.select("key", summary.alias("boilerplate")), "boilerplate"
    )
    return disable_broadcast(boilerplate_df)
