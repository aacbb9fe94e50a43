"""Detect and remove benchmark passages in training documents.

A task builds a generalised suffix automaton from the items' normalised words and writes it to
shared storage, where the scan tasks load it. Each document is streamed through it once, without a
shuffle. A match counts if it reaches the length threshold, or covers enough of an item that is
shorter than the threshold. A large benchmark is sharded across several automata, which are built
in parallel. Each shard adds one scan of the texts but does not copy them.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    lit,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from crustline.llm.frames import unique_column_name, replace_text
from crustline.llm.suffix_automaton import SuffixAutomaton
from crustline.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    concat_ranges,
    split_words,
)
from crustline.llm.workers import prepare_workers, make_text_udf, to_utf8_bytes
from crustline.operators.joins import broadcast_if_small
from crustline.operators.profiling import union_all
from crustline.sources.scratch import materialize, create_scratch_folder

# Bytes of item text per automaton. At this size it uses about 200 MB in each Python worker.
MAX_AUTOMATON_BYTES = 2 << 20
UNKNOWN_WORD_ID = -1

OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.string(),
    }
)
RECHECKED_OVERLAP_TYPE = pa.struct(
    [*OVERLAP_TYPE, pa.field("remainder_is_hit", pa.bool_())]
)


@dataclass(frozen=True)
class MatchThresholds:
    """A match must span at least ``words`` words, or ``item_percent`` of its item's words."""

    words: int = 10
    item_percent: int = 100

    def window(self, item_words: int) -> int:
        """Return the minimum match length for an item of ``item_words`` words."""
        return max(1, min(self.words, math.ceil(item_words * self.item_percent / 100)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and its overlap with a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
    Returns ``n_words``, ``n_hit`` (words inside matches), ``longest_match``, the sorted
    ``item_ids`` as strings, the merged word ``spans`` (zero-based, ``end`` exclusive), and the
    ``remainder`` of the text with those spans removed, which is null if there are no matches.

    A null or empty text has no words, in either input. An item with a null id matches but is not
    listed, and duplicate ids are listed once. Every row is scanned in full, regardless of id or
    length. Other columns are dropped. Empty input gives no rows, and an empty benchmark no matches.
    A benchmark larger than ``automaton_bytes`` takes several passes and gives the same result.
    """
    matchers = _distribute_matchers(benchmark, limits, automaton_bytes)
    scanned = _scan(docs.select("doc_id", "text"), col("text"), matchers, "overlap")
    return scanned.select("doc_id", "overlap.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_percent: int = 50,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from the texts, keeping all columns.

    A document is dropped if more than ``max_hit_percent`` of its words match, or if removing a span
    creates a new match across the gap. Texts without a match, including nulls, are unchanged.
    """
    matchers = _distribute_matchers(benchmark, limits, automaton_bytes)
    overlap_col = unique_column_name(docs, "overlap")
    recheck_col = unique_column_name(docs, "overlap_of_remainder")
    overlap = col(overlap_col)
    scanned = _scan(docs, col("text"), matchers, overlap_col, recheck=True)
    is_within_limit = 100 * overlap.n_hit <= max_hit_percent * overlap.n_words
    clean = scanned.where(is_within_limit & ~overlap.remainder_is_hit)
    if other_matchers := matchers[:-1]:
        # Materialize once so the remainders can be rechecked without rereading any other text.
        candidates = materialize(clean, "mendable")
        clean = _scan(candidates, overlap.remainder, other_matchers, recheck_col).where(
            col(recheck_col).n_hit == 0
        )
    return replace_text(clean, overlap.remainder).drop(overlap_col, recheck_col)


@dataclass
class _TextMatches:
    """Accumulated matches for one text."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    item_sets: set[frozenset] = field(default_factory=set)
    longest: int = 0


class BenchmarkMatcher:
    """A suffix automaton over benchmark items, with the vocabulary mapping words to its symbols."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], limits: MatchThresholds
    ):
        words = split_words([text for _, text in items], NON_ALPHANUMERIC)
        sequences = [
            part.tolist() for part in np.split(words.codes, words.bounds[1:-1])
        ]
        entries = [
            (item_id, sequence, limits.window(len(sequence)))
            for (item_id, _), sequence in zip(items, sequences)
            if sequence
        ]
        self.vocabulary = words.vocabulary
        self.shortest = min((width for _, _, width in entries), default=1)
        self.automaton = SuffixAutomaton(entries)

    def overlaps(self, texts: Sequence[bytes], prior_overlaps: pa.Array) -> pa.Array:
        """Return each text's overlap with these items, merged with results from earlier passes."""
        words = split_words(texts, NON_ALPHANUMERIC)
        hits_by_text = self._hits(words)
        for idx, prior in enumerate(prior_overlaps.to_pylist()):
            if prior and prior["spans"]:
                hits_by_text[idx].spans += [
                    (span["start"], span["end"]) for span in prior["spans"]
                ]
                hits_by_text[idx].item_sets.add(frozenset(prior["item_ids"]))
                hits_by_text[idx].longest = max(
                    hits_by_text[idx].longest, prior["longest_match"]
                )

        rows = [(count, 0, 0, [], [], None) for count in np.diff(words.bounds).tolist()]
        for idx, hits in hits_by_text.items():
            spans = _merge_spans(hits.spans)
            rows[idx] = (
                rows[idx][0],
                sum(end - start for start, end in spans),
                hits.longest,
                sorted(frozenset().union(*hits.item_sets) - {None}),
                spans,
                _remove_spans(texts[idx], words, words.bounds[idx] + np.array(spans)),
            )
        return pa.array(rows, OVERLAP_TYPE)

    def rechecked(self, overlaps: pa.StructArray) -> pa.Array:
        """Add ``remainder_is_hit`` to each overlap: whether its remainder matches these items."""
        hits_by_text = self._hits(
            split_words(to_utf8_bytes(overlaps.field("remainder")), NON_ALPHANUMERIC)
        )
        is_hit = pa.array(
            [idx in hits_by_text for idx in range(len(overlaps))], pa.bool_()
        )
        return pa.StructArray.from_arrays(
            [*overlaps.flatten(), is_hit], fields=RECHECKED_OVERLAP_TYPE
        )

    def _hits(self, words: TokenizedTexts) -> defaultdict[int, _TextMatches]:
        word_ids = pc.index_in(words.vocabulary, value_set=self.vocabulary).fill_null(
            UNKNOWN_WORD_ID
        )
        # An unknown word resets the automaton, so insert one after each text as a separator.
        stream = np.insert(
            word_ids.to_numpy()[words.codes], words.bounds[1:], UNKNOWN_WORD_ID
        )
        text_starts = words.bounds + np.arange(len(words.bounds))
        # Skip runs between resets that are shorter than the minimum window, as they cannot match.
        resets = np.flatnonzero(stream == UNKNOWN_WORD_ID)
        run_lengths = np.diff(resets, prepend=-1)
        is_long = run_lengths > self.shortest
        positions = concat_ranges(
            (resets - run_lengths + 1)[is_long], run_lengths[is_long]
        )

        hits_by_text = defaultdict(_TextMatches)
        matches = self.automaton.longest_matches(stream[positions].tolist())
        for position, (match_length, state) in zip(positions.tolist(), matches):
            for width, item_ids in self.automaton.windows[state]:
                if width <= match_length:
                    idx = int(text_starts.searchsorted(position, "right")) - 1
                    end = position + 1 - int(text_starts[idx])
                    hits_by_text[idx].spans.append((end - width, end))
                    hits_by_text[idx].item_sets.add(item_ids)
                    hits_by_text[idx].longest = max(
                        hits_by_text[idx].longest, match_length
                    )
        return hits_by_text


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, words: TokenizedTexts, spans: np.ndarray) -> str:
    first_words = spans[:, 0]
    last_words = spans[:, 1] - 1
    segment_starts = [0, *(words.starts[last_words] + words.lengths[last_words])]
    segment_ends = [*words.starts[first_words], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(segment_starts, segment_ends)
    ).decode()


def _write_matchers(
    benchmark: DataFrame, limits: MatchThresholds, max_bytes: int
) -> list[str]:
    """Build a matcher per shard of about ``max_bytes`` on the executors; return the file paths."""
    spark = benchmark.sparkSession
    prepare_workers(spark)
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    num_shards = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // max_bytes
    )

    def build_matcher(shard: pa.Table) -> pa.Table:
        pairs = list(zip(shard["item_id"].to_pylist(), to_utf8_bytes(shard["text"])))
        return pa.table({"matcher": [pickle.dumps(BenchmarkMatcher(pairs, limits))]})

    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    # Items are small but expensive to process, so fix the partition count to prevent coalescing.
    sharded = (
        items.distinct().withColumn("group", shard_id).repartition(num_shards, "group")
    )
    matchers_df = sharded.groupBy("group").applyInArrow(build_matcher, "matcher binary")
    folder = create_scratch_folder(spark, "automata")
    matchers_df.write.option("maxRecordsPerFile", 1).parquet(
        folder, mode="append", compression="snappy"
    )
    stored_df = spark.read.schema(matchers_df.schema).parquet(folder)
    return [row.file_path for row in stored_df.select("_metadata.file_path").collect()]


def _distribute_matchers(
    benchmark: DataFrame, limits: MatchThresholds, max_bytes: int
) -> list:
    """Return one matcher per benchmark shard, to be loaded lazily by the scan tasks."""
    locations = _write_matchers(benchmark, limits, max_bytes) or [None]
    return [_LazyMatcher(benchmark.sparkSession, location) for location in locations]


class _LazyMatcher:
    """A matcher that each task loads on first use. With no location, it matches nothing."""

    def __init__(self, spark: SparkSession, location: str | None):
        self.url = urlsplit(location) if location else None
        if self.url and self.url.scheme != "file":
            # Python cannot read every filesystem that Spark can, so executors fetch a local copy.
            spark.sparkContext.addFile(location)

    @cached_property
    def value(self) -> BenchmarkMatcher:
        if not self.url:
            return BenchmarkMatcher([], MatchThresholds())
        path = unquote(self.url.path)
        if self.url.scheme != "file":
            path = SparkFiles.get(path.rpartition("/")[2])
        with pq.ParquetFile(path) as file:
            return pickle.loads(file.read(use_threads=False)["matcher"][0].as_buffer())


def _make_scan_udf(spark: SparkSession, matcher: _LazyMatcher, recheck: bool = False):
    """Create a UDF that takes a text and its overlap from earlier passes and adds new matches."""

    def scan_for_items(texts: list[bytes], prior_overlaps: pa.Array) -> pa.Array:
        overlaps = matcher.value.overlaps(texts, prior_overlaps)
        return matcher.value.rechecked(overlaps) if recheck else overlaps

    return make_text_udf(
        spark, scan_for_items, RECHECKED_OVERLAP_TYPE if recheck else OVERLAP_TYPE
    )


def _scan(
    docs: DataFrame,
    text: Column,
    matchers: list,
    output_col: str,
    recheck: bool = False,
) -> DataFrame:
    """Add an overlap column for ``text``, using one pass per automaton so a worker holds only one.

    Earlier passes materialize only their hits, which the final pass merges with its own. With
    ``recheck``, the final pass also scans the remainders in the same UDF call: a second UDF in the
    task would need a second Python worker with its own automaton, and executors keep workers alive.
    """
    prior_udfs = [
        _make_scan_udf(docs.sparkSession, matcher) for matcher in matchers[:-1]
    ]
    final_udf = _make_scan_udf(docs.sparkSession, matchers[-1], recheck)
    null_overlap = lit(None).cast(from_arrow_type(OVERLAP_TYPE))
    if not prior_udfs:
        return docs.withColumn(output_col, final_udf(text, null_overlap))

    # Include the id in the join key to spread duplicate texts across tasks and avoid skew.
    join_key = struct(
        *({"doc_id"} & set(docs.columns)), unhex(md5(text)).alias("digest")
    )
    passes = (
        docs.select(join_key.alias("key"), scan_udf(text, null_overlap).alias("own"))
        for scan_udf in prior_udfs
    )
    hits_col = unique_column_name(docs, "found")
    lookup = _materialize_hits(passes).select(struct("*").alias(hits_col))
    joined = docs.join(lookup, join_key == col(hits_col).key, "left")
    return joined.withColumn(
        output_col, final_udf(text, col(hits_col).dropFields("key"))
    ).drop(hits_col)


def _materialize_hits(passes: Iterable[DataFrame]) -> DataFrame:
    """Merge and materialize the hits of all passes by ``key``, with a broadcast hint if small."""

    def select_hits(scanned: DataFrame) -> DataFrame:
        matched = scanned.where(col("own.n_hit") > 0)
        return matched.select("key", "own.spans", "own.item_ids", "own.longest_match")

    hits = union_all(materialize(select_hits(scanned), "hits") for scanned in passes)
    merged = hits.groupBy("key").agg(
        flatten(collect_set("spans")).alias("spans"),
        flatten(collect_set("item_ids")).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
    )
    merged = materialize(merged, "merged_hits")
    num_values = merged.agg(F.sum(1 + size("spans") + size("item_ids"))).first()[0]
    return broadcast_if_small(merged, num_values or 0)
