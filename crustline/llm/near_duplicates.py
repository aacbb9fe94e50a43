"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Representatives that share a band key form a *bucket*. Each member is compared with the bucket's
   *pivot*, its most central member. This connects most clusters, of any size, in linear time.
3. Templated pages can skew a bucket without being duplicates. If many members remain unconnected,
   an upper bound on similarity, derived from shared shingle counts, prunes most of them.
4. Buckets that still span multiple components are split into *tiles* of bounded size. Tiles compare
   the sketches of all cross-component pairs, so no candidate is dropped.

Only pairs with similar sketches are verified exactly. For verification, documents are partitioned
into *blocks* of bounded size that co-locate neighbours, so a text is shuffled once per block in
which it has candidates rather than once per pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from crustline.llm.components import connected_components
from crustline.llm.frames import materialize_lookup
from crustline.llm.odd_sketches import (
    FINGERPRINT_TYPE,
    SKETCH_WORDS,
    SimilarityConfig,
    pairwise_hamming_distances,
)
from crustline.llm.words import lengths_to_offsets, concat_ranges
from crustline.llm.workers import make_text_udf, to_utf8_bytes
from crustline.operators.joins import broadcast_if_small
from crustline.sources.scratch import materialize

TILE_ROWS = 1_000
BLOCK_SHINGLES = 100_000
# Verification is quadratic in the number of documents, even when they have few shingles.
BLOCK_ROWS = 250

# A document needed to verify a block pair, with the ids to compare it against in that block pair.
CANDIDATES_SCHEMA = "low_block long, high_block long, doc_id long, partners array<long>"
BLOCK_PAIR_KEY = ["low_block", "high_block"]
# Placeholder component id for members that cannot match each other, so their pairs are skipped.
PRUNED_SENTINEL = -(2**63)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in a connected component of near duplicates, and that document
    is kept. Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated.
    Rows with no words or a null id match nothing and are kept. Rows with a duplicate id are all
    returned, and the matches of each apply to that id. Other columns are dropped, and empty input
    produces empty output.
    ``tile_rows`` and ``block_shingles`` control task size and do not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    fingerprint = make_text_udf(
        docs.sparkSession, similarity.fingerprints, FINGERPRINT_TYPE
    )("text")
    fingerprints = texts.select("doc_id", fingerprint.alias("print")).select(
        "doc_id", "print.*"
    )
    fingerprints = _with_representative(materialize(fingerprints, "fingerprints"))
    representatives = fingerprints.filter(col("doc_id") == col("representative"))

    nodes, node_count = _candidates(representatives, block_shingles)
    candidate_ids = broadcast_if_small(nodes.select("doc_id"), node_count)
    texts = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "candidate_texts"
    )

    pivot_edges = _confirm(
        _generate_pivot_candidates(nodes, similarity), texts, similarity
    )
    pivot_components = materialize(connected_components(pivot_edges), "components")
    members = _get_bucket_members(
        nodes, broadcast_if_small(pivot_components, node_count)
    )
    layouts = _plan_tile_layouts(members, tile_rows)
    skewed_buckets = layouts.filter(col("minor_parts") > 1).select("bucket")
    if not skewed_buckets.isEmpty():
        members = _prune_skewed_buckets(members, skewed_buckets, texts, similarity)
        layouts = _plan_tile_layouts(members, tile_rows)
    tile_candidates = _generate_tile_candidates(members, layouts, similarity)
    components = connected_components(
        pivot_components.union(_confirm(tile_candidates, texts, similarity))
    )

    lookup = materialize_lookup(
        components.withColumnRenamed("node", "representative"), "components"
    )
    component = coalesce("component", "representative", "doc_id")
    return fingerprints.join(lookup, "representative", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all retained.
    """
    doc_status = (
        find_near_duplicates(docs, similarity).dropna(subset="doc_id").groupBy("doc_id")
    )
    doc_status = doc_status.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    affected_ids = materialize(
        doc_status.filter(~col("kept") | (col("rows") > 1)), "copy_ids"
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(ids.select("doc_id"), ids.count())
        return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _with_representative(fingerprints: DataFrame) -> DataFrame:
    """Add ``representative``: the minimum id with the same shingle set, or null if unmatchable."""
    is_matchable = isnotnull("doc_id") & (col("n_shingles") > 0)
    duplicates = _find_duplicate_keys(
        fingerprints.filter(is_matchable), "digest"
    ).select("digest", "first_id")
    joined = fingerprints.join(
        materialize_lookup(duplicates, "exact_copies", width=3), "digest", "left"
    )
    representative = when(is_matchable, coalesce("first_id", "doc_id"))
    return joined.withColumn("representative", representative).drop("first_id")


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    return groups.filter(col("size") > 1)


def _candidates(
    representatives: DataFrame, block_shingles: int
) -> tuple[DataFrame, int]:
    """Return documents that share a bucket, with ``centrality`` and ``block``, and their count."""
    members = representatives.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = materialize_lookup(
        _find_duplicate_keys(members, "bucket"), "shared_buckets"
    )
    neighbourhoods = (
        members.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            collect_set("bucket").alias("buckets"),
            # Buckets of size two are fully covered by the pivot comparison.
            collect_set(when(col("size") > 2, col("bucket"))).alias("large_buckets"),
            F.sum("size").alias("centrality"),
            F.min("first_id").alias("anchor"),
            F.max("size").alias("crowd"),
        )
    )
    fingerprints = representatives.select("doc_id", "n_shingles", "bands", "sketch")
    neighbourhoods = materialize_lookup(neighbourhoods, "neighbourhoods", width=20)
    nodes = materialize(
        fingerprints.join(neighbourhoods, "doc_id").distinct(), "candidates"
    )

    weight = greatest("n_shingles", lit(block_shingles // BLOCK_ROWS))
    node_count, total_weight = nodes.agg(count("*"), F.sum(weight)).first()
    num_blocks = 1 + (total_weight or 0) // block_shingles
    # Co-locate documents with the same anchor, salting oversized groups across several blocks.
    num_salts = ceil(col("crowd") / block_shingles * weight)
    first_block = pmod(xxhash64("anchor"), lit(num_blocks))
    block = (first_block + pmod(xxhash64("doc_id"), num_salts)) % num_blocks
    return nodes.withColumn("block", block), node_count


def _generate_pivot_candidates(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate verification requests for members whose sketch is close to their bucket pivot's."""
    node = struct("centrality", "doc_id", "block", "sketch")
    members = nodes.select(node.alias("member"), explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.max("member").alias("pivot"))
    member, pivot = col("member"), col("pivot")
    hamming_distance = sum(
        bit_count(member.sketch[word].bitwiseXOR(pivot.sketch[word]))
        for word in range(SKETCH_WORDS)
    )
    candidate_pairs = members.join(
        materialize_lookup(pivots, "pivots", width=6), "bucket"
    ).filter(
        (member.doc_id != pivot.doc_id) & (hamming_distance <= similarity.max_odd_bits)
    )

    def build_request(node: Column, *partners: Column) -> Column:
        partner_ids = array(*(partner.doc_id for partner in partners)).cast(
            "array<long>"
        )
        return struct(node.doc_id.alias("doc_id"), partner_ids.alias("partners"))

    return candidate_pairs.select(
        least(member.block, pivot.block).alias("low_block"),
        greatest(member.block, pivot.block).alias("high_block"),
        inline(array(build_request(pivot, member), build_request(member))),
    )


def _get_bucket_members(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return one row per document and large bucket, with the document's current ``component``."""
    return nodes.join(components, nodes["doc_id"] == components["node"], "left").select(
        "doc_id",
        "block",
        "sketch",
        "bands",
        coalesce("component", "doc_id").alias("component"),
        explode("large_buckets").alias("bucket"),
    )


def _plan_tile_layouts(members: DataFrame, tile_rows: int) -> DataFrame:
    """Return each multi-component bucket's largest (``main``) component and partition counts."""
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("main"),
        )
        .filter(col("size") > col("main.count"))
    )
    layouts = mixed_buckets.select(
        "bucket",
        col("main.component").alias("main"),
        ceil((col("size") - col("main.count")) / tile_rows).alias("minor_parts"),
        ceil(col("main.count") / tile_rows).alias("main_parts"),
    )
    return materialize_lookup(layouts, "mixed_buckets")


def _prune_skewed_buckets(
    members: DataFrame,
    skewed_buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune pairs in ``skewed_buckets`` that cannot reach the threshold, in time linear in text size.

    For a threshold t, two matching documents each share at least t of their shingles, and the
    smaller at least 2t / (1 + t). Members below the first bound are dropped, and those below the
    second are assigned the component ``PRUNED_SENTINEL``.
    """
    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    ratios = _compute_shared_shingle_ratios(
        skewed_members.select("doc_id", "component").distinct(), texts, similarity
    )
    threshold = similarity.percent / 100
    shared_ratio = col("share") + 1e-9
    component = when(shared_ratio >= 2 * threshold / (1 + threshold), col("component"))
    pruned = skewed_members.join(ratios.filter(shared_ratio >= threshold), "doc_id")
    pruned = pruned.withColumn("component", component.otherwise(PRUNED_SENTINEL)).drop(
        "share"
    )
    return materialize(
        members.join(skewed_buckets, "bucket", "left_anti").unionByName(pruned),
        "members",
    )


def _compute_shared_shingle_ratios(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``share``, the fraction of each member's shingles also found in another component."""
    shingle_udf = make_text_udf(
        members.sparkSession, similarity.shingle_lists, pa.list_(pa.int64())
    )
    shingle_sets = members.join(texts, "doc_id").select(
        *members.columns, shingle_udf("text").alias("shingles")
    )
    doc_shingles = materialize(shingle_sets, "shingle_sets").withColumn(
        "size", size("shingles")
    )
    doc_shingles = doc_shingles.select(
        *members.columns, "size", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("differ")
    )
    shared_shingles = materialize_lookup(
        shingle_flags.filter("differ").select("shingle"), "common_shingles"
    )
    shared_by_doc = doc_shingles.join(shared_shingles, "shingle", "left_semi").groupBy(
        "doc_id"
    )
    return shared_by_doc.agg((count("*") / F.min("size")).alias("share"))


def _generate_tile_candidates(
    members: DataFrame, layouts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate verification requests for close pairs in the same bucket but different components."""
    # A tile is a pair of partitions. Pairs within the bucket's largest component are skipped.
    minor_parts = col("minor_parts")
    main_parts = col("main_parts")
    id_hash = xxhash64("doc_id")
    is_main = col("component") == col("main")
    part = when(is_main, minor_parts + pmod(id_hash, main_parts)).otherwise(
        pmod(id_hash, minor_parts)
    )
    other_parts = sequence(
        lit(0), when(is_main, minor_parts).otherwise(minor_parts + main_parts) - 1
    )
    band_position = array_position("bands", col("bucket")).cast("int")
    tiled = (
        members.join(layouts, "bucket")
        .withColumns({"part": part, "bands": F.slice("bands", 1, band_position)})
        .withColumn("other", explode(other_parts))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("main", "minor_parts", "main_parts")
    )
    max_odd_bits = similarity.max_odd_bits
    return tiled.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _compare_sketches(max_odd_bits, tile), CANDIDATES_SCHEMA
    )


def _compare_sketches(max_odd_bits: int, tile: pa.Table) -> pa.Table:
    """Return a tile's verification requests, emitting each pair only for its first matching band."""
    ids, blocks, components, parts, other_parts = (
        tile[name].to_numpy()
        for name in ("doc_id", "block", "component", "part", "other")
    )
    sketches, bands = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("sketch", "bands")
    )
    left_rows = np.flatnonzero(parts <= other_parts)
    right_rows = np.flatnonzero(parts >= other_parts)
    is_candidate = (
        pairwise_hamming_distances(sketches[left_rows], sketches[right_rows])
        <= max_odd_bits
    )
    is_candidate &= components[left_rows, None] != components[right_rows]
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate) if parts[0] == other_parts[0] else is_candidate
    )
    left = left_rows[left_idx]
    right = right_rows[right_idx]
    for earlier_band in bands.T[:-1]:
        is_new = earlier_band[left] != earlier_band[right]
        left, right = left[is_new], right[is_new]

    endpoints = pa.table(
        {
            "low_block": np.tile(np.minimum(blocks[left], blocks[right]), 2),
            "high_block": np.tile(np.maximum(blocks[left], blocks[right]), 2),
            "doc_id": np.concatenate([ids[left], ids[right]]),
            "partner": pa.concat_arrays(
                [pa.array(ids[right]), pa.nulls(len(left), pa.int64())]
            ),
        }
    )
    group_keys = [*BLOCK_PAIR_KEY, "doc_id"]
    requests = endpoints.group_by(group_keys, use_threads=False).aggregate(
        [("partner", "distinct")]
    )
    return requests.rename_columns({"partner_distinct": "partners"})


def _confirm(
    requests: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return edges spanning the matches."""
    merged_requests = requests.groupBy(*BLOCK_PAIR_KEY, "doc_id").agg(
        flatten(collect_set("partners")).alias("partners")
    )
    block_pairs = merged_requests.join(texts, "doc_id").groupBy(*BLOCK_PAIR_KEY)
    return block_pairs.applyInArrow(
        lambda rows: _compare_shingle_sets(similarity, rows),
        "node long, component long",
    )


def _compare_shingle_sets(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    ids = rows["doc_id"].to_numpy()
    shingle_sets = similarity.shingle_sets(to_utf8_bytes(rows["text"]))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_row = np.full(len(unique_shingles), -1, np.int32)
    labels = ids.copy()
    for row, partners in enumerate(rows["partners"].to_numpy()):
        if not len(partners):
            continue
        partner_rows = np.flatnonzero(
            np.isin(ids, partners) & (labels != labels[row]) & (sizes > 0)
        )
        last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                codes[concat_ranges(offsets[partner_rows], sizes[partner_rows])]
            ]
            == row
        )
        overlap = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[partner_rows])]
        )
        is_match = 100 * overlap >= similarity.percent * (
            sizes[row] + sizes[partner_rows] - overlap
        )
        matched_labels = np.append(labels[partner_rows[is_match]], labels[row])
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table({"node": ids, "component": labels}).filter(ids != labels)
