"""Exact Jaccard similarity self-join on document word shingles, based on the pigeonhole principle.

Similar sets differ by at most H tokens. Tokens are hash-partitioned into segments, and each set allocates H + 1 probe
steps across its segments. The first step on a segment finds sets that match it exactly, and the second finds sets that
differ in that segment by one token. Any set not found must differ by more than H tokens. Each set probes the shortest
posting lists, so passages common to many documents do not generate candidates. Candidates are then verified against
the actual shingles.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quaymart.functions.aggregates import sum_where
from quaymart.llm.balls import Balls
from quaymart.llm.classes import LINK_SUMMARY_SCHEMA, assign_clusters, summarise_links
from quaymart.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_one_row_per_key,
    store,
)
from quaymart.llm.fingerprints import find_shared_fingerprints
from quaymart.llm.segments import SegmentScheme, hash_shingles, extract_shingles
from quaymart.llm.slices import Slices
from quaymart.llm.words import chunk_texts, iter_chunks, counts_to_offsets
from quaymart.operators.joins import lookup_join

# Approximate maximum number of sets and shingles on each side of a verification task.
_TASK_SETS, _TASK_SHINGLES = 1024, 200_000
_TOKEN_BATCH_SIZE = 2048
_POSTING_LIST_KEY = ["signature", "deleted"]


def cluster_by_jaccard(
    docs_df: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `threshold`, with no false negatives.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest ID in its connected component,
    including its own) and `n_links` (the number of directly linked rows). Words are compared after ASCII lowercasing.
    A text with fewer than `shingle_words` words is a single shingle. Null or blank texts have no shingles or links.

    Each row is treated as a separate document, so duplicate rows link to each other. Rows with a null ID are linked
    as usual but never supply the component ID.
    """
    clusters_df = _cluster_documents(
        docs_df, shingle_words, SegmentScheme(threshold), count_links=True
    )
    return clusters_df.select(
        "doc_id",
        "n_shingles",
        col("class_first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the input row with the smallest ID in each `cluster_by_jaccard` cluster, unchanged."""
    clusters_df = _cluster_documents(
        docs_df, shingle_words, SegmentScheme(threshold), count_links=False
    )
    return select_one_row_per_key(docs_df, clusters_df.select("class_first.*"))


def _cluster_documents(
    df: DataFrame, shingle_words: int, scheme: SegmentScheme, *, count_links: bool
) -> DataFrame:
    texts_df = select_keyed_texts(df)
    stats_df = texts_df.select(
        *DOCUMENT_KEY,
        _summarise_shingle_set(col("text"), shingle_words, scheme).alias("set"),
    )
    doc_sets_df = store(stats_df.select(*DOCUMENT_KEY, "set.*"), "shingle-sets")
    doc_sort_key = struct(col("doc_id").isNull().alias("without_id"), *DOCUMENT_KEY)

    grouped_sets = doc_sets_df.filter(col("n_shingles") > 0).groupBy(
        doc_sets_df.drop(*DOCUMENT_KEY).columns
    )
    sets_df = grouped_sets.agg(
        F.min(doc_sort_key).alias("first"), F.count("*").alias("copies")
    )
    sets_df = store(
        sets_df.withColumn("node", monotonically_increasing_id()), "distinct-sets"
    )

    candidates_df = _filter_candidate_sets(texts_df, sets_df, shingle_words, scheme)
    # When link counts are not needed, ball members only have to match the centre, not each other.
    ball_similarity = (1 + scheme.threshold) / 2 if count_links else scheme.threshold
    links_df = _verify_candidate_pairs(
        candidates_df,
        _build_inverted_index(candidates_df, shingle_words, scheme),
        shingle_words,
        scheme,
        ball_similarity,
    )

    clusters_df = assign_clusters(
        sets_df.select("node", "digest", "copies", "first"), links_df
    )
    clusters_df = store(
        clusters_df.select("digest", "class_first", "n_links"), "set-classes"
    )
    return lookup_join(doc_sets_df, clusters_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("class_first", doc_sort_key).alias("class_first"),
        zeroifnull("n_links").alias("n_links"),
    )


def _compute_digests(
    tokens: np.ndarray, sizes: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest and a non-negative bigint taken from 63 of its bits."""
    digests = [
        xxhash.xxh3_128_digest(tokens[start:stop])
        for start, stop in pairwise(counts_to_offsets(sizes).tolist())
    ]
    return digests, (np.frombuffer(b"".join(digests), "<u8")[::2] >> 1).astype(np.int64)


def _summarise_shingle_set(
    text: Column, shingle_words: int, scheme: SegmentScheme
) -> Column:
    def summarise_chunk(texts: pa.Array) -> pa.StructArray:
        tokens, sizes = hash_shingles(texts, shingle_words)
        digests, owners = _compute_digests(tokens, sizes)
        columns = {
            "digest": pa.array(digests, pa.binary()),
            "owner": owners,
            "n_shingles": sizes,
            "signatures": scheme.signature_counts(sizes),
            **dict(
                zip(
                    ("needed_at_home", "needed_away"),
                    scheme.min_equal_segments(sizes),
                    strict=True,
                )
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def summarise_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [summarise_chunk(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    numeric_fields = "owner bigint, n_shingles bigint, signatures bigint, needed_at_home bigint, needed_away bigint"
    return arrow_udf(summarise_batch, f"digest binary, {numeric_fields}")(text)


def _filter_candidate_sets(
    texts_df: DataFrame, sets_df: DataFrame, shingle_words: int, scheme: SegmentScheme
) -> DataFrame:
    """Return `node`, `copies`, `n_shingles` and one `text` for each set that shares enough segments to have a match.

    Sets with more unshared segments than allowed differences cannot match. This prunes most of a typical corpus.
    """

    def compute_fingerprints(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, sizes = hash_shingles(chunk["text"], shingle_words)
        signatures = scheme.sign(tokens, sizes)
        owners = _compute_digests(tokens, sizes)[1][signatures.rows]
        # Use the bitwise complement of the owner ID in the next band so that each band is counted separately.
        return signatures.values, np.where(signatures.at_home, owners, ~owners)

    expected_count = sets_df.agg(F.sum("signatures")).first()[0] or 0
    links_df = find_shared_fingerprints(
        texts_df.select("text"), compute_fingerprints, expected_count
    )
    shared_counts_df = links_df.groupBy(
        greatest("owner", bitwise_not("owner")).alias("owner")
    ).agg(
        sum_where(col("owner") >= 0, "shared").alias("at_home"),
        sum_where(col("owner") < 0, "shared").alias("away"),
    )
    filtered_df = sets_df.join(shared_counts_df, "owner").filter(
        "at_home >= needed_at_home OR away >= needed_away"
    )
    candidates_df = filtered_df.select("node", "copies", "n_shingles", "first.*")
    with_text_df = lookup_join(
        texts_df, store(candidates_df, "sharing-sets"), DOCUMENT_KEY, null_safe=True
    )
    return store(
        with_text_df.select("node", "copies", "n_shingles", "text").dropDuplicates(
            ["node"]
        ),
        "indexed-sets",
    )


def _build_inverted_index(
    sets_df: DataFrame, shingle_words: int, scheme: SegmentScheme
) -> DataFrame:
    """Build an inverted index of the signatures that have more than one posting.

    Each posting has a `signature`, its source `node` and `segment`, a `deleted` flag marking a removed token, and
    `spare_steps` (null outside the set's own band). It also carries the statistics of its posting list:
    `whole_entries`, `deleted_entries` and `first_node`.
    """

    def build_postings(deleted: bool) -> DataFrame:
        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                tokens, sizes = hash_shingles(chunk["text"], shingle_words)
                values, rows, segments, in_own_band = scheme.sign(
                    tokens, sizes, deletions=deleted
                )
                yield pa.record_batch(
                    {
                        "signature": values.view(np.int64),
                        "node": chunk["node"].take(rows),
                        "segment": segments,
                        "spare_steps": pa.array(
                            scheme.spare_steps(sizes)[rows], mask=~in_own_band
                        ),
                    }
                )

        schema = "signature bigint, node bigint, segment bigint, spare_steps bigint"
        return (
            sets_df.select("node", "text")
            .mapInArrow(compute_signatures, schema)
            .withColumn("deleted", lit(deleted))
        )

    whole_df = store(build_postings(deleted=False), "segment-signatures")
    # Deletion signatures are only matched against whole-segment signatures. Both sides of this join are shuffled
    # directly, so adaptive query execution (AQE) can split partitions skewed by hot signatures.
    keys_df = store(whole_df.select("signature").distinct(), "distinct-signatures")
    postings_df = whole_df.unionByName(
        store(
            build_postings(deleted=True).join(keys_df, "signature", "left_semi"),
            "deletion-signatures",
        )
    )
    stats_df = postings_df.groupBy("signature").agg(
        count_if(~col("deleted")).alias("whole_entries"),
        count_if("deleted").alias("deleted_entries"),
        F.min("node").alias("first_node"),
    )
    shared_lists_df = store(
        stats_df.filter(col("whole_entries") + col("deleted_entries") > 1),
        "index-lists",
    )
    return store(lookup_join(postings_df, shared_lists_df, "signature"), "index")


def _allocate_probes(index_df: DataFrame) -> DataFrame:
    """Return the posting lists (`signature`, `deleted`) each `node` must probe after skipping its costliest steps."""

    def make_probe(step: int, deleted: bool, cost: Column) -> Column:
        return struct(
            lit(step).alias("step"), lit(deleted).alias("deleted"), cost.alias("cost")
        )

    n_whole = col("whole_entries")
    n_deleted = col("deleted_entries")
    options = when(col("deleted"), array(make_probe(2, False, n_whole))).otherwise(
        array(make_probe(1, False, n_whole - 1), make_probe(2, True, n_deleted))
    )
    own_band_df = index_df.filter(col("spare_steps").isNotNull()).repartition("node")
    steps_df = own_band_df.select(
        "node", "segment", "spare_steps", "signature", "first_node", inline(options)
    )
    # Use the cumulative cost so that a segment's second step is always skipped before its first.
    costs_df = steps_df.withColumn(
        "price",
        F.sum("cost").over(Window.partitionBy("node", "segment").orderBy("step")),
    )
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("price"), desc("step"), "segment")
    )
    probes_df = costs_df.withColumn("rank", rank).filter(
        (col("rank") > col("spare_steps")) & (col("cost") > 0)
    )
    return store(
        probes_df.select("node", "signature", "deleted", "first_node"), "probes"
    )


def _verify_candidate_pairs(
    sets_df: DataFrame,
    index_df: DataFrame,
    shingle_words: int,
    scheme: SegmentScheme,
    ball_similarity: Fraction,
) -> DataFrame:
    """Verify candidates and summarise all similar pairs as `LINK_SUMMARY_SCHEMA` rows.

    Sets that probe the same posting lists form a block, so a candidate is shuffled once per block instead of once per
    set. In large groups, pairs not already resolved by balls are compared by matrix multiplication and are never
    materialised as rows.
    """
    probes_df = _allocate_probes(index_df)
    load = greatest(lit(1 / _TASK_SETS), col("n_shingles") / _TASK_SHINGLES)
    leaders_df = probes_df.groupBy("node").agg(F.min("first_node").alias("leader"))
    probe_sets_df = store(
        leaders_df.join(sets_df.select("node", "n_shingles"), "node"), "probing-sets"
    )
    leader_slices = Slices(probe_sets_df, ["leader"], load)
    balls = _build_balls(
        sets_df, leader_slices.oversized(probe_sets_df), shingle_words, ball_similarity
    )
    blocks_df = balls.mark(leader_slices.deal(probe_sets_df, by="node"))
    blocks_df = blocks_df.select(
        "node", "ball", xxhash64("leader", "slice", "ball").alias("block")
    )

    lookups_df = store(
        probes_df.join(blocks_df, "node")
        .select(*_POSTING_LIST_KEY, "block", "ball")
        .distinct(),
        "lists-read",
    )
    probed_index_df = lookup_join(
        index_df.select(*_POSTING_LIST_KEY, "node"),
        lookups_df,
        _POSTING_LIST_KEY,
        "left_semi",
    )
    postings_df = store(
        probed_index_df.join(balls.mark(sets_df.select("node")), "node"), "postings"
    )
    matches_df = lookup_join(
        postings_df,
        balls.face(lookups_df, postings_df, _POSTING_LIST_KEY),
        [*_POSTING_LIST_KEY, "ball"],
    )
    candidates_df = store(matches_df.select("block", "node").distinct(), "candidates")
    slices = Slices(
        lookup_join(candidates_df, sets_df.select("node", "n_shingles"), "node"),
        ["block"],
        load,
    )
    candidate_texts_df = lookup_join(
        slices.deal(candidates_df, by="node"), sets_df, "node", keys_like=candidates_df
    )
    probe_texts_df = slices.repeat(blocks_df).join(
        sets_df.toDF(*sets_df.columns), "node"
    )

    def verify_pairs(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        combined = pa.concat_tables([probes, candidates], promote_options="default")
        nodes, rows, inverse = np.unique(
            combined["node"].to_numpy(), return_index=True, return_inverse=True
        )
        left, right = np.split(inverse, [len(probes)])
        sizes, overlaps = _count_shared_shingles(
            combined["text"].take(rows).cast(pa.binary()).to_pylist(),
            left,
            right,
            shingle_words,
        )
        rank = sizes * len(nodes) + np.arange(len(nodes))
        is_match = scheme.is_similar(overlaps, sizes[left, None] + sizes[right]) & (
            rank[left, None] > rank[right]
        )
        left_idx, right_idx = np.nonzero(is_match)
        return summarise_links(
            nodes,
            combined["copies"].to_numpy()[rows],
            np.stack([left[left_idx], right[right_idx]]),
        )

    cogrouped = probe_texts_df.groupBy("block", "slice").cogroup(
        candidate_texts_df.groupBy("block", "slice")
    )
    return cogrouped.applyInArrow(verify_pairs, LINK_SUMMARY_SCHEMA).unionByName(
        balls.link_summaries()
    )


def _build_balls(
    sets_df: DataFrame,
    groups_df: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
) -> Balls:
    """Build balls from the sets in `groups_df` whose similarity to their `leader` is at least `min_similarity`."""

    def is_in_ball(texts: pa.Array, centres: pa.Array) -> pa.Array:
        shingle_sets = (
            (extract_shingles(text.as_py(), shingle_words) for text in side)
            for side in (texts, centres)
        )
        return pa.array(
            [
                len(a & b) >= min_similarity * len(a | b)
                for a, b in zip(*shingle_sets, strict=True)
            ]
        )

    centres_df = sets_df.select(
        col("node").alias("leader"), col("text").cast("binary").alias("centre")
    )
    pairs_df = lookup_join(
        groups_df.select("node", "leader"), centres_df, "leader"
    ).join(sets_df, "node")
    members_df = pairs_df.filter(
        arrow_udf(is_in_ball, "boolean")(col("text").cast("binary"), "centre")
    )
    return Balls(members_df.withColumnRenamed("leader", "ball"))


def _count_shared_shingles(
    texts: list[bytes], left: np.ndarray, right: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and the `left` x `right` intersection sizes (not valid for self-pairs)."""
    token_ids = defaultdict(count().__next__)
    sets = [
        np.fromiter(
            map(token_ids.__getitem__, extract_shingles(text, shingle_words)), np.int64
        )
        for text in texts
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets)
    is_shared = np.bincount(tokens) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[tokens]]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]], _TOKEN_BATCH_SIZE
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _TOKEN_BATCH_SIZE), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, overlaps
