"""Exact substring deduplication: remove repeated passages using suffix automata built from reference shards.

Matching every document against an automaton of every other would take quadratic time. Instead, texts are split into
blocks, and fingerprints determine which blocks serve as references and which shards each block must probe.
Fingerprints only generate candidates; the automata compare the actual words and decide what is removed.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quaymart.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    store,
    join_document_results,
)
from quaymart.llm.fingerprints import find_shared_fingerprints
from quaymart.llm.slices import Slices
from quaymart.llm.suffix_automaton import SuffixAutomaton
from quaymart.llm.words import (
    Words,
    chunk_texts,
    iter_chunks,
    concat_ranges,
    hash_windows,
)

# Adjacent blocks overlap by the window length minus one word, so each window belongs to exactly one block.
WINDOWS_PER_BLOCK = 256
# A shard is split across several tasks when it gets more than this many probes per reference block.
_VISITS_PER_REFERENCE_BLOCK = 8
# An automaton has at most two states and three transitions per word.
_AUTOMATON_BYTES_PER_WORD = 600
_MATCH_SCHEMA = "block bigint, start bigint, stop bigint"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shard_words: int = 100_000,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs at another position, in the same text or another.

    All occurrences are removed, and duplicates are detected on the original input. Words are compared exactly,
    ignoring the whitespace between them. Returns `docs` with the passages removed from `text`, and with the columns
    `n_words`, `n_removed` and `removed_spans` (`[start, stop)` word positions) added or replaced.

    Each reference shard has about `shard_words` words. The automata are broadcast if their combined memory footprint
    is at most `broadcast_bytes`. Otherwise, each shard is shuffled only to the tasks whose blocks probe it.

    Null text stays null and has no words. Every row is treated as a separate document, even if it duplicates another
    row or has no `doc_id`.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = store(
        _split_into_blocks(docs, min_words).withColumn(
            "block", monotonically_increasing_id()
        ),
        "text-blocks",
    )
    reference_pairs = _find_reference_blocks(blocks, min_words)
    blocks_per_shard = ceil(shard_words / (WINDOWS_PER_BLOCK + min_words))
    routed = store(
        blocks.select("block", "text").join(
            _route_to_shards(reference_pairs, blocks_per_shard), "block"
        ),
        "routed-blocks",
    )

    reference = routed.filter(col("home").isNotNull()).select(
        col("home").alias("shard"), "text"
    )
    probes = routed.select(explode("shards").alias("shard"), "block", "text", "home")
    probes = probes.select(
        "shard", "block", "text", col("home").eqNullSafe(col("shard")).alias("at_home")
    )
    automaton_bytes = F.sum(
        octet_length("text")
        + (WINDOWS_PER_BLOCK + min_words) * _AUTOMATON_BYTES_PER_WORD
    )
    if (reference.agg(automaton_bytes).first()[0] or 0) <= broadcast_bytes:
        matches = _match_broadcast(probes, reference, min_words)
    else:
        matches = _match_by_shard(
            probes, reference, min_words, blocks_per_shard * _VISITS_PER_REFERENCE_BLOCK
        )

    doc_matches = matches.join(
        blocks.select("block", *DOCUMENT_KEY, "first_word"), "block"
    )
    span = struct(
        *((col("first_word") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    spans = store(
        doc_matches.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_set(span)).alias("spans")
        ),
        "repeated-spans",
    )

    deduplicated = join_document_results(docs, spans).select(
        "document", _remove_spans(col("document.text"), col("spans")).alias("cut")
    )
    document = col("document")
    for name in ("text", "n_words", "n_removed", "removed_spans"):
        document = document.withField(name, col("cut")[name])
    return deduplicated.select(document.alias("document")).select("document.*")


def _split_into_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """Return `DOCUMENT_KEY`, `first_word` and `text` for each block. Texts shorter than a window yield no blocks."""
    texts = select_keyed_texts(docs)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            block_counts = -(
                -np.maximum(words.counts - min_words + 1, 0) // WINDOWS_PER_BLOCK
            )
            rows = np.repeat(np.arange(len(chunk)), block_counts)
            first = (
                concat_ranges(np.zeros_like(block_counts), block_counts)
                * WINDOWS_PER_BLOCK
            )
            last = (
                np.minimum(
                    first + WINDOWS_PER_BLOCK + min_words - 1, words.counts[rows]
                )
                - 1
            )
            bounds = zip(
                words.starts[words.first[rows] + first],
                words.ends[words.first[rows] + last],
                strict=True,
            )
            block_texts = pa.array(
                [words.data[start:stop].tobytes() for start, stop in bounds],
                pa.binary(),
            )
            keys = chunk.select(DOCUMENT_KEY).take(rows)
            yield keys.append_column("first_word", pa.array(first)).append_column(
                "text", block_texts
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        split_partition,
        f"doc_id {id_type}, text_hash bigint, first_word bigint, text binary",
    )


def _find_reference_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Pair each `block` with reference blocks (`witness`) so that each of its repeated windows recurs in one of them."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(chunk["text"])
        window_counts = words.counts - min_words + 1
        padded = np.full((len(chunk), WINDOWS_PER_BLOCK), np.iinfo(np.uint64).max)
        is_valid = np.arange(WINDOWS_PER_BLOCK) < window_counts[:, None]
        padded[is_valid] = hash_windows(words.hashes(), min_words)[
            concat_ranges(words.first[:-1], window_counts)
        ]
        padded.sort(axis=1)
        # Duplicates within a block get the bitwise complement of the block ID as their owner, so they count as shared.
        is_duplicate = np.pad(padded[:, 1:] == padded[:, :-1], ((0, 0), (1, 0)))[
            is_valid
        ]
        owners = np.repeat(chunk["block"].to_numpy(), window_counts)
        return padded[is_valid], np.where(is_duplicate, ~owners, owners)

    def decode_block_id(owner_col: str) -> Column:
        return greatest(col(owner_col), bitwise_not(owner_col))

    owner_pairs = find_shared_fingerprints(
        blocks.select("block", "text"),
        compute_fingerprints,
        blocks.count() * WINDOWS_PER_BLOCK,
    )
    pairs = owner_pairs.select(
        decode_block_id("owner").alias("block"),
        decode_block_id("other").alias("witness"),
    )
    return store(pairs.distinct(), "witness-blocks")


def _route_to_shards(reference_pairs: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Return the `shards` each `block` must probe and, for a reference block, the `home` shard that contains it."""
    num_shards = max(
        ceil(reference_pairs.select("witness").distinct().count() / blocks_per_shard), 1
    )
    shard = pmod(xxhash64("witness"), lit(num_shards))
    assignments = reference_pairs.select(
        col("witness").alias("block"), shard.alias("home")
    )
    routes = reference_pairs.select("block", shard.alias("visited")).unionByName(
        assignments, allowMissingColumns=True
    )
    return routes.groupBy("block").agg(
        collect_set("visited").alias("shards"), F.max("home").alias("home")
    )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton(text.split() for text in reference["text"].to_pylist())


def _match_broadcast(
    probes: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(shard))],
            }
        )

    automata = reference.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = probes.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_automaton = cache(
            lambda shard: pickle.loads(broadcast_automata.value[shard])
        )
        for batch in batches:
            yield from _find_matches(
                batch, map(load_automaton, batch["shard"].to_pylist()), min_words
            ).to_batches()

    return probes.mapInArrow(match_partition, _MATCH_SCHEMA)


def _match_by_shard(
    probes: DataFrame, reference: DataFrame, min_words: int, probes_per_task: int
) -> DataFrame:
    def match_group(probe_blocks: pa.Table, shard: pa.Table) -> pa.Table:
        return _find_matches(
            probe_blocks, [_build_automaton(shard)] * len(probe_blocks), min_words
        )

    slices = Slices(probes, ["shard"], lit(1 / probes_per_task))
    salted = slices.deal(probes, by="block")
    replicated = slices.repeat(reference.toDF("shard", "text"))
    return (
        salted.groupBy("shard", "slice")
        .cogroup(replicated.groupBy("shard", "slice"))
        .applyInArrow(match_group, _MATCH_SCHEMA)
    )


def _find_matches(
    probes: pa.Table | pa.RecordBatch,
    automata: Iterable[SuffixAutomaton],
    min_words: int,
) -> pa.Table:
    columns = (probes[name].to_pylist() for name in ("block", "text", "at_home"))
    matches = [
        (block, *span)
        for automaton, block, text, is_own_shard in zip(automata, *columns, strict=True)
        for span in automaton.maximal_spans(text.split(), min_words, twice=is_own_shard)
    ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 3).T), ["block", "start", "stop"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in the sorted `spans` and their trailing whitespace. Return the text and removal metadata."""

    def remove_from_chunk(texts: pa.Array, spans_per_text: pa.Array) -> pa.StructArray:
        words = Words(texts)
        cleaned = texts.cast(pa.binary()).to_pylist()
        merged_spans = [
            _merge_spans(text_spans or []) for text_spans in spans_per_text.to_pylist()
        ]
        for row, removed in enumerate(merged_spans):
            if removed:
                starts = np.append(
                    words.starts[words.first[row] : words.first[row + 1]],
                    words.offsets[row + 1],
                )
                bounds = [0, *(starts[np.ravel(removed)] - words.offsets[row]), None]
                cleaned[row] = b"".join(
                    cleaned[row][start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
                )
        columns = {
            "text": pa.array(cleaned, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_removed": pa.array(
                [
                    sum(stop - start for start, stop in removed)
                    for removed in merged_spans
                ],
                pa.int64(),
            ),
            "removed_spans": pa.array(merged_spans, _SPANS_TYPE),
        }
        return pa.record_batch(columns).to_struct_array()

    def remove_from_batch(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_from_chunk(texts[chunk], spans_per_text[chunk])
                for chunk in chunk_texts(texts)
            ]
        )

    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"
    return arrow_udf(remove_from_batch, schema)(text, spans)


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and merged[-1][1] >= span["start"]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged
