"""Find owners that share fingerprints, at a scale of roughly one fingerprint per word in the corpus."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quaymart.llm.words import iter_chunks, mix64
from quaymart.operators.sizes import get_shuffle_partitions

# Target bucket size. Each task sorts one bucket at a time.
_FINGERPRINTS_PER_BUCKET = 1 << 20
_LINK_COLUMNS = ["owner", "other", "shared"]


def find_shared_fingerprints(
    texts_df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    expected_count: int,
) -> DataFrame:
    """Link each owner of a shared fingerprint to one other owner of that fingerprint.

    `fingerprint_fn` maps a batch with a `text` column to uniformly distributed uint64 fingerprints and their bigint
    owner IDs. `expected_count` is the estimated total number of fingerprints. Returns one row per (`owner`, `other`)
    pair, with the fingerprint count in `shared`. A fingerprint may be counted twice, but is never missed.

    Fingerprints are packed by bucket for the shuffle, at roughly ten bytes each. Duplicates within a chunk are linked
    and deduplicated map-side, which limits skew: even a fingerprint found in a third of the corpus adds only one entry
    per chunk to its bucket. The result has at most two rows per generated fingerprint.
    """
    n_buckets = max(
        ceil(expected_count / _FINGERPRINTS_PER_BUCKET),
        get_shuffle_partitions(texts_df.sparkSession),
    )

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, owners, links = _deduplicate_and_link(*fingerprint_fn(chunk))
            if not len(hashes):
                continue
            bucket_ids, starts = _bucket_hashes(hashes, n_buckets)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "hashes": [part.tobytes() for part in np.split(hashes, starts[1:])],
                    "owners": _compress_arrays(np.split(owners, starts[1:])),
                    "links": _compress_arrays(np.array_split(links, len(bucket_ids))),
                }
            )

    def link_owners(packed: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(packed["hashes"].to_pylist()), np.uint64)
        *_, links = _deduplicate_and_link(hashes, _decompress_arrays(packed["owners"]))
        links = np.concatenate(
            [_decompress_arrays(packed["links"]).reshape(-1, 3), links]
        )
        owner_hashes = mix64(links[:, 0].view(np.uint64))
        order = np.argsort(owner_hashes)
        bucket_ids, starts = _bucket_hashes(owner_hashes[order], n_buckets)
        return pa.table(
            {
                "bucket": bucket_ids,
                "links": _compress_arrays(np.split(links[order], starts)[1:]),
            }
        )

    def sum_links(packed: pa.Table) -> pa.Table:
        return pa.table(
            list(
                _aggregate_links(
                    *_decompress_arrays(packed["links"]).reshape(-1, 3).T
                ).T
            ),
            _LINK_COLUMNS,
        )

    packed_df = texts_df.mapInArrow(
        pack_fingerprints, "bucket int, hashes binary, owners binary, links binary"
    )
    partitioned_df = packed_df.repartitionById(n_buckets, "bucket")
    links_df = partitioned_df.groupBy("bucket").applyInArrow(
        link_owners, "bucket int, links binary"
    )
    return links_df.groupBy("bucket").applyInArrow(
        sum_links, "owner bigint, other bigint, shared bigint"
    )


def _bucket_hashes(
    sorted_hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted hashes and return the ID and start offset of each non-empty bucket."""
    return np.unique(
        ((sorted_hashes >> 32) * n_buckets >> 32).astype(np.int32), return_index=True
    )


def _compress_arrays(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [zstandard.compress(array.tobytes(), 1) for array in arrays], pa.binary()
    )


def _decompress_arrays(compressed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.decompress, compressed.to_pylist())), np.int64
    )


def _aggregate_links(
    owner: np.ndarray, other: np.ndarray, shared: np.ndarray
) -> np.ndarray:
    """Sum `shared` by (`owner`, `other`) and return one row of `_LINK_COLUMNS` per pair."""
    pairs = pa.table([owner, other, shared], _LINK_COLUMNS).group_by(
        ["owner", "other"], use_threads=False
    )
    totals = pairs.aggregate([("shared", "sum")])
    return np.column_stack(
        [totals[name].to_numpy() for name in ("owner", "other", "shared_sum")]
    )


def _deduplicate_and_link(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, their minimum owner IDs, and one row of `_LINK_COLUMNS` per linked pair.

    Each owner of a shared hash links to the minimum owner, which in turn links to the maximum owner.
    """
    if not len(hashes):
        return hashes, owners, np.empty((0, 3), np.int64)
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    sizes = np.diff(starts, append=len(hashes))
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    is_shared = min_owners != max_owners
    owner = owners[np.repeat(is_shared, sizes)]
    low, high = (
        np.repeat(bound[is_shared], sizes[is_shared])
        for bound in (min_owners, max_owners)
    )
    return (
        hashes[starts],
        min_owners,
        _aggregate_links(owner, np.where(owner == low, high, low), np.ones_like(owner)),
    )
