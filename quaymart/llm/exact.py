"""Exact deduplication by a tree merge of sorted digest runs, using only the DataFrame API."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from quaymart.llm.corpus import select_keyed_texts, select_one_row_per_key, store
from quaymart.llm.words import single_spaced
from quaymart.operators.joins import lookup_join

# Entries are merged only if the digest, the length and a second, independent hash of their texts all match.
_DEDUP_KEY = ["text_sha256", "length", "second_hash"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digests, so deduplicating them would lose data."""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = single_spaced,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents whose texts are equal after `normalise`, and mark the smallest `doc_id` in each group as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`. `fan_in` runs are
    merged at a time; 2 gives a binomial tree. With `compare_texts`, duplicates are also verified byte by byte, which
    costs one shuffle of the texts.

    By default, null text is treated as empty and consecutive whitespace is collapsed. Rows with the same id and text
    as the kept row are also `kept` and count towards `group_size`. A null id is kept only if its group has no other id.
    """
    marked = _mark_duplicates(docs, normalise, fan_in, compare_texts)
    keep_id = col("keeper.doc_id")
    is_kept = keep_id.eqNullSafe(col("doc_id"))
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = single_spaced,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return exactly one unchanged row of `docs` per `find_exact_duplicates` group, even if rows are identical."""
    marked = _mark_duplicates(docs, normalise, fan_in, compare_texts)
    return select_one_row_per_key(docs, marked.select("keeper.*"))


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge runs 0 to `runs - 1` into a single run with the `keeper` and `group_size` of every text.

    Each round merges `fan_in` adjacent runs. Runs are partitioned by digest, so the last round has the same
    parallelism as the first. No task receives more than `fan_in` entries per text, regardless of its duplicate count.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def merge_entries(sorted_entries: DataFrame) -> DataFrame:
        # Taking the min of a struct uses a sort-based aggregate, which makes one pass over the sorted entries.
        groups = sorted_entries.groupBy("run", *_DEDUP_KEY)
        return groups.agg(
            F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
        )

    entries = merge_entries(entries.sortWithinPartitions("run", *_DEDUP_KEY))
    while runs > 1:
        entries = merge_entries(entries.withColumn("run", floor(col("run") / fan_in)))
        runs = -(-runs // fan_in)
    return entries.drop("run")


def _mark_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column],
    fan_in: int,
    compare_texts: bool,
) -> DataFrame:
    texts = select_keyed_texts(docs).withColumn(
        "text", coalesce(normalise(col("text")), lit(""))
    )
    digests = store(
        texts.withColumns(_identity())
        .withColumn("run", spark_partition_id())
        .drop("text"),
        "digests",
    )
    num_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    representative = struct(
        col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash"
    )
    entries = digests.select(
        "run", *_DEDUP_KEY, representative.alias("keeper"), lit(1).alias("group_size")
    )
    groups = store(merge_runs(entries, num_runs, fan_in), "digest-groups")
    marked = lookup_join(digests, groups, _DEDUP_KEY)
    if compare_texts:
        _check_digest_collisions(docs, marked.filter(col("group_size") > 1), normalise)
    return marked


def _identity() -> dict[str, Column]:
    return dict(
        zip(
            _DEDUP_KEY,
            (sha2("text", 256), octet_length("text"), xxhash64("text")),
            strict=True,
        )
    )


def _check_digest_collisions(
    docs: DataFrame, duplicates: DataFrame, normalise: Callable[[Column], Column]
) -> None:
    """Raise `DigestCollisionError` if a group has different texts. Each task shuffles at most two texts per group."""
    duplicate_ids = store(duplicates.select("doc_id").distinct(), "copy-ids")
    texts = lookup_join(
        docs.select("doc_id", "text"),
        duplicate_ids,
        "doc_id",
        "left_semi",
        null_safe=True,
    )
    texts = texts.select(
        coalesce(normalise(col("text")), lit("")).alias("text")
    ).withColumns(_identity())
    collisions = (
        texts.groupBy(_DEDUP_KEY)
        .agg((F.min("text") != F.max("text")).alias("mixed"))
        .filter("mixed")
    )
    if collision := store(collisions, "digest-collisions").first():
        raise DigestCollisionError(
            f"different texts have the digest {collision.text_sha256}"
        )
