"""Build small test corpora. All words and pages are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from quaymart.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "text_hash",
    "rank",
    "wanted",
    "row",
    "size",
    "rate",
    "lot",
    "score",
    "node",
    "spans",
)


def generate_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba do ki lu me na or pe qui ra su ti".split()

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        word = "".join(
            syllables[word_id // 12**position % 12]
            for position in range(4)
            if word_id >= 12**position
        )
        return word + rng.choice(["", "", "", "", "", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a map column and a dotted column name."""
    conflicting_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        conflicting_columns | {"a.b": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the connected component label of each node, with nodes numbered from 0."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def min_component_ids(
    ids: Sequence[int | None], labels: Sequence[int]
) -> list[int | None]:
    """Return the smallest non-null id in each row's component, or None if there is none."""
    labelled_ids = [
        (label, row_id)
        for label, row_id in zip(labels, ids, strict=True)
        if row_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return [min_id_by_label.get(label) for label in labels]
