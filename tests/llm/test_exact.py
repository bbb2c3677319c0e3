import hashlib
import re

import pytest
from pyspark.sql.functions import lit

from quaymart.llm import exact
from quaymart.llm.exact import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    min_component_ids,
    generate_prose,
    with_conflicting_columns,
)

LONG_TEXT = generate_prose(1, 100_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " ",
            "\t\n",
            "a b",
            "a \r\n b",
            "a\x0bb",
            " a b",
            "a b ",
            "A b",
            "a\xa0b",
        ]
    ),
    *enumerate([LONG_TEXT, LONG_TEXT, LONG_TEXT + "x"], 20),
    *((100 + i, "the same again") for i in range(200)),
    *[
        (50, "twice"),
        (50, "twice"),
        (50, "another text"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
    ],
]


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("fan_in", [2, 8])
def test_duplicate_groups_match_brute_force(spark, fan_in, no_broadcast):
    texts = [normalize_whitespace(text) for _, text in ROWS]
    keep_ids = min_component_ids(
        [doc_id for doc_id, _ in ROWS], [texts.index(text) for text in texts]
    )
    expected = [
        (
            doc_id,
            keep_id,
            texts.count(text),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text, keep_id in zip(ROWS, texts, keep_ids, strict=True)
    ]
    assert to_multiset(
        find_exact_duplicates(
            documents(spark, ROWS, partitions=9), fan_in=fan_in
        ).collect()
    ) == to_multiset(expected)


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(normalize_whitespace(row.text) for row in rows) == sorted(
        {normalize_whitespace(text) for _, text in ROWS}
    )
    assert {(0, None), (50, "twice"), (100, "the same again"), (None, "no id")} <= {
        row[:2] for row in rows
    }
    assert all(row.document == "document" and row.tags == {"k": "v"} for row in rows)


def test_merge_runs_uses_multi_pass_sort_aggregation_without_python_udfs(spark):
    entries = spark.range(64).selectExpr(
        "id % 8 AS run",
        "'x' AS text_sha256",
        "1 AS length",
        "id % 2 AS second_hash",
        "struct(id) AS keeper",
    )
    merged = merge_runs(entries.withColumn("group_size", lit(1)), runs=8, fan_in=2)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 4
        and "HashAggregate" not in plan
        and "Python" not in plan
    )
    assert sorted((row.keeper.id, row.group_size) for row in merged.collect()) == [
        (0, 32),
        (1, 32),
    ]


def test_digest_collision_raises_error(spark, monkeypatch):
    colliding_digests = {
        "text_sha256": lit("same"),
        "length": lit(1),
        "second_hash": lit(1),
    }
    monkeypatch.setattr(exact, "_identity", lambda: colliding_digests)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, [(1, "a"), (2, "b")]))


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
