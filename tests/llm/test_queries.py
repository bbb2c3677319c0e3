"""Tests for the queries and the pipeline on a sample corpus."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quaymart.llm import expected_sql, queries
from quaymart.llm.corpus import read_table, store
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, apply_random_edits, with_conflicting_columns

EXPECTED_SQL = {
    queries.repeated_passages: expected_sql.REPEATED_PASSAGES,
    queries.similar_documents: expected_sql.SIMILAR_DOCUMENTS,
    queries.similar_embeddings: expected_sql.SIMILAR_EMBEDDINGS,
    queries.equal_documents: expected_sql.EXACT_DUPLICATES,
    queries.url_verdicts: expected_sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def corpus(sample_data):
    return sample_data / "sf0.01"


@pytest.fixture(scope="module")
def labels(corpus):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(corpus / "labels.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_sql(query(spark, str(corpus)), EXPECTED_SQL[query], corpus)


def test_predicts_quality_for_held_out_documents(spark, corpus, labels):
    rows = queries.quality_scores(spark, str(corpus)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 20 * confusion[1, 0]
        and confusion[0, 0] >= 10 * confusion[0, 1]
        and confusion[0, 0]
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus, labels):
    source_df = read_table(spark, corpus, "documents")
    good_text = next(
        row.text
        for row in source_df.collect()
        if labels.get(row.doc_id) and row.n_chars > 3000
    )
    injected_rows = [
        (-3, good_text),
        (-2, good_text.replace(" ", "  ")),
        (-1, apply_random_edits(good_text, 1, 2)),
        (-3, good_text),
        (None, None),
        (-4, ""),
    ]
    docs_df = with_conflicting_columns(
        source_df.unionByName(documents(spark, injected_rows), allowMissingColumns=True)
    )
    input_dtypes, stage_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, str(corpus)), name)
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_counts
    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert [
        [counts[doc_id] for doc_id in (-3, -2, -1)] for counts in stage_counts[:3]
    ] == [[2, 1, 1], [1, 0, 1], [1, 0, 0]]
    assert (
        near_deduped < exact_deduped < filtered
        and mixed.keys() <= near_deduped.keys()
        and max(mixed.values()) == 2
    )
    assert encoded == mixed and docs_df.filter("NOT round_trip").isEmpty()


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(corpus / table).empty_table(), tmp_path / table)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
