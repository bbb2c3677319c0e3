"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory, and processes the full output of
the previous stage. All but the last return complete rows of `documents`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaymart.llm.corpus import read_table, store
from quaymart.llm.exact import drop_exact_duplicates
from quaymart.llm.jaccard import drop_near_duplicates
from quaymart.llm.queries import (
    MIN_QUALITY,
    encode_documents,
    fit_quality_model,
    build_training_mix,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty, and identical texts get the same score."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(col("text")) >= MIN_QUALITY)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights. Null is treated as a separate source."""
    return build_training_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token ids, including duplicates. Null text gives null; empty text gives an empty array."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
