"""Queries that apply each operator to a full table in a corpus folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, sha2, trim, zeroifnull

from quaymart.llm.corpus import read_table
from quaymart.llm.embeddings import cluster_embeddings
from quaymart.llm.exact import find_exact_duplicates
from quaymart.llm.html_text import extract_main_text
from quaymart.llm.jaccard import cluster_by_jaccard
from quaymart.llm.licences import LicenceScanner
from quaymart.llm.mixing import SourceMix
from quaymart.llm.pieces import PieceCodec
from quaymart.llm.quality import QualityModel
from quaymart.llm.substrings import remove_repeated_passages
from quaymart.llm.urls import ALLOW, BLOCK, UrlFilter
from quaymart.llm.vocabulary import Vocabulary
from quaymart.llm.words import single_spaced
from quaymart.operators.frames import create_local_df

MIN_QUALITY = 0.3
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out for evaluation, and false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality classifier with documents labelled high quality as positives, excluding the held-out set."""
    return QualityModel.fit(docs, labels.filter((col("quality") == 1) & ~is_held_out()))


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus size, cycling weights 3, 1, 2 over the sources and capping upsampling at 2x."""
    return SourceMix(docs, (3, 1, 2), volume=1.5, max_repeats=2)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's four best segmentations, and whether the best one round-trips to the original text."""
    codec = PieceCodec(docs.sparkSession, Vocabulary.load(model_path))
    encoded = docs.select(
        "doc_id", codec.encode(col("text"), n_best=4).alias("encoding")
    )
    n_tokens = zeroifnull(array_size("encoding.ids")).cast("bigint")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "encoding.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, and flag the documents whose labels were held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids, with n-best alternatives and a round-trip check."""
    return encode_documents(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated passages of at least 35 words, and return a SHA-256 digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_words=35
    )
    digest = sha2(trim(single_spaced(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed_spans"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = read_table(spark, folder, "pages").select(
        "page_id", "url", extract_main_text(col("html")).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, folder, "documents")).plan()


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences in every document, along with the matching paragraphs."""
    docs = read_table(spark, folder, "documents")
    return LicenceScanner(docs).scan(docs)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    return cluster_by_jaccard(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    url_filter = UrlFilter(
        create_local_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    verdicts = read_table(spark, folder, "pages").select(
        "page_id", url_filter.judge(col("url")).alias("judged")
    )
    return verdicts.select("page_id", "judged.*")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings by cosine similarity with a threshold of 0.9, and keep the first of each cluster."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.9)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate documents after whitespace normalisation, and keep the first of each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
