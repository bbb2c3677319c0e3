"""Read corpus tables, materialize intermediate results, and join operator results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct, xxhash64

from quaymart.operators.joins import lookup_join
from quaymart.session import settings
from quaymart.storage import files

# Ids may be null or duplicated, so per-document results use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are unused once its result is written, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, base_uri: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` Parquet table under `base_uri`."""
    return spark.read.parquet(files.join_uri(str(base_uri), f"{name}.parquet"))


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a step's result in shared scratch storage, so that executor loss recomputes at most one step."""
    with settings(frame.sparkSession, _WRITE_CONF):
        return files.materialize(frame, purpose)


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `DOCUMENT_KEY` and `text` to avoid name collisions between document and operator columns."""
    return docs.select("doc_id", text_hash(), "text")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into a `document` struct and left join `results` on `DOCUMENT_KEY`."""
    packed = docs.select("doc_id", text_hash(), struct("*").alias("document"))
    return lookup_join(packed, results, DOCUMENT_KEY, "left", null_safe=True).drop(
        *DOCUMENT_KEY
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one complete document row for each `DOCUMENT_KEY` in `keys`.

    Ties between rows with the same id and text are broken deterministically by a hash of the other columns.
    """
    non_text_cols = (
        docs[_quote_identifier(name)] for name in docs.drop("text").columns
    )
    tiebreaker = xxhash64(struct(*non_text_cols).cast("string"))
    packed = docs.select(
        "doc_id", text_hash(), tiebreaker.alias("rank"), struct("*").alias("document")
    )
    # Union with the keys and aggregate instead of joining, so the texts are shuffled only once.
    combined = packed.unionByName(
        keys.select(*DOCUMENT_KEY, lit(True).alias("wanted")), allowMissingColumns=True
    )
    deduped = combined.groupBy(DOCUMENT_KEY).agg(
        min_by("document", "rank").alias("row"), F.max("wanted").alias("wanted")
    )
    return deduped.filter("wanted").select("row.*")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
