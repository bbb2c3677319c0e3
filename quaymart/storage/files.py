"""File system helpers for directories and small files, accessed by URI using the session's Hadoop configuration."""

import logging
import tempfile
import time
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

logger = logging.getLogger(__name__)


def join_uri(uri: str, *segments: str) -> str:
    """Append path segments to a URI."""
    return "/".join((uri.rstrip("/"), *segments))


def timestamped_name() -> str:
    """Return a directory name from the current UTC time. Names sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def _resolve(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, including its scheme."""
    fs, path = _resolve(spark, uri)
    return fs.makeQualified(path).toString()


def uris_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two URIs are equal or one is nested under the other."""
    shorter, longer = sorted(
        (join_uri(qualify_uri(spark, uri), "") for uri in (first, second)), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve(spark, uri)
    return fs.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve(spark, uri)
    return fs.isFile(path)


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve(spark, uri)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def glob_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def list_partition_values(
    spark: SparkSession, uri: str, column: str
) -> list[str | None]:
    """Return a directory's partition values for `column` as strings, with None for the null partition."""
    prefix = f"{column}="
    values = (
        name.removeprefix(prefix)
        for name in list_names(spark, uri)
        if name.startswith(prefix)
    )
    return [None if value == _NULL_PARTITION else unquote(value) for value in values]


def get_size_bytes(spark: SparkSession, uri: str) -> int:
    """Return the total size in bytes of the files under a URI."""
    fs, path = _resolve(spark, uri)
    return fs.getContentSummary(path).getLength()


def write_note(spark: SparkSession, uri: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, uri, text.encode())


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create or overwrite a file whose content fits in memory."""
    fs, path = _resolve(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, uri: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, path = _resolve(spark, uri)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_parquet(
    df: DataFrame, uri: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire Parquet directory and return a DataFrame that reads from it."""
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    start = time.monotonic()
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        uri
    )
    logger.info("wrote %s in %.1f s", uri, time.monotonic() - start)
    written_df = df.sparkSession.read.schema(df.schema).parquet(uri)
    return written_df.select(df.columns) if partition_by else written_df


def is_complete(spark: SparkSession, uri: str) -> bool:
    """Return whether the last `write_parquet` to this directory completed, based on its success marker."""
    return exists(spark, join_uri(uri, _SUCCESS_MARKER))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for working data under `spark.checkpoint.dir`, where it outlives any executor.

    Only a session that runs on a single machine may leave the setting out.
    """
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _local_scratch_root()
    return join_uri(scratch_root, f"{purpose}-{uuid.uuid4().hex}")


@cache
def _local_scratch_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="quaymart-")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to a scratch directory to truncate its lineage and get accurate size statistics."""
    return write_parquet(df, create_scratch_folder(df.sparkSession, purpose))
