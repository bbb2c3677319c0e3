"""A file-backed string value whose updates appear atomic to readers."""

from bisect import bisect_left

from pyspark.sql import SparkSession

from quaymart.storage import files


class Pointer:
    """Stores each value as a sequentially numbered file under `uri`, committed once it ends in a newline.

    Files are immutable, so no atomic rename is needed and an interrupted write leaves the previous value in effect.
    The latest file is found by binary search rather than a directory listing. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._spark, self._uri = spark, uri

    def get(self) -> str | None:
        """Return the latest committed value, or None if there is none."""
        entries = (
            files.read_text_file(self._spark, self._note(index))
            for index in reversed(range(self._count()))
        )
        return next((entry[:-1] for entry in entries if entry.endswith("\n")), None)

    def set(self, value: str) -> None:
        files.write_note(self._spark, self._note(self._count()), value + "\n")

    def _note(self, index: int) -> str:
        return files.join_uri(self._uri, f"{index:012d}")

    def _count(self) -> int:
        def is_missing(index: int) -> bool:
            return not files.exists(self._spark, self._note(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(range(upper_bound), True, upper_bound // 4, key=is_missing)
