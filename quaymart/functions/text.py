"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, trim


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))
