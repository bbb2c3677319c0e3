"""Model features that are robust to common data quality issues in raw line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    floor,
    isnull,
    least,
    lit,
    rint,
    upper,
    when,
    xxhash64,
)

_WHITE_SPACE = " \t\r\n\N{NO-BREAK SPACE}"


def ship_mode() -> Column:
    """Hash the trimmed, upper-cased ship mode. Null and blank modes get the same hash."""
    return xxhash64(coalesce(upper(btrim("l_shipmode", lit(_WHITE_SPACE))), lit("")))


def quantity_band() -> Column:
    """Bucket the absolute quantity in steps of 10, with one bucket for 100 and above, and -1 for null."""
    bucket = floor(least(F.abs("l_quantity"), lit(100)) / 10)
    return when(isnull("l_quantity"), -1).otherwise(bucket)


def discount_percent() -> Column:
    """Normalise a discount given as a fraction or a percentage to a whole percentage; null if out of range."""
    discount = col("l_discount")
    return rint(
        when(discount.between(0, 1), discount * 100).when(
            discount.between(1, 100), discount
        )
    )
