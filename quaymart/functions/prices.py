"""Price expressions. A null discount or tax is treated as zero; a null price gives null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, zeroifnull


def net_price() -> Column:
    """Return the line price after discount."""
    return col("l_extendedprice") * (1 - zeroifnull("l_discount"))


def gross_price() -> Column:
    """Return the line price after discount and tax."""
    return net_price() * (1 + zeroifnull("l_tax"))


def to_cents(amount_col: str) -> Column:
    """Convert an amount to whole cents so that sums do not depend on the order of addition."""
    return rint(col(amount_col) * 100)
