"""Money arithmetic in whole cents.

Amounts arrive as 32-bit floats, whose sums depend on row order. Whole cents stored as doubles
sum exactly up to 9e13 currency units, in any order, and an extreme amount cannot cause an
overflow that fails the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def cents(column: str) -> Column:
    """Convert an amount to whole cents, rounding half-up. Null, NaN and infinity become 0."""
    value = col(column).cast("double")
    return when(F.abs(value) < float("inf"), F.round(value * 100)).otherwise(0.0)


def line_cents() -> Column:
    """Return the line total (price times quantity) in cents, or 0 if either is missing."""
    return cents("price") * coalesce("quantity", lit(0))


def sum_cents(value: Column, where: Column) -> Column:
    """Sum cents over the rows that match a condition, returning 0 if none match."""
    return F.sum(when(where, value).otherwise(0.0))


def amount(amount_cents: Column) -> Column:
    """Convert cents to currency units."""
    return amount_cents / 100
