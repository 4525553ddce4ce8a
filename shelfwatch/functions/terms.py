"""Business definitions as column expressions. Statuses and types require an exact match."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_subtract

COMPLETED = "completed"
FAILED = "failed"
REDUCTION = "reduction"
RESTOCK = "restock"

# Normal order quantities range from 1 to this value, inclusive.
MAX_NORMAL_ORDER_QUANTITY = 3

# Sums of quantities that have not been range-checked can overflow a 64-bit integer.
WIDE_DECIMAL = "decimal(38, 0)"


def is_failed() -> Column:
    """Check whether the order was rejected for insufficient stock, which signals a stockout."""
    return col("order_status") == FAILED


def is_completed() -> Column:
    return col("order_status") == COMPLETED


def is_sale() -> Column:
    """Check whether the order is completed and has a positive quantity."""
    return is_completed() & (col("quantity") > 0)


def is_reduction() -> Column:
    return col("movement_type") == REDUCTION


def stock_decrease() -> Column:
    """Return a movement's stock decrease, or null if it is unknown or overflows a long."""
    return try_subtract("quantity_before", "quantity_after")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def has_valid_price() -> Column:
    return (col("price") > 0) & is_finite(col("price"))


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def decimal_sum(quantity: Column) -> Column:
    """Sum as a wide decimal to avoid overflow, returning 0 if there are no non-null values."""
    return or_zero(F.sum(quantity.cast(WIDE_DECIMAL)))


def try_cast_long(col_name: str) -> Column:
    """Cast a wide decimal column to long, returning null on overflow."""
    return col(col_name).try_cast("long").alias(col_name)
