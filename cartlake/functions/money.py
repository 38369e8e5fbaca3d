"""Deterministic monetary sums that do not depend on aggregation order.

Amounts have at most two decimal places, so they are summed as whole cents. Integers stored as
doubles sum exactly up to 2**53 cents (90 trillion) and lose precision rather than fail beyond that,
at a tenth of the cost of decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

from cartlake.functions.names import ColumnOrName, as_column

REPORT_DECIMALS = 3


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to a whole number of cents."""
    return rint(as_column(amount) * 100)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to an amount."""
    return as_column(cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate non-null amounts into an exact sum, or null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def report_sum(amount: ColumnOrName) -> Column:
    """Sum like `money_sum`, but include fractional cents and round to `REPORT_DECIMALS` places.

    Use this for tables with inferred schemas, where amounts may have more than two decimal places.
    """
    fractional_cents = as_column(amount) * 100 - to_cents(amount)
    return F.round(
        from_cents(F.sum(to_cents(amount)) + F.sum(fractional_cents)), REPORT_DECIMALS
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to `REPORT_DECIMALS` places."""
    return F.round(as_column(part) * 100 / as_column(total), REPORT_DECIMALS)
