"""Helpers for column names read from file headers, which may contain any character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots, spaces and keywords literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing expressions through unchanged."""
    return F.col(quoted(col)) if isinstance(col, str) else col
