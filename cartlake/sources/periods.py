"""A Parquet table partitioned by time period, where commits rewrite only affected partitions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from cartlake.functions.dates import SECONDS_PER_DAY
from cartlake.functions.names import ColumnOrName, as_column
from cartlake.operators.frames import literal_rows, empty_frame
from cartlake.sources.commits import AppendTable
from cartlake.sources.scratch import materialize

PERIOD_COLUMN = "period"
PERIOD_SECONDS = 14 * SECONDS_PER_DAY

_INDEX_SCHEMA = f"{PERIOD_COLUMN} bigint, copy int"


def period_of(epoch_column: ColumnOrName) -> Column:
    """Return the period number for a Unix timestamp."""
    return floor(as_column(epoch_column) / PERIOD_SECONDS)


def collect_periods(df: DataFrame, epoch_column: ColumnOrName) -> set[int]:
    """Collect the distinct periods in `df`. 32-bit timestamps yield a few thousand at most."""
    return {
        period for (period,) in df.select(period_of(epoch_column)).distinct().collect()
    }


class PeriodTable:
    """A table partitioned by the period of `epoch_column`.

    Each partition is double-buffered: a commit writes the inactive copy, then commits an index that
    points to it. Commits are therefore atomic, their cost scales with the partitions they touch,
    and storage never exceeds twice the table's size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, epoch_column: str):
        self.spark = spark
        self.schema = schema
        self.epoch = epoch_column
        self._rows = f"{path}/rows"
        self._index = AppendTable(spark, path, _INDEX_SCHEMA)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._scan(self._copies())

    def rewrite(
        self,
        name: str,
        periods: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite `periods` with `transform` applied to their rows. Idempotent per `name`.

        The output rows must fall within those periods.
        """

        def write_and_index() -> DataFrame:
            active_copies = self._copies()
            replaced_copies = {
                period: active_copies.pop(period)
                for period in periods
                if period in active_copies
            }
            copy_zero_periods = [
                period for period, copy in replaced_copies.items() if copy == 0
            ]
            df = materialize(
                transform(self._scan(replaced_copies))
                .withColumn(PERIOD_COLUMN, period_of(self.epoch))
                .withColumn(
                    "copy", col(PERIOD_COLUMN).isin(copy_zero_periods).cast("int")
                )
            )
            new_copies = dict(df.select(PERIOD_COLUMN, "copy").distinct().collect())
            if not new_copies.keys() <= set(periods):
                raise ValueError(f"rows lie outside the periods that {name} rewrites")
            writer = df.hint("rebalance", PERIOD_COLUMN).write.partitionBy(
                PERIOD_COLUMN, "copy"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._rows, "overwrite"
            )
            index_rows = (
                {PERIOD_COLUMN: period, "copy": copy}
                for period, copy in (active_copies | new_copies).items()
            )
            return literal_rows(self.spark, index_rows, _INDEX_SCHEMA)

        self._index.replace(name, write_and_index)

    def _copies(self) -> dict[int, int]:
        return dict(self._index.read().collect())

    def _scan(self, copy_by_period: dict[int, int]) -> DataFrame:
        if not copy_by_period:
            return empty_frame(self.spark, self.schema)
        partition_paths = (
            f"{self._rows}/{PERIOD_COLUMN}={period}/copy={copy}"
            for period, copy in copy_by_period.items()
        )
        return self.spark.read.schema(self.schema).parquet(*partition_paths)
