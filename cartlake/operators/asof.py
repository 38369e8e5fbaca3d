"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cartlake.operators.ordered import last_before, scan_groups


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    name: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the matching event's columns to each row as the struct `name`, or null if none matches.

    Both sides must have the `keys`, `time_col` and `sequence_col` columns; `sequence_col` breaks
    timestamp ties. Events at exactly the row's timestamp can match, events with a null timestamp
    sort first, and null keys never match.

    The two sides are unioned and sorted rather than joined, so the work stays linear even for a hot
    key with many rows and events. See `scan_groups` for `census`.
    """
    payload = struct(*(column for column in events.columns if column not in keys))
    events = events.dropna(subset=list(keys)).select(
        *keys, time_col, sequence_col, payload.alias("_event")
    )
    is_left_row = col("_event").isNull()
    timeline = scan_groups(
        df.unionByName(events, allowMissingColumns=True),
        keys,
        [time_col, is_left_row, sequence_col],
        {name: last_before("_event")},
        census=census,
    )
    return timeline.filter(is_left_row).drop("_event")
