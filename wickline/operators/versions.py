"""Deduplicate rows by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], *version_cols: Column | str
) -> DataFrame:
    """Return the row with the highest version for each key. Additional `version_cols` break ties.

    Rows with the same key and version are assumed to be duplicates. This uses an aggregation rather than a window
    function so that partial aggregation removes duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.groupBy(*key_cols)
    if len(version_cols) == 1:
        # One flat buffer per column allows hash aggregation; a struct forces sort aggregation.
        return grouped.agg(
            *(max_by(name, version_cols[0]).alias(name) for name in value_cols)
        )
    return grouped.agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_row")
    ).select(*key_cols, "_row.*")
