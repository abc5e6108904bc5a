"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfline.operators.joins import lookup


def with_merge_action(
    after: DataFrame, before: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``merge_action`` to each row of ``after``: ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*(name for name in after.columns if name not in keys))
    old_values = col("_earlier")
    action = (
        when(old_values.isNull(), "inserted")
        .when(old_values == values, "unchanged")
        .otherwise("updated")
    )
    joined = lookup(after, before.select(*keys, values.alias("_earlier")), keys)
    return joined.withColumn("merge_action", action).drop("_earlier")
