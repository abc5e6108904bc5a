"""Lookup joins against tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

MAX_BROADCAST_BYTES = 8 << 20

# Only the most frequent keys are salted. Any other key has few rows, or under 0.1% of all rows.
SALTED_KEYS = 1000
HOT_ROWS = 2000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's files are small. Tables above the threshold use shuffle joins."""
    return broadcast(df) if estimated_bytes(df) <= MAX_BROADCAST_BYTES else df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``rows`` with a null-safe join.

    ``on`` lists the join keys, or maps the key columns of ``table`` to those of ``rows``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    With plain equality, a table just grouped by the join key would reuse that partitioning and
    disable skew handling. The null-safe comparison forces a separate shuffle.
    """
    key_mapping = on if isinstance(on, Mapping) else {key: key for key in on}
    key_aliases = {key: f"_lookup_{key}" for key in key_mapping}
    join_condition = " and ".join(
        f"`{left_key}` <=> `{key_aliases[key]}`"
        for key, left_key in key_mapping.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, key_counts: DataFrame, spread_by: str
) -> DataFrame:
    """Run a left :func:`lookup`, salting hot keys by a hash of ``spread_by`` to distribute them across tasks.

    Use this for keys with near-duplicate rows, which compress so well that AQE underestimates the skew.
    ``key_counts`` has one row per key: the key columns, followed by the row count.
    """
    *join_keys, count_col = key_counts.columns
    hot_keys = (
        key_counts.filter(col(count_col) > HOT_ROWS)
        .orderBy(desc(count_col), *join_keys)
        .limit(SALTED_KEYS)
    )
    # The square root balances rows per salt value against replication of the lookup row.
    salt_counts = broadcast(
        hot_keys.selectExpr(*join_keys, f"ceil(sqrt(`{count_col}`)) as _lanes")
    )
    salted = lookup(rows, salt_counts, join_keys).selectExpr(
        "*", f"pmod(xxhash64(`{spread_by}`), coalesce(_lanes, 1)) as _lane"
    )
    replicated = lookup(table, salt_counts, join_keys).selectExpr(
        "*", "explode(sequence(0, coalesce(_lanes, 1) - 1)) as _lane"
    )
    return lookup(salted, replicated.drop("_lanes"), [*join_keys, "_lane"]).drop(
        "_lane", "_lanes", count_col
    )
