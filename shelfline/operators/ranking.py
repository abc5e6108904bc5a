"""Per-key row selection. Rows are reduced map-side before the shuffle, so hot keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

Totals = Mapping[str, Column]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Totals | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating nulls as smallest.

    ``totals`` are aggregates over all rows of the key. An aggregate replaces any column with the same name.
    """
    totals = totals or {}
    fields = ", ".join(
        f"`{name}`" for name in (*order_by, *_other_columns(df, keys, order_by, totals))
    )
    return _aggregate_per_key(df, keys, f"max(struct({fields}))", totals).select(
        *keys, "_chosen.*", *totals
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    latest: Sequence[str] = (),
    totals: Totals | None = None,
) -> DataFrame:
    """Deduplicate to one whole row per key, independent of input order.

    Rows are ranked by the integer columns in ``latest`` descending, then by the remaining columns ascending
    from left to right. Nulls sort last in both cases. See :func:`latest_per_key` for ``totals``.
    """
    totals = totals or {}
    tiebreakers = _other_columns(df, keys, latest, totals)
    # The bitwise complement reverses the order of integers and, unlike negation, cannot overflow.
    sort_ops = dict.fromkeys(latest, "~") | dict.fromkeys(tiebreakers, "")
    fields = ", ".join(
        f"`{name}` is null, {op}`{name}` as `{name}`" for name, op in sort_ops.items()
    )
    unpack_exprs = {
        name: f"{op}_chosen.`{name}` as `{name}`" for name, op in sort_ops.items()
    }
    select_exprs = [
        unpack_exprs.get(name, f"`{name}`")
        for name in dict.fromkeys([*df.columns, *totals])
    ]
    return _aggregate_per_key(df, keys, f"min(struct({fields}))", totals).selectExpr(
        *select_exprs
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows for each key, numbered in ``rank_col``.

    For ``n`` up to 1,000 Spark plans a partial group limit: each task shuffles at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the most frequent non-null value of ``value_col`` for each key, or null if there is none.

    Ties resolve to the smallest value. Each row is weighted by ``weight``, which defaults to 1.
    """
    frequency = count("*") if weight is None else F.sum(weight)
    ranked = df.groupBy(*keys, value_col).agg((-frequency).alias("_rank"))
    sort_key = when(col(value_col).isNotNull(), struct("_rank", value_col))
    return ranked.groupBy(*keys).agg(F.min(sort_key)[value_col].alias(value_col))


def _other_columns(df: DataFrame, *excluded: Sequence[str] | Totals) -> list[str]:
    return [name for name in df.columns if not any(name in names for names in excluded)]


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], selection_expr: str, totals: Totals
) -> DataFrame:
    named_totals = [total.alias(name) for name, total in totals.items()]
    return df.groupBy(*keys).agg(expr(f"{selection_expr} as _chosen"), *named_totals)
