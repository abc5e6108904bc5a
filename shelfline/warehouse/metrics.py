"""The semantic layer: six metrics over the facts, by any of 17 dimensions and five time grains.

Facts are first reduced to partial aggregates per foreign key, which are then joined to the dimensions.
This avoids join skew: the product that accounts for a third of the facts contributes only a few rows.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    expr,
    inline,
    lit,
    struct,
    trunc,
)

from shelfline.functions.times import date_key_to_date, date_key_to_month
from shelfline.operators.joins import lookup
from shelfline.warehouse.marts import DIMENSION_KEYS, Star

_PARTIAL_AGGREGATES = {
    "facts": "count(*)",
    "price_sum": "sum(product_current_price)",
    "prices": "count(product_current_price)",
    "price_max": "max(product_current_price)",
    "price_min": "min(product_current_price)",
    "discount_sum": "sum(product_discount_amount)",
    "percentage_sum": "sum(product_discount_percentage)",
    "percentages": "count(product_discount_percentage)",
    "pieces": "sum(product_count)",
}

METRICS = {
    "avg_product_price": "try_divide(sum(price_sum), sum(prices))",
    "max_product_price": "max(price_max)",
    "min_product_price": "min(price_min)",
    "sum_of_discounts": "sum(discount_sum)",
    "avg_discount_percentage": "try_divide(sum(percentage_sum), sum(percentages))",
    "total_products_listed": "sum(pieces)",
}

# The attributes that metrics can be grouped by, keyed by source mart.
DIMENSIONS = {
    "fact_product": ("product_availability", "product_has_discount"),
    "dim_seller": ("product_seller", "product_is_platform_seller"),
    "dim_date": ("day_name", "month_name", "is_weekend", "is_holyday", "season"),
    "dim_time": ("part_of_day", "meridiem"),
    "dim_product": (
        "product_brand",
        "product_category",
        "product_subcategory",
        "product_has_image_url",
        "product_has_ram",
        "product_has_storage",
    ),
}
ALL_DIMENSIONS = tuple(name for names in DIMENSIONS.values() for name in names)

GRAINS = ("day", "week", "month", "quarter", "year")


def metric_query(
    star: Star,
    metrics: Sequence[str] = tuple(METRICS),
    dimensions: Sequence[str] = (),
    grain: str | None = None,
) -> DataFrame:
    """Compute ``fact_rows`` and the requested metrics, grouped by the requested dimensions.

    If ``grain`` is set, also group by ``period_start`` and exclude facts without a valid date. Only dimension
    tables with a requested attribute are read. An unknown metric, dimension or grain raises ``ValueError``.
    """
    _require_declared("metric", metrics, METRICS)
    _require_declared("dimension", dimensions, ALL_DIMENSIONS)
    facts_df = star["fact_product"]
    group_keys = list(dict.fromkeys(dimensions))
    if grain is not None:
        _require_declared("time grain", [grain], GRAINS)
        facts_df = _with_day(facts_df).withColumn("period_start", _period_start(grain))
        group_keys.append("period_start")

    for mart in ("dim_seller", "dim_date", "dim_time"):
        if set(group_keys) & set(DIMENSIONS[mart]):
            facts_df = _join_dimension(facts_df, star, mart)
    non_product_keys = [
        name for name in group_keys if name not in DIMENSIONS["dim_product"]
    ]
    if non_product_keys == group_keys:
        return _merge_partial_aggregates(
            _compute_partial_aggregates(facts_df, *group_keys), group_keys, metrics
        )
    return _merge_partial_aggregates(
        _join_dimension(
            _compute_partial_aggregates(facts_df, "product_sk", *non_product_keys),
            star,
            "dim_product",
        ),
        group_keys,
        metrics,
    )


def metrics_by_dimension(star: Star) -> DataFrame:
    """Compute all metrics per ``dimension_name`` and ``dimension_value``, separately for each declared dimension."""
    slices = []
    for mart, names in DIMENSIONS.items():
        if mart == "fact_product":
            partials_df = _compute_partial_aggregates(star[mart], *names)
        else:
            partials_df = _join_dimension(
                _compute_partial_aggregates(star["fact_product"], DIMENSION_KEYS[mart]),
                star,
                mart,
            )
        stack_args = ", ".join(f"'{name}', string({name})" for name in names)
        unpivot_expr = (
            f"stack({len(names)}, {stack_args}) as (dimension_name, dimension_value)"
        )
        slices.append(partials_df.selectExpr(unpivot_expr, *_PARTIAL_AGGREGATES))
    return _merge_partial_aggregates(
        reduce(DataFrame.union, slices), ["dimension_name", "dimension_value"]
    )


def metrics_by_grain(facts_df: DataFrame) -> DataFrame:
    """Compute all metrics per ``grain`` and ``period_start``, rolled up from a single daily aggregation."""
    periods = [
        struct(lit(grain).alias("grain"), _period_start(grain).alias("period_start"))
        for grain in GRAINS
    ]
    daily_df = _with_day(_compute_partial_aggregates(facts_df, "date_id"))
    return _merge_partial_aggregates(
        daily_df.select(inline(array(*periods)), *_PARTIAL_AGGREGATES),
        ["grain", "period_start"],
    )


def metrics_over_spine(facts_df: DataFrame, spine_df: DataFrame) -> DataFrame:
    """Compute all metrics for each ``date_day`` in the spine. Days without facts have a count of 0 and null metrics."""
    keyed_spine_df = spine_df.withColumn(
        "date_id", date_format("date_day", "yyyyMMdd").cast("bigint")
    )
    return _merge_partial_aggregates(
        lookup(
            keyed_spine_df,
            _compute_partial_aggregates(facts_df, "date_id"),
            ["date_id"],
        ),
        ["date_day"],
    )


def metrics_by_seller_and_month(star: Star) -> DataFrame:
    """Compute all metrics per ``product_seller`` and ``month_id`` (yyyyMM)."""
    monthly_df = _compute_partial_aggregates(
        star["fact_product"],
        "seller_sk",
        date_key_to_month(col("date_id")).alias("month_id"),
    )
    return _merge_partial_aggregates(
        _join_dimension(monthly_df, star, "dim_seller"), ["product_seller", "month_id"]
    )


def _require_declared(
    kind: str, names: Sequence[str], declared: Collection[str]
) -> None:
    for name in names:
        if name not in declared:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(declared)}"
            )


def _compute_partial_aggregates(facts_df: DataFrame, *keys: Column | str) -> DataFrame:
    return facts_df.groupBy(*keys).agg(
        *(expr(f"{sql} as {name}") for name, sql in _PARTIAL_AGGREGATES.items())
    )


def _merge_partial_aggregates(
    partials_df: DataFrame,
    group_keys: Sequence[str],
    metrics: Sequence[str] = tuple(METRICS),
) -> DataFrame:
    metric_exprs = [expr(f"{METRICS[name]} as {name}") for name in metrics]
    return partials_df.groupBy(*group_keys).agg(
        expr("coalesce(sum(facts), 0) as fact_rows"), *metric_exprs
    )


def _join_dimension(df: DataFrame, star: Star, mart: str) -> DataFrame:
    join_key = DIMENSION_KEYS[mart]
    dim_df = star[mart].select(
        join_key, *(name for name in DIMENSIONS[mart] if name in star[mart].columns)
    )
    if mart == "dim_seller":
        # Deduplicate sellers with conflicting flags so the join does not double-count their facts.
        dim_df = dim_df.groupBy(join_key).agg(
            *(F.max(name).alias(name) for name in DIMENSIONS[mart])
        )
    return lookup(df, dim_df, [join_key])


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("date_day", date_key_to_date(col("date_id"))).filter(
        "date_day is not null"
    )


def _period_start(grain: str) -> Column:
    return col("date_day") if grain == "day" else trunc("date_day", grain)
