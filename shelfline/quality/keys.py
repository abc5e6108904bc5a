"""Key tests: uniqueness, referential integrity between facts and dimensions, and fact table grain."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shelfline.warehouse.marts import DIMENSION_KEYS, GRAIN, EVENT_TIME_KEYS, Star
from shelfline.warehouse.staging import is_usable

# Columns that must each be unique within their mart.
UNIQUE_COLUMNS = {
    "dim_product": ("product_sk", "product_url"),
    "dim_seller": ("seller_sk", "product_seller"),
    "dim_date": ("date_id", "scrape_date"),
    "dim_time": ("time_id",),
    "fact_product": ("fact_id",),
}


def _unpivot_values(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Unpivot ``columns`` into ``name`` (the mapping key) and ``value`` (cast to string), dropping nulls."""
    pairs = ", ".join(f"'{name}', string({column})" for name, column in columns.items())
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (name, value)").filter(
        "value is not null"
    )


def find_duplicate_values(star: Star) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``value`` and ``count`` for each duplicate in a unique column."""
    value_dfs = [
        _unpivot_values(star[mart], {name: name for name in names}).withColumn(
            "table_name", lit(mart)
        )
        for mart, names in UNIQUE_COLUMNS.items()
    ]
    keys = ["table_name", col("name").alias("column_name"), "value"]
    return reduce(DataFrame.union, value_dfs).groupBy(*keys).count().filter("count > 1")


def find_orphan_keys(star: Star) -> DataFrame:
    """Return ``dimension_name``, ``missing_key`` and ``orphan_facts`` for each foreign key with no dimension row.

    All four relationships are checked in one aggregation over the union of fact and dimension keys. Unlike a
    join, this pre-aggregates skewed keys before the shuffle and does not fan out on duplicate dimension keys.
    """
    fact_keys = _unpivot_values(star["fact_product"], DIMENSION_KEYS).withColumn(
        "known", lit(False)
    )
    dim_keys = [
        _unpivot_values(star[mart], {mart: key}).withColumn("known", lit(True))
        for mart, key in DIMENSION_KEYS.items()
    ]
    return (
        reduce(DataFrame.union, dim_keys, fact_keys)
        .groupBy(col("name").alias("dimension_name"), col("value").alias("missing_key"))
        .agg(count("*").alias("orphan_facts"), F.max("known").alias("known"))
        .filter("not known")
        .drop("known")
    )


def find_grain_violations(observations: DataFrame, seller_column: str) -> DataFrame:
    """Return each duplicate (``product_sk``, date, time) key with its ``row_count`` and distinct ``sellers`` count."""
    counts = count("*").alias("row_count"), count_distinct(seller_column).alias(
        "sellers"
    )
    return (
        observations.groupBy("product_sk", *EVENT_TIME_KEYS)
        .agg(*counts)
        .filter("row_count > 1")
    )


def reconcile_row_counts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row reconciling distinct source observations with the filtered, null-key and fact row counts."""
    has_null_key = " or ".join(f"{name} is null" for name in GRAIN)
    grains = staged.groupBy(*GRAIN).agg(F.max(is_usable()).alias("usable"))
    flags_df = grains.selectExpr(
        "usable", f"usable and ({has_null_key}) as keyless"
    ).unionByName(facts.selectExpr("true as is_fact"), allowMissingColumns=True)
    return flags_df.selectExpr(
        "count(usable) as source_rows",
        "count_if(not usable) as filtered_out",
        "count_if(keyless) as null_key_grains",
        "count(is_fact) as fact_rows",
        "count(usable) = count(is_fact) as passed",
    )
