"""Deduplicate product descriptions and join the cleaned results back to listings.

A product is scraped repeatedly with the same title and labels. Taxonomy rules, unit parsing and imputation
depend only on the description and cost far more than the other steps, so they run once per distinct description.
The wide listing rows then need a single join instead of one per lookup in those steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from shelfline.operators.joins import salted_lookup
from shelfline.operators.layout import repartition_if_small

DESCRIPTION_COLUMNS = (
    "title",
    "seller",
    "product_category",
    "product_subcategory",
    "product_brand",
    "product_weight",
)

# The hash only speeds up the join's sort phase; the description fields determine which rows match.
_JOIN_KEYS = ("_description_hash", "_description")


def distinct_descriptions(listings: DataFrame, *aggs: Column) -> DataFrame:
    """Return one row per description with its ``listing_rows`` count and any ``aggs``. Missing columns are null."""
    counts_df = listings.groupBy(*map(expr, _description_exprs(listings))).agg(
        count("*").alias("listing_rows"), *aggs
    )
    # This always-true filter stops the count from being pruned, so all plan branches reuse one scan and one shuffle.
    shared_df = counts_df.filter("listing_rows > 0")
    return _with_join_keys(
        repartition_if_small(shared_df, xxhash64(*DESCRIPTION_COLUMNS))
    )


def join_cleaned_descriptions(
    listings: DataFrame, descriptions: DataFrame, cleaned_df: DataFrame, row_id: str
) -> DataFrame:
    """Replace each listing's description with its match in ``cleaned_df``, which is derived from ``descriptions``."""
    keyed_df = _with_join_keys(listings).drop(*DESCRIPTION_COLUMNS)
    counts_df = descriptions.select(*_JOIN_KEYS, "listing_rows")
    return salted_lookup(keyed_df, cleaned_df, counts_df, row_id).drop(*_JOIN_KEYS)


def _description_exprs(df: DataFrame) -> list[str]:
    return [
        name if name in df.columns else f"string(null) as {name}"
        for name in DESCRIPTION_COLUMNS
    ]


def _with_join_keys(df: DataFrame) -> DataFrame:
    description = f"struct({', '.join(_description_exprs(df))})"
    return df.selectExpr(
        "*",
        f"xxhash64({description}) as {_JOIN_KEYS[0]}",
        f"{description} as {_JOIN_KEYS[1]}",
    )
