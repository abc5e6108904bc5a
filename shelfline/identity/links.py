"""Link graph of product URLs. Two URLs are linked if they have ever listed the same product name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, explode, size

from shelfline.cleaning.steps import UNKNOWN_PRODUCT
from shelfline.functions.text import is_missing
from shelfline.operators.graph import connected_components, find_nearest_labels
from shelfline.operators.ranking import mode_per_key, top_per_key
from shelfline.sources.workspace import materialize

# A URL with more names than this is a catalog page, which would link unrelated products.
MAX_NAMES_PER_PAGE = 20


def is_valid_product_name(column_name: str) -> Column:
    """Check that the product name is neither missing nor the unknown-product placeholder."""
    return ~is_missing(column_name) & (col(column_name) != UNKNOWN_PRODUCT)


def page_names(staged: DataFrame) -> DataFrame:
    """Return distinct pairs of URL (``node``) and product name (``group``), excluding catalog pages.

    One name over the limit is enough to detect a catalog page, so each task emits at most that many names per URL.
    """
    valid_df = staged.filter(
        ~is_missing("product_url") & is_valid_product_name("product_name")
    )
    pairs_df = valid_df.select("product_url", "product_name").distinct()
    capped_df = top_per_key(
        pairs_df, ["product_url"], ["product_name"], MAX_NAMES_PER_PAGE + 1, "name_no"
    )
    pages_df = capped_df.groupBy("product_url").agg(
        collect_list("product_name").alias("names")
    )
    product_pages_df = pages_df.filter(size("names") <= MAX_NAMES_PER_PAGE)
    return product_pages_df.select(
        col("product_url").alias("node"), explode("names").alias("group")
    )


def identity_groups(staged: DataFrame) -> DataFrame:
    """Return each URL with the minimum URL and size of its connected component."""
    components_df = connected_components(materialize(page_names(staged), "page-names"))
    return components_df.selectExpr(
        "node as product_url", "component as group_url", "component_size as group_size"
    )


def propagate_url_categories(staged: DataFrame) -> DataFrame:
    """Assign each URL its most frequent category, falling back to that of the nearest linked URL that has one."""
    seed_labels_df = mode_per_key(
        staged.filter(~is_missing("product_category")),
        ["product_url"],
        "product_category",
    )
    nearest_labels_df = find_nearest_labels(
        page_names(staged), seed_labels_df.toDF("node", "label")
    )
    return nearest_labels_df.selectExpr(
        "node as product_url", "label as product_category", "hops"
    )
