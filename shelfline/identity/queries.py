"""Product identity queries over the staging history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.identity import links
from shelfline.sources.inputs import read_input


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same product or its successors, across sellers, renames and URL changes."""
    return links.identity_groups(read_input(spark, data_dir, "staged_listings"))


def propagate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories to uncategorized URLs from the nearest linked URL, avoiding model calls."""
    return links.propagate_url_categories(
        read_input(spark, data_dir, "staged_listings")
    )
