"""Train models from a data directory. Models are written to ``output_dir``, by default a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, nullif

from shelfline.cleaning.registry import Registry
from shelfline.functions.text import default_if_missing
from shelfline.identity.links import is_valid_product_name
from shelfline.imputation.cache import SIGNATURE_TARGETS
from shelfline.imputation.filling import TARGET_DEFAULTS
from shelfline.learning.kinds import cluster_titles
from shelfline.learning.training import train_and_predict
from shelfline.sources.inputs import read_input
from shelfline.sources.workspace import output_path


def learn_taxonomy_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a category and subcategory classifier on the staged product names, and predict both for every name."""
    valid_listings = read_input(spark, data_dir, "staged_listings").filter(
        is_valid_product_name("product_name")
    )
    labels = valid_listings.unpivot(
        "product_name", SIGNATURE_TARGETS, "target_column", "known_value"
    )
    observations = labels.withColumn("known_value", default_if_missing("known_value"))
    return train_and_predict(
        observations, output_path(spark, output_dir, "taxonomy_model")
    )


def learn_brand_from_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a brand classifier on Arabic- and Latin-script names, and predict for all staged names and raw titles."""
    brand = nullif(
        lower(default_if_missing("product_brand")),
        lit(TARGET_DEFAULTS["product_brand"]),
    )
    staged = read_input(spark, data_dir, "staged_listings").select(
        "product_name", brand.alias("known_value")
    )
    titles = read_input(spark, data_dir, "raw_listings").selectExpr("title", "null")
    names = staged.union(titles).filter(is_valid_product_name("product_name"))
    observations = names.withColumn("target_column", lit("product_brand"))
    return train_and_predict(
        observations, output_path(spark, output_dir, "brand_model")
    ).selectExpr(
        "product_name",
        "known_value as known_brand",
        "data_split",
        "predicted_value as predicted_brand",
    )


def cluster_unresolved_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the titles that no rule resolves into proposed subcategories, across Arabic and English."""
    return cluster_titles(
        read_input(spark, data_dir, "raw_listings"), Registry.read(spark, data_dir)
    )
