"""Reports that measure taxonomy coverage of the listings and identify gaps.

Text values repeat across runs, so each report first aggregates by distinct raw value and evaluates
regular expressions only on the deduplicated values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_distinct,
    explode,
    expr,
    posexplode,
)

from shelfline.cleaning.descriptions import distinct_descriptions
from shelfline.cleaning.registry import Registry
from shelfline.cleaning.rules import RuleSet
from shelfline.cleaning.taxonomy import CATEGORY_INPUTS, LEVELS, resolve_categories
from shelfline.functions.text import (
    fold,
    is_missing,
    name_key,
    normal_form,
    signature,
    words,
)
from shelfline.operators.columns import with_column_computed_once
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.operators.layout import repartition_if_small
from shelfline.sources.workspace import materialize


def count_brands_in_categories(raw_df: DataFrame, registry: Registry) -> DataFrame:
    """Count occurrences of each known brand name in the category and subcategory fields."""
    fields = [f"product_{level}" for level in LEVELS]
    label_counts = (
        raw_df.unpivot([], fields, "field", "text").groupBy("field", "text").count()
    )
    hit_counts = label_counts.groupBy(normal_form("text").alias("label")).agg(
        *(
            expr(f"sum(count) filter (where field = 'product_{level}') as {level}_hits")
            for level in LEVELS
        )
    )
    noise_labels = registry.noise_terms.select("label").distinct()
    return (
        lookup(noise_labels, hit_counts, ["label"])
        .fillna(0)
        .withColumnRenamed("label", "noise_value")
    )


def count_rule_usage(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, count the listings whose title it matches and those where it is the first match of its kind."""
    rule_set = RuleSet(rules)
    titles = repartition_if_small(raw_df.groupBy("title").count()).withColumn(
        "form", normal_form("title")
    )
    matches_by_kind = [
        rule_set.matches(kind, "form")["priority"] for kind in rule_set.kinds or LEVELS
    ]
    usage = (
        titles.select("count", explode(array(*matches_by_kind)).alias("matches"))
        .select("count", posexplode("matches").alias("position", "priority"))
        .groupBy("priority")
        .agg(
            F.sum("count").alias("matched_rows"),
            expr("sum(count) filter (where position = 0) as won_rows"),
        )
    )
    return lookup(
        rules.select("priority", "rule_kind", "target_value"), usage, ["priority"]
    ).fillna(0)


def find_brand_spellings(raw_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Map each brand spelling in the listings to its registry brand. Canonical names take precedence over aliases."""
    match_expr = expr(
        "if(term_kind = 'canonical_brand',"
        " struct(1 as precedence, term as brand, 'canonical' as matched_by),"
        " struct(2 as precedence, target_value as brand, 'alias' as matched_by))"
    )
    brand_lookup = (
        terms.filter(
            "term_kind = 'canonical_brand' or (term_kind = 'brand_alias' and target_value is not null)"
        )
        .groupBy(fold("term").alias("spelling"))
        .agg(F.min(match_expr).alias("best"))
    )
    spellings = (
        raw_df.filter(~is_missing("product_brand"))
        .groupBy(fold("product_brand").alias("spelling"))
        .count()
    )
    return lookup(spellings, broadcast_if_small(brand_lookup), ["spelling"]).selectExpr(
        "spelling",
        "best.brand as canonical_brand",
        "coalesce(best.matched_by, 'none') as matched_by",
        "count as listing_rows",
    )


def uncategorized(descriptions: DataFrame, registry: Registry) -> DataFrame:
    """Return the rows whose category cannot be resolved from either the label or the title."""
    resolved_df = resolve_categories(descriptions, registry)
    return with_column_computed_once(
        resolved_df, "product_category", col("product_category")
    ).filter("product_category is null")


def find_unmapped_labels(raw_df: DataFrame, registry: Registry) -> DataFrame:
    """Return the category labels of uncategorized listings, with listing and seller counts and first and last run dates."""
    labelled_df = raw_df.filter(~is_missing("product_category")).select(
        "seller", "run_date", *CATEGORY_INPUTS
    )
    run_date_aggs = F.min("run_date").alias("first_run"), F.max("run_date").alias(
        "last_run"
    )
    descriptions = distinct_descriptions(labelled_df, *run_date_aggs).withColumn(
        "raw_label", fold("product_category")
    )
    return (
        uncategorized(descriptions, registry)
        .groupBy("raw_label")
        .agg(
            F.sum("listing_rows").alias("listing_rows"),
            count_distinct("seller").alias("sellers"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
    )


def find_frequent_unresolved_words(
    raw_df: DataFrame, registry: Registry, min_percent: int = 1
) -> DataFrame:
    """Return the title words that occur in at least ``min_percent`` percent of uncategorized listings.

    Counts are exact: words are partially aggregated before the shuffle, so a sketch would offer little benefit.
    """
    titles = uncategorized(
        distinct_descriptions(raw_df.select(*CATEGORY_INPUTS)), registry
    )
    # Append an empty-string sentinel to each title's words, so its count is the total number of listings.
    word = explode(array_append(words(signature("key")), ""))
    occurrences = titles.withColumn("key", name_key("title")).withColumn("word", word)
    word_counts = materialize(
        occurrences.groupBy("word").agg(F.sum("listing_rows").alias("estimated_rows")),
        "word-counts",
    )
    listing_count = (
        word_counts.filter("word = ''").select(F.max("estimated_rows")).scalar()
    )
    is_frequent = (col("word") != "") & (
        col("estimated_rows") * 100 >= col("unresolved_rows") * min_percent
    )
    return word_counts.withColumn("unresolved_rows", listing_count).filter(is_frequent)
