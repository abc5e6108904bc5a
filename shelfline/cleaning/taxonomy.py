"""Map seller-provided labels and titles to a canonical category, subcategory and brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    initcap,
    isnull,
    lit,
    regexp_extract,
    when,
)

from shelfline.cleaning.registry import Registry
from shelfline.functions.text import normal_form, default_if_missing
from shelfline.operators.joins import lookup

LEVELS = ("category", "subcategory")
CATEGORY_INPUTS = ("title", "product_category", "product_subcategory")

# Brand strategies that allow using the first word of the title as the brand.
FIRST_WORD_STRATEGIES = ("title_only", "first_token", "name_first_token")

_TEMP_COLUMNS = (
    "_title_form",
    "_brand_form",
    *(f"_{level}_{suffix}" for level in LEVELS for suffix in ("form", "known")),
)


def resolve_categories(
    listings: DataFrame, registry: Registry, unicode: bool = False
) -> DataFrame:
    """Replace the category and subcategory labels with canonical values, or null if unresolved.

    Each level tries its own label, then the other level's label, then the title. For labels, alias lookups
    take precedence over rules. Labels that are known brand names are ignored.
    """

    def resolve_label(level: str, label_level: str) -> Column:
        rule_target = registry.rules.first_target(level, f"_{label_level}_form")
        match_column = f"_{label_level}_known"
        return when(
            isnull(f"{match_column}.is_noise"),
            coalesce(f"{match_column}.{level}_alias", rule_target),
        )

    label_matches = {
        f"product_{level}": coalesce(
            resolve_label(level, level), resolve_label(level, other_level)
        )
        for level, other_level in (LEVELS, LEVELS[::-1])
    }
    title_fallbacks = {
        f"product_{level}": coalesce(
            f"product_{level}", registry.rules.first_target(level, "_title_form")
        )
        for level in LEVELS
    }
    title_if_unresolved = expr(
        "if(product_category is null or product_subcategory is null, title, null)"
    )
    normalized_df = listings.withColumns(
        {f"_{level}_form": normal_form(f"product_{level}", unicode) for level in LEVELS}
    )
    return (
        _with_known_labels(normalized_df, registry.labels)
        .withColumns(label_matches)
        .withColumn("_title_form", normal_form(title_if_unresolved, unicode))
        .withColumns(title_fallbacks)
        .drop(*_TEMP_COLUMNS)
    )


def resolve_brand(
    listings: DataFrame, registry: Registry, unicode: bool = False
) -> DataFrame:
    """Resolve ``product_brand`` from the listing's own fields and add ``brand_source``.

    The order of precedence is the brand field, a category label that is a known brand, then the title's first
    word if the seller's ``brand_strategy`` allows it. Otherwise the brand is left null for imputation.
    """
    first_word = regexp_extract(normal_form("title", unicode), "^[^ ]+[^ ']", 0)
    candidates = {
        "brand_column": col("_brand_form"),
        "category_brand_noise": col("_category_known.label"),
        "subcategory_brand_noise": col("_subcategory_known.label"),
        "product_name_first_token": when(
            col("brand_strategy").isin(*FIRST_WORD_STRATEGIES),
            default_if_missing(first_word),
        ),
    }
    sources = [when(brand.isNotNull(), source) for source, brand in candidates.items()]
    brand_columns = {
        "product_brand": initcap(coalesce(*candidates.values())),
        "brand_source": coalesce(*sources, lit("llm_pending")),
    }
    fallback_labels = {
        level: expr(f"if(_brand_form is null, product_{level}, null)")
        for level in LEVELS
    }
    normalized_df = listings.withColumn(
        "_brand_form", normal_form("product_brand", unicode)
    ).withColumns(
        {
            f"_{level}_form": normal_form(label, unicode)
            for level, label in fallback_labels.items()
        }
    )
    return (
        _with_known_labels(normalized_df, registry.brand_noise)
        .withColumns(brand_columns)
        .drop(*_TEMP_COLUMNS)
    )


def _with_known_labels(listings: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``_<level>_known``: a struct of the ``labels_df`` row matching ``_<level>_form``, or null if unmatched."""
    for level in LEVELS:
        lookup_df = labels_df.selectExpr("label", f"struct(*) as _{level}_known")
        listings = lookup(listings, lookup_df, {"label": f"_{level}_form"})
    return listings
