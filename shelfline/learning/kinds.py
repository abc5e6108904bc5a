"""Cluster uncategorized titles by product type.

Arabic and English titles of the same product type share no words, but sellers give them the same subcategory labels.
Each word is therefore weighted by the labels it occurs with across all listings, and each title is assigned its
highest-scoring label. Generic labels that span many categories, such as "New Arrivals", are filtered out first, and
labels with similar titles, such as "Sofas" and its Arabic translation, are merged. Titles without a confident match
are grouped by a shared word that is absent from the labelled titles, which surfaces product types with no label yet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from shelfline.cleaning.descriptions import distinct_descriptions
from shelfline.cleaning.registry import Registry
from shelfline.cleaning.taxonomy import CATEGORY_INPUTS, resolve_categories
from shelfline.functions.text import (
    fold,
    is_missing,
    name_key,
    normal_form,
    default_if_missing,
    signature,
    words,
)
from shelfline.learning import word_model
from shelfline.operators.graph import connected_components
from shelfline.operators.joins import broadcast_if_small, lookup
from shelfline.sources.workspace import materialize, scratch

# Predictions scoring below MIN_EVIDENCE are ignored. At CLEAR_EVIDENCE or above, a shared word cannot override them.
MIN_EVIDENCE = 0.05
CLEAR_EVIDENCE = 0.5

# A seller label is generic unless at least this fraction of its categorized titles belongs to one category.
MIN_PURITY = 0.8

_UNITS = "cm|g|gb|gm|inch|kg|l|m|ml|mm|pack|pcs|tb|w|x"


def cluster_titles(raw_listings: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per uncategorized title, with its cluster (``kind``) and the cluster's size.

    ``kind_source`` is ``taxonomy`` for an existing subcategory that has no rule matching the title,
    ``seller_label`` for a seller label missing from the taxonomy, ``word`` for a word shared by several products,
    and ``title`` for the fallback to the title's signature, which groups its size and spelling variants.
    """
    subcategories = registry.terms.filter("term_kind = 'canonical_subcategory'")
    taxonomy_labels = broadcast_if_small(
        subcategories.select(
            fold("term").alias("label"), expr("true as listed")
        ).distinct()
    )
    with scratch(raw_listings.sparkSession, "kinds") as store:
        titles = store(_get_titles_with_labels(raw_listings, registry))
        labelled = store(_filter_specific_labels(titles))
        synonyms = _resolve_synonyms(
            store(_find_similar_labels(labelled, store(word_model.train(labelled)))),
            labelled,
            taxonomy_labels,
        )
        merged = lookup(labelled, synonyms, ["label"]).withColumn(
            "label", coalesce("synonym", "label")
        )
        model = store(word_model.train(store(merged.drop("synonym").distinct())))
        uncategorized = titles.filter("uncategorized > 0").groupBy(
            "target_column", "product_name"
        )
        predictions = store(
            word_model.predict(
                model, uncategorized.agg(F.sum("uncategorized").alias("listing_rows"))
            )
        )

        with_words = lookup(
            predictions,
            _find_distinctive_words(predictions, labelled, registry),
            ["product_name"],
        )
        has_evidence = col("score") >= MIN_EVIDENCE
        label_source = when(has_evidence & col("listed"), "taxonomy").when(
            has_evidence, "seller_label"
        )
        members = lookup(with_words, taxonomy_labels, {"label": "prediction"}).select(
            col("product_name").alias("title"),
            coalesce(
                "word", when(has_evidence, col("prediction")), _product_signature()
            ).alias("kind"),
            when(isnotnull("word"), "word")
            .otherwise(label_source.otherwise("title"))
            .alias("kind_source"),
            when(isnull("word"), col("score")).alias("evidence"),
            "listing_rows",
        )
        members = materialize(members, "title-kinds")
    cluster_sizes = members.groupBy("kind").agg(
        count("*").alias("kind_titles"), F.sum("listing_rows").alias("kind_rows")
    )
    return lookup(members, cluster_sizes, ["kind"])


def _get_titles_with_labels(raw_listings: DataFrame, registry: Registry) -> DataFrame:
    """Pair each title with its labels: the canonical subcategory, or else the seller's label unless it is a brand."""
    descriptions = distinct_descriptions(
        raw_listings.filter(~is_missing("title")).select(*CATEGORY_INPUTS)
    )
    labelled = descriptions.withColumns(
        {
            "own_label": default_if_missing(
                name_key(default_if_missing("product_subcategory"))
            ),
            "label": normal_form("product_subcategory", unicode=True),
        }
    )
    resolved = resolve_categories(
        lookup(labelled, registry.brand_noise, ["label"]).drop("label"), registry
    )
    label = coalesce(
        fold("product_subcategory"), when(isnull("is_noise"), col("own_label"))
    )
    keys = (
        lit("shelf").alias("target_column"),
        col("title").alias("product_name"),
        label.alias("label"),
    )
    uncategorized_count = expr(
        "sum(if(product_category is null, listing_rows, 0)) as uncategorized"
    )
    return resolved.groupBy(
        *keys, "own_label", "product_category", "product_subcategory"
    ).agg(uncategorized_count)


def _filter_specific_labels(titles: DataFrame) -> DataFrame:
    """Return distinct title and ``label`` pairs, excluding generic seller labels that span categories."""
    category_counts = (
        titles.dropna(subset=["own_label", "product_category"])
        .groupBy("own_label", "product_category")
        .count()
    )
    generic_flags = category_counts.groupBy("own_label").agg(
        (F.max("count") < MIN_PURITY * F.sum("count")).alias("vague")
    )
    specific = lookup(titles, generic_flags, ["own_label"]).filter(
        "product_subcategory is not null or vague is not true"
    )
    return (
        specific.filter("label is not null")
        .select("target_column", "product_name", "label")
        .distinct()
    )


def _find_similar_labels(labelled: DataFrame, model: DataFrame) -> DataFrame:
    """Map each label (``own``) to the alternative ``label`` that scores highest for a majority of its titles."""
    scores = word_model.label_scores(model, labelled.withColumnRenamed("label", "own"))
    candidates = scores.filter(
        (col("label") != col("own")) & (col("score") >= MIN_EVIDENCE)
    )
    best_matches = candidates.groupBy("own", "product_name").agg(
        F.max(struct("score", "label"))["label"].alias("label")
    )
    title_counts = labelled.groupBy(col("label").alias("own")).agg(
        count("*").alias("titles")
    )
    match_counts = lookup(
        best_matches.groupBy("own", "label").count(), title_counts, ["own"]
    )
    return match_counts.filter("2 * count > titles").select("own", "label")


def _resolve_synonyms(
    similar_labels: DataFrame, labelled: DataFrame, taxonomy_labels: DataFrame
) -> DataFrame:
    """Map each merged ``label`` to a canonical ``synonym``: the taxonomy label, or else the most frequent one.

    Each label has at most one outgoing edge and taxonomy labels have none, so two subcategories are never merged.
    """
    edges = lookup(similar_labels, taxonomy_labels, {"label": "own"}, how="left_anti")
    components = connected_components(
        edges.selectExpr("explode(array(own, label)) as node", "own as `group`")
    )
    label_counts = lookup(
        labelled.groupBy("label").count(), components, {"node": "label"}, how="inner"
    )
    members = lookup(label_counts, taxonomy_labels, ["label"])
    canonical_labels = members.groupBy("component").agg(
        expr("min(struct(listed is null, -count, label)).label as synonym")
    )
    return lookup(members, canonical_labels, ["component"]).select("label", "synonym")


def _find_distinctive_words(
    predictions: DataFrame, labelled: DataFrame, registry: Registry
) -> DataFrame:
    """For each low-confidence title, return the most frequent ``word`` it shares only with other such products."""
    word = explode(words(_product_signature())).alias("word")
    low_confidence = predictions.filter(coalesce("score", lit(0)) < CLEAR_EVIDENCE)
    occurrences = low_confidence.select(
        "product_name", _product_signature().alias("product"), word
    )
    shared_words = (
        occurrences.groupBy("word")
        .agg(count_distinct("product").alias("products"))
        .filter("products > 1")
    )
    brands = registry.terms.filter("term_kind like '%brand%'").select(
        col("term").alias("product_name")
    )
    known_words = labelled.select("product_name").union(brands).select(word).distinct()
    new_words = lookup(
        shared_words.filter(~col("word").rlike(rf"\p{{N}}|^(?:{_UNITS})$")),
        known_words,
        ["word"],
        how="left_anti",
    )
    candidates = lookup(occurrences, new_words, ["word"], how="inner").groupBy(
        "product_name"
    )
    return candidates.agg(
        F.max(struct("products", length("word"), "word"))["word"].alias("word")
    )


def _product_signature() -> Column:
    return signature(name_key("product_name"))
