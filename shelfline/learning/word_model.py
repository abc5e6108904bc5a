"""A bag-of-words classifier that labels product names by weighted voting.

The model is a table, trained with one aggregation and applied with one join. Neither its vocabulary nor its
labels need to fit on one machine, which matters for brands because both grow with the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

from shelfline.functions.text import name_key, signature, words
from shelfline.operators.joins import lookup
from shelfline.operators.layout import repartition_if_small

# Prune a feature-label pair if the label accounts for less than this share of the feature's examples.
MIN_SHARE = 0.1

# Phonetic mapping from Arabic letters to Latin consonants; "$" represents "sh".
# Arabic has no j, p, v or c, so these map to the consonants used to transliterate them.
_LETTERS = "بتثجحخدذرزسشصضطظغفقكلمنهjpvc"
_PHONETIC_CODES = "bttghkdzrzs$sdtzgfqklmnhgbfk"
PHONETIC_MARKER = "~"

# Sentinel feature that stores each target's most frequent label. It never occurs in a name.
_FALLBACK = ""
_FEATURE_KEY_COLUMNS = ("target_column", "feature")


def train(examples: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``feature`` and label from ``target_column``, ``product_name`` and ``label``.

    A weight is the squared share of the label among the feature's examples, so one discriminative word outweighs
    several ambiguous ones. Adding one to the denominator down-weights rare features.
    """
    occurrences = _with_features(examples).withColumn(
        "feature", explode(array_append("features", _FALLBACK))
    )
    label_counts = occurrences.groupBy(*_FEATURE_KEY_COLUMNS, "label").count()
    totals = label_counts.groupBy(*_FEATURE_KEY_COLUMNS).agg(
        F.sum("count").alias("total"), F.max(struct("count", "label")).alias("top")
    )
    share = col("count") / (col("total") + 1)
    is_informative = when(
        col("feature") == _FALLBACK, col("label") == col("top.label")
    ).otherwise(share >= MIN_SHARE)
    return (
        lookup(label_counts, totals, _FEATURE_KEY_COLUMNS)
        .filter(is_informative)
        .select(*_FEATURE_KEY_COLUMNS, "label", (share * share).alias("weight"))
    )


def predict(model: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``prediction`` and its ``score`` to distinct rows that have a ``target_column`` and a ``product_name``.

    Names with no informative features fall back to the target's most frequent label, with a null score.
    """
    top_labels = (
        label_scores(model, names)
        .groupBy(*names.columns)
        .agg(F.max(struct("score", "label")).alias("winner"))
    )
    fallbacks = model.filter(col("feature") == _FALLBACK).select(
        "target_column", "label"
    )
    return lookup(top_labels, fallbacks, ["target_column"]).select(
        *names.columns,
        coalesce("winner.label", "label").alias("prediction"),
        col("winner.score").cast("double").alias("score"),
    )


def label_scores(model: DataFrame, names: DataFrame) -> DataFrame:
    """Return every candidate ``label`` and its ``score`` per row of ``names``, with nulls for unmatched features."""
    occurrences = _with_features(names).select(
        *names.columns, explode_outer("features").alias("feature")
    )
    votes = lookup(
        occurrences, model.filter(col("feature") != _FALLBACK), _FEATURE_KEY_COLUMNS
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    return votes.groupBy(*names.columns, "label").agg(
        F.sum(col("weight").cast("decimal(8, 7)")).alias("score")
    )


def _extract_features(text: Column) -> Column:
    """Extract words and phonetic keys. Arabic omits most vowels, so keys use only consonants to match across scripts."""
    transliterated = translate(
        replace(replace(text, lit("sh"), lit("$")), lit("x"), lit("ks")),
        _LETTERS,
        _PHONETIC_CODES,
    )
    consonants = regexp_replace(transliterated, f"[^{_PHONETIC_CODES} ]+", "")
    phonetic_keys = regexp_extract_all(consonants, lit(r"\S{3,}"), 0)
    return array_union(
        words(text),
        transform(phonetic_keys, lambda key: concat(lit(PHONETIC_MARKER), key)),
    )


def _with_features(names: DataFrame) -> DataFrame:
    text = regexp_replace(signature("_text"), r"(?<!\S)\p{Nd}++(?!\S)", "")
    normalized = (
        repartition_if_small(names)
        .withColumn("_text", name_key("product_name"))
        .withColumn("_text", text)
    )
    return normalized.withColumn("features", _extract_features(col("_text"))).drop(
        "_text"
    )
