"""Train a word model on the staged labels and evaluate it on held-out names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnull, md5, substring, when

from shelfline.functions.text import name_key, signature
from shelfline.imputation.imputer import guessing
from shelfline.imputation.requests import unpack_requests
from shelfline.learning import word_model
from shelfline.operators.ranking import mode_per_key
from shelfline.sources.tables import Table, overwrite_table
from shelfline.sources.workspace import materialize

log = logging.getLogger(__name__)

NAME_KEY_COLUMNS = ("target_column", "product_name")

# Hashes starting with these hex digits go to the test split (3/16 of the hash space).
TEST_DIGITS = ("0", "1", "2")

# Predictions scoring below this threshold are too unreliable to cache.
MIN_SCORE = 0.2

_MODEL_COLUMNS = {
    "target_column": "string",
    "feature": "string",
    "label": "string",
    "weight": "double",
}


def open_model(spark: SparkSession, model_dir: str) -> Table:
    """Open the model table that :func:`train_and_predict` wrote under ``model_dir``."""
    return Table(spark, f"{model_dir}/model", _MODEL_COLUMNS)


def split_names(observations: DataFrame) -> DataFrame:
    """Return the most frequent ``known_value`` per name and target, and assign its ``data_split``.

    Splitting on the name's signature prevents size variants of a product from leaking between train and test.
    """
    is_held_out = substring(md5(signature("_key")), 1, 1).isin(*TEST_DIGITS)
    split = (
        when(isnull("known_value"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    names = mode_per_key(observations, NAME_KEY_COLUMNS, "known_value").withColumn(
        "_key", name_key("product_name")
    )
    return names.withColumn("data_split", split).drop("_key")


def train_and_predict(observations: DataFrame, model_dir: str) -> DataFrame:
    """Train on the ``train`` split and predict for all names. Write ``model``, ``predictions`` and ``accuracy``."""
    names = materialize(split_names(observations), "labelled-names")
    model = open_model(observations.sparkSession, model_dir)
    model.overwrite(
        word_model.train(
            names.filter("data_split = 'train'").withColumnRenamed(
                "known_value", "label"
            )
        )
    )
    predicted = word_model.predict(model.read(), names).selectExpr(
        *names.columns, "prediction as predicted_value"
    )
    predictions = overwrite_table(predicted, f"{model_dir}/predictions")
    for row in overwrite_table(
        accuracy(predictions), f"{model_dir}/accuracy"
    ).collect():
        log.info(
            "%s: %.1f%% of %d held-out names right",
            row.target_column,
            100 * row.accuracy,
            row.test_names,
        )
    return predictions


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test set size and accuracy for each target."""
    is_correct = col("predicted_value").eqNullSafe(col("known_value")).cast("int")
    held_out = predictions.filter("data_split = 'test'").groupBy("target_column")
    return held_out.agg(
        count("*").alias("test_names"), avg(is_correct).alias("accuracy")
    )


@guessing
def learned_from_examples(requests: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on this run's labelled listings and return imputation predictions scoring at least ``MIN_SCORE``."""
    labelled = examples.selectExpr(
        "target_column", "title as product_name", "value as label"
    )
    model = materialize(word_model.train(labelled), "word-model")
    predictions = word_model.predict(
        model, unpack_requests(requests).select(*NAME_KEY_COLUMNS, "input_key")
    )
    confident_predictions = predictions.filter(col("score") >= MIN_SCORE)
    return confident_predictions.selectExpr(
        "target_column", "input_key", "prediction as predicted_value"
    ).distinct()
