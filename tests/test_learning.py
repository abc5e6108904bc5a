"""Tests for the product name models, evaluated on held-out names."""

from collections import defaultdict
from statistics import mean

import pytest

from shelfline.learning import word_model
from shelfline.learning.kinds import cluster_titles
from shelfline.learning.queries import (
    cluster_unresolved_titles,
    learn_brand_from_name,
    learn_taxonomy_from_name,
)
from shelfline.learning.training import train_and_predict, open_model
from shelfline.operators.ranking import mode_per_key
from shelfline.sources.inputs import read_input
from shelfline.sources.tables import read_stored_table
from tests.support import (
    assert_same_table,
    run_sql_definition,
    data_dir,
    make_df,
    make_registry,
    collect_sorted_rows,
    make_input_table,
)


def held_out_accuracy(rows):
    """Return accuracy on the test split. Each row must end with (label, split, prediction)."""
    train_labels = {label for *_, label, split, _ in rows if split == "train"}
    assert {predicted for *_, predicted in rows} <= train_labels
    return mean(
        label == predicted for *_, label, split, predicted in rows if split == "test"
    )


def test_taxonomy_model_meets_accuracy_threshold_and_can_be_reloaded(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    predictions_df = learn_taxonomy_from_name(spark, input_dir, str(tmp_path))
    assert_same_table(
        predictions_df.drop("predicted_value"),
        run_sql_definition("taxonomy_examples", input_dir),
    )

    reported_accuracy = dict(
        collect_sorted_rows(
            read_stored_table(spark, f"{tmp_path}/taxonomy_model/accuracy").drop(
                "test_names"
            )
        )
    )
    assert reported_accuracy.keys() == {"product_category", "product_subcategory"}
    for target, accuracy in reported_accuracy.items():
        assert accuracy == pytest.approx(
            held_out_accuracy(
                [row for row in collect_sorted_rows(predictions_df) if row[0] == target]
            )
        )
        assert accuracy > 0.85

    new_names_df = make_df(
        spark,
        "target_column string, product_name string",
        [("product_category", "Basmati Rice 5 kg")],
    )
    model = open_model(spark, f"{tmp_path}/taxonomy_model").read()
    assert word_model.predict(model, new_names_df).first().prediction == "groceries"


def test_brand_model_meets_accuracy_threshold(spark):
    input_dir = data_dir("sf0.1")
    predictions_df = learn_brand_from_name(spark, input_dir)
    assert_same_table(
        predictions_df.drop("predicted_brand"),
        run_sql_definition("brand_examples", input_dir),
    )
    assert held_out_accuracy(collect_sorted_rows(predictions_df)) > 0.85


def test_unrecognized_names_get_most_frequent_label_and_test_labels_do_not_leak(
    spark, tmp_path
):
    brand_by_name = {
        "Zodonuq oil": "zodonuq",
        "Acme milk": "acme",
        "Acme soap": "acme",
        "Secret pasta": "secret",
    }
    rows = [
        ("product_brand", *pair)
        for pair in (
            brand_by_name | dict.fromkeys(["أرز من زودوناق", "🔥", "12"])
        ).items()
    ]
    rows.append(("never_labelled", "y", None))
    observations_df = make_df(
        spark, "target_column string, product_name string, known_value string", rows
    )
    predictions = {
        row[1]: row[3:]
        for row in collect_sorted_rows(
            train_and_predict(observations_df, str(tmp_path))
        )
    }
    assert predictions["Secret pasta"] == ("test", "acme")
    assert [predictions[name][1] for name in ("أرز من زودوناق", "🔥", "12", "y")] == [
        "zodonuq",
        "acme",
        "acme",
        None,
    ]


def test_clusters_unresolved_titles_across_languages(spark):
    subcategory_by_title = {
        "Acme Kite 2 m": "Kites",
        "طائرة ورقية": "kites",
        "Zeta Kite": None,
        "طائرة ورقية كبيرة": "N/A",
        "Acme Candle": "Candles",
        "شمعة": "Candles",
        "Gizmo 5 kg": None,
        "GIZMO 1 kg": None,
        "Acme Rice": "Grains",
        None: "Kites",
    }
    raw_df = make_input_table(
        spark,
        "raw_listings",
        [
            {"title": title, "product_subcategory": subcategory_by_title[title]}
            for title in subcategory_by_title
        ],
    )
    rule = {
        "priority": 1,
        "rule_kind": "category",
        "regex_pattern": "rice",
        "target_value": "groceries",
    }
    clusters = defaultdict(set)
    for row in cluster_titles(
        raw_df, make_registry(spark, taxonomy_rules=[rule])
    ).collect():
        clusters[row.kind, row.kind_source, row.kind_titles].add(row.title)
    titles = list(subcategory_by_title)
    assert clusters == {
        ("kites", "seller_label", 4): set(titles[:4]),
        ("candles", "seller_label", 2): set(titles[4:6]),
        ("gizmo", "title", 2): set(titles[6:8]),
    }


def test_clustering_ignores_generic_labels_and_merges_equivalent_labels(spark):
    kettlebells = {
        "Acme Kettlebell 8 kg": "Shop All",
        "Zeta Kettlebell": "Clearance",
        "Iron kettlebell": "Shop All",
    }
    sofas = {
        "Corner sofa": "Sofas",
        "Velvet sofa": "Sofas",
        "أريكة زاوية": "Sofas",
        "أريكة جلد": "Sofas",
    }
    sofas |= {"أريكة مخمل": "أريكة", "أريكة كبيرة": "أريكة", "Leather sofa": "أريكة"}
    categorized = [
        (f"Acme {word}", label)
        for word in ("rice", "soap", "phone")
        for label in ("Shop All", "Clearance")
    ]
    labelled_titles = [*kettlebells.items(), *sofas.items(), *categorized]
    raw_df = make_input_table(
        spark,
        "raw_listings",
        [
            {"title": title, "product_subcategory": label}
            for title, label in labelled_titles
        ],
    )
    rules = [
        {
            "priority": priority,
            "rule_kind": "category",
            "regex_pattern": word,
            "target_value": word,
        }
        for priority, word in enumerate(("rice", "soap", "phone"))
    ]
    clusters = defaultdict(set)
    for row in cluster_titles(
        raw_df, make_registry(spark, taxonomy_rules=rules)
    ).collect():
        clusters[row.kind, row.kind_source].add(row.title)
    assert clusters == {
        ("kettlebell", "word"): set(kettlebells),
        ("sofas", "seller_label"): set(sofas),
    }


def test_cluster_labels_match_held_out_staged_subcategories(spark):
    input_dir = data_dir("sf0.1")
    ground_truth_df = mode_per_key(
        read_input(spark, input_dir, "staged_listings"),
        ["product_name"],
        "product_subcategory",
    )
    eval_rows = (
        cluster_unresolved_titles(spark, input_dir)
        .join(ground_truth_df.toDF("title", "known").dropna(), "title")
        .collect()
    )
    assert len(eval_rows) > 500
    assert mean(row.kind == row.known.lower() for row in eval_rows) > 0.8
