"""End-to-end tests for the five pipeline stages. The email address in the test data is fictional."""

from functools import partial

import numpy as np

import corpus_pipeline
from shelfline.llm.queries import END_ID, PACKING_TOKENIZER
from shelfline.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_decontamination import (
    fitted_cosine_similarity,
    rows_with_one_rare_prefix,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import make_df, collect_sorted_rows


def write_tables(spark, directory, docs) -> str:
    docs.write.parquet(str(directory / "documents.parquet"))
    make_df(
        spark, "item_id long, text string", [(1, generate_text(30, 500))]
    ).write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


def test_packed_token_ids_reflect_all_cleaning_stages(spark, tmp_path):
    clean_texts = {doc_id: generate_text(150, doc_id) for doc_id in range(8)}
    rows = [
        (doc_id, f"{text}\nAccept our cookies", "shop")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (10, "too short"),
        (11, clean_texts[0]),
        (12, replace_random_words(clean_texts[1], 2, 0)),
    ]
    rows += [
        (13, f"{generate_text(80, 13)} {generate_text(30, 500)}"),
        (14, f"{generate_text(80, 14)} kim@example.org"),
    ]
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, rows))
    )
    expected = clean_texts | {14: f"{generate_text(80, 14)} [EMAIL]"}
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packed_df.collect()
    } == {
        doc_id: [*reference_token_ids(text, PACKING_TOKENIZER), END_ID]
        for doc_id, text in expected.items()
    }


def test_cleaning_stages_preserve_input_schema(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (14, f"{generate_text(80, 14)} kim@example.org")]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 as kept", "2 as spans", "3 as contaminated"
    )
    input_dir = write_tables(spark, tmp_path, docs)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir), "stage")
        assert docs.dtypes == expected_dtypes
    assert collect_sorted_rows(
        docs.selectExpr(
            "doc_id", "n_chars = length(text)", "kept + spans + contaminated"
        )
    ) == [(doc_id, True, 6) for doc_id in (5, 5, 8, 14, None)]


def test_decontamination_stage_fits_on_all_input_documents(spark, tmp_path):
    docs = documents(spark, rows_with_one_rare_prefix())
    stage = partial(
        corpus_pipeline.remove_benchmark_leaks,
        spark,
        docs,
        write_tables(spark, tmp_path, docs.limit(0)),
    )
    assert fitted_cosine_similarity(stage, "lapis", "lazuli") > 0.99


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()
