"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage handles empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from shelfline.llm.decontamination import mark_contaminated
from shelfline.llm.line_frequency import evaluate_document_quality
from shelfline.llm.near_duplicates import drop_near_duplicates
from shelfline.llm.packing import pack
from shelfline.llm.personal_data import find_personal_data, fit_span_classifier
from shelfline.llm.queries import PIECE_COLUMNS, build_pieces_with_checksums, read_table
from shelfline.sources.workspace import materialize, scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or heavily stripped texts. Keeps duplicate rows."""
    return _replace_text(
        evaluate_document_quality(_wrap_documents(docs, "source")).filter("kept"),
        col("clean_text"),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster.

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("not contaminated").select("document.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label. No rows are dropped, and null texts remain null."""
    return _replace_text(
        find_personal_data(_wrap_documents(docs), fit_span_classifier(docs)),
        col("redacted_text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs and sequence position. Null or empty text yields one EOS token."""
    return pack(build_pieces_with_checksums(docs)).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)


def _wrap_documents(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in ``document``, so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("document"))


def _replace_text(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``document`` struct with its text replaced, recomputing ``n_chars`` where the text changed."""
    document = col("document")
    n_chars = when(text.eqNullSafe(col("text")), document["n_chars"]).otherwise(
        length(text)
    )
    return wrapped_df.select(
        document.withField("text", text).withField("n_chars", n_chars).alias("row")
    ).select("row.*")
