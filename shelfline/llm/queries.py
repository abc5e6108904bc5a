"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from shelfline.llm.batches import create_local_dataframe
from shelfline.llm.columns import text_or_empty
from shelfline.llm.decontamination import mark_contaminated
from shelfline.llm.html_text import extract_text
from shelfline.llm.line_frequency import evaluate_document_quality
from shelfline.llm.near_duplicates import assign_duplicate_classes
from shelfline.llm.packing import tokenize_and_split, pack
from shelfline.llm.personal_data import find_personal_data, fit_span_classifier
from shelfline.llm.sharding import shard_documents
from shelfline.llm.span_labelers import PII_KINDS
from shelfline.llm.suffix_tree import fit_suffix_tree, score_documents
from shelfline.llm.token_counts import count_tokens
from shelfline.llm.url_filter import classify_urls, find_suspect_domains
from shelfline.operators.layout import repartition_if_small

PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 40
FOLDS = 10

# Manually maintained URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning by its first column if it is too small to give every core a split."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return repartition_if_small(df, df[0])


def build_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces for packing, adding the token ID checksum ``ids_crc32``."""
    return tokenize_and_split(docs, PACKING_TOKENIZER, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum instead of token IDs."""
    return pack(
        build_pieces_with_checksums(read_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    ).select(*PIECE_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and boilerplate metrics, and whether it passes the quality filter."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdict_cols = "base_failed", "kept", "n_removed_lines", "n_removed_words"
    return evaluate_document_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *metric_cols, *verdict_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlap with the best match."""
    marked_docs = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_docs.select("doc_id", "contaminated", "item_ids", "overlap")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 10% of the documents held out.

    The split is based on the checksum of ``doc_id``. Documents with a null ID are always held out.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(coalesce(col("doc_id").cast("string"), lit(""))) % FOLDS == 0
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, tree).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the smallest ``doc_id`` in the class."""
    return assign_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text from each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the spans marked ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(count_certain_spans(kind.name) for kind in PII_KINDS if kind.base),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the suspect domains found in the corpus."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    classified_pages = classify_urls(pages, rules, find_suspect_domains(pages))
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "listed_domain"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards of roughly equal byte size.

    Size-based shards are recomputed from scratch when the shard count changes, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
