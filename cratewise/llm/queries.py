"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and runs an operator over full Parquet tables in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.decontamination import find_leaks
from cratewise.llm.extraction import extract_main_text
from cratewise.llm.jaccard import near_duplicate_groups
from cratewise.llm.language import fit_languages, identify_language
from cratewise.llm.packing import pack_pieces
from cratewise.llm.pii import find_personal_data, fit_to_corpus
from cratewise.llm.pii_candidates import BASE_KINDS
from cratewise.llm.quality import fit_quality_classifier, score_quality
from cratewise.llm.repetition import apply_quality_rules
from cratewise.llm.tokens import tokenize_and_chunk
from cratewise.llm.toxicity import fit_toxicity_model, score_toxicity
from cratewise.sources.hadoop import escape_glob_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{table}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. The assignment is deterministic across engines and runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk ``docs``, adding a checksum of each chunk's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_LENGTH, END_ID)
    return chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence and a position within it."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(chunks.drop("ids"), SEQUENCE_LENGTH)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document and their locations."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions = identify_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), separator=" ")
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus per-kind counts and a SHA-256 audit digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_personal_data(docs, fit_to_corpus(docs)).select("doc_id", "spans")
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host level and ``lang`` as the path level."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_classifier(docs, _training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model, host="source", path="lang")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, including transitive matches."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(1, 3))
        .select("doc_id", F.col(column).alias("label"))
    )
