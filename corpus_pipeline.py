"""Pipeline from raw documents to packed training data: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the corpus tables. All stages but the last preserve their input columns. NULL, empty and duplicate rows
are handled as documented by each stage's operator, and empty input produces empty output. In each stage, a very long
text is processed whole by a single task, using tens of bytes of memory per input byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.llm.decontamination import drop_contaminated
from cratewise.llm.jaccard import drop_near_duplicates
from cratewise.llm.packing import pack_pieces
from cratewise.llm.pii import fit_to_corpus, redact_personal_data
from cratewise.llm.queries import SEQUENCE_LENGTH, read_table, training_pieces
from cratewise.llm.repetition import drop_repetitive
from cratewise.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive. NULL and empty texts count as too short."""
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of exact and near-duplicates. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and NULL text stays NULL."""
    redacted = redact_personal_data(docs, fit_to_corpus(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence and its token ``ids``.

    NULL text is treated as empty. ``doc_id`` is the only input column retained.
    """
    packed = pack_pieces(training_pieces(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
