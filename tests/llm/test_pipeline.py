"""Tests for the pipeline stages and built-in queries. The email address in the test data is synthetic."""

import hashlib
import html
import os
import random
import re
import zlib
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cratewise.llm import queries, queries_sql
from cratewise.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_pii import find_baseline_spans


def table(data_dir, name, key_col="doc_id"):
    return {
        row[key_col]: row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def write_benchmark(spark, data_dir, items):
    documents(spark, items).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, tmp_path):
    rng = random.Random(19)
    clean_text = random_text(rng, 200)
    pii_prefix = random_text(rng, 80)
    benchmark_item = random_text(rng, 30)
    texts = [
        clean_text,
        clean_text,
        apply_random_edits(rng, clean_text, 2),
        f"{random_text(rng, 90)} {benchmark_item}",
        f"{pii_prefix} kim@example.org",
        "la " * 90,
    ]
    rows = [
        *enumerate([*texts, make_long_text(30_000), *EDGE_CASE_TEXTS]),
        (1, clean_text),
        (None, random_text(rng, 60)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    )
    write_benchmark(spark, tmp_path, [benchmark_item])

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in collect_sorted(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [None, 0, 1, 1, 2, 3, 4, 6],
        [None, 0, 3, 4, 6],
        [None, 0, 4, 6],
        [None, 0, 4, 6],
    ]
    assert docs_df.filter("n_chars = length(text)").count() == 4

    pieces = collect_sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)), "piece"
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    for doc_id, text in (
        (0, clean_text),
        (4, f"{pii_prefix} [EMAIL]"),
        (6, make_long_text(30_000)),
    ):
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert (
            tokenizer.decode(token_ids[:-1]) == text and token_ids[-1] == queries.END_ID
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", ["repetition_report", "near_duplicates"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        actual_df = getattr(queries, name)(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, sample_dir):
    benchmark_items = [
        row["text"].casefold()
        for row in table(sample_dir, "benchmark", "item_id").values()
    ]
    texts = {
        doc_id: row["text"].casefold()
        for doc_id, row in table(sample_dir, "documents").items()
    }
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    actual = queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    assert expected and {row.doc_id for row in actual} == expected


def test_held_out_language_accuracy_on_sample_corpus(spark, sample_dir):
    docs_by_id = table(sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_held_out_toxicity_and_quality_accuracy_on_large_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = table(data_dir, "labels")
    for label_col, predictions_df in (
        (
            "toxic",
            queries.toxicity_scores(spark, data_dir).select("doc_id", "predicted"),
        ),
        ("quality", queries.quality_scores(spark, data_dir).select("doc_id", "kept")),
    ):
        held_out = predictions_df.filter(queries.in_fold(1, 3)).collect()
        assert (
            np.mean(
                [
                    labels[doc_id][label_col] == prediction
                    for doc_id, prediction in held_out
                    if doc_id in labels
                ]
            )
            > 0.98
        )


def test_personal_data_report_hashes_and_counts_base_spans(spark, sample_dir):
    docs_by_id = table(sample_dir, "documents")
    for row in queries.personal_data_report(spark, sample_dir).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_baseline_spans(docs_by_id[row.doc_id]["text"])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_packing_plan_checksums_token_ids_of_each_piece(spark, data_root):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, row in table(data_dir, "documents").items():
        token_ids = np.array(
            [
                *tokenizer.encode(row["text"], add_special_tokens=False).ids,
                queries.END_ID,
            ],
            "<u4",
        )
        bounds = pairwise(
            [0, *reversed(range(len(token_ids), 0, -queries.SEQUENCE_LENGTH))]
        )
        expected += [
            (doc_id, start, end - start, zlib.crc32(token_ids[start:end]))
            for start, end in bounds
        ]
    assert_same_rows(
        queries.packing_plan(spark, data_dir).select(
            "doc_id", "start", "length", "ids_crc32"
        ),
        expected,
    )


def test_page_articles_extracts_article_text_and_length(spark, sample_dir):
    expected = []
    for page_id, row in table(sample_dir, "pages", "page_id").items():
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        text = " ".join(
            html.unescape(
                re.sub("<[^>]*>", "", re.sub("</?(?:h1|p|br)>", " ", article))
            ).split()
        )
        expected.append((page_id, row["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample_dir), expected)
