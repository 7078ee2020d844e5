"""Tests for the corpus queries and pipeline, using the sample tables and a small synthetic corpus."""

import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadledger.llm import queries, statements
from tests.llm.building import sort_rows, generate_text, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.best_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["inner products", "near duplicates"],
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    assert sort_rows(query(spark, sample_dir).collect()) == sort_rows(
        connection.execute(statement).fetchall()
    )


@pytest.mark.parametrize(
    ("query", "truth", "right"),
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
    ids=["quality", "language"],
)
def test_held_out_accuracy_meets_threshold(spark, sample_dir, query, truth, right):
    held_out = (
        query(spark, sample_dir)
        .filter("held_out")
        .join(queries.read(spark, sample_dir, truth, "*"), "doc_id")
    )
    assert held_out.agg(F.avg(F.expr(right).cast("int"))).first()[0] >= 0.95


def test_packed_pieces_match_token_ids_and_leave_no_gaps(spark, small_sample_dir):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer_file())
    expected = []
    sequence_lengths = Counter()
    for doc_id, text in queries.read(
        spark, small_sample_dir, "documents", "doc_id", "text"
    ).collect():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    packed = queries.packed_pieces(spark, small_sample_dir)
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    pieces = packed.orderBy("offset").collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    for piece in pieces:
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length


def test_formatted_chats_have_valid_roles_and_keep_every_turn(spark, small_sample_dir):
    chats = {
        row.conv_id: row
        for row in queries.formatted_chats(spark, small_sample_dir).collect()
    }
    turns = queries.read(
        spark, small_sample_dir, "conversations", "conv_id", "text"
    ).collect()
    assert chats.keys() == {turn.conv_id for turn in turns}
    assert all((turn.text or "") in chats[turn.conv_id].text for turn in turns)
    valid_role_pattern = re.compile("(system )?user assistant( (user|tool) assistant)*")
    assert all(
        valid_role_pattern.fullmatch(" ".join(chat.roles)) for chat in chats.values()
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = random.Random(0)
    clean_texts = [
        generate_text(rng, 200, "abcdef" if n % 2 else "uvwxyz") for n in range(12)
    ]
    passage = generate_text(rng, 90, "abcdef")
    prefixes = [generate_text(rng, 150, "abcdef") for _ in range(2)]
    texts = [
        *clean_texts,
        None,
        "12 34",
        clean_texts[1],
        f"{clean_texts[3]} abc",
        f"{prefixes[0]}.{passage}",
        f"{prefixes[1]}!{passage}",
        passage,
    ]
    rows = [
        (
            n,
            text,
            None if n == 5 else "uv" if n < 12 and n % 2 == 0 else "ab",
            f"s{n % 3}",
            0,
            "x",
        )
        for n, text in enumerate(texts)
    ]
    docs = table(spark, [*rows, rows[0]], f"{DOCUMENT_SCHEMA}, size string")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        stage_outputs.append(docs.collect())
        docs = table(spark, stage_outputs[-1], docs.schema)
    identified, deduped, passage_deduped, mixed, packed = stage_outputs

    assert all(
        row.__fields__ == list(corpus_pipeline.COLUMNS)
        for output in stage_outputs[:-1]
        for row in output
    )
    assert {row.doc_id for row in identified} == set(range(19)) - {
        12,
        13,
    } and None not in {row.lang for row in identified}
    assert sorted(row.doc_id for row in deduped) == [*range(12), 16, 17, 18]
    assert {row.doc_id: row.text for row in passage_deduped} == {
        **dict(enumerate(clean_texts)),
        16: f"{prefixes[0]}.",
        17: f"{prefixes[1]}!",
    }
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * 2700, abs=50
    )
    assert sorted(row.doc_id for row in packed if row.piece == 0) == sorted(
        row.doc_id for row in mixed
    )


def test_each_pipeline_stage_handles_edge_case_rows_in_isolation(spark):
    long_text = generate_text(random.Random(1), 40_000)
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        (None, long_text, "ab", None, None),
        *[(2, "ab ba", "ab", "s", 5)] * 2,
    ]
    docs = table(
        spark,
        [(*row, "x", "y") for row in rows],
        f"{DOCUMENT_SCHEMA}, removed string, taken string",
    )
    identified, deduped, passage_deduped, mixed, packed = (
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES
    )

    assert Counter(row.text for row in identified) == {long_text: 1, "ab ba": 2}
    assert Counter(row.text for row in deduped) == {
        None: 1,
        "": 1,
        long_text: 1,
        "ab ba": 1,
    }
    assert Counter(row.text for row in passage_deduped) == {
        None: 1,
        "": 1,
        long_text: 1,
        "ab ba": 2,
    }
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * 40_004, abs=50
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == {
        None: 2,
        1: 1,
        2: 2,
    }


def test_language_filter_keeps_texts_with_words_in_unlabelled_corpus(spark):
    docs = table(
        spark,
        [
            (n, text, None, "s", 0)
            for n, text in enumerate(["some words", "12 34", None])
        ],
        DOCUMENT_SCHEMA,
    )
    assert corpus_pipeline.keep_identified_languages(spark, docs, "").collect() == [
        (0, "some words", None, "s", 0)
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
