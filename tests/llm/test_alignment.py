"""Tests for tokenizer alignment against a brute-force reference. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadledger.llm import queries, spills
from roadledger.llm.alignment import align_tokenizers
from tests.llm.building import DOCUMENT_SCHEMA, sort_rows, generate_text, table

A_FILE = queries.tokenizer_file("byte_bpe_50k.json")
B_FILE = queries.tokenizer_file("piece_bpe_32k.model")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "\n\n",
    "lost▁space",
    "<|endoftext|> <s></s> <unk> <0x41>",
    "字😀é\x00\xa0 12345",
]


def align_brute_force(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected document and token-pair rows by mapping every byte to its A token and B token."""
    a_model = Tokenizer.from_file(A_FILE)
    b_model = SentencePieceProcessor(model_file=B_FILE)
    a_model.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        a_encoding = a_model.encode(f" {text}", add_special_tokens=False)
        b_ids = b_model.encode(text or "")
        a_ids = a_encoding.ids
        b_bytes = [piece_to_bytes(b_model.id_to_piece(id_)) for id_ in b_ids]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return 0, 0, [], []
        a_indices, b_indices = (
            [n for n, token in enumerate(tokens) for _ in token]
            for tokens in (a_encoding.tokens, b_bytes)
        )
        boundaries = sorted(
            {0, *accumulate(map(len, a_encoding.tokens))}
            & {0, *accumulate(map(len, b_bytes))}
        )
        groups = [
            "|".join(
                ",".join(str(ids[n]) for n, _ in groupby(indices[start:end]))
                for ids, indices in ((a_ids, a_indices), (b_ids, b_indices))
            )
            for start, end in pairwise(boundaries)
        ]
        return (
            len(a_ids),
            len(b_ids),
            groups,
            [
                (a_ids[i], b_ids[j])
                for i, j in set(zip(a_indices, b_indices, strict=True))
            ],
        )

    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    best_pairs = {
        pair for pair, count in counts.items() if count == max_counts[pair[0]]
    }
    documents = [
        (
            *fields,
            len(groups),
            len(links),
            sum(p in best_pairs for p in links),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for *fields, groups, links in aligned
    ]
    return documents, [
        (*pair, count, pair in best_pairs) for pair, count in counts.items()
    ]


@pytest.mark.parametrize(
    "plan",
    [{}, {"spill_records": 1, "fan_in": 2, "radix_bits": 2}],
    ids=["one merge", "a tree of merges"],
)
def test_documents_and_pairs_match_brute_force(spark, plan):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 90_000),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(60)),
        "x" * 3000,
    ]
    rows = [*enumerate(texts), *[(3, "the same row again")] * 30, (None, "no id")]
    documents = table(
        spark,
        [(*row, 1, "x") for row in rows],
        f"{DOCUMENT_SCHEMA}, run int, `groups.n_a` string",
        5,
    )
    actual, (expected_docs, expected_pairs) = align_tokenizers(
        documents, A_FILE, B_FILE, **plan
    ), align_brute_force(rows)
    assert sort_rows(actual.documents.collect()) == sort_rows(expected_docs)
    assert sort_rows(actual.pairs.collect()) == sort_rows(expected_pairs)
    assert (
        max(Counter(a_id for a_id, *_, is_best in expected_pairs if is_best).values())
        > 1
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "▁")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_tokens_yields_empty_alignments(spark, rows):
    actual = align_tokenizers(table(spark, rows, DOCUMENT_SCHEMA), A_FILE, B_FILE)
    assert sort_rows(actual.documents.collect()) == [
        (doc_id, *[0] * 6, "") for doc_id, _ in rows
    ]
    assert actual.pairs.count() == 0


def test_sample_corpus_alignment_matches_brute_force(spark, small_sample_dir):
    rows = pq.read_table(
        f"{small_sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected_docs, _ = align_brute_force([tuple(row.values()) for row in rows])
    actual = queries.tokenizer_alignment(spark, small_sample_dir)
    bigint_columns = "doc_id n_a n_b n_groups n_links n_best count_sum".split()
    assert actual.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in expected_docs
    ]
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_spill_runs_count_pairs_per_document_and_contributions_per_occurrence():
    partitioner = spills.RadixPartitioner(1)
    max_id = 2**spills.ID_BITS - 1
    first_buffer = spills.SpillBuffer(partitioner)
    second_buffer = spills.SpillBuffer(partitioner)
    first_buffer.add(
        np.uint32([max_id, max_id, max_id, 4, max_id]),
        np.uint32([1, 1, max_id, 1, 1]),
        np.array([0, 4, 4, 5]),
    )
    second_buffer.add(np.uint32([max_id, 3]), np.uint32([1, 9]), np.array([0, 2]))
    (even_run, odd_run), (other_run,) = first_buffer.runs(), second_buffer.runs()
    assert [run.partition for run in (even_run, odd_run, other_run)] == [0, 1, 1]

    totals = spills.decompress_columns(
        spills.add_max_counts(spills.merge([odd_run.pairs, other_run.pairs])), 3
    )
    pair_rows = np.vstack([*partitioner.ids(totals[0]), *totals[1:]]).T.tolist()
    assert pair_rows == [[3, 9, 1, 1], [max_id, 1, 3, 3], [max_id, max_id, 1, 3]]
    assert spills.decompress_columns(
        spills.compute_contributions(totals, odd_run.pairs, odd_run.postings), 2
    ).T.tolist() == [[2, 7], [0, 0], [1, 3]]
