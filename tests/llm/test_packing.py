"""Tests for tokenization and sequence packing, using the tokenizer and a sequential bin packer as references."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from roadledger.llm.tokens import tokenize_documents
from tests.llm.building import DOCUMENT_SCHEMA, sort_rows, generate_text, table


def pack_bins_sequentially(lengths: list[int], capacity: int) -> Counter:
    remaining, bins = sorted(lengths, reverse=True), Counter()
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        pair_capacity = capacity - sum(current_bin[:-1])
        best_pair = max(
            (p for p in combinations(remaining, 2) if sum(p) <= pair_capacity),
            key=lambda p: (sum(p), p),
            default=(),
        )
        if len(current_bin) > 1 and sum(best_pair) > current_bin[-1]:
            remaining = sorted(
                (
                    Counter([*remaining, current_bin.pop()]) - Counter(best_pair)
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins[tuple(current_bin)] += 1
    return bins


def count_planned_patterns(lengths: list[int], capacity: int) -> Counter:
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return Counter(tuple(pattern) for pattern, count in patterns for _ in range(count))


@given(st.lists(st.integers(1, 24), max_size=60))
def test_histogram_packing_matches_sequential_packing(lengths):
    assert count_planned_patterns(lengths, 24) == pack_bins_sequentially(lengths, 24)


def test_swapping_smallest_piece_for_pair_saves_bin_over_greedy_packing():
    assert count_planned_patterns([4, 4, 3, 3, 3, 3], 10) == {(4, 3, 3): 2}


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_pieces_match_tokenizer_output(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "a " * 63,
        "a " * 64,
        "It's ~ x~y ΑΣ é ́  x\x1c1 <|endoftext|>!",
        generate_text(rng, 90_000),
        "z" * 9000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "again"), (1, "again")]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [
            (offset, token_ids[offset : offset + 64])
            for offset in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, offset // 64, offset, len(piece), np.array(piece, "<u4").tobytes())
            for offset, piece in pieces
        ]
    documents_df = table(
        spark,
        [(*row, "x") for row in rows],
        f"{DOCUMENT_SCHEMA}, length string",
        partitions=len(rows),
    )
    assert sort_rows(tokenize_documents(documents_df, path, 64).collect()) == sort_rows(
        expected
    )


def test_sequences_are_contiguous_and_contain_each_piece_once(spark, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (doc_id, length, bytes([doc_id % 256]) * length, "x", "y")
        for doc_id in range(900)
        for length in [rng.choice([7, rng.randint(1, 50)])]
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    packed_df = pack_pieces(
        table(
            spark,
            rows,
            "doc_id long, length long, ids binary, row string, offset string",
        ),
        50,
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = defaultdict(bytes)
    for piece in pieces:
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert sort_rows(piece[:4] for piece in pieces) == sort_rows(
        row[:4] for row in rows
    )
    assert (
        max(map(len, sequences.values())) == 50
        and len(sequences) <= sum(row[1] for row in rows) / 50 * 1.02
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_pack_pieces_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(table(spark, [], "length long")).collect() == []
    with pytest.raises(ValueError, match="length 9"):
        pack_pieces(table(spark, [(9,)], "length long"), 8)
