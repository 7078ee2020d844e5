"""Tests that compare language and quality classifier scores with per-document reference implementations."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from roadledger.llm.arrays import GOLDEN_GAMMA
from roadledger.llm.language import (
    LanguageModel,
    generate_codewords,
    identify_languages,
)
from roadledger.llm.quality import Network, QualityModel, score_quality
from tests.llm.building import DOCUMENT_SCHEMA, generate_text, table

# Synthetic texts, some of them deliberately low quality.
TEXTS = [
    None,
    "",
    "a",
    "12 € ?",
    "Été à Zürich,\r\nPRIX: 12 €\tmot mot mot\x00 привет",
    "buy these now please!!! " * 40,
    generate_text(random.Random(0), 4_000),
]
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'",
)


def compute_reference_language_probs(text: str, model: LanguageModel) -> list[float]:
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}    ".encode())
    buckets = []
    for pos in range(len(data) - 3):
        for order in (1, 2, 3, 4) if data[pos : pos + 2] != b"  " else ():
            ngram = int.from_bytes(data[pos : pos + order].rjust(4, b"\0"), "little")
            buckets.append((ngram + order) * int(GOLDEN_GAMMA) % 2**64 >> 47)
    margins = model.weights[buckets].sum(axis=0, dtype=float) / math.sqrt(len(buckets))
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, weight, margin in zip(codeword, bit_weights, margins)
        )
        for codeword, bit_weights in zip(model.codes, model.reliability)
    ]
    return [
        1 / sum(math.exp(2 * (loss - other_loss)) for other_loss in losses)
        for loss in losses
    ]


def test_predicts_language_with_lowest_weighted_loss(spark):
    rng = np.random.default_rng(0)
    codewords = generate_codewords(4)
    weights = rng.standard_normal((1 << 17, 7), np.float32) / 2
    model = LanguageModel(
        list("abcd"), codewords, weights, rng.dirichlet(np.ones(7), 4)
    )
    for row in identify_languages(
        table(spark, list(enumerate(TEXTS)), DOCUMENT_SCHEMA, 1), model
    ).collect():
        expected = ("und", 0, False)
        if any(map(str.isalpha, row.text or "")):
            (second_prob, _), (top_prob, language) = sorted(
                zip(compute_reference_language_probs(row.text, model), model.languages)
            )[-2:]
            expected = (
                language,
                pytest.approx(top_prob, abs=1e-4),
                top_prob - second_prob < 0.1,
            )
        assert (row.lang_pred, row.score, row.ambiguous) == expected


def compute_reference_passage_features(text: str) -> list[list[float]]:
    def classify_byte(byte: int) -> int:
        return next(
            (i for i, chars in enumerate(CHARACTER_CLASSES) if chr(byte) in chars),
            6 if byte < 128 else 7,
        )

    data = text.encode()
    char_classes = [classify_byte(byte) for byte in b"\n" + data]
    word_starts = [pos for pos in range(len(data)) if char_classes[pos] in (3, 4)]
    words = [
        (data[pos:end][:8], end - pos)
        for pos, end in zip(word_starts, [*word_starts[1:], len(data)])
    ]
    repeated_word_starts = {
        pos
        for pos, word, prev_word in zip(word_starts[1:], words[1:], words)
        if word == prev_word
    }
    first_seen = {data[pos : pos + 16]: pos for pos in reversed(word_starts)}
    repeated_phrase_starts = {
        pos for pos in word_starts if first_seen[data[pos : pos + 16]] < pos
    }

    passage_features = []
    for offset in range(0, max(len(data), 1), 256):
        span = range(offset, min(offset + 256, len(data)))
        symbol_counts = Counter(
            min(max(byte, 31), 127) for byte in data[offset : offset + 256].lower()
        )
        transition_counts = Counter(
            8 * char_classes[pos] + char_classes[pos + 1] for pos in span
        )
        counts = [
            *(symbol_counts[i] for i in range(31, 128) if not chr(i).isupper()),
            *(transition_counts[i] for i in range(64)),
        ]
        n_words = 1 + sum(char_classes[pos] in (3, 4) for pos in span)
        repetition_rates = [
            len(starts.intersection(span)) / n_words
            for starts in (repeated_word_starts, repeated_phrase_starts)
        ]
        size_features = [len(span) / 256, math.log1p(len(data)) / 10, 1]
        passage_features.append(
            [
                *(math.sqrt(count / max(len(span), 1)) for count in counts),
                *repetition_rates,
                *size_features,
            ]
        )
    return passage_features


def compute_reference_quality(text: str, model: QualityModel) -> tuple[float, int]:
    net = model.network
    encoded = [
        np.tanh((np.array(row) - model.centre) / model.spread @ net.encode)
        for row in compute_reference_passage_features(text)
    ]
    attention = [
        math.exp(np.tanh(h @ net.attend) / (1 + np.exp(-h @ net.gate)) @ net.focus)
        for h in encoded
    ]
    doc_embedding = sum(weight * h for weight, h in zip(attention, encoded)) / sum(
        attention
    )
    return 1 / (
        1 + math.exp(-doc_embedding @ net.classify - net.bias[0])
    ), 256 * attention.index(max(attention))


@pytest.mark.parametrize("focus", [1, 0], ids=["attention differs", "all passages tie"])
def test_quality_score_matches_attention_pooling_reference(spark, focus):
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(size=shape) / 2 for shape in [(140, 5), (5, 3), (5, 3), 3, 5, 1])
    )
    model = QualityModel(
        network._replace(focus=focus * network.focus),
        rng.random(140) / 9,
        1 + rng.random(140),
    )
    for row in score_quality(
        table(spark, list(enumerate(TEXTS)), DOCUMENT_SCHEMA, 1), model
    ).collect():
        assert (row.score, row.key_passage) == pytest.approx(
            compute_reference_quality(row.text or "", model), abs=1e-6
        )
