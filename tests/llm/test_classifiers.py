"""Tests for the language and quality classifiers on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import quality
from roadledger.llm.frames import sample_training_data
from roadledger.llm.language import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from roadledger.llm.quality import PASSAGE_BYTES, score_quality, train_quality_model
from tests.llm.building import DOCUMENT_SCHEMA, generate_text, table

# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    "aa": "abcdefgh",
    "bb": "efghijkl",
    "cc": "ijklmnop",
    "dd": "mnopqrst",
    "ee": "абвгдежз",
    "ff": "qrstuvwx",
    "gg": "uvwxabcd",
}
LABELLED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


@pytest.mark.parametrize(
    "languages",
    [["aa", "bb", "cc"], list(ALPHABETS)],
    ids=["exhaustive code", "random code"],
)
def test_identifies_language_of_unseen_texts(spark, languages):
    rng = random.Random(0)
    train_rows = [
        (n, generate_text(rng, 60, ALPHABETS[lang]), lang)
        for lang in languages
        for n in range(200 if lang == "aa" else 20)
    ]
    model = train_language_model(
        table(
            spark,
            [*train_rows, (None, None, "zz"), (1, "12", "zz"), (2, "abc", None)],
            LABELLED_DOCUMENT_SCHEMA,
        )
    )
    test_rows = [
        (n, generate_text(rng, 8, ALPHABETS[lang]).upper(), lang)
        for lang in languages
        for n in range(20)
    ]
    test_rows.append(
        (
            None,
            generate_text(rng, 99, ALPHABETS["aa"])
            + generate_text(rng, 100_000, ALPHABETS["cc"]),
            "cc",
        )
    )
    test_rows += [(0, None, "und"), (0, "", "und"), (0, " 12 € ?", "und")]
    predictions = identify_languages(
        table(
            spark,
            [(*row, "x") for row in test_rows],
            f"{LABELLED_DOCUMENT_SCHEMA}, score string",
        ),
        model,
    ).collect()
    assert model.languages == languages and [row.lang_pred for row in predictions] == [
        row[2] for row in test_rows
    ]
    assert all(
        0.5 < row.score <= 1 if row.lang != "und" else row.score == 0
        for row in predictions
    )


def test_decoding_corrects_single_bit_errors_and_flags_ties(spark):
    codewords = generate_codewords(4)
    assert (
        codewords.shape == (4, 7)
        and (codewords @ codewords.T)[np.triu_indices(4, 1)].tolist() == [-1] * 6
    )
    model = LanguageModel(
        list("abcd"),
        codewords,
        np.zeros((1 << 17, 7), np.float32),
        np.full((4, 7), 1 / 7),
    )
    assert (
        model.probabilities(3.0 * codewords[2] * (1 - 2 * np.eye(7))).argmax(axis=1)
        == 2
    ).all()
    tie = identify_languages(
        table(spark, [(1, "word")], DOCUMENT_SCHEMA), model
    ).first()
    assert (tie.lang_pred, tie.score, tie.ambiguous) == ("a", pytest.approx(0.25), True)


def test_language_model_handles_one_or_zero_languages(spark):
    documents = table(spark, [(1, "some words", "en")], LABELLED_DOCUMENT_SCHEMA)
    assert (
        identify_languages(documents, train_language_model(documents)).first().lang_pred
        == "en"
    )
    empty_model = train_language_model(documents.limit(0))
    assert identify_languages(documents, empty_model).first().lang_pred == "und"
    assert identify_languages(documents.limit(0), empty_model).collect() == []


def test_training_sample_is_bounded_and_keeps_rare_labels(spark):
    rows = (
        [(f"text {n}", "common") for n in range(3000)]
        + [("copy", "common")] * 2000
        + [("one", "rare")]
    )
    sample = sample_training_data(
        table(spark, rows, "text string, label string"), 100, 10**6, 0
    ).collect()
    assert 10 < len(sample) <= 100 and ("one", "rare", 1.0) in sample


def generate_quality_document(rng: random.Random, doc_id: int) -> tuple:
    """Return a synthetic (doc_id, text, spam byte offset) row. Only every third document has a spam passage."""
    prefix = generate_text(rng, rng.randint(10, 400))
    suffix = generate_text(rng, rng.randint(10, 400))
    return (
        doc_id,
        f"{prefix} {'' if doc_id % 3 else '$$$ WIN!! ### ' * 10}{suffix}",
        len(prefix.encode()),
    )


def test_attention_locates_spam_passage_from_document_labels(spark):
    rng = random.Random(1)
    rows = [generate_quality_document(rng, n) for n in range(400)]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 1),
    ]
    documents = table(spark, rows, f"{DOCUMENT_SCHEMA}, score long")
    model = train_quality_model(
        documents, table(spark, labels, "doc_id long, quality int")
    )
    scored = score_quality(documents.filter("doc_id >= 300"), model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in scored)
    assert all(
        abs(row.key_passage - rows[row.doc_id][2]) <= PASSAGE_BYTES
        for row in scored
        if row.doc_id % 3 == 0
    )

    edge_case_rows = [
        (None, None),
        (1, ""),
        (2, rows[1][1]),
        (3, generate_text(rng, 100_000)),
        (2, rows[1][1]),
    ]
    scores = [
        row.score
        for row in score_quality(
            table(spark, edge_case_rows, DOCUMENT_SCHEMA, 1), model
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1], abs=1e-6
    )
    assert scores[2] == pytest.approx(scores[4], abs=1e-6) and scores[3] > 0.5


def test_quality_score_is_one_half_without_labels(spark):
    documents = table(spark, [(1, "words")], DOCUMENT_SCHEMA)
    model = train_quality_model(documents, table(spark, [], "doc_id long, quality int"))
    assert score_quality(documents, model).first().score == 0.5
    assert score_quality(documents.limit(0), model).collect() == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features, bags = quality.extract_passage_features(
        pa.array(["ab cd " * 100, "X!", "", "12, 3\n" * 50])
    )
    features, labels = features.astype(float), np.array([1, 0, 1, 0])
    network = quality.Network(
        *(
            rng.normal(size=shape)
            for shape in [(features.shape[1], 4), (4, 3), (4, 3), 3, 4, 1]
        )
    )

    def compute_loss(weights: quality.Network) -> float:
        return -np.log(
            np.abs(1 - labels - quality.forward(weights, features, bags).scores)
        ).mean()

    for name, grad in (
        quality.gradient(network, features, bags, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=grad.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )
