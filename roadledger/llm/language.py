"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. One logistic classifier per bit, trained on hashed byte n-grams,
predicts that bit's value. A text is assigned the codeword with the lowest loss, where each bit's loss
is weighted by its classifier's measured reliability for the language (Escalera et al., 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm import arrays
from roadledger.llm.frames import sample_training_data, with_batch_columns

UNDETERMINED = "und"

_BUCKET_BITS = 17
_NGRAM_ORDERS = (1, 2, 3, 4)
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [value if value > 127 or chr(value).isalpha() else _SPACE for value in range(256)],
    np.uint8,
)
_POSITIONS_PER_BATCH = 1 << 14
_SNIPPET_BYTES = (12, 160)
_EPOCHS = 2
_STEPS_PER_EPOCH = 40
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters. `codes` and `reliability` have shape (languages, bits); `weights` has shape (buckets, bits)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language probabilities using loss-weighted decoding; closer codewords score higher."""
        positive_weights = self.reliability * (self.codes > 0)
        negative_weights = self.reliability * (self.codes < 0)
        loss = (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )
        # Scale by 2 because two codewords differ in about half their bits, which all carry the same evidence.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def generate_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return a +1/-1 code matrix: exhaustive for up to five languages, otherwise the best separated of many random codes."""
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2 ** max(n_languages - 1, 0)))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    shape = (n_languages, int(np.ceil(10 * np.log2(n_languages))))
    candidates = (rng.choice([-1, 1], shape) for _ in range(200))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def train_language_model(
    documents: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 4_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on a seeded sample of `text` and `lang`, splitting the document and byte limits equally across languages.

    Rows with a null language or no letters are ignored. Texts are split into short snippets, because short
    texts are the hardest to classify. Every tenth snippet is held out to estimate per-bit reliability.
    """
    examples = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    examples = examples.select("text", F.col("lang").alias("label"))
    sample = sample_training_data(examples, max_documents, max_bytes, seed).toArrow()
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    codes = generate_codewords(len(languages), seed)
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << _BUCKET_BITS, codes.shape[1]), np.float32)
    if not len(sample):
        return LanguageModel([], codes, weights, np.zeros(codes.shape))

    ngrams, text_ids = _extract_ngrams(sample["text"])
    is_snippet_start = arrays.run_start_mask(text_ids)
    split_points = np.cumsum(
        rng.integers(*_SNIPPET_BYTES, len(text_ids) // _SNIPPET_BYTES[0])
    )
    is_snippet_start[split_points[split_points < len(text_ids)]] = True
    starts = np.flatnonzero(is_snippet_start)
    lengths = np.diff(starts, append=len(text_ids))
    labels = labels[text_ids[starts]]

    def gather_snippets(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ngrams[
            arrays.ranges(starts[indices], lengths[indices])
        ], arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(lengths[indices]))

    is_holdout = np.arange(len(starts)) % 10 == 9
    squared_grad_sums = np.full_like(weights, 1e-2)
    for _ in range(_EPOCHS):
        for indices in np.array_split(
            rng.permutation(np.flatnonzero(~is_holdout)), _STEPS_PER_EPOCH
        ):
            _adagrad_step(
                weights,
                squared_grad_sums,
                *gather_snippets(indices),
                codes[labels[indices]],
            )

    indices = np.flatnonzero(is_holdout)
    n_correct = np.ones(codes.shape)
    n_evaluated = 2 + np.bincount(labels[indices], minlength=len(codes))
    np.add.at(
        n_correct,
        labels[indices],
        _compute_margins(weights, *gather_snippets(indices), len(indices))
        * codes[labels[indices]]
        > 0,
    )
    accuracy = n_correct / n_evaluated[:, None]
    return LanguageModel(
        languages.tolist(),
        codes,
        weights,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Predict each row's language from `text` alone, adding `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Ties go to the
    first language in code point order. A text that is null or has no letters gets `und` with score 0 and
    is not ambiguous, as does every text if the model had no training data. Long texts are not truncated.
    All input rows, including duplicates, are preserved, so empty input returns an empty result. Input
    columns are preserved, except that existing output columns are overwritten.
    """

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"]
        scores = np.zeros((len(batch), len(model.languages) + 2))
        if model.languages:
            scores[:, 2:] = model.probabilities(
                _compute_margins(model.weights, *_extract_ngrams(texts), len(batch))
            )
        scores[
            ~pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = 0
        second_score, top_score = np.sort(scores, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        )
        return [
            predictions,
            pa.array(top_score),
            pa.array((top_score > 0) & (top_score - second_score < min_score_gap)),
        ]

    return with_batch_columns(
        documents, "text", predict, "lang_pred string, score double, ambiguous boolean"
    )


def _extract_ngrams(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased byte 4-gram at each position in or just before a word, and the index of its text."""
    lowered = pc.utf8_lower(texts.cast(pa.string())).fill_null("")
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(" ", lowered, "   ", "")
    )
    ngrams = arrays.sliding_8byte_view(_LETTERS_ONLY[data], "<u4")
    positions = np.flatnonzero(ngrams[:-2] & 0xFFFF != _SPACE * 0x0101)
    return ngrams[positions], arrays.offsets_to_segment_ids(
        np.searchsorted(positions, offsets)
    )


def _hash_to_buckets(ngrams: np.ndarray, order: int) -> np.ndarray:
    hashes = ((ngrams << np.uint32(32 - 8 * order)) + np.uint32(order)).astype(
        np.uint64
    ) * arrays.GOLDEN_GAMMA
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _normalization_factors(text_ids: np.ndarray, n_texts: int) -> np.ndarray:
    return (
        1
        / np.sqrt(
            len(_NGRAM_ORDERS) * np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
        )[:, None]
    )


def _compute_margins(
    weights: np.ndarray, ngrams: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Compute log-odds per text and bit: the sum of n-gram weights divided by the square root of the n-gram count."""
    sums = np.zeros((n_texts, weights.shape[1]))
    for start in range(0, len(ngrams), _POSITIONS_PER_BATCH):
        batch = slice(start, start + _POSITIONS_PER_BATCH)
        position_weights = sum(
            weights.take(_hash_to_buckets(ngrams[batch], order), axis=0)
            for order in _NGRAM_ORDERS
        )
        text_starts = np.flatnonzero(arrays.run_start_mask(text_ids[batch]))
        sums[text_ids[batch][text_starts]] += np.add.reduceat(
            position_weights, text_starts, dtype=np.float64
        )
    return sums * _normalization_factors(text_ids, n_texts)


def _adagrad_step(
    weights: np.ndarray,
    squared_grad_sums: np.ndarray,
    ngrams: np.ndarray,
    text_ids: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Apply one in-place AdaGrad update on the logistic loss of all bit classifiers."""
    errors = (
        (
            np.tanh(_compute_margins(weights, ngrams, text_ids, len(targets)) / 2)
            - targets
        )
        / 2
        * _normalization_factors(text_ids, len(targets))
    )
    buckets = np.concatenate(
        [_hash_to_buckets(ngrams, order) for order in _NGRAM_ORDERS]
    )
    active_buckets = np.flatnonzero(np.bincount(buckets))
    gradients = np.transpose(
        [
            np.bincount(buckets, np.tile(bit_errors[text_ids], len(_NGRAM_ORDERS)))[
                active_buckets
            ]
            for bit_errors in errors.T
        ]
    )
    squared_grad_sums[active_buckets] += gradients**2
    weights[active_buckets] -= (
        _LEARNING_RATE * gradients / np.sqrt(squared_grad_sums[active_buckets])
    )
