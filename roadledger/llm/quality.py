"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. A learned layer encodes each
passage, a gated attention network assigns passage weights, and a logistic layer scores the
weighted mean. The attention weights show which passage drove the prediction.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm import arrays
from roadledger.llm.frames import sample_training_data, with_batch_columns
from roadledger.sources.workspace import materialize

PASSAGE_BYTES = 256

# Character classes. All other ASCII bytes map to class 6, and non-ASCII bytes to class 7.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'",
)
_BYTE_TO_CLASS = np.array(
    [
        [*(chr(byte) in chars for chars in _CHAR_CLASSES), byte < 128, True].index(True)
        for byte in range(256)
    ],
    "u1",
)
_SYMBOLS, _SYMBOL = np.unique(
    [min(max(byte, 31), 127) for byte in bytes(range(256)).lower()], return_inverse=True
)
_HIDDEN, _ATTENTION = 24, 12
_STEPS = 800
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_DECAY = 0.1


class Network(NamedTuple):
    """Parameters of the encoder, the two attention branches and their output projection, and the classifier."""

    encode: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    classify: np.ndarray
    bias: np.ndarray


class Activations(NamedTuple):
    hidden: np.ndarray
    attended: np.ndarray
    gated: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    network: Network
    centre: np.ndarray
    spread: np.ndarray

    def run(self, texts: pa.Array) -> tuple[Activations, np.ndarray]:
        features, bag_offsets = extract_passage_features(texts)
        return (
            forward(self.network, (features - self.centre) / self.spread, bag_offsets),
            bag_offsets,
        )


def extract_passage_features(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the row offsets of the texts. An empty text has one passage.

    The features are the relative frequencies of characters, character-class bigrams, and repeated
    words and phrases, plus the passage and document lengths.
    """
    data, bounds = arrays.flatten_bytes(texts)
    lengths = np.diff(bounds)
    bag_offsets = arrays.lengths_to_offsets(np.maximum(1, -(-lengths // PASSAGE_BYTES)))
    text_ids = arrays.offsets_to_segment_ids(bag_offsets)
    num_passages = bag_offsets[-1]
    sizes = np.minimum(
        PASSAGE_BYTES,
        lengths[text_ids]
        - PASSAGE_BYTES * (np.arange(num_passages) - bag_offsets[text_ids]),
    )
    passage_ids = np.repeat(np.arange(num_passages), sizes)

    def compute_frequency_features(values: np.ndarray, bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * bins + values, minlength=num_passages * bins
        ).reshape(num_passages, bins)
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None], dtype=np.float32)

    char_class = _BYTE_TO_CLASS[data]
    prev_class = np.roll(char_class, 1)
    prev_class[bounds[:-1][lengths > 0]] = _BYTE_TO_CLASS[ord("\n")]
    word_starts = np.flatnonzero(
        (prev_class == _BYTE_TO_CLASS[ord(" ")])
        | (prev_class == _BYTE_TO_CLASS[ord("\n")])
    )
    word_counts = 1 + np.bincount(passage_ids[word_starts], minlength=num_passages)
    repeat_rates = [
        np.bincount(
            passage_ids[
                find(data, bounds, word_starts, text_ids[passage_ids[word_starts]])
            ],
            minlength=num_passages,
        )
        / word_counts
        for find in (_find_repeated_words, _find_repeated_phrases)
    ]
    extra_features = np.column_stack(
        [
            *repeat_rates,
            sizes / PASSAGE_BYTES,
            np.log1p(lengths[text_ids]) / 10,
            np.ones(num_passages),
        ]
    )
    unigrams = compute_frequency_features(_SYMBOL[data], len(_SYMBOLS))
    bigrams = compute_frequency_features(prev_class * 8 + char_class, 64)
    return np.hstack([unigrams, bigrams, extra_features], dtype=np.float32), bag_offsets


def _find_repeated_words(
    data: np.ndarray, bounds: np.ndarray, words: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return the offsets of words that repeat the previous word, comparing only length and the first 8 bytes."""
    lengths = np.minimum(np.append(words[1:], len(data)), bounds[text + 1]) - words
    prefixes = arrays.sliding_8byte_view(data)[words] << (
        64 - 8 * np.minimum(lengths, 8)
    ).astype(np.uint64)
    return words[~arrays.run_start_mask(prefixes, lengths, text)]


def _find_repeated_phrases(
    data: np.ndarray, bounds: np.ndarray, words: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return the word offsets whose next 16 bytes also occur at an earlier word offset in the same text."""
    in_bounds = words + 16 <= bounds[text + 1]
    words = words[in_bounds]
    text = text[in_bounds]
    uint64_view = arrays.sliding_8byte_view(data)
    phrase_hashes = arrays.mix64(
        arrays.mix64(uint64_view[words]) + uint64_view[words + 8]
    ) + text.astype(np.uint64)
    order = np.argsort(phrase_hashes)
    first_occurrences = np.minimum.reduceat(
        order, np.flatnonzero(arrays.run_start_mask(phrase_hashes[order]))
    )
    return np.delete(words, first_occurrences)


def forward(
    network: Network, features: np.ndarray, bag_offsets: np.ndarray
) -> Activations:
    bag_ids = arrays.offsets_to_segment_ids(bag_offsets)
    hidden = np.tanh(features @ network.encode)
    attended = np.tanh(hidden @ network.attend)
    gated = _sigmoid(hidden @ network.gate)
    attention_logits = (attended * gated) @ network.focus
    attention = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bag_offsets[:-1])[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_offsets[:-1])[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets[:-1])
    return Activations(
        hidden,
        attended,
        gated,
        attention,
        pooled,
        _sigmoid(pooled @ network.classify + network.bias),
    )


def gradient(
    network: Network, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean bag-level cross-entropy with respect to each parameter."""
    bag_ids = arrays.offsets_to_segment_ids(bag_offsets)
    acts = forward(network, features, bag_offsets)
    d_logits = ((acts.scores - labels) / len(labels)).astype(features.dtype)
    weighted_grad = d_logits[bag_ids] * acts.attention
    d_attention_logits = weighted_grad * (
        (acts.hidden - acts.pooled[bag_ids]) @ network.classify
    )
    d_product = np.outer(d_attention_logits, network.focus)
    d_attend = d_product * acts.gated * (1 - acts.attended**2)
    d_gate = d_product * acts.attended * acts.gated * (1 - acts.gated)
    d_hidden = (
        np.outer(weighted_grad, network.classify)
        + d_attend @ network.attend.T
        + d_gate @ network.gate.T
    )
    return Network(
        encode=features.T @ (d_hidden * (1 - acts.hidden**2)),
        attend=acts.hidden.T @ d_attend,
        gate=acts.hidden.T @ d_gate,
        focus=d_attention_logits @ (acts.attended * acts.gated),
        classify=d_logits @ acts.pooled,
        bias=d_logits.sum(keepdims=True),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 12_000_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict `quality` (0 or 1) from `text`, joining documents to labels on `doc_id`.

    Uses a seeded sample limited by `max_documents` and `max_bytes`. Other label values and null ids
    are ignored. Multiple labels for a document are resolved by majority vote, with ties going to 1.
    With no training examples, every text scores 0.5.
    """
    targets_df = labels_df.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    targets_df = targets_df.groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("int").alias("label")
    )
    sampled_targets_df = F.broadcast(
        targets_df.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(max_documents)
    )
    examples_df = materialize(
        docs_df.select("doc_id", "text")
        .join(sampled_targets_df, "doc_id")
        .drop("doc_id")
    )
    sample = sample_training_data(examples_df, max_documents, max_bytes, seed).toArrow()

    chunks = [
        extract_passage_features(batch["text"])
        for batch in arrays.split_batches(sample.to_batches(), "text")
    ]
    chunks = chunks or [extract_passage_features(pa.array([""]))]
    features = np.vstack([rows for rows, _ in chunks])
    bag_sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    # The last feature is the constant 1 and is not centred. The scale floor avoids amplifying rare characters.
    mean = np.append(features.mean(axis=0)[:-1], np.float32(0))
    scale = features.std(axis=0) + 0.1
    features -= mean
    features /= scale
    network = _fit(
        features,
        bag_sizes,
        sample["label"].to_numpy(),
        sample["weight"].to_numpy(),
        seed,
    )
    return QualityModel(network, mean, scale)


def _fit(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    seed: int,
) -> Network:
    """Train using Adam with weight decay, sampling bags by weight so that scores reflect the true base rate."""
    rng = np.random.default_rng(seed)
    shapes = (
        (features.shape[1], _HIDDEN),
        (_HIDDEN, _ATTENTION),
        (_HIDDEN, _ATTENTION),
        (_ATTENTION,),
    )
    initial_params = (
        rng.standard_normal(shape, np.float32) / (2 * shape[0] ** 0.5)
        for shape in shapes
    )
    network = Network(
        *initial_params, np.zeros(_HIDDEN, np.float32), np.zeros(1, np.float32)
    )
    if not len(labels):
        return network
    starts = arrays.lengths_to_offsets(bag_sizes)
    weight_decay = _DECAY / len(labels) ** 0.5
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step, batch in enumerate(
        rng.choice(len(labels), (_STEPS, _BAGS_PER_STEP), p=weights / weights.sum()), 1
    ):
        rows = features[arrays.ranges(starts[batch], bag_sizes[batch])]
        offsets = arrays.lengths_to_offsets(bag_sizes[batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network, gradient(network, rows, offsets, labels[batch]), moments
        ):
            grad = grad + weight_decay * param if param is network.encode else grad
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return network


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1 for each `text`, and the byte offset of its `key_passage`.

    The key passage has the highest attention weight, with ties going to the first. Null text is scored
    as empty, and long texts are not truncated. Returns one row per input row, including duplicates, so
    empty input returns no rows. Input columns are preserved unless an output column has the same name.
    """

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        acts, offsets = model.run(batch["text"])
        key_indices = (
            np.lexsort((-acts.attention, arrays.offsets_to_segment_ids(offsets)))[
                offsets[:-1]
            ]
            - offsets[:-1]
        )
        return [
            pa.array(acts.scores.astype(np.float64)),
            pa.array(key_indices * PASSAGE_BYTES),
        ]

    return with_batch_columns(
        docs_df, "text", score_batch, "score double, key_passage long"
    )
