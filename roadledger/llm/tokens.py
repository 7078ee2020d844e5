"""Tokenize whole documents and split them into chunks that fit the sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadledger.llm import arrays

_VOCABULARY_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_PROBE_TEXT = f"  It's a\ttest,\r\n\n of 12  Wörds {_SEPARATOR} .\x0b\x0c! "

# A batch of rows, their concatenated token ids, and the offsets that delimit each text.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, chunk_size: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents longer than `chunk_size` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). Null text is treated as empty and produces only `end_id`.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored, and empty
    input produces no chunks. `tokenizer_file` is a `tokenizers` definition that only the driver needs to read.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        _disable_truncation_and_padding(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for large_batch in arrays.split_batches(batches, "text", _VOCABULARY_BYTES):
            for batch, ids, offsets in _encode_batch(tokenizer_json.value, large_batch):
                yield _split_into_chunks(
                    batch["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    chunk_size,
                )

    def tokenize_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_partition(batches)
        arrays.release_memory()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(
        tokenize_and_release_memory, schema
    )


def _disable_truncation_and_padding(tokenizer_json: str) -> str:
    return json.dumps(
        json.loads(tokenizer_json) | {"truncation": None, "padding": None}
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, chunk_size: int
) -> pa.RecordBatch:
    chunk_offsets = arrays.lengths_to_offsets(-(-lengths // chunk_size))
    doc_indices = arrays.offsets_to_segment_ids(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    chunk_lengths = np.minimum(
        chunk_size, lengths[doc_indices] - chunk_indices * chunk_size
    )
    packed = arrays.to_binary_array(
        ids.astype("<u4", copy=False), arrays.lengths_to_offsets(chunk_lengths)
    )
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        chunk_indices * chunk_size,
        chunk_lengths,
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), arrays.lengths_to_offsets(
        [len(text_ids) for text_ids in ids]
    )


def _is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the whole text, regardless of whitespace."""
    words = _PROBE_TEXT.split()
    text_ids = _encode(tokenizer, [_PROBE_TEXT])[0]
    word_ids = _encode(tokenizer, words)[0]
    return (
        np.array_equal(text_ids, word_ids)
        and len(_encode(tokenizer, [_SEPARATOR])[0]) == 1
    )


def _encode_batch(tokenizer_json: str, large: pa.RecordBatch) -> Iterator[EncodedBatch]:
    # Each task has one core, and every extra thread would allocate its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        _encode_by_word if _is_whitespace_invariant(tokenizer) else _encode_by_document
    )(tokenizer, large)


def _encode_by_document(
    tokenizer: Tokenizer, large: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    for batch in arrays.split_batches([large], "text"):
        yield batch, *_encode(tokenizer, batch["text"].fill_null("").to_pylist())


def _encode_by_word(
    tokenizer: Tokenizer, large: pa.RecordBatch
) -> Iterator[EncodedBatch]:
    """Tokenize each distinct word in a large batch only once, since the tokenizer is the bottleneck."""
    batches = list(arrays.split_batches([large], "text"))
    word_lists = (
        pc.ascii_split_whitespace(batch["text"].fill_null("")) for batch in batches
    )
    batch_words = [
        (words.offsets.to_numpy(), words.flatten().dictionary_encode())
        for words in word_lists
    ]
    vocabulary = pa.chunked_array(
        [encoded.dictionary for _, encoded in batch_words]
    ).dictionary_encode()
    word_ids, word_offsets = _encode_words(tokenizer, vocabulary.chunk(0).dictionary)
    word_lengths = np.diff(word_offsets)
    for batch, (text_offsets, encoded), vocab_chunk in zip(
        batches, batch_words, vocabulary.chunks, strict=True
    ):
        codes = vocab_chunk.indices.to_numpy()[encoded.indices.to_numpy()]
        lengths = word_lengths[codes]
        yield batch, word_ids[
            arrays.ranges(word_offsets[codes], lengths)
        ], arrays.lengths_to_offsets(lengths)[text_offsets]


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word token ids and offsets, encoding many words per call and splitting on a separator token."""
    separator_id = _encode(tokenizer, [_SEPARATOR])[0][0]
    all_ids, lengths = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        word_batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        ids, _ = _encode(tokenizer, [f" {_SEPARATOR} ".join([*word_batch, ""])])
        ends = np.flatnonzero(ids == separator_id)
        if len(ends) == len(word_batch):
            ids = np.delete(ids, ends)
            offsets = np.append(0, ends - np.arange(len(ends)))
        else:
            ids, offsets = _encode(tokenizer, word_batch)
        all_ids.append(ids)
        lengths.append(np.diff(offsets))
    return np.concatenate(all_ids), arrays.lengths_to_offsets(np.concatenate(lengths))
