"""Tokenizers whose tokens spell their text, for use inside tasks.

The tokenizer libraries are what takes the time, and most words of a corpus have been seen before. So a
text is cut wherever no token can reach across, and only the words that are new to the task are given
to the library. The ids are those of the whole text. A tokenizer for which no such places are known
gets the whole texts instead.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadledger.llm import arrays

_WORDS_PER_CALL, _CALLS_AT_ONCE = 128, 16
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_IDS = 1 << 23

# A text may be cut between a character and a byte that share one of these marks.
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2

# Byte-level vocabularies show these bytes as themselves, and the others as the characters from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PIECE_SPACE = "▁"
_PROBE_TEXT = "  ﬁ Ａá\t\x00\xa0 b  \r\n\U0010fffd "


class Encoder(ABC):
    """`token_bytes` holds what each id spells. An encoder is built where its file is, and travels with the job."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.token_lengths = pc.binary_length(self.token_bytes).to_numpy()
        self._cuts: _SplitPoints | None = None
        self._forget()

    @abstractmethod
    def _tokenize(self, texts: list[str]) -> list[list[int]]: ...

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds between the texts. A null text is empty."""
        data, bounds = arrays.flatten_bytes(texts)
        if self._cuts is None or not len(data):
            return self._encode_apart(data, bounds)
        is_cut = self._cuts.within(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = arrays.to_binary_array(data, cuts).dictionary_encode()
        ids, word_bounds = arrays.from_binary_array(
            self._ids_of(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_bounds[np.searchsorted(cuts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes that each text's ids spell."""
        data, token_bounds = arrays.flatten_bytes(self.token_bytes.take(ids))
        return arrays.to_binary_array(data, token_bounds[bounds])

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._known_ids = pa.array([], pa.binary())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The packed ids of each of some distinct words."""
        if (
            len(self._known) > _REMEMBERED_WORDS
            or self._known_ids.nbytes > 4 * _REMEMBERED_IDS
        ):
            self._forget()
        listed = words.to_numpy(zero_copy_only=False)
        places = np.fromiter(
            map(self._known.get, listed, repeat(-1)), np.int64, len(listed)
        )
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self._known) + np.arange(len(new))
            self._known.update(zip(listed[new], places[new].tolist()))
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(words.take(new))]
            )
        return self._known_ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words go to the library in strings of many, and are told apart again by the lengths of the tokens."""
        data, bounds = arrays.flatten_bytes(words)
        apart = ~self._cuts.within(data)[bounds]
        apart[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_apart(data, bounds[apart])
        token_bounds = arrays.lengths_to_offsets(self.token_lengths[ids])
        places = np.searchsorted(token_bounds, bounds)
        if token_bounds[-1] != bounds[-1] or not np.array_equal(
            token_bounds[places], bounds
        ):
            raise ValueError(
                "the tokenizer's tokens do not spell the words that it was given"
            )
        return arrays.to_binary_array(ids, places)

    def _encode_apart(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            arrays.to_binary_array(data, bounds)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        calls = (
            self._tokenize(texts[low : low + _CALLS_AT_ONCE])
            for low in range(0, len(texts), _CALLS_AT_ONCE)
        )
        ids = list(chain.from_iterable(calls))
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.lengths_to_offsets(list(map(len, ids)))


class ByteLevelEncoder(Encoder):
    """A `tokenizers` definition. Nothing is added to a text, and nothing is truncated or padded.

    A special token's string in a text gives that token, unless `specials_as_text`. Any definition
    encodes, but `token_bytes` and `decode` are right for byte-level vocabularies only.
    """

    def __init__(self, file: str, specials_as_text: bool = False) -> None:
        settings = json.loads(Path(file).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self._definition = json.dumps(settings)
        self._specials_as_text = specials_as_text
        hidden = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        shown_as = {0x100 + place: byte for place, byte in enumerate(hidden)}
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        spelt = {
            id_: token.translate(shown_as).encode("latin-1", "replace")
            for token, id_ in vocabulary.items()
        }
        spelt |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        super().__init__([spelt.get(id_, b"") for id_ in range(max(spelt) + 1)])

        # The byte-level split never lets white space follow anything else, nor anything but letters follow a letter.
        cuts = _SplitPoints(spaces=b" \t\n\r", punctuation=b".,;:!?")
        split = settings["pre_tokenizer"] or {}
        splits_plainly = (
            split.get("type"),
            split.get("use_regex"),
            split.get("add_prefix_space"),
        ) == ("ByteLevel", True, False)
        reaches_across = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or cuts.divide(token["content"])
            for token in settings["added_tokens"]
        )
        has_all_bytes = {bytes([byte]) for byte in range(256)} <= set(spelt.values())
        varies = settings["normalizer"] or settings["model"].get("dropout")
        if splits_plainly and has_all_bytes and not (varies or reaches_across):
            self._cuts = cuts

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and each further thread would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """A SentencePiece model. It puts a space before a text, so it takes texts that begin with that space."""

    def __init__(self, file: str) -> None:
        self._model = Path(file).read_bytes()
        model = SentencePieceProcessor(model_proto=self._model)
        pieces = [
            model.id_to_piece(id_).replace(_PIECE_SPACE, " ")
            for id_ in range(model.get_piece_size())
        ]
        spelt = [
            bytes.fromhex(piece[3:5]) if model.is_byte(n) else piece.encode()
            for n, piece in enumerate(pieces)
        ]
        super().__init__(spelt)
        self._lone_space = [model.piece_to_id(_PIECE_SPACE)]

        cuts = _SplitPoints(spaces=b" ", punctuation=b"")
        is_lossless = (
            b"".join(spelt[id_] for id_ in model.encode(_PROBE_TEXT))
            == f" {_PROBE_TEXT}".encode()
        )
        if is_lossless and not any(
            cuts.divide(piece) for piece in pieces if " " in piece[1:]
        ):
            self._cuts = cuts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # To the model, the character that it shows spaces as is a space.
        return super().encode(pc.replace_substring(texts, _PIECE_SPACE, " "))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        return [
            self._lone_space if text == " " else self._processor.encode(text[1:])
            for text in texts
        ]


class _SplitPoints:
    """The places before one of `spaces` that follow no white space, and before `punctuation` that follow a letter."""

    def __init__(self, spaces: bytes, punctuation: bytes) -> None:
        self._next_byte = np.zeros(256, np.uint8)
        self._next_byte[list(spaces)], self._next_byte[list(punctuation)] = (
            _BEFORE_SPACE,
            _BEFORE_PUNCTUATION,
        )
        # By the last byte and the one before it, so a character of three or four bytes is never cut after.
        self._last_bytes = np.zeros((256, 256), np.uint8)
        for character in map(chr, range(0x800)):
            *lead, last = character.encode()
            marks = (
                _BEFORE_SPACE * (not character.isspace())
                + _BEFORE_PUNCTUATION * character.isalpha()
            )
            self._last_bytes[last, lead or slice(None)] = marks

    def within(self, data: np.ndarray) -> np.ndarray:
        """For each of the `len(data) + 1` offsets, whether it is such a place. The two ends are not."""
        padded = np.concatenate(
            [np.full(2, 0x20, np.uint8), data, np.zeros(1, np.uint8)]
        )
        last_two = np.ndarray(len(data) + 1, "<u2", padded, strides=(1,))
        return (self._last_bytes.take(last_two) & self._next_byte.take(padded[2:])) > 0

    def divide(self, text: str) -> bool:
        return bool(self.within(np.frombuffer(text.encode(), np.uint8)).any())
