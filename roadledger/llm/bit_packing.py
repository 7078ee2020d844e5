"""Bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout, in order, is:

- data blocks of `ids_per_block` ids each (the last may be shorter), packed least significant bit first;
- the byte offset of each block plus the end offset (int64), then each block's CRC-32 (uint32);
- the token offset of each document plus the end offset (int64);
- each document's id (int64), then a null mask with one byte per document (1 if the id is null);
- a trailer with the token and document counts (int64), `ids_per_block` and the bit width (int32), and `TOKBITS1`.

Reading a range of ids fetches only the blocks that contain it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from roadledger.llm import arrays

_MAGIC = b"TOKBITS1"
_TRAILER_FORMAT = "<qqii8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)

# A group of this many ids is byte-aligned at any bit width, so each lane has a fixed offset and shift.
LANES = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into `bit_width` bits each (at most 32), zero-padding the last byte."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"the id {ids.max()} does not fit {bit_width} bits")
    lanes = np.append(ids, np.zeros(-len(ids) % LANES, ids.dtype)).reshape(-1, LANES)
    words = np.zeros((len(lanes), -(-bit_width * LANES // 64)), "<u8")
    for lane in range(LANES):
        (word, shift), values = divmod(lane * bit_width, 64), lanes[:, lane].astype(
            np.uint64
        )
        words[:, word] |= values << np.uint64(shift)
        if shift + bit_width > 64:
            words[:, word + 1] |= values >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bit_width].tobytes()[
        : -(-len(ids) * bit_width // 8)
    ]


def unpack_bits(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from the output of `pack_bits`."""
    ids = np.empty((-(-count // LANES), LANES), "<u4")
    padded = packed + bytes(bit_width + 8)
    for lane in range(LANES):
        offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(len(ids), "<u8", padded, offset, strides=(bit_width,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bit_width) - 1)
    return ids.ravel()[:count]


class TokenFileWriter:
    """Streaming writer that flushes blocks as they fill and holds the index in memory until `finish`."""

    def __init__(self, sink: pa.NativeFile, bit_width: int, ids_per_block: int) -> None:
        self._sink = sink
        self._bits = bit_width
        self._block_ids = ids_per_block
        self._waiting = np.zeros(0, np.uint32)
        self._sizes: list[int] = []
        self._crcs: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.zeros(0, np.int64)]

    def append(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        ids = np.concatenate([self._waiting, ids])
        n_to_flush = len(ids) - len(ids) % self._block_ids
        self._write_blocks(ids[:n_to_flush])
        self._waiting = ids[n_to_flush:]

    def finish(self) -> tuple[pa.Array, int]:
        """Write the last block, the index and the trailer. Return the document ids and the total token count."""
        self._write_blocks(self._waiting)
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_offsets = arrays.lengths_to_offsets(np.concatenate(self._lengths))
        for values, dtype in (
            (arrays.lengths_to_offsets(self._sizes), "<i8"),
            (self._crcs, "<u4"),
            (doc_offsets, "<i8"),
            (doc_ids.fill_null(0), "<i8"),
            (doc_ids.is_null(), "?"),
        ):
            self._sink.write(np.asarray(values, dtype).tobytes())
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT,
                doc_offsets[-1],
                len(doc_ids),
                self._block_ids,
                self._bits,
                _MAGIC,
            )
        )
        return doc_ids, int(doc_offsets[-1])

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack_bits(ids, self._bits)
        block_bytes = self._block_ids * self._bits // 8
        for offset in range(0, len(packed), block_bytes):
            block = packed[offset : offset + block_bytes]
            self._sizes.append(len(block))
            self._crcs.append(zlib.crc32(block))
        self._sink.write(packed)


class TokenFile:
    """Token file reader. Document `n` has id `doc_ids[n]` and covers token offsets `[starts[n], starts[n + 1])`."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("this is no token file, or it is cut short")
        self.n_ids, n_docs, self._block_ids, self.bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        n_blocks = -(-self.n_ids // self._block_ids)
        index_dtype = np.dtype(
            [
                ("offsets", "<i8", (n_blocks + 1,)),
                ("checksums", "<u4", (n_blocks,)),
                ("starts", "<i8", (n_docs + 1,)),
                ("doc_ids", "<i8", (n_docs,)),
                ("is_null", "?", (n_docs,)),
            ]
        )
        index = np.frombuffer(
            source.read_at(index_dtype.itemsize, trailer_offset - index_dtype.itemsize),
            index_dtype,
        )[0]
        self._offsets = index["offsets"]
        self._crcs = index["checksums"]
        self.starts = index["starts"].copy()
        self.doc_ids = pa.array(index["doc_ids"].copy(), mask=index["is_null"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in `[start, end)`. Raises `ValueError` on a block checksum mismatch."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(
                f"the places {start} to {end} lie outside a file of {self.n_ids} ids"
            )
        start_block = start // self._block_ids
        end_block = -(-end // self._block_ids)
        offsets = (
            self._offsets[start_block : end_block + 1] - self._offsets[start_block]
        ).tolist()
        packed = self._source.read_at(offsets[-1], self._offsets[start_block])
        for block, (byte_start, byte_end) in enumerate(
            zip(offsets, offsets[1:]), start_block
        ):
            if zlib.crc32(packed[byte_start:byte_end]) != self._crcs[block]:
                raise ValueError(f"block {block} of a token file is damaged")
        base_offset = start_block * self._block_ids
        return unpack_bits(packed, self.bits, end - base_offset)[start - base_offset :]
