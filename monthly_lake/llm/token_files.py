"""Files of token ids for training: blocks packed to few bits, with exceptions, behind an index.

A file holds, in this order:

* the magic ``TOKS0001``;
* the blocks, one after another. Each stands for 256 ids (the last for fewer, filled up with its smallest): the
  ids less the block's smallest, in ``width`` bits each, then its exceptions' high bits as 32-bit numbers, then their
  places as bytes;
* the block index: for each block its smallest id, width, number of exceptions and start in the file;
* the document index: for each document its id, whether it has one, and its number of ids;
* the numbers of blocks and of documents, and the magic again.

All numbers are little-endian. The width is that which 90 of 100 ids of the block fit; wider ones are exceptions.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyarrow import fs

MAGIC = b"TOKS0001"
BLOCK = 256
FITTING = 0.9
INDEX = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("start", "<u8")])
DOCUMENTS = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("length", "<u8")])
_TAIL = struct.Struct("<QQ8s")
#: Blocks that are packed or read at a time.
BATCH_BLOCKS = 4096


def _widths(values: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values of ``width`` bits as rows of bytes."""
    words = np.zeros((len(values), BLOCK * width // 64), dtype="<u8")
    for place in range(BLOCK if width else 0):
        word, shift = divmod(place * width, 64)
        words[:, word] |= values[:, place] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, place] >> np.uint64(64 - shift)
    return words.view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed).view("<u8")
    values = np.zeros((len(packed), BLOCK), dtype=np.uint64)
    for place in range(BLOCK if width else 0):
        word, shift = divmod(place * width, 64)
        values[:, place] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, place] |= words[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def _exception_bytes(starts: np.ndarray, widths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where, for blocks at ``starts``, the four bytes of each exception's high bits and the byte of its place are."""
    block = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (starts + BLOCK * widths // 8)[block]
    return (first + 4 * nth)[:, None] + np.arange(4), first + 4 * counts[block] + nth


class TokenFileWriter:
    """Writes one file; memory holds a batch of blocks and the indexes."""

    def __init__(self, system: fs.FileSystem, path: str):
        self._out = system.open_output_stream(path)
        self._out.write(MAGIC)
        self._at = len(MAGIC)
        self._ids: list[np.ndarray] = []
        self._waiting = 0
        self._documents: list[tuple[int, bool, int]] = []
        self._index: list[np.ndarray] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document's ids."""
        self._documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self._ids.append(ids)
        self._waiting += len(ids)
        if self._waiting >= BLOCK * BATCH_BLOCKS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self._ids) if self._ids else np.zeros(0, np.uint32)
        full = len(ids) if last else len(ids) // BLOCK * BLOCK
        for start in range(0, full, BLOCK * BATCH_BLOCKS):
            self._write(ids[start : min(full, start + BLOCK * BATCH_BLOCKS)])
        self._ids, self._waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        blocks = -(-len(ids) // BLOCK)
        values = np.full(blocks * BLOCK, ids[(blocks - 1) * BLOCK :].min(), dtype=np.uint64)
        values[: len(ids)] = ids
        values = values.reshape(blocks, BLOCK)
        low = values.min(axis=1)
        values = values - low[:, None]
        bits = _widths(values)
        width = np.partition(bits, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
        high = bits > width[:, None]
        index = np.zeros(blocks, dtype=INDEX)
        index["low"], index["width"], index["exceptions"] = low, width, high.sum(axis=1)
        widths, counts = width.astype(np.int64), index["exceptions"].astype(np.int64)
        starts = np.append(0, np.cumsum(BLOCK * widths // 8 + 5 * counts))
        data = np.zeros(starts[-1], np.uint8)
        for w in np.unique(widths):
            rows = np.flatnonzero(widths == w)
            data[starts[rows, None] + np.arange(BLOCK * w // 8)] = _pack(values[rows] & np.uint64((1 << int(w)) - 1), int(w))
        block, place = np.nonzero(high)
        over = (values[block, place] >> widths[block].astype(np.uint64)).astype("<u4")
        highs, places = _exception_bytes(starts[:-1], widths, counts)
        data[highs], data[places] = over.view(np.uint8).reshape(-1, 4), place
        index["start"] = self._at + starts[:-1]
        self._at += len(data)
        self._index.append(index)
        self._out.write(data)

    def close(self) -> None:
        self._flush(last=True)
        index = np.concatenate(self._index) if self._index else np.zeros(0, INDEX)
        self._out.write(index.tobytes())
        self._out.write(np.array(self._documents, dtype=DOCUMENTS).tobytes())
        self._out.write(_TAIL.pack(len(index), len(self._documents), MAGIC))
        self._out.close()


def read_documents(system: fs.FileSystem, path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in order; memory holds the indexes, a batch of blocks and one document."""
    with system.open_input_file(path) as file:
        size = file.size()
        blocks, documents, magic = _TAIL.unpack(file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        indexes = size - _TAIL.size - DOCUMENTS.itemsize * documents - INDEX.itemsize * blocks
        index = np.frombuffer(file.read_at(INDEX.itemsize * blocks, indexes), dtype=INDEX)
        listed = DOCUMENTS.itemsize * documents
        listed = np.frombuffer(file.read_at(listed, size - _TAIL.size - listed), dtype=DOCUMENTS)
        ends = np.append(index["start"][1:], np.uint64(indexes)).astype(np.int64)
        rest, at = np.zeros(0, dtype="<u4"), 0
        for doc_id, known, length in listed.tolist():
            parts, have = [rest], len(rest)
            while have < length:
                parts.append(_read_blocks(file, index[at : at + BATCH_BLOCKS], ends[at : at + BATCH_BLOCKS]))
                have += len(parts[-1])
                at += BATCH_BLOCKS
            rest = np.concatenate(parts) if len(parts) > 1 else rest
            yield doc_id if known else None, rest[:length]
            rest = rest[length:]


def _read_blocks(file, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
    first = int(index["start"][0])
    data = np.frombuffer(file.read_at(int(ends[-1]) - first, first), dtype=np.uint8)
    starts = index["start"].astype(np.int64) - first
    values = np.zeros((len(index), BLOCK), dtype=np.uint64)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        packed = data[starts[rows, None] + np.arange(BLOCK * int(width) // 8)]
        values[rows] = _unpack(packed, int(width))
    widths, counts = index["width"].astype(np.int64), index["exceptions"].astype(np.int64)
    highs, places = _exception_bytes(starts, widths, counts)
    over, block = data[highs].view("<u4").reshape(-1).astype(np.uint64), np.repeat(np.arange(len(index)), counts)
    values[block, data[places]] |= over << widths[block].astype(np.uint64)
    return (values + index["low"][:, None]).astype("<u4").reshape(-1)


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit numbers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
