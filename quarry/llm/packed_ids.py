"""A file format for token ids: patched frame-of-reference blocks.

A file holds a run of documents. Its ids are cut into blocks of ``BLOCK``. Each block
stores its smallest id once and the differences to it with just as many bits as nine in
ten of them need; the few larger ones stand in an exception list. An index of the blocks'
starts lets a reader fetch any block alone.

Layout, little-endian: ``MAGIC``; the blocks; the index (u64 start of every block, u64
end of the last); the documents (i64 id, u8 1 if the id is null, u64 number of ids, each
as one array); u64 number of blocks, u64 number of documents, u64 number of ids, ``MAGIC``.
A block: u32 minimum, u16 number of ids, u8 width in bits, u16 number of exceptions, the
packed differences (high bit first), u16 positions and u32 differences of the exceptions.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFORIDS1"
BLOCK = 1024
#: Share of a block's differences that its width must hold.
WITHIN = 0.9
_HEAD = struct.Struct("<IHBH")
_TAIL = struct.Struct("<QQQ8s")


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of every value, packed row by row."""
    n, size = values.shape
    raw = np.unpackbits(values.astype(">u4").view(np.uint8).reshape(n, size, 4), axis=2)
    return np.packbits(raw[:, :, 32 - width :].reshape(n, size * width), axis=1)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids`` (unsigned 32-bit), each as bytes."""
    whole = len(ids) // BLOCK * BLOCK
    out: list[bytes] = []
    for part in (ids[:whole].reshape(-1, BLOCK), ids[whole:].reshape(1, -1)):
        if not part.size:
            continue
        low = part.min(axis=1)
        rest = part - low[:, None]
        at = min(part.shape[1] - 1, int(WITHIN * part.shape[1]))
        held = np.partition(rest, at, axis=1)[:, at]
        widths = np.frexp(held.astype(np.float64))[1]  # bits of the percentile; 0 for 0
        packed: list[bytes] = [b""] * len(part)
        for width in np.unique(widths):
            for rows in np.array_split(np.flatnonzero(widths == width), max(1, (widths == width).sum() // 256)):
                for row, line in zip(rows, _bits(rest[rows], int(width)), strict=True):
                    packed[row] = line.tobytes()
        large = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
        for row, line in enumerate(packed):
            places = np.flatnonzero(large[row])
            head = _HEAD.pack(low[row], part.shape[1], widths[row], len(places))
            out.append(head + line + places.astype("<u2").tobytes() + rest[row, places].astype("<u4").tobytes())
    return out


def unpack_block(data: memoryview) -> np.ndarray:
    """The ids of one block."""
    low, size, width, n = _HEAD.unpack_from(data)
    end = _HEAD.size + (size * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, end - _HEAD.size, _HEAD.size), count=size * width)
    full = np.zeros((size, 32), np.uint8)
    full[:, 32 - width :] = bits.reshape(size, width)
    rest = np.packbits(full, axis=1).view(">u4").ravel().astype(np.uint32)
    rest[np.frombuffer(data, "<u2", n, end)] = np.frombuffer(data, "<u4", n, end + 2 * n)
    return rest + np.uint32(low)


def pack_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """A file of documents: their ids, how many token ids each has, and all token ids."""
    blocks = pack_blocks(ids)
    starts = np.cumsum([len(MAGIC), *map(len, blocks)]).astype("<u8")
    return b"".join(
        [
            MAGIC,
            *blocks,
            starts.tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.array([d is None for d in doc_ids], np.uint8).tobytes(),
            np.array(lengths, "<u8").tobytes(),
            _TAIL.pack(len(blocks), len(doc_ids), len(ids), MAGIC),
        ]
    )


def _sections(data: memoryview) -> tuple[np.ndarray, list[int | None], np.ndarray]:
    """Starts of the blocks, documents' ids, and the documents' numbers of ids."""
    n_blocks, n_docs, _, magic = _TAIL.unpack_from(data, len(data) - _TAIL.size)
    if magic != MAGIC or bytes(data[: len(MAGIC)]) != MAGIC:
        raise ValueError("not a file of packed token ids, or cut short")
    at = len(data) - _TAIL.size - 17 * n_docs
    names = np.frombuffer(data, "<i8", n_docs, at).tolist()
    null = np.frombuffer(data, np.uint8, n_docs, at + 8 * n_docs)
    starts = np.frombuffer(data, "<u8", n_blocks + 1, at - 8 * (n_blocks + 1))
    lengths = np.frombuffer(data, "<u8", n_docs, at + 9 * n_docs)
    return starts, [None if x else d for d, x in zip(names, null, strict=True)], lengths


def read_range(data: bytes, start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` to ``end`` (exclusive), from their blocks alone."""
    view = memoryview(data)
    starts, _, _ = _sections(view)
    first, last = start // BLOCK, -(-end // BLOCK)
    blocks = [unpack_block(view[int(starts[i]) : int(starts[i + 1])]) for i in range(first, last)]
    return np.concatenate([*blocks, np.zeros(0, np.uint32)])[start - first * BLOCK : end - first * BLOCK].astype(np.uint32)


def unpack_file(data: bytes):
    """Yield (document id, its token ids) in the file's order, a block in memory at a time
    besides the document's own ids."""
    view = memoryview(data)
    starts, names, lengths = _sections(view)
    blocks = (unpack_block(view[int(a) : int(b)]) for a, b in zip(starts[:-1], starts[1:], strict=True))
    held = np.zeros(0, np.uint32)
    for name, length in zip(names, lengths.tolist(), strict=True):
        parts, missing = [held], length - len(held)
        while missing > 0:
            parts.append(next(blocks))
            missing -= len(parts[-1])
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield name, held[:length]
        held = held[length:]
