"""Words and word shingles of whole Arrow columns as NumPy arrays, and their exchange between tasks.

Words are hashed with a polynomial over their bytes, taken from running sums, so
no Python object is made per word.  Hashes have 64 bits and are the same in every
process.
"""

from __future__ import annotations

from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into arrays at a time (one longer text makes a slice of its own).
SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: All ASCII signs but letters and digits.
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES]))
#: What each byte adds to a hash.
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES = BYTE_CODES.copy()
_CODES[_BYTES[_UPPER]] = _CODES[_BYTES[_UPPER] + 32]  # A-Z hash like a-z
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        full = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]), dtype=np.uint64)
        _powers = full(_BASE), full(_INVERSE)
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, one text after the other, and their offsets; null is empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each slice stay under ``size`` bytes, unless one alone is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word; words never span two texts."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~separators[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    first[cuts] = solid[1:-1][cuts]
    last[cuts - 1] = solid[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text that each position lies in."""
    return np.searchsorted(offsets, starts, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles: their hashes, sorted within each text, and the number of each text.

    A text with fewer than ``size`` words has one shingle, its whole sequence; one
    without words has none.
    """
    hashes, starts, _ = words(data, offsets)
    owner = owners(starts, offsets)
    if not len(hashes):
        return hashes, owner
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(counts)])[owner]  # of the word's text
    value = np.zeros(len(hashes), np.uint64)
    for back in range(size):
        inside = np.arange(len(hashes)) - back >= first
        value[back:] += np.where(inside[back:], mix(hashes[: len(hashes) - back] + np.uint64(back + 1)) * np.uint64(2 * back + 3), 0).astype(np.uint64)
    place = np.arange(len(hashes)) - first
    whole = np.minimum(counts, size)[owner] - 1
    keep = place >= whole
    value, owner = mix(value[keep] + np.minimum(counts, size)[owner[keep]].astype(np.uint64)), owner[keep]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values: the bytes of ``values`` cut at ``bounds``."""
    values = np.ascontiguousarray(values)
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(values.view(np.uint8))]
    ).cast(pa.binary())


def _places(bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each byte of values of ``width`` bytes, where it goes if between two ``bounds`` all first bytes come first, then all second ones."""
    length = np.diff(bounds)
    place = np.arange(length.sum()) + np.repeat(bounds[:-1] * (width - 1), length)
    step = np.repeat(length, length)
    for _ in range(width):
        yield place
        place = place + step


def split_bytes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``values`` with their bytes in the order of :func:`_places`: the zeros of small numbers stand together and compress to nothing."""
    single, out = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize), np.zeros(values.nbytes, np.uint8)
    for byte, place in zip(single.T, _places(bounds, values.itemsize), strict=True):
        if byte.any():
            out[place] = byte
    return out.view(values.dtype)


def unpack(column: pa.ChunkedArray | pa.Array, dtype, split: bool = False) -> np.ndarray:
    """All values of a binary column of packed arrays, in order; ``split`` if their bytes were split."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts, width = [text_bytes(chunk) for chunk in chunks], np.dtype(dtype).itemsize
    if split:
        parts = [(np.stack([data[place] for place in _places(offsets // width, width)], axis=1), offsets) for data, offsets in parts]
    return np.frombuffer(b"".join(data.tobytes() for data, _ in parts), dtype)


def pack_by(part: np.ndarray, columns: dict[str, np.ndarray], split: Container[str] = ()) -> pa.RecordBatch:
    """One row per value of ``part`` that occurs, with the matching values of every column packed in order.

    Columns in ``split`` hold small numbers for their type; their bytes are split to compress well.
    """
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    bounds = np.concatenate([starts, [len(part)]])
    arrays = [pa.array(part[starts].astype(np.int32)), *(binary_column(split_bytes(v[order], bounds) if c in split else v[order], bounds) for c, v in columns.items())]
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])
