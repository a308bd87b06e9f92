"""Word shingles of whole texts, hashed in numpy a batch of texts at a time.

A word is a run of characters other than space and U+0009 to U+000D; A to Z
count as their lower-case letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes of a word hashed eight at a time; longer words go through xxhash.
_VECTOR_BYTES = 256
# Text hashed at a time.
SLICE_BYTES = 1 << 21
_KEEP_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The lower-cased bytes of a string array and each text's start in them (null: empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = _offsets(texts)
    data = texts.buffers()[2]
    raw = memoryview(data)[offsets[0]:offsets[-1]].tobytes().lower() if data is not None else b""
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start (one entry more than texts)."""
    raw, offsets = text_buffer(texts)
    data = np.frombuffer(raw, dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _SPACE[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = True
    before[1:] = space
    before[offsets] = True
    begins = np.flatnonzero(before[:-1] & ~space)
    after = np.append(space, True)[1:]
    inner = offsets[(offsets > 0)] - 1
    after[inner] = True
    lengths = np.flatnonzero(after & ~space) + 1 - begins

    padded = np.frombuffer(raw + b"\0" * 8, dtype=np.uint8)
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _MULTIPLIER
    active = np.flatnonzero(lengths <= _VECTOR_BYTES)
    done = 0
    while len(active):
        left = np.minimum(lengths[active] - done, 8)
        hashes[active] = _mix(hashes[active] ^ (eight[begins[active] + done] & _KEEP_BYTES[left]))
        done += 8
        active = active[lengths[active] > done]
    for i in np.flatnonzero(lengths > _VECTOR_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(raw[begins[i]:begins[i] + lengths[i]])
    return hashes, np.searchsorted(begins, offsets)


def _slices(texts: pa.Array):
    """The array in slices of about ``SLICE_BYTES`` each, so memory doesn't follow the batch."""
    offsets = _offsets(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def shingle_sets(texts: pa.Array, words: int):
    """Yield each text's sorted distinct shingles of ``words`` words, as 64-bit hashes.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for part in _slices(texts):
        yield from _shingle_sets(part, words)


def _shingle_sets(texts: pa.Array, words: int):
    hashes, starts = word_hashes(texts)
    joined = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(words):
        joined[:len(hashes) - j] = _mix(joined[:len(hashes) - j] ^ hashes[j:])
    for begin, end in zip(starts[:-1], starts[1:]):
        count = end - begin
        if count >= words:
            shingles = np.sort(joined[begin:end - words + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif count:
            whole = np.full(1, count, dtype=np.uint64)
            for h in hashes[begin:end]:
                whole = _mix(whole ^ h)
            yield whole
        else:
            yield hashes[:0]
