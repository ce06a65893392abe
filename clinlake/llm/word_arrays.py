"""The words of many texts as arrays: a 64-bit hash per word, made without a loop over words.

Texts lie in one byte buffer.  Words are hashed eight bytes at a time, all words at once, so most
words cost one or two steps, however many bytes lie between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of a word that are hashed with those of all others; a longer word is hashed by itself.
SEGMENT = 256


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# The first bytes of an eight-byte number, by how many of them belong to a word.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts in order: hashes, byte positions, and where each text's words begin."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hashes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes from ``start`` to before ``end``."""
    sizes = end - start
    found = sizes.astype(np.uint64) * STEP
    # The eight bytes from each position on, read as one number.
    eights = np.ndarray(len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    at = np.flatnonzero(sizes <= SEGMENT)
    for done in range(0, SEGMENT, 8):
        if done:
            at = at[sizes[at] > done]
        if not len(at):
            break
        part = eights[start[at] + done] & FIRST_BYTES[np.minimum(sizes[at] - done, 8)]
        found[at] = mixed(found[at] * STEP + part)
    for i in np.flatnonzero(sizes > SEGMENT).tolist():
        found[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].tobytes())
    return found


def words_of(texts: pa.Array, between: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """All words of ``texts``, parted by the bytes ``between``; null texts have none.

    With ``lower``, A-Z are read as a-z.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(held, np.uint8)[bounds[0]:bounds[-1]] if held is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = data + (data - np.uint8(65) < 26) * np.uint8(32)
    inside = np.ones(256, bool)
    inside[np.frombuffer(between, np.uint8)] = False
    word = inside[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    # Words of neighbouring texts touch in the buffer.
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] |= word[edges]
    closes[edges - 1] |= word[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, hashes_of(data, start, end), start, end, np.searchsorted(start, bounds))


def slices(batch: pa.RecordBatch, most: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose texts take up to ``most`` bytes; a longer text is alone."""
    sizes = pc.binary_length(batch.column(text).cast(pa.large_binary())).fill_null(0).to_pylist()
    total, begin = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > most:
            yield batch.slice(begin, row - begin)
            total, begin = 0, row
        total += size
    if begin < batch.num_rows:
        yield batch.slice(begin)

