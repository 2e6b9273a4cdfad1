"""Words of text columns as arrays of 64-bit keys, without a string per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case.  Its key is a polynomial
over its bytes modulo 2**64, mixed: equal words have equal keys, and two
different words share one by chance once in about 10**19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

IS_MARK = IS_SPACE.copy()  # space and ASCII punctuation
IS_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20
# Texts are taken in portions of about this many bytes, or one by one if longer.
PORTION_BYTES = 3 << 19


def portions(batches: Iterator[pa.RecordBatch], most_bytes: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the first column, of texts or binary values, has
    few bytes in each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // most_bytes)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random-looking 64-bit value for each byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base, and of its inverse modulo 2**64."""
    if not _tables or len(_tables["up"]) < n:
        size = max(n, _BLOCK + 1)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


@dataclass
class Words:
    """The words of a batch of texts, text after text."""

    data: np.ndarray  # lower-case bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    keys: np.ndarray  # 64-bit key of each word
    bounds: np.ndarray  # words bounds[i] to bounds[i + 1] are those of text i
    texts: np.ndarray  # text i begins at byte texts[i]

    def parts(self, size: int = 1 << 16) -> Iterator["Words"]:
        """The words in portions, to be described one after the other."""
        for i in range(0, max(1, len(self.keys)), size):
            yield Words(self.data, self.starts[i : i + size], self.ends[i : i + size], self.keys[i : i + size], self.bounds, self.texts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Keys of the spans starts[i]:ends[i] of 64-bit `values`, or of what the
    `table` has for them, in rising order.

    Prefix sums give each span's polynomial in one subtraction; they start anew
    every million values, so that long inputs need no long tables of powers."""
    keys = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        stop = max(first + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        length = int(ends[first:stop].max() - base)
        up, down = _tables_for(length + 1)
        sums = np.zeros(length + 1, np.uint64)
        here = values[base : base + length]
        np.cumsum((here if table is None else table[here]) * up[:length], out=sums[1:])
        a, b = starts[first:stop] - base, ends[first:stop] - base
        keys[first:stop] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        first = stop
    return mix(keys)


def _bytes(*values: int) -> np.ndarray:
    """A table that says of each byte whether it is among `values`."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


def marks_and_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of UTF-8 belong to punctuation or space, and where characters
    begin that are written without spaces between words."""
    second = np.append(data[1:], np.uint8(0)) if len(data) else data
    mark = IS_MARK[data]
    two = np.flatnonzero((data == 0xC2) & _bytes(0xA1, 0xAB, 0xB7, 0xBB, 0xBF)[second])  # inverted marks, guillemets, middle dot
    three = np.flatnonzero(((data == 0xE2) | (data == 0xE3)) & (second == 0x80))  # typographic quotes and dashes, ideographic stops
    for i in range(3):
        mark[three + i] = True
        mark[two + min(i, 1)] = True
    letters = (data >= 0xE3) & (data <= 0xE9)  # kana and Chinese characters
    letters |= (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)  # Thai, Lao
    letters |= (data == 0xE1) & _bytes(0x80, 0x81, 0x82, 0x9E, 0x9F)[second]  # Burmese, Khmer
    return mark, np.flatnonzero(letters & ~mark)


def split_words(texts: pa.Array | pa.ChunkedArray, at_marks: bool = False) -> Words:
    """The words of a string column; a null text counts as empty.

    With `at_marks`, punctuation separates words too, and characters of scripts
    without spaces are a word each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(buffer, np.uint8)[at[0] : at[-1]]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True  # a word ends with its text
    if at_marks:
        mark, letters = marks_and_letters(data)
        cut[letters] = cut[letters + 3] = True
        word = ~mark
    else:
        word = ~IS_SPACE[data]
    starts = np.flatnonzero(word & (cut[:-1] | np.append(True, ~word)[:-1]))
    ends = np.flatnonzero(word & (cut[1:] | np.append(~word, True)[1:])) + 1
    keys = span_keys(data, starts, ends, _BYTE_VALUES) if len(starts) else np.zeros(0, np.uint64)
    return Words(data, starts, ends, keys, np.searchsorted(starts, at), at)


def inner_keys(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of `length` bytes of each word, one in a shorter word, and
    where each word's keys begin and end."""
    counts = np.maximum(words.ends - words.starts - length + 1, 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    place = np.repeat(words.starts - bounds[:-1], counts) + np.arange(bounds[-1])
    end = np.repeat(words.ends, counts)
    key = np.ones(len(place), np.uint64)
    for on in range(length):
        value = _BYTE_VALUES[words.data[np.minimum(place + on, end - 1)]] if len(place) else key
        key = key * np.uint64(_BASE) + np.where(place + on < end, value, np.uint64(0))
    return mix(key), bounds


def ending_keys(words: Words, length: int) -> np.ndarray:
    """Keys of the last `length` bytes of each word (fewer in shorter words)."""
    key = np.zeros(len(words.starts), np.uint64)
    for back in range(1, length + 1):
        place = words.ends - back
        value = np.where(place >= words.starts, _BYTE_VALUES[words.data[np.maximum(place, 0)]], np.uint64(0)) if len(place) else key
        key = key * np.uint64(_BASE) + value
    return mix(key)


def beginning_keys(words: Words, length: int) -> np.ndarray:
    """Keys of the first `length` bytes of each word (fewer in shorter words)."""
    key = np.ones(len(words.starts), np.uint64)
    for on in range(length):
        place = words.starts + on
        value = np.where(place < words.ends, _BYTE_VALUES[words.data[np.minimum(place, max(len(words.data) - 1, 0))]], np.uint64(0)) if len(place) else key
        key = key * np.uint64(_BASE) + value
    return mix(key)
