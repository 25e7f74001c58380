"""Token ids of whole texts, looked up word by word.

All texts of a batch are split into words together, with array operations on
their characters. Each distinct word of the batch is then looked up, and
encoded if it is new. Known words are kept as 128-bit hashes and ids in plain
arrays, about 40 bytes a word; when these are full, the words that did not
come back since the last time are forgotten.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import xxhash

# The words that byte-level BPE vocabularies of this family encode separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct words that an encoder remembers.
REMEMBERED_WORDS = 1_500_000
# Characters split at once; a longer text makes a larger block.
BLOCK_CHARACTERS = 2_000_000

OTHER, LETTER, NUMBER, SPACE = range(4)


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every Unicode character, by code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for first, stop in ((0, 0xD800), (0xE000, 0x110000)):  # no text holds surrogates
        characters = "".join(map(chr, range(first, stop)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for found in regex.finditer(pattern, characters):
                kinds[first + found.start() : first + found.end()] = kind
    return kinds


def split_words(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word of ``SPLIT_PATTERN`` begins at each of the characters ``code``; ``first`` marks where texts begin."""
    kind = character_kinds()[code]
    begins = first.copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # the last white space before a word stands alone, or goes with the word if it is a plain space
    after = 1 + np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    begins[after - 1] = True
    begins[after[code[after - 1] == 32]] = False
    # 's, 't, 'm, 'd, 're, 've and 'll at the beginning of a word are words of their own
    quote = np.flatnonzero((code == 39) & begins)
    padded = np.append(code, [0, 0, 0])
    ended = np.append(first, [True, True, True])
    one, two = padded[quote + 1], padded[quote + 2]
    single = np.isin(one, [*map(ord, "stmd")]) & ~ended[quote + 1]
    double = ~ended[quote + 1] & ~ended[quote + 2]
    double &= np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 128)
    begins[quote[single | double] + 1] = False
    stops = np.concatenate([quote[single] + 2, quote[double] + 3])
    begins[stops[stops < len(code)]] = True
    return begins


def split_spaced(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin for vocabularies that drop white space: at white space, and at signs after a plain letter.

    A combining mark or an apostrophe may belong to the letters before it, so nothing is cut there.
    """
    kind = character_kinds()[code]
    begins = first.copy()
    begins[1:] |= (kind[1:] == SPACE) & (kind[:-1] != SPACE)
    sign = (kind[1:] == OTHER) & (code[1:] < 128) & (code[1:] != 39)
    begins[1:] |= sign & (kind[:-1] == LETTER) & (code[:-1] < 256)
    return begins


class WordMemory:
    """The ids of known words, found by hash."""

    def __init__(self, limit: int = REMEMBERED_WORDS) -> None:
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        # one row per word in the order of the first hash; its ids are ids[start : start + size]
        self._low, self._high = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        self._start, self._size = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint32)
        self._asked = np.zeros(0, dtype=bool)
        self._ids = np.zeros(0, dtype=np.uint32)

    def ids_of(self, words: np.ndarray, encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and where in it those of each distinct word (UTF-8) start and how many they are."""
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        high, low = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2).T
        start, size = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        known = np.zeros(len(words), dtype=bool)
        if len(self._low):
            at = np.minimum(np.searchsorted(self._low, low), len(self._low) - 1)
            known = (self._low[at] == low) & (self._high[at] == high)
            at = at[known]
            self._asked[at] = True
            start[known], size[known] = self._start[at], self._size[at]
        new = np.flatnonzero(~known)
        if not len(new):
            return self._ids, start, size
        made = encode([word.decode() for word in words[new]])
        fresh = np.frombuffer(b"".join(made), dtype="<u4")
        size[new] = np.fromiter(map(len, made), dtype=np.int64, count=len(made)) // 4
        before = np.cumsum(size[new]) - size[new]
        start[new] = len(self._ids) + before
        table = np.concatenate([self._ids, fresh])
        if len(self._low) + len(new) > self._limit:
            self._forget()
            self._ids = np.concatenate([self._ids, fresh])
        else:
            self._ids = table
        self._add(low[new], high[new], len(self._ids) - len(fresh) + before, size[new])
        return table, start, size

    def _add(self, low: np.ndarray, high: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        order = np.argsort(low)
        place = np.searchsorted(self._low, low[order])
        self._low, self._high = np.insert(self._low, place, low[order]), np.insert(self._high, place, high[order])
        self._start, self._size = np.insert(self._start, place, start[order]), np.insert(self._size, place, size[order])
        self._asked = np.insert(self._asked, place, False)

    def _forget(self) -> None:
        """Drop the words that were not asked for since the last time; all of them if most were."""
        kept = self._asked
        if 2 * kept.sum() > self._limit:
            return self._clear()
        size = self._size[kept].astype(np.int64)
        ends = np.cumsum(size)
        self._ids = self._ids[np.repeat(self._start[kept] - (ends - size), size) + np.arange(size.sum())]
        self._low, self._high, self._start, self._size = self._low[kept], self._high[kept], (ends - size).astype(np.uint32), self._size[kept]
        self._asked = np.zeros(len(self._low), dtype=bool)


class WordEncoder:
    """Encodes texts with ``encode_words``, which turns distinct words into ids (4 bytes each, little-endian).

    ``split`` says where words begin, like ``split_words``; no token may reach across.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        split: Callable[[np.ndarray, np.ndarray], np.ndarray] = split_words,
        remembered_words: int = REMEMBERED_WORDS,
    ) -> None:
        self._encode_words = encode_words
        self._split = split
        self._memory = WordMemory(remembered_words)

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        whole = "".join(texts)
        if not whole:
            return [b""] * len(texts)
        code = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(text) for text in texts])
        first = np.zeros(len(code) + 1, dtype=bool)
        first[np.append(0, ends[:-1])] = True
        begins = np.flatnonzero(self._split(code, first[:-1]))
        data = whole.encode()
        # where in the UTF-8 bytes each word begins
        places = begins
        if len(data) > len(code):
            places = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)[begins]
        offsets = pa.py_buffer(np.append(places, len(data)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, offsets, pa.py_buffer(data)])
        found = words.dictionary_encode()
        table, start, size = self._memory.ids_of(found.dictionary.to_numpy(zero_copy_only=False), self._encode_words)
        # copy the ids of each distinct word to every place where it stands
        which = found.indices.to_numpy()
        lengths = size[which]
        total = np.append(0, np.cumsum(lengths))
        filled = table[np.repeat(start[which] - total[:-1], lengths) + np.arange(total[-1])].tobytes()
        stops = (4 * total[np.searchsorted(begins, ends)]).tolist()
        return [filled[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text; a null text has none."""
        done: list[bytes] = []
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK_CHARACTERS:
                done += self._encode_block(held)
                held, size = [], 0
        return done + self._encode_block(held)


# one encoder per Python worker and vocabulary, so that later tasks find its words
_encoders: dict[tuple, WordEncoder] = {}


def shared_encoder(key: tuple, make: Callable[[], WordEncoder]) -> WordEncoder:
    """The encoder that this worker keeps under ``key``."""
    if key not in _encoders:
        _encoders[key] = make()
    return _encoders[key]


def library_encoder(vocabulary: str, split: Callable[[np.ndarray, np.ndarray], np.ndarray] = split_words) -> WordEncoder:
    """An encoder for a vocabulary of the tokenizers library (its JSON text); special tokens in a text are ordinary text."""

    def make() -> WordEncoder:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already run side by side
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True

        def encode_words(words: list[str]) -> list[bytes]:
            found = (word.ids for word in tokenizer.encode_batch_fast(words, add_special_tokens=False))
            return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

        return WordEncoder(encode_words, split)

    return shared_encoder((hash(vocabulary), split.__name__), make)
