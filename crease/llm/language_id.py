"""Language identification with unigram piece models.

Every language has a probability for each piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, computed with a forward pass over its letters, so no single
segmentation has to be chosen. A text gets the language under which its words
are most probable.

The piece probabilities are learned by expectation maximisation from the word
counts of labelled texts: each word adds to the pieces in proportion to the
segmentations that use them. All labelled text counts; the driver only sees
one number per piece and language.

No word decides alone. A small share of every word is put down to any of the
languages, so that a name or a quotation in foreign letters weighs a bounded
amount, however long it is and however much text a model has seen.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import map_texts
from crease.tables import reliable_checkpoint

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
# probability of a letter that the vocabulary lacks
UNKNOWN = 1e-7
ROUNDS = 2
# this share of a language's probability is spread evenly over all pieces
EVEN_SHARE = 1e-3
# this share of a word's probability is that of a word in any language
FOREIGN_SHARE = 1e-4
# the model holds one number per piece and language on the driver and in every task
MAX_LANGUAGES = 500
# distinct words whose scores a task remembers
MAX_REMEMBERED = 1_000_000
# letters after which probabilities are scaled anew, before they get too small for a number
SCALE_LETTERS = 16
# texts split at once
BATCH_ROWS = 1000


@dataclass
class PieceModel:
    """``probability[piece, language]``; the last row is for strings that are no piece."""

    pieces: dict[str, int]
    languages: list[str]
    probability: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Which characters a word may hold, by code point."""
    found = np.zeros(0x110000, dtype=bool)
    for first, stop in ((0, 0xD800), (0xE000, 0x110000)):  # no text holds surrogates
        for run in WORD.finditer("".join(map(chr, range(first, stop)))):
            found[first + run.start() : first + run.end()] = True
    return found


def words_of(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of letters of all texts, in UTF-8, and how many each text has."""
    lowered = [(text or "").lower() for text in texts]
    whole = "".join(lowered)
    code = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])
    letter = _letters()[code]
    begins = np.zeros(len(code) + 1, dtype=bool)
    begins[1:-1] = letter[1:] != letter[:-1]
    begins[starts] = True
    runs = np.flatnonzero(begins[:-1])
    data = whole.encode()
    places = runs
    if len(data) > len(code):
        places = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)[runs]
    offsets = pa.py_buffer(np.append(places, len(data)).astype(np.int64))
    every = pa.Array.from_buffers(pa.large_binary(), len(runs), [None, offsets, pa.py_buffer(data)])
    wanted = letter[runs]
    before = np.append(0, np.cumsum(wanted))[np.searchsorted(runs, starts)]
    return every.filter(pa.array(wanted)), np.diff(before)


def load_pieces(vocabulary_file: str) -> dict[str, int]:
    """The pieces of a sentencepiece model file that hold lower-case letters only, numbered."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    kept = [name for name in names if name.strip("▁").isalpha() and name == name.lower()]
    return {name: i for i, name in enumerate(dict.fromkeys(["▁", *kept]))}


class PieceTree:
    """All pieces by their letters, to find those that begin at a place of many words at once."""

    def __init__(self, pieces: dict[str, int]) -> None:
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self._piece = np.full(len(nodes), -1)
        self._piece[[nodes[piece] for piece in pieces]] = list(pieces.values())
        steps = sorted((nodes[prefix[:-1]] << 21 | ord(prefix[-1]), node) for prefix, node in nodes.items() if prefix)
        self._steps, self._next = np.array(steps, dtype=np.int64).reshape(-1, 2).T.copy()

    def _follow(self, node: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes go on with these letters, and to which nodes."""
        key = node << 21 | code
        at = np.minimum(np.searchsorted(self._steps, key), len(self._steps) - 1)
        found = self._steps[at] == key
        return found, self._next[at[found]]

    def spans(self, code: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """(start, end): the words (rows of letters) that have a piece there, and the pieces; -1 for a letter that is none."""
        spans = {}
        for start in range(code.shape[1]):
            rows, node = np.arange(len(code)), np.zeros(len(code), dtype=np.int64)
            for end in range(start + 1, code.shape[1] + 1):
                found, node = self._follow(node, code[rows, end - 1])
                single = end == start + 1
                if single:
                    ids = np.full(len(rows), -1)
                    ids[found] = self._piece[node]
                    spans[start, end] = rows, ids
                rows = rows[found]
                if not len(rows):
                    break
                ids = self._piece[node]
                if not single and (ids >= 0).any():
                    spans[start, end] = rows[ids >= 0], ids[ids >= 0]
        return spans


Lattice = tuple[np.ndarray, int, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]]


def lattices(words: list[str], tree: PieceTree) -> Iterator[Lattice]:
    """(positions, length, pieces by span) for all words of equal length together."""
    by_length = defaultdict(list)
    for at, word in enumerate(words):
        by_length[len(word) + 1].append(at)
    for length, at in by_length.items():
        code = np.frombuffer("".join(["▁" + words[i] for i in at]).encode("utf-32-le"), dtype=np.uint32)
        yield np.array(at), length, tree.spans(code.reshape(-1, length).astype(np.int64))


def _forward(lattice: Lattice, chance: np.ndarray) -> tuple[list[np.ndarray], dict[int, np.ndarray]]:
    """The probability of the beginnings of each word in each language, over all segmentations.

    At every ``SCALE_LETTERS``-th letter all that follows is divided by the probability so far; these divisors come second.
    """
    at, length, spans = lattice
    forward = [np.ones((len(at), chance.shape[1]))] + [np.zeros((len(at), chance.shape[1])) for _ in range(length)]
    scales = {}
    for (start, end), (rows, ids) in spans.items():
        if start and start % SCALE_LETTERS == 0 and start not in scales:
            scales[start] = forward[start].copy()
            for part in forward[start:]:
                if not part.any():
                    break
                part /= scales[start]
        forward[end][rows] += forward[start][rows] * chance[ids]
    return forward, scales


def _chances(probability: np.ndarray) -> np.ndarray:
    return np.vstack([probability[:-1], np.full((1, probability.shape[1]), UNKNOWN)])


def word_scores(words: list[str], model: PieceModel, tree: PieceTree | None = None) -> np.ndarray:
    """Log probability of each word (row) in each language (column), summed over all segmentations."""
    scores, chance = np.zeros((len(words), len(model.languages))), _chances(model.probability)
    for lattice in lattices(words, tree or PieceTree(model.pieces)):
        forward, scales = _forward(lattice, chance)
        scores[lattice[0]] = np.log(forward[-1]) + sum(np.log(scale) for scale in scales.values())
    return scores


def expected_pieces(words: list[str], counts: np.ndarray, probability: np.ndarray, tree: PieceTree) -> np.ndarray:
    """How often each piece is expected in each language (column), over all segmentations of the words.

    ``counts`` says how often each word (row) occurs in each language.
    """
    chance = _chances(probability)
    pieces, shares = [np.zeros(0, dtype=np.int64)], [np.zeros((0, counts.shape[1]))]
    for lattice in lattices(words, tree):
        at, length, spans = lattice
        forward, scales = _forward(lattice, chance)
        # how often the words go on from each place, relative to the probability of the whole word
        backward = [np.zeros_like(forward[0]) for _ in range(length)] + [counts[at] / forward[length]]
        for (start, end), (rows, ids) in reversed(spans.items()):
            ahead = backward[end][rows] * chance[ids]
            for place, scale in scales.items():
                if start < place <= end:
                    ahead = ahead / scale[rows]
            backward[start][rows] += ahead
            known = ids >= 0
            pieces.append(ids[known])
            shares.append((forward[start][rows] * ahead)[known])
    which, share = np.concatenate(pieces), np.concatenate(shares)
    return np.column_stack([np.bincount(which, weights=column, minlength=len(probability) - 1) for column in share.T])


def word_counts(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """(lang, word, n) over all labelled texts, counted in the tasks before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                by_language = defaultdict(list)
                part = batch.slice(first, BATCH_ROWS)
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    by_language[lang].append(text)
                for lang, texts in by_language.items():
                    values, n = words_of(texts)[0].value_counts().flatten()
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "word": values.cast(pa.string()), "n": n})

    wanted = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    counted = wanted.dropna().mapInArrow(count, "lang string, word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def piece_probabilities(expected: np.ndarray) -> np.ndarray:
    """The probabilities of a ``PieceModel`` from how often each piece (row) is expected in each language.

    No piece is ever impossible, however much text a language has without it.
    """
    share = expected / np.maximum(expected.sum(axis=0), 1)
    return np.vstack([(1 - EVEN_SHARE) * share + EVEN_SHARE / len(expected), np.zeros((1, expected.shape[1]))])


def train(
    labelled: DataFrame, vocabulary_file: str, text_column: str = "text", language_column: str = "lang", rounds: int = ROUNDS
) -> PieceModel:
    """Learn the piece probabilities of every language from all labelled texts.

    Rows without text or language are ignored; without any others the model
    has no languages.
    """
    # a row per word, with its counts by language: one lattice serves them all
    counts = reliable_checkpoint(
        word_counts(labelled, text_column, language_column).groupBy("word").agg(F.collect_list(F.struct("lang", "n")).alias("counts"))
    )
    found = counts.select(F.explode("counts.lang").alias("lang")).distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: is {language_column} a language column?")
    languages, pieces = sorted(row["lang"] for row in found), load_pieces(vocabulary_file)
    probability = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    for _ in range(rounds if languages else 0):
        held = counts.sparkSession.sparkContext.broadcast((pieces, languages, probability))

        def expect(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            pieces, languages, probability = held.value
            tree, total = PieceTree(pieces), np.zeros((len(pieces), len(languages)))
            column = {lang: at for at, lang in enumerate(languages)}
            for batch in batches:
                rows = batch.column(1)
                n = np.zeros((batch.num_rows, len(languages)))
                entries = rows.flatten()
                row = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
                n[row, [column[lang] for lang in entries.field("lang").to_pylist()]] = entries.field("n").to_numpy()
                total += expected_pieces(batch.column(0).to_pylist(), n, probability, tree)
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(lang, pa.int32()), "piece": pa.array(piece, pa.int32()), "n": total[piece, lang]})

        sums = counts.mapInArrow(expect, "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        # at most one row per piece of the fixed vocabulary and language
        table = sums.toPandas()
        expected = np.zeros((len(pieces), len(languages)))
        expected[table["piece"], table["lang"]] = table["n"]
        probability = piece_probabilities(expected)
    return PieceModel(pieces, languages, probability)


def with_foreign_words(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of words by language when a small share of them may be of any language."""
    most = scores.max(axis=1, keepdims=True, initial=-np.inf)
    anywhere = most + np.log(np.exp(scores - most).mean(axis=1, keepdims=True)) if scores.size else scores
    return np.logaddexp(scores + np.log(1 - FOREIGN_SHARE), anywhere + np.log(FOREIGN_SHARE))


class KnownWords:
    """Rows of numbers for words, found by 128-bit hashes; when it is full, words that did not come back are forgotten."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = MAX_REMEMBERED) -> None:
        self._compute, self._limit = compute, limit
        self._low, self._high = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        self._rows, self._asked = compute([]), np.zeros(0, dtype=bool)

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """The rows of distinct words, given in UTF-8."""
        high, low = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), dtype=np.uint64).reshape(-1, 2).T
        known = np.zeros(len(words), dtype=bool)
        found = np.zeros((len(words), self._rows.shape[1]))
        if len(self._low):
            at = np.minimum(np.searchsorted(self._low, low), len(self._low) - 1)
            known = (self._low[at] == low) & (self._high[at] == high)
            self._asked[at[known]] = True
            found[known] = self._rows[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            found[new] = self._compute([word.decode() for word in words[new]])
            if len(self._low) + len(new) > self._limit:
                kept = self._asked if 2 * self._asked.sum() <= self._limit else np.zeros_like(self._asked)
                self._low, self._high, self._rows = self._low[kept], self._high[kept], self._rows[kept]
                self._asked = np.zeros(len(self._low), dtype=bool)
            new = new[np.argsort(low[new])]
            place = np.searchsorted(self._low, low[new])
            self._low, self._high = np.insert(self._low, place, low[new]), np.insert(self._high, place, high[new])
            self._rows, self._asked = np.insert(self._rows, place, found[new], axis=0), np.insert(self._asked, place, False)
        return found


def identify(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score, n_letters).

    ``score`` is the probability of that language among those of the model,
    all taken as equally likely beforehand. A text that is null or has no
    letter gets ``und`` and score 0, and so does every text if the model has
    no languages; repeated rows give repeated results.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    state: list[KnownWords] = []

    def start() -> KnownWords:
        model = held.value
        tree = PieceTree(model.pieces)

        def compute(words: list[str]) -> np.ndarray:
            # the letters of each word come first; runs of signs such as ½ or ² have none and do not count
            letters = np.array([len(word) if any(map(str.isalpha, word)) else 0 for word in words], dtype=float)
            return np.column_stack([letters, with_foreign_words(word_scores(words, model, tree)) * (letters > 0)[:, None]])

        return KnownWords(compute)

    def predict(texts: list[str | None]) -> list[list]:
        if not state:
            state.append(start())
        model = held.value
        words, sizes = words_of(texts)
        distinct = words.dictionary_encode()
        rows = state[0].rows_of(distinct.dictionary.to_numpy(zero_copy_only=False))[distinct.indices.to_numpy()]
        totals = np.zeros((len(texts), rows.shape[1]))
        some = sizes > 0
        if some.any():
            totals[some] = np.add.reduceat(rows, (np.cumsum(sizes) - sizes)[some], axis=0)
        languages, chances = [], []
        for letters, *total in totals.tolist():
            if not letters or not total:
                languages.append(UNDETERMINED)
                chances.append(0.0)
                continue
            best = int(np.argmax(total))
            languages.append(model.languages[best])
            chances.append(float(1 / np.exp(np.array(total) - total[best]).sum()))
        return [languages, chances, totals[:, 0].astype(int).tolist()]

    return map_texts(docs, predict, "lang_pred string, score double, n_letters bigint", id_column, text_column)
