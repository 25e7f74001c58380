"""Language models of any size, and sums over segmentations, against enumeration."""

import numpy as np
import pytest

from crease.llm import language_id

PIECES = ["▁", "▁a", "a", "b", "c", "ab", "bc", "abc", "▁ab"]


def segmentations(word, pieces):
    """All ways to cut a word into pieces; a letter that is no piece stands alone."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces or end == 1:
            yield from ([word[:end], *rest] for rest in segmentations(word[end:], pieces))


@pytest.fixture(scope="module")
def model():
    chances = np.random.default_rng(3).dirichlet(np.ones(len(PIECES)), 2).T
    return language_id.PieceModel({p: i for i, p in enumerate(PIECES)}, ["x", "y"], np.vstack([chances, [[0, 0]]]))


@pytest.mark.parametrize("scale_letters", [2, 3, 16])
def test_scores_and_expected_pieces_equal_sums_over_all_segmentations(model, monkeypatch, scale_letters):
    monkeypatch.setattr(language_id, "SCALE_LETTERS", scale_letters)
    words = ["abc", "abcabcab", "cab", "é", "aébc", "bbbbbb", "abcabcab"[::-1]]
    counts = np.arange(1.0, 1 + 2 * len(words)).reshape(-1, 2)
    totals, expected = np.zeros((len(words), 2)), np.zeros((len(PIECES), 2))
    for i, word in enumerate(words):
        ways = list(segmentations("▁" + word, model.pieces))
        chance = [np.prod([model.probability[model.pieces[p]] if p in model.pieces else [language_id.UNKNOWN] * 2 for p in way], axis=0) for way in ways]
        totals[i] = np.sum(chance, axis=0)
        for way, share in zip(ways, chance, strict=True):
            for piece in set(way) & set(PIECES):
                expected[model.pieces[piece]] += counts[i] * share / totals[i] * way.count(piece)
    assert np.exp(language_id.word_scores(words, model)) == pytest.approx(totals)
    assert language_id.expected_pieces(words, counts, model.probability, language_id.PieceTree(model.pieces)) == pytest.approx(expected)


def test_long_runs_of_letters_have_finite_scores(model):
    run = "abc" * 3000
    (one, two), (long, longer) = language_id.word_scores(["ab", "abcabc"], model)[:, 0], language_id.word_scores([run, run + "abc"], model)[:, 0]
    assert np.isfinite([long, longer]).all() and long > longer > long + 2 * two - one - 20
    counted = language_id.expected_pieces([run], np.ones((1, 2)), model.probability, language_id.PieceTree(model.pieces))
    letters = np.array([len(p.strip("▁")) for p in PIECES])
    assert letters @ counted == pytest.approx([len(run)] * 2)


def test_foreign_letters_do_not_outweigh_a_text_however_much_text_was_learned(spark):
    letters = ["▁", *"abcdefghijklmnopqrstuvwxyz"]
    early, late = np.array([c < "n" or c == "▁" for c in letters]), np.array([c >= "n" for c in letters])
    # ten billion pieces a language, and not one of the other's letters
    expected = 1e10 * np.column_stack([early / early.sum(), late / late.sum()])
    model = language_id.PieceModel({p: i for i, p in enumerate(letters)}, ["early", "late"], language_id.piece_probabilities(expected))
    texts = ["bad cab " * 150 + "z" * 100, "zoo sun " * 150 + "a" * 100, "a" * 50_000, "é" * 400, "z" * 100 + " a" * 3]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in language_id.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["early", "late", "early"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == pytest.approx(0.5)


def test_words_are_runs_of_letters_in_lower_case():
    texts = ["Don't_stop 4x4 İx", None, "", "½ 東京 a\n", "12 ", "ΣΑΣ"]
    words, sizes = language_id.words_of(texts)
    plain = [language_id.WORD.findall((text or "").lower()) for text in texts]
    assert [w.decode() for w in words.to_pylist()] == sum(plain, []) and sizes.tolist() == [len(p) for p in plain]


def test_a_full_memory_of_words_gives_the_same_rows():
    compute = lambda words: np.array([[len(w), ord(w[0])] for w in words], dtype=float).reshape(-1, 2)
    known, rng = language_id.KnownWords(compute, limit=50), np.random.default_rng(1)
    for _ in range(60):
        words = list({"x" * n for n in rng.integers(1, 90, 30)} | {"often"})
        assert (known.rows_of(np.array([w.encode() for w in words], dtype=object)) == compute(words)).all()
