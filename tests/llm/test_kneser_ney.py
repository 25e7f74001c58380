"""The n-gram model against a plain version of interpolated modified Kneser-Ney smoothing."""

import math
import random
from collections import Counter

import pytest

from crease.llm import kneser_ney


class PlainModel:
    """Probabilities straight from the definition, one n-gram at a time."""

    def __init__(self, texts):
        self.counts = {4: Counter()}
        for text in texts:
            units = [0, 0, 0, *map(ord, text.lower())]
            self.counts[4].update(tuple(units[i : i + 4]) for i in range(len(units) - 3))
        for order in (3, 2, 1):
            self.counts[order] = Counter(gram[1:] for gram in self.counts[order + 1])

    def discount(self, order, n):
        one, two, three, four = (sum(m == i for m in self.counts[order].values()) for i in range(1, 5))
        if not (one and two and three and four):
            return (0.5, 1.0, 1.5)[min(n, 3) - 1]
        y = one / (one + 2 * two)
        found = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)[min(n, 3) - 1]
        return min(max(found, 0.05), min(n, 3) - 0.05)

    def probability(self, gram):
        order = len(gram)
        if not order:
            return 1 / (len(self.counts[1]) + 1)
        after = [n for other, n in self.counts[order].items() if other[:-1] == gram[:-1]]
        if not after:
            return self.probability(gram[1:])
        n = self.counts[order][gram]
        own = n - self.discount(order, n) if n else 0
        return (own + sum(self.discount(order, m) for m in after) * self.probability(gram[1:])) / sum(after)


def test_probabilities_equal_the_plain_model(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aaabbc é") for _ in range(60)) for _ in range(8)]
    docs = spark.createDataFrame([(i, t, i < 6) for i, t in enumerate([*texts, "Zebra", None])], "doc_id long, text string, trusted boolean")
    blocks = kneser_ney.in_blocks(docs)
    table = kneser_ney.reliable_checkpoint(kneser_ney.probabilities(kneser_ney.count_ngrams(blocks)))
    plain = PlainModel(texts[:6])
    for row in table.collect():
        gram = tuple(row.gram >> shift & 0xFFFF for shift in (48, 32, 16, 0))
        assert math.exp(row.logp) == pytest.approx(plain.probability(gram)), gram
    scores = {r.doc_id: r.logp for r in kneser_ney.log_probabilities(blocks, table, docs.schema["doc_id"].dataType).collect()}
    units = [0, 0, 0, *map(ord, "zebra")]
    assert scores[8] == pytest.approx(sum(math.log(plain.probability(tuple(units[i : i + 4]))) for i in range(5))) and scores[9] == 0
