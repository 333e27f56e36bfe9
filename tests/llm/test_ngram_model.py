"""The language model against a plain calculation over counted windows, and as a distribution."""

import math
from collections import Counter, defaultdict

import pytest

from reviewlens.llm import ngram_model

# Made-up texts with repeated words, repeated rows, and rows without words.
TEXTS = ["a b a b c", "A b", None, "c", "a b c a b d", "a b c a b d", "", "b c d e f a b c"]


def _tokens(text):
    return (text or "").lower().split() + ["</s>"]


def _plain_model(texts, order):
    """Probability of a word after a tuple of ``order - 1`` words."""
    counts = {order: Counter()}
    for text in texts:
        padded = ["<s>"] * (order - 1) + _tokens(text)
        counts[order].update(tuple(padded[i:i + order]) for i in range(len(padded) - order + 1))
    for level in range(order - 1, 0, -1):
        counts[level] = Counter(window[1:] for window in counts[level + 1])
    off = {k: (0, *ngram_model.discounts([sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]))
           for k, c in counts.items()}
    followers = defaultdict(list)
    for c in counts.values():
        for window, n in c.items():
            followers[len(window), window[:-1]].append(n)

    def chance(context, word):
        level = len(context) + 1
        lower = chance(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        found = followers.get((level, context))
        if not found:
            return lower
        n = counts[level][*context, word]
        spare = sum(off[level][min(x, 3)] for x in found)
        return (n - off[level][min(n, 3)] + spare * lower) / sum(found)
    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_calculation(spark, order):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    model = ngram_model.fit(docs, order)
    chance = _plain_model(TEXTS, order)
    known = {w for t in TEXTS for w in _tokens(t)}
    for context in [("<s>",) * (order - 1), ("a", "b", "c")[:order - 1], ("zz",) * (order - 1)]:
        assert math.isclose(sum(chance(context, w) for w in [*known, "never seen"]), 1)
    asked = [*TEXTS, "zz", "a b zz c", "d d d", " a\tb\n"]
    got = {r.doc_id: r for r in ngram_model.score(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    times = Counter(w for t in TEXTS for w in _tokens(t))
    for i, text in enumerate(asked):
        words = _tokens(text)
        padded = ["<s>"] * (order - 1) + words
        expected = sum(math.log10(chance(tuple(padded[k:k + order - 1]), w)) for k, w in enumerate(words))
        base = sum(math.log10((times[w] + 1) / (times.total() + len(times) + 1)) for w in words)
        assert math.isclose(got[i].score, expected, rel_tol=1e-9)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in times for w in words))
        assert got[i].train_tokens == times.total()
