"""Run detection against trying every period, on made-up words."""

import hashlib
import itertools
import random

import numpy as np

from reviewlens.llm.periodic_runs import find_runs, longest_runs, periodic_runs


def _expected(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        start = 0
        for equal, stretch in itertools.groupby(same):
            size = len(list(stretch))
            if equal and size >= period and size + period >= least:
                found.setdefault((start, size + period), period)
            start += size
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _found(texts, least):
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    words = np.array([ord(w) for t in texts for w in t], np.uint64)
    out = [[] for _ in texts]
    for start, end, period in zip(*(x.tolist() for x in find_runs(words, bounds, least)), strict=True):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        out[text].append((start - int(bounds[text]), end - start, period))
    return out


def _nested(rng):
    """Squares of words that nearly repeat themselves, where short periods hide long ones."""
    root, one, two = "", "a", "ab"
    while len(two) < 60:
        one, two = two, two + one
    kind = rng.randrange(3)
    size = rng.randint(3, 40)
    if kind == 0:
        root = (two + two)[rng.randint(0, 30):][:size]
    elif kind == 1:
        root = ("".join(rng.choice("aaab") for _ in range(rng.randint(1, 6))) * 40)[:size]
    else:
        root = "".join(rng.choice("ab") for _ in range(size))
    ends = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 8))) for _ in range(2)]
    return ends[0] + root * 2 + root[:rng.randint(0, size)] + ends[1]


def test_every_run_of_short_texts_is_found():
    for letters, longest in (("ab", 12), ("abc", 7)):
        for size in range(1, longest + 1):
            texts = ["".join(t) for t in itertools.product(letters, repeat=size)]
            assert _found(texts, 1) == [_expected(t, 1) for t in texts]


def test_every_run_of_nested_repeats_is_found():
    rng = random.Random(8)
    texts = [_nested(rng) for _ in range(1500)] + ["a" * 500, "", "ab" * 300 + "a"]
    assert _found(texts, 1) == [_expected(t, 1) for t in texts]
    assert _found(texts, 12) == [_expected(t, 12) for t in texts]


def test_tables_of_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(_nested(rng)) for _ in range(60)] + [
        None, "", " \n", "one", "menu home\tabout " * 9, "Menu menu " * 6, "É é x " * 7, "a " * 30_000]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts + texts[:5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start long, length long").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in longest_runs(docs).collect()}
    assert len(found) == len(digests) == len(rows)
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else _expected(words, 12)
        assert [tuple(r) for r in found[doc].runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[doc].collapsed.encode() == kept
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
        assert tuple(digests[doc]) == (
            doc, len(runs), *(longest or (None,) * 3), 1000 * longest[1] // longest[2] if longest else None,
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
            hashlib.sha256(kept).hexdigest())


def test_empty_table(spark):
    assert longest_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
