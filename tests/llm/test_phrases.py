"""Phrase mining against counting in plain Python, on made-up texts."""

import collections
import random
import re

import pyarrow as pa
import pytest

from reviewlens.llm import phrases

SCHEMA = "lang string, text string, doc_id long, words string, n long, score string"


def _expected(rows, longest, least, top, inside):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for width in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for p, a in found.items():
            for width in range(2, len(p)):
                for i in range(len(p) - width + 1):
                    longer[p[i:i + width]] = max(longer[p[i:i + width]], a)
        ranked = []
        for p, a in found.items():
            if 100 * longer[p] < inside * a or not longer[p]:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(4)
    words = ["a", "B", "b", "é", "İ", "ß", "the", "New", "york", "x y", "|"]
    rows = [(rng.choice(["en", "fr", None, "und", ""]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 60))))
        for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", " .\n, "), ("en", "no " * 5000), (None, "New York! " * 30)]
    return [(*r, i, "x", 1, "y") for i, r in enumerate(rows + rows[:20])]


@pytest.mark.parametrize(("longest", "least", "top", "inside"), [(3, 10, 2000, 50), (2, 2, 7, 50), (4, 3, 40, 90)])
def test_phrases_match_plain_counting(spark, monkeypatch, longest, least, top, inside):
    monkeypatch.setattr(phrases, "SHARE", 1 << 10)  # many shares
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = phrases.phrases(docs, longest, least, top, inside)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, longest, least, top, inside)


def test_tables_without_phrases(spark):
    assert phrases.phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([("en", "one two three", 1, None, None, None), (None, None, 2, None, None, None)], SCHEMA)
    assert phrases.phrases(docs).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([(999_999_999_999, 999_999_999_998, 999_999_999_999, 0)], "a long, l long, r long, k int")
    assert counts.selectExpr(phrases._SCORE).first()[0] == 1_000_000 * 999_999_999_999 // 999_999_999_998


def test_counts_are_passed_on_a_few_shares_at_a_time():
    rng = random.Random(6)
    text = " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(5000))
    batch = pa.RecordBatch.from_arrays([pa.array([text]), pa.array([1])], ["text", "lang"])
    passed = [set(out.column("share").to_pylist()) for out in phrases._count(3, 32)(iter([batch]))]
    assert len(passed) == phrases.PARTS and sum(map(len, passed)) == len(set().union(*passed)) == 32
