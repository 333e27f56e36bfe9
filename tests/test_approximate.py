"""Approximate jobs stay within their stated error against exact answers."""

import math
from collections import Counter

from brute import  read
from reviewlens.plans import collect, report


def test_sentiment_quartiles_within_rank_error(spark, medium):
    names = {r[0]: r[1] for r in read(medium, "bank_directory")}
    scores = {}
    for r in read(medium, "review_facts"):
        if r[1] in names and r[6] is not None:
            scores.setdefault(names[r[1]], []).append(float(r[6]))
    got = {r.bank_name: r for r in
           report.approx_sentiment_quartiles_by_bank(spark, medium).collect()}
    assert got.keys() == scores.keys()
    for bank, values in scores.items():
        values.sort()
        n = len(values)
        row = got[bank]
        assert row.n == n
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
