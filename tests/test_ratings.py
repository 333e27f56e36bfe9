"""Fair rankings and rating periods against worked examples and exhaustive search."""

import itertools
import random
from fractions import Fraction

import pytest

from reviewlens.operators import ratings


def _view(spark, groups):
    return spark.createDataFrame([(b, r) for b, rs in groups.items() for r in rs], "bank_name string, rating int")


@pytest.mark.parametrize("groups", [
    {"a": [5, 5, 4, 5], "b": [5], "c": [1, 2, 1, 2, 3, 1]}, {"a": [3]}, {"a": [4, 4], "b": [4]}, {"a": [1], "b": [5]},
    {"a": [1, 5], "b": [5, 1, 3]}])
def test_fair_ratings_follow_the_variances(spark, groups):
    n, k = sum(map(len, groups.values())), len(groups)
    mean = sum(sum(r) for r in groups.values()) / n
    means = {b: sum(r) / len(r) for b, r in groups.items()}
    within = sum((x - means[b]) ** 2 for b, r in groups.items() for x in r) / (n - k) if n > k else None
    rest = n - sum(len(r) ** 2 for r in groups.values()) / n
    found = {r.bank_name: r for r in ratings.fair_bank_ranking(_view(spark, groups)).collect()}
    for bank, r in groups.items():
        fair = means[bank]
        if within is not None and rest:
            between = max(0, (sum(len(x) * (means[b] - mean) ** 2 for b, x in groups.items()) - (k - 1) * within) / rest)
            if len(r) * between + within:
                fair = mean + (fair - mean) * len(r) * between / (len(r) * between + within)
        assert found[bank].fair_rating == pytest.approx(fair)
        assert found[bank].avg_rating == pytest.approx(means[bank])
    order = sorted(found.values(), key=lambda r: (-r.fair_rating, -r.avg_rating, r.bank_name))
    assert [r["rank"] for r in order] == list(range(1, k + 1))


def test_splits_match_exhaustive_search():
    rng = random.Random(1)
    for _ in range(60):
        months = [[rng.randint(1, 3) for _ in range(rng.randint(1, 3))] for _ in range(rng.randint(1, 8))]
        found = ratings.best_split([len(m) for m in months], [sum(m) for m in months],
                                   [sum(x * x for x in m) for m in months], 5)
        assert len(found) == min(5, len(months))
        for periods, result in enumerate(found, 1):
            splits = []
            for cuts in itertools.combinations(range(1, len(months)), periods - 1):
                parts = [sum(months[a:b], []) for a, b in zip([0, *cuts], [*cuts, len(months)])]
                splits.append((sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts), [0, *cuts]))
            assert result == min(splits)
