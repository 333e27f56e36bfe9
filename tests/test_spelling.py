"""Near spellings against comparing all pairs, on made-up names."""

import random

import pytest

from reviewlens.operators.spelling import near_spellings


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_pairs_match_brute_force(spark, most):
    rng = random.Random(most)
    names = ["".join(rng.choice("abcé😀 ") for _ in range(rng.randint(0, 12))) for _ in range(120)] + ["a" * 40, "a" * 42, None]
    sides = [spark.createDataFrame([(i, n) for i, n in enumerate(names)], f"{s} int, {s}_name string") for s in "ab"]
    found = near_spellings(*sides, "a_name", "b_name", most).select("a", "b", "distance").collect()
    expected = {(i, j, d) for i, a in enumerate(names) for j, b in enumerate(names)
                if a and b and (d := _distance(a, b)) <= most and len(a) > most}
    found = [tuple(r) for r in found]
    assert len(found) == len(set(found))
    assert {r for r in found if len(names[r[0]]) > most} == expected
