"""Vector links against comparing all pairs, on made-up vectors."""

import numpy as np
import pytest

from reviewlens.llm import near_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, id long, vector string, links int"


def _expected(rows, least=0.93):
    units = []
    for _, label, vector, *_ in rows:
        usable = label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        unit = np.array(vector, float) / np.abs(vector).max() if usable else None
        units.append(unit / np.linalg.norm(unit) if usable else None)
    near = {i: {j for j in range(len(rows)) if i != j and units[i] is not None and units[j] is not None
                and rows[i][1] == rows[j][1] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least}
            for i in range(len(rows))}
    low = {i: rows[i][0] for i in near}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            least_id = min([low[i], *(low[j] for j in others)])
            changed |= least_id != low[i]
            low[i] = least_id
    return {rows[i][0]: (len(near[i]), low[i], rows[i][0] == low[i]) for i in near}


def _around(rng, centre, cosine):
    side = rng.normal(size=len(centre))
    side -= side @ centre * centre
    return cosine * centre + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side)


def _vectors(rng, n, dims, low, high):
    out = []
    for centre in rng.normal(size=(n, dims)):
        centre /= np.linalg.norm(centre)
        out += [centre, *(_around(rng, centre, c) for c in rng.uniform(low, high, 3))]
    return out


@pytest.mark.parametrize("block", [1024, 16])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # the small one splits lists
    rng = np.random.default_rng(2)
    vectors = _vectors(rng, 60, 16, 0.96, 1)
    vectors += [_around(rng, vectors[0], 0.99) for _ in range(60)] + [vectors[5]] * 30 + [2 * vectors[6]]
    rows = [(i, int(i % 5 == 0), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, 0, v) for i, v in enumerate([
        None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0],
        [1e300] * 16, [1e-300] * 16])] + [(2000, None, rows[1][2])]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    found = near_vectors.near_vectors(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == _expected(rows)


def test_most_links_at_the_limit_are_found_and_none_below(spark):
    rng = np.random.default_rng(6)
    rows = [(i, 1, v.tolist()) for i, v in enumerate(_vectors(rng, 250, 64, 0.92, 0.945))]
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(spark.createDataFrame(
        [(*r, 1, "x", 2) for r in rows], SCHEMA)).collect()}
    expected = {i: e[0] for i, e in _expected(rows).items()}
    assert all(found[i] <= n for i, n in expected.items())
    assert sum(found.values()) >= 0.98 * sum(expected.values())


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    rows = [(1, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.1]), (None, 1, [1.0, 0.0])]
    found = near_vectors.near_vectors(spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]))
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
