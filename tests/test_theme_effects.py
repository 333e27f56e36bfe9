"""Theme effects against numpy's least squares, and themes that cannot be told apart."""

import numpy as np
import pytest

from reviewlens.operators.effects import theme_rating_effects
from reviewlens.plans import enrich

SCHEMA = "themes array<string>, rating int"


def test_effects_equal_least_squares(spark, small):
    from reviewlens.operators import themes
    from reviewlens.plans.common import clean_table, dictionary, rules
    tagged = themes.assign_themes(clean_table(spark, small), "review", rules(spark, small), dictionary(spark, small),
                                  ["rating"]).select("themes", "rating").collect()
    names = sorted({t for r in tagged for t in r.themes} - {"General/Other"})
    matrix = np.array([[1, *(n in r.themes for n in names)] for r in tagged], float)
    want = np.linalg.lstsq(matrix, np.array([r.rating for r in tagged], float), rcond=None)[0]
    got = {r.theme: r for r in enrich.theme_rating_effects(spark, small).collect()}
    assert sorted(got) == names
    for i, name in enumerate(names, 1):
        assert got[name].reviews == matrix[:, i].sum()
        assert (got[name].effect, got[name].base) == pytest.approx((want[i], want[0]))


def test_undetermined_effects_are_null(spark):
    other = ["General/Other"]
    rows = [(["a", "b"], 1), (["b", "a"], 3), (other, 5), (["c", "c"], 4)]
    got = {r.theme: (r.reviews, r.mean_rating, r.effect, r.base)
           for r in theme_rating_effects(spark.createDataFrame(rows, SCHEMA), other[0]).collect()}
    assert got == {"a": (2, 2.0, None, 5.0), "b": (2, 2.0, None, 5.0), "c": (1, 4.0, -1.0, 5.0)}
    # Without reviews that have no theme, the base cannot be told from the effects.
    alone = theme_rating_effects(spark.createDataFrame([(["c"], 4)], SCHEMA), other[0]).first()
    assert (alone.effect, alone.base) == (None, None)
    assert theme_rating_effects(spark.createDataFrame([], SCHEMA), other[0]).count() == 0
