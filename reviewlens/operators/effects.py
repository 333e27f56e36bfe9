"""Effects of themes on ratings, by least squares over all reviews.

Reviews are first summed per combination of themes, so the equations follow
from a small table however many reviews there are.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for the base, which every review has; no theme is empty text.
BASE = ""


def solve(matrix: list[list[int]], right: list[int]) -> list[Fraction | None]:
    """Exact solution of consistent linear equations; None where it is not unique."""
    size = len(right)
    rows = [[Fraction(x) for x in (*row, value)] for row, value in zip(matrix, right, strict=True)]
    pivots: list[int] = []
    for column in range(size):
        done = len(pivots)
        found = next((i for i in range(done, size) if rows[i][column]), None)
        if found is None:
            continue
        rows[done], rows[found] = rows[found], rows[done]
        rows[done] = [x / rows[done][column] for x in rows[done]]
        for i in range(size):
            if i != done and rows[i][column]:
                rows[i] = [x - rows[i][column] * y for x, y in zip(rows[i], rows[done], strict=True)]
        pivots.append(column)
    free = set(range(size)) - set(pivots)
    answer: list[Fraction | None] = [None] * size
    for row, column in zip(rows, pivots):
        if not any(row[f] for f in free):
            answer[column] = row[-1]
    return answer


def theme_rating_effects(tagged: DataFrame, fallback: str) -> DataFrame:
    """Per theme of ``tagged`` (themes, rating): reviews, mean_rating, effect and the common base.

    ``fallback`` counts as no theme. Effects that the reviews do not determine,
    as of two themes that only occur together, are null.
    """
    own = F.array_remove(F.array_distinct("themes"), fallback)
    sums = tagged.select(F.sort_array(own).alias("own"), "rating").groupBy("own").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    terms = F.concat(F.array(F.lit(BASE)), "own")
    pairs = sums.select("n", "stars", terms.alias("terms")).select(
        "n", "stars", "terms", F.explode("terms").alias("one")).select(
        "n", "stars", "one", F.explode("terms").alias("other"))
    found = {(r.one, r.other): r for r in pairs.groupBy("one", "other").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars")).collect()}
    names = sorted({one for one, _ in found})
    reviews = {name: found[name, name] for name in names}
    solved = dict(zip(names, solve([[found[a, b].n if (a, b) in found else 0 for b in names] for a in names],
                                   [reviews[a].stars for a in names]), strict=True))
    stars = {name: None if value is None else float(value) for name, value in solved.items()}
    return tagged.sparkSession.createDataFrame(
        [(name, r.n, r.stars / r.n, stars[name], stars[BASE]) for name, r in reviews.items() if name != BASE],
        "theme string, reviews bigint, mean_rating double, effect double, base double")
