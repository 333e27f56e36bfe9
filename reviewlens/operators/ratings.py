"""Rating levels of banks: fair to those with few reviews, and their shifts over time."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.insights import month_of

#: Most periods that a bank's history is split into.
MOST_PERIODS = 5


def fair_bank_ranking(view: DataFrame) -> DataFrame:
    """Banks by mean rating, each moved towards the overall mean the more, the fewer reviews it has.

    Ratings vary within banks and between them. The share of a bank's own mean
    is the variance between banks over that variance plus the one that is left
    in the mean of its reviews. With one bank, or no variance to compare, means
    stay as they are. The window sees one row per bank.
    """
    banks = view.groupBy("bank_name").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("s"), F.avg("rating").alias("m"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    totals = banks.agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("k"), (F.sum("s") / F.sum("n")).alias("mean"),
                       F.sum("squares").alias("all_squares"), F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between"),
                       F.sum(F.col("n") * F.col("n")).alias("n_squares"))
    within = F.expr("try_divide(cast(all_squares - between as double), all - k)")
    spread = F.expr("greatest(0D, try_divide(between - all * mean * mean - (k - 1) * within, all - n_squares / all))")
    share = F.expr("try_divide(n * spread, n * spread + within)")
    fair = banks.crossJoin(totals.withColumn("within", within).withColumn("spread", F.when(
        F.col("k") > 1, spread))).withColumn("share", share)  # one row of totals
    order = Window.orderBy(F.desc("fair_rating"), F.desc("avg_rating"), "bank_name")
    return fair.select("bank_name", F.col("n").alias("reviews"), F.col("m").alias("avg_rating"), F.coalesce(
        F.col("mean") + (F.col("m") - F.col("mean")) * F.col("share"), "m").alias("fair_rating")).withColumn(
            "rank", F.row_number().over(order).cast("int"))


def best_split(counts: list[int], sums: list[int], squares: list[int], most: int) -> list[tuple[Fraction, list[int]]]:
    """For 1 to ``most`` periods, the least squared error and the first month of each period.

    Exact, so that equally good splits are told from nearly equal ones; of
    those, the one whose first period ends earliest wins, then the second.
    """
    months = len(counts)
    error = [[Fraction(0)] * (months + 1) for _ in range(months)]
    for first in range(months):
        n = s = q = 0
        for end in range(first + 1, months + 1):
            n, s, q = n + counts[end - 1], s + sums[end - 1], q + squares[end - 1]
            error[first][end] = q - Fraction(s * s, n)
    # After each number of periods: the least error from a month to the end, and where its first period ends.
    best = [(error[first][months], months) for first in range(months)]
    out, tables = [], []
    for periods in range(1, min(most, months) + 1):
        if periods > 1:
            before = tables[-1]
            best = [min(((error[first][end] + before[end][0], end) for end in range(first + 1, months - periods + 2)),
                        default=None) for first in range(months)]
        tables.append(best)
        starts = [0]
        for table in reversed(tables[1:]):
            starts.append(table[starts[-1]][1])
        out.append((best[0][0], starts))
    return out


def rating_trend_breaks(view: DataFrame, most: int = MOST_PERIODS) -> DataFrame:
    """Each bank's months split into 1 to ``most`` periods of the most even ratings.

    Reviews are added up by month first, so a task holds one row per month of
    a bank. Undated reviews are left out.
    """
    monthly = view.where("review_date is not null").groupBy("bank_name", month_of().alias("month")).agg(
        F.count("rating").alias("n"), F.sum(F.col("rating").cast("long")).alias("s"),
        F.sum(F.col("rating").cast("long") * F.col("rating")).alias("squares"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        months, n, s, squares = (rows[c].tolist() for c in ("month", "n", "s", "squares"))
        out = []
        for periods, (error, starts) in enumerate(best_split(n, s, squares, most), 1):
            for period, (low, high) in enumerate(zip(starts, [*starts[1:], len(n)], strict=True), 1):
                count = sum(n[low:high])
                out.append((rows["bank_name"].iloc[0], periods, period, months[low], months[high - 1], count,
                            sum(s[low:high]) / count, float(error)))
        return pd.DataFrame(out, columns=["bank_name", "periods", "period", "first_month", "last_month", "reviews",
                                          "avg_rating", "error"])
    return monthly.groupBy("bank_name").applyInPandas(
        split, "bank_name string, periods int, period int, first_month string, last_month string, reviews bigint, "
               "avg_rating double, error double")


def restated_monthly_ratings(records: DataFrame) -> DataFrame:
    """Monthly mean ratings as they stood at the end of each month in which more reviews became known.

    ``records`` are landed records with their bank. Copies of a review (equal
    content, score, posted_at and bank) count once, from the first landing on.
    The running sums are over months, not reviews.
    """
    keys = ["bank", "content", "score", "posted_at"]
    reviews = records.dropna(subset=keys).groupBy(*keys).agg(F.min("fetched_at").alias("known"))
    monthly = reviews.groupBy("bank", month_of("posted_at").alias("month"), month_of("known").alias("known_month")).agg(
        F.count(F.lit(1)).alias("new_reviews"), F.sum("score").alias("stars"))
    so_far = Window.partitionBy("bank", "month").orderBy("known_month")
    return monthly.withColumn("reviews", F.sum("new_reviews").over(so_far)).select(
        "bank", "month", "known_month", "new_reviews", "reviews",
        (F.sum("stars").over(so_far) / F.col("reviews")).alias("avg_rating"))
