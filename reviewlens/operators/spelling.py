"""Joins of short texts that are spelt nearly alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pieces(text: str, most: int) -> str:
    """The text cut into ``most`` + 1 pieces: at least one survives ``most`` edits, at most that far from its place."""
    return f"""filter(transform(sequence(0, {most}), i -> struct(char_length({text}) as size, i as piece,
        substring({text}, i * char_length({text}) div {most + 1} + 1,
            (i + 1) * char_length({text}) div {most + 1} - i * char_length({text}) div {most + 1}) as part)),
        key -> key.part <> '')"""


def _places(text: str, most: int) -> str:
    """The pieces that texts of nearly the same length would share with this one."""
    start, end = f"(i * size div {most + 1})", f"((i + 1) * size div {most + 1})"
    return f"""array_distinct(flatten(flatten(transform(
        sequence(greatest(1, char_length({text}) - {most}), char_length({text}) + {most}), size ->
        transform(sequence(0, {most}), i -> transform(
            filter(sequence(-{most}, {most}), shift -> {end} > {start} and {start} + shift >= 0
                and {end} + shift <= char_length({text})),
            shift -> struct(cast(size as int) as size, i as piece,
                            substring({text}, {start} + shift + 1, {end} - {start}) as part)))))))"""


def near_spellings(left: DataFrame, right: DataFrame, left_text: str, right_text: str, most: int = 2) -> DataFrame:
    """All pairs of rows whose texts differ by at most ``most`` insertions, deletions and replacements.

    Adds the edit distance as ``distance``. Both sides are keyed by pieces of
    their texts, so only texts that share a piece are compared, and keys grow
    with the square of ``most``, not with the texts. Null and empty texts have
    no partners; a ``left_text`` of up to ``most`` characters, which edits could
    replace as a whole, has only those that share a character with it. Repeated rows give repeated pairs.
    """
    one = left.withColumn("near_key", F.explode(F.expr(_pieces(f"`{left_text}`", most))))
    other = right.withColumn("near_key", F.explode(F.expr(_places(f"`{right_text}`", most))))
    distance = F.levenshtein(left_text, right_text, most)
    pairs = one.join(other, "near_key").withColumn("distance", distance).where(F.col("distance").between(0, most))
    # A pair that shares several pieces is kept at the first of them.
    first = F.expr(f"""array_min(array_intersect({_pieces(f'`{left_text}`', most)}, {_places(f'`{right_text}`', most)}))""")
    return pairs.where(F.col("near_key") == first).drop("near_key")
