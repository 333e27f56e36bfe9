"""Plain-Python versions of the text jobs, row by row, for checking the Spark jobs."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import regex

from oracle import duckdb_rows

RUN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
DIGIT = regex.compile(r"\p{Nd}")


def read(root: str, table: str) -> list[tuple]:
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, table + '.parquet')}')"
                       ).fetchall()


class Cleaner:
    def __init__(self, root: str):
        self.stops = {r[0] for r in read(root, "stop_words")}
        self.lemmas = dict(sorted((r[0], r[1]) for r in read(root, "lemma_forms")))
        rules = sorted(read(root, "theme_rules"), key=lambda r: r[0])
        self.rules = [(r[0], r[1], [k for k in r[2] if k is not None]) for r in rules]

    def clean(self, text: str | None) -> str:
        if text is None:
            return ""
        out = []
        for run in RUN.findall(text.lower()):
            if DIGIT.search(run) or run in self.stops:
                continue
            out.append(self.lemmas.get(run, run))
        return " ".join(out)

    def themes(self, clean: str) -> list[str]:
        hits = [theme for _, theme, words in self.rules
                if clean and any(w in clean for w in words)]
        return hits or ["General/Other"]


def terms(clean: str, max_n: int = 3) -> list[str]:
    tokens = [t for t in clean.split(" ") if len(t) >= 2]
    return [" ".join(tokens[i:i + n]) for n in range(1, max_n + 1)
            for i in range(len(tokens) - n + 1)]


def clean_rows(root: str) -> list[tuple]:
    from reviewlens.plans import sql as reference_sql
    return duckdb_rows(root, reference_sql.load("clean_reviews"))[1]


def vocabulary(docs: list[str], min_df: int = 5) -> dict[str, tuple[int, float]]:
    n = len(docs)
    freq = Counter(t for d in docs for t in set(terms(d)))
    return {t: (c, math.log((1 + n) / (1 + c)) + 1) for t, c in freq.items() if c >= min_df}
