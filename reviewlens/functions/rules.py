"""Ordered theme rules compiled into Column expressions.

A rule applies when any of its keywords occurs in the cleaned text as a
case-sensitive substring. Applying themes keep rule order; text matching no
rule gets the fallback theme. Rules are a small configuration table: they
are read once on the driver and become literal
``contains`` tests that run inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.binding import bind

FALLBACK_THEME = "General/Other"
THEME_SEPARATOR = ", "


@dataclass(frozen=True)
class ThemeRule:
    position: int
    theme: str
    keywords: tuple[str, ...]


@dataclass(frozen=True)
class ThemeRules:
    rules: tuple[ThemeRule, ...]
    fallback: str = FALLBACK_THEME

    @classmethod
    def from_table(cls, theme_rules: DataFrame, fallback: str = FALLBACK_THEME) -> "ThemeRules":
        rows = theme_rules.select("position", "theme", "keywords").collect()
        rules = []
        for row in sorted(rows, key=lambda r: r.position):
            keywords = tuple(k for k in (row.keywords or []) if k is not None)
            rules.append(ThemeRule(int(row.position), row.theme, keywords))
        return cls(tuple(rules), fallback)

    @classmethod
    def from_mapping(cls, mapping: dict[str, list[str]],
                     fallback: str = FALLBACK_THEME) -> "ThemeRules":
        return cls(tuple(ThemeRule(i + 1, theme, tuple(words))
                         for i, (theme, words) in enumerate(mapping.items())), fallback)

    def matches(self, clean: Column, rule: ThemeRule) -> Column:
        """True when any keyword of ``rule`` occurs in ``clean``."""
        if not rule.keywords:
            return F.lit(False)
        cond = None
        for keyword in dict.fromkeys(rule.keywords):
            hit = clean.contains(keyword)
            cond = hit if cond is None else (cond | hit)
        return cond

    def themes(self, clean: Column) -> Column:
        """Applying themes in rule order, or [fallback] when none applies."""
        if not self.rules:
            return F.array(F.lit(self.fallback))
        fallback = F.array(F.lit(self.fallback))

        def tag(text: Column) -> Column:
            hits = F.array_compact(F.array(*[
                F.when(self.matches(text, rule), F.lit(rule.theme)) for rule in self.rules]))
            return bind(hits, lambda h: F.when(F.size(h) > 0, h).otherwise(fallback))

        return bind(clean, tag)


def join_themes(themes: Column) -> Column:
    return F.array_join(themes, THEME_SEPARATOR)
