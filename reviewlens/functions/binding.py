"""Evaluate an expression once and reuse its value.

Catalyst inlines a projected column into every expression that uses it.
When the use sits inside an array lambda (``transform``, ``filter``), the
inlined expression runs once per array element, so an n-gram built from
cleaned tokens would clean the text again for every position. Passing the
value through a one-element ``transform`` binds it to a lambda variable,
which is evaluated once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` = ``value`` evaluated once per row."""
    return F.transform(F.array(value), body).getItem(0)
