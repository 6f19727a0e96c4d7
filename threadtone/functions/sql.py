"""Helpers for putting expressions together."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(**named: str) -> list[Column]:
    """Columns from ``name="expression"`` pairs, for ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in named.items()]


def let(*, result: str, **values: str) -> str:
    """``result``, with each named value evaluated once; a value may use the ones before it."""
    for name, value in reversed(values.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def evaluate_once(value: str) -> str:
    """A select item that is computed once per row.

    The optimizer copies an ordinary column's expression into every filter on that column. The
    output of a generator is never copied, which matters for parsing and scoring.
    """
    return f"explode(array({value}))"


def literals(words: Iterable[str]) -> str:
    """Constant words without quotes of their own, as a list for ``IN (...)`` or ``array(...)``."""
    return ", ".join(f"'{word}'" for word in words)


def constant(value: object, sql_type: str) -> str:
    """Nested lists and dictionaries of any content, as one constant of the given type."""
    # As JSON escapes, a quote cannot end the literal and a dollar sign cannot name a variable.
    escapes = {ord(mark): f"\\u{ord(mark):04x}" for mark in "'$"}
    return f"from_json(r'{json.dumps(value).translate(escapes)}', '{sql_type}')"


def first_matching_condition(conditions: dict[str, str]) -> str:
    """The name of the first condition that holds, or null if none does."""
    branches = " ".join(
        f"WHEN {test} THEN '{name}'" for name, test in conditions.items()
    )
    return f"CASE {branches} END"


def percent(part: str, whole: str) -> str:
    """``part`` as a share of ``whole`` from 0 to 100; null if ``whole`` is 0."""
    return f"try_divide(100D * ({part}), {whole})"


def correlation(x: str, y: str) -> str:
    """Aggregate: Pearson's correlation, null if either side is constant to nine decimals."""
    varies = " AND ".join(
        f"round(min({side}), 9) < round(max({side}), 9)" for side in (x, y)
    )
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({varies}, {pearson}, NULL)"
