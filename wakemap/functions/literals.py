"""Helpers for rendering Python values as Spark SQL literals and predicates."""

import json
import re
from collections.abc import Iterable, Sequence
from datetime import date


def double(value: float) -> str:
    """Return a double literal that round-trips exactly. Without the suffix, Spark would parse a decimal."""
    return f"{float(value)!r}D"


def number(value: float) -> str:
    """Return a bigint literal for an integer, otherwise a double literal."""
    return f"{value}L" if isinstance(value, int) else double(value)


def text(value: str) -> str:
    """Return an escaped string literal that is safe for any content."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def texts(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over the given strings, or ``false`` if there are none."""
    in_list = ", ".join(map(text, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``OR``, or return ``false`` if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def in_date_ranges(column: str, ranges: Iterable[tuple[date, date]]) -> str:
    """Build a predicate matching any of the inclusive date ranges, in a form that supports scan pruning."""
    merged: list[list[date]] = []
    for start, end in sorted(ranges):
        if merged and (start - merged[-1][1]).days <= 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return any_of(
        f"{column} >= DATE'{start}' AND {column} <= DATE'{end}'"
        for start, end in merged
    )


def in_dates(column: str, days: Iterable[date]) -> str:
    """Build a predicate matching any of the given dates."""
    return in_date_ranges(column, ((day, day) for day in days))


def table(rows: Sequence, element_type: str) -> str:
    """Build an array expression from JSON-serializable rows, which the optimizer folds into one constant."""
    return f"from_json({text(json.dumps(rows, separators=(',', ':')))}, 'array<{element_type}>')"


def weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build a weighted sum expression, omitting terms with zero weight."""
    return (
        "("
        + (
            " + ".join(f"{double(w)} * {term}" for w, term in zip(weights, terms) if w)
            or "0D"
        )
        + ")"
    )
