"""Dictionary-encode multiple low-cardinality columns into a single integer key."""

import math
from collections.abc import Mapping, Sequence

from wakemap.functions.literals import is_in, text, texts

# Above this cardinality, looking up a string costs more than hashing it.
_MAX_NAMES = 32


class Codebook:
    """Packs columns with a known domain (strings or ``range(n)``) into a single integer.

    Grouping by one integer instead of several strings roughly halves the runtime of a large aggregation.
    Nulls get their own code, and a string outside the domain fails the query.
    """

    def __init__(self, columns: Sequence[str], domains: Mapping[str, Sequence]) -> None:
        selected_domains = {
            column: domains[column] for column in columns if column in domains
        }
        self._values = {
            c: values
            for c, values in selected_domains.items()
            if isinstance(values, range) or len(values) <= _MAX_NAMES
        }
        self._only_checked = {
            column: names
            for column, names in selected_domains.items()
            if column not in self._values
        }
        self.others = [column for column in columns if column not in self._values]

    def _weights(self) -> list[int]:
        cardinalities = [len(values) + 1 for values in self._values.values()]
        return [math.prod(cardinalities[:i]) for i in range(len(cardinalities))]

    def pack(self) -> str:
        """Return a SQL expression that encodes a row's values as one integer."""
        terms = [
            f"if(NOT {is_in(c, names)}, {_unknown_value_error(c)}, 0L)"
            for c, names in self._only_checked.items()
        ]
        for weight, (column, values) in zip(self._weights(), self._values.items()):
            if isinstance(values, range):
                index_expr = f"nvl({column} + 1, 0)"
            else:
                when_clauses = " ".join(
                    f"WHEN {column} = {text(name)} THEN {k}"
                    for k, name in enumerate(values, 1)
                )
                index_expr = f"CASE {when_clauses} WHEN {column} IS NULL THEN 0 ELSE {_unknown_value_error(column)} END"
            terms.append(f"{weight}L * {index_expr}")
        return f"nvl({' + '.join(terms) or '0L'}, 0L)"

    def unpack(self, code: str) -> list[str]:
        """Return select expressions that decode ``code`` into the original columns."""
        select_exprs = []
        for weight, (column, values) in zip(self._weights(), self._values.items()):
            index_expr = f"{code} DIV {weight} % {len(values) + 1} - 1"
            value_expr = (
                f"nullif({index_expr}, -1L)"
                if isinstance(values, range)
                else f"get({texts(values)}, int({index_expr}))"
            )
            select_exprs.append(f"{value_expr} AS {column}")
        return select_exprs


def _unknown_value_error(column: str) -> str:
    return f"raise_error(concat('{column} is not in the study: ', {column}))"
