"""DuckDB SQL reference implementations of the queries, used by the tests and not optimized for scale.

Each file contains one ``SELECT``, which can reference the input tables and any other file by name.
"""

import re
from functools import cache
from importlib import resources
from itertools import product

from wakemap.functions import icosahedron


def _values(rows: list[tuple], columns: str) -> str:
    return f"SELECT * FROM (VALUES {', '.join(map(repr, rows))}) AS t({columns})"


@cache
def definitions() -> dict[str, str]:
    """Return all SQL statements by name, including the H3 face and base cell lookup tables."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    lattice = product(range(len(icosahedron.FACES)), range(-2, 3), range(-2, 3))
    base_cells = [
        (face, i, j, *icosahedron.base_cell_at(face, icosahedron.lattice_point(i, j)))
        for face, i, j in lattice
    ]
    faces = [
        (face, *map(repr, angles)) for face, angles in enumerate(icosahedron.FACES)
    ]
    return {file.name.removesuffix(".sql"): file.read_text() for file in files} | {
        "h3_faces": _values(faces, "face, lat, lon, azimuth"),
        "h3_base_cells": _values(base_cells, "face, i, j, base, turns"),
    }


def with_ctes(query: str) -> str:
    """Return ``query`` with its direct and transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_text):
            if name in definitions() and name not in dependencies:
                collect_dependencies(definitions()[name])
                dependencies[name] = definitions()[name]

    collect_dependencies(query)
    ctes = [
        f"{name} AS (\n{sql_text})"
        for name, sql_text in (dependencies | {"answer": query}).items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"


def statement(name: str) -> str:
    """Return the named query as a self-contained SQL statement."""
    return with_ctes(definitions()[name])
