"""Convert coordinates to H3 cell ids using SQL arithmetic that stays in whole-stage code generation.

Each position is projected onto the nearest icosahedron face and snapped to that face's hexagonal
lattice. Traversing the hierarchy up to resolution 0 yields one digit per level and a base cell. The
digits are then rotated into the base cell's coordinate system. Each step is a separate projection
with aliased results, which keeps the query plan small.
"""

import math
from functools import cache
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from wakemap.functions import icosahedron
from wakemap.functions.cells import (
    BASE_SHIFT,
    CELL_MODE,
    MAX_RESOLUTION,
    RESOLUTION_SHIFT,
    unused_digits_mask,
)
from wakemap.functions.literals import double, table, weighted_sum

# Traverse four levels at a time: together they scale the lattice by 49 with no net rotation.
_STRIDE = 4
_STRIDE_SCALE = 49
# Resolution 0 lattice coordinates lie in -2..2; this offset keeps them positive at every level.
_OFFSET = 2


class _ProjectionStep(NamedTuple):
    """Select expressions for the intermediate columns produced by one step.

    A fenced step is wrapped in a single-row generator that acts as an optimization barrier. Spark
    starts a new Java method there, keeping each method under the JVM's 8,000-byte JIT limit. It also
    blocks predicate pushdown, which would inline the steps into one exponentially large expression.
    """

    columns: list[str]
    fenced: bool = False

    def expressions(self) -> list[str]:
        return (
            [f"inline(array(struct({', '.join(self.columns)})))"]
            if self.fenced
            else self.columns
        )


def with_cell(
    df: DataFrame,
    resolution: int | str,
    *,
    finest: int = MAX_RESOLUTION,
    latitude: str = "latitude",
    longitude: str = "longitude",
    name: str = "cell",
) -> DataFrame:
    """Add the 64-bit H3 id of each row's position, or null if either coordinate is null.

    ``resolution`` is an integer, or a SQL expression if it varies by row. With an expression, set
    ``finest`` to the highest resolution in the data to avoid computing unused levels.
    """
    if isinstance(resolution, int):
        finest = resolution
    if not 0 <= finest <= MAX_RESOLUTION:
        raise ValueError(f"resolution {finest} is outside 0..{MAX_RESOLUTION}")
    strides = max(1, math.ceil(finest / _STRIDE))
    passthrough_cols = [f"`{column}`" for column in df.columns if column != name]
    half_angle_tangents = [
        f"tan(nvl({degrees}, 0D) * {double(math.pi / 360)}) AS {alias}"
        for degrees, alias in ((latitude, "_s"), (longitude, "_t"))
    ]

    staged_df = df.selectExpr(
        *passthrough_cols,
        *_ProjectionStep(
            [f"nvl({resolution}, 0) AS _res", *half_angle_tangents], fenced=True
        ).expressions(),
    )
    for step in (
        *_snap_to_lattice(),
        *_ascend_to_base_cell(strides),
        *_rotate_to_base_cell(),
    ):
        staged_df = staged_df.selectExpr(*passthrough_cols, "_res", *step.expressions())
    header = f"{CELL_MODE}L | shiftleft(bigint(_res), {RESOLUTION_SHIFT}) | shiftleft(_base, {BASE_SHIFT})"
    has_null_input = f"{latitude} + {longitude} + {resolution} IS NULL"
    cell_expr = f"if({has_null_input}, NULL, {header} | _digits | {unused_digits_mask('_res')}) AS `{name}`"
    return staged_df.selectExpr(
        *passthrough_cols, *_ProjectionStep([cell_expr], fenced=True).expressions()
    )


@cache
def _snap_to_lattice() -> list[_ProjectionStep]:
    """Build the steps that compute ``_face`` and integer lattice coordinates ``_i``, ``_j`` at ``_res``.

    ``_s`` and ``_t`` are the half-angle tangents of latitude and longitude. They give a direction
    vector from the Earth's centre, left unnormalised because the projection does not need unit length.
    """
    axes = icosahedron.mirror_axes()
    direction = (
        "((1 - _s * _s) * (1 - _t * _t))",
        "((1 - _s * _s) * 2 * _t)",
        "(2 * _s * (1 + _t * _t))",
    )

    # Reflecting a position into the first octant reduces the candidate faces from twenty to four.
    dot_products = [
        weighted_sum(c, ("abs(_x)", "abs(_y)", "abs(_z)"))
        for c in icosahedron.OCTANT_CENTRES
    ]
    when_clauses = " ".join(
        f"WHEN {value} THEN {k}" for k, value in enumerate(dot_products[:-1])
    )
    nearest_face = f"CASE greatest({', '.join(dot_products)}) {when_clauses} ELSE 3 END"
    frame_index = (
        f"if(_x < 0, 4, 0) | if(_y < 0, 8, 0) | if(_z < 0, 16, 0) | {nearest_face}"
    )

    fields = ["face", *(vector + axis for vector in "nij" for axis in "xyz")]
    frames = []
    for octant in range(8):
        for face in icosahedron.octant_faces(octant):
            centre, x_axis, y_axis = icosahedron.face_frames()[face] @ axes.T
            skew = y_axis / math.sqrt(3)
            frames.append(
                dict(
                    zip(
                        fields,
                        [
                            face,
                            *(centre * icosahedron.RES0_UNIT_LENGTH),
                            *(x_axis + skew),
                            *(2 * skew),
                        ],
                    )
                )
            )
    frame_type = f"struct<{','.join(f'{field}:double' for field in fields)}>"

    scales = table([7 ** (level // 2) for level in range(MAX_RESOLUTION + 1)], "double")
    i, j, n = (
        f"(_frame.{v}x * _x + _frame.{v}y * _y + _frame.{v}z * _z)" for v in "ijn"
    )
    parity = "(_res & 1)"
    scale = f"({scales}[_res] / {n})"

    def snap_coordinate(coord: str, other_coord: str) -> str:
        return f"rint((double(floor(2 * {coord} - {other_coord})) + floor(_i + _j) + 1) * {double(1 / 3)}) AS {coord}"

    return [
        _ProjectionStep(
            [
                f"{weighted_sum(axis, direction)} AS _{name}"
                for name, axis in zip("xyz", axes)
            ]
        ),
        _ProjectionStep(
            ["_x", "_y", "_z", f"{table(frames, frame_type)}[{frame_index}] AS _frame"]
        ),
        _ProjectionStep(
            [
                "_frame.face AS _face",
                f"nvl(({i} + {parity} * ({i} + {j})) * {scale}, 0D) AS _i",
                f"nvl(({j} + {parity} * (2 * {j} - {i})) * {scale}, 0D) AS _j",
            ]
        ),
        _ProjectionStep(
            ["_face", snap_coordinate("_i", "_j"), snap_coordinate("_j", "_i")],
            fenced=True,
        ),
    ]


@cache
def _ascend_to_base_cell(strides: int) -> list[_ProjectionStep]:
    """Build the steps that map lattice coordinates at ``_res`` to ``_digits`` and base cell entry ``_place``.

    All rows start at the same level, with coarser cells represented by their centre descendant.
    The coordinates modulo 49 determine the next four digits and the carry into each quotient.
    The digits and both carries are bit-packed into ``_climbed``.
    """
    stride_lookup = []
    for i, j in product(range(_STRIDE_SCALE), repeat=2):
        carry_i, carry_j, digits = icosahedron.base_ancestor_and_digits(i, j, _STRIDE)
        stride_lookup.append(digits << 4 | (carry_i + 1) << 2 | (carry_j + 1))

    start_level = _STRIDE * strides
    scale_factors = [
        icosahedron.cell_step(level) / icosahedron.cell_step(start_level)
        for level in range(start_level + 1)
    ]
    a, b = (
        f"{table(component, 'double')}[_res]"
        for component in zip(*map(icosahedron.lattice_coordinates, scale_factors))
    )
    offset = _OFFSET * _STRIDE_SCALE**strides
    i = f"floor({a} * _i - {b} * _j + {offset})"
    j = f"floor({a} * _j + {b} * (_i - _j) + {offset})"
    digits = "0L"

    steps = []
    for level in range(start_level, 0, -_STRIDE):
        remainder_index = (
            f"int({i} % {_STRIDE_SCALE} * {_STRIDE_SCALE} + {j} % {_STRIDE_SCALE})"
        )
        packed_expr = (
            f"nvl({table(stride_lookup, 'bigint')}[{remainder_index}], 0L) AS _climbed"
        )
        steps.append(
            _ProjectionStep(
                [
                    "_face",
                    f"nvl({i}, 0L) AS _i",
                    f"nvl({j}, 0L) AS _j",
                    f"{digits} AS _digits",
                    packed_expr,
                ]
            )
        )
        i = f"(_i DIV {_STRIDE_SCALE} + (shiftright(_climbed, 2) & 3) - 1)"
        j = f"(_j DIV {_STRIDE_SCALE} + (_climbed & 3) - 1)"
        digits = f"_digits | shiftright(shiftleft(shiftright(_climbed, 4), {3 * (16 - level)}), 3)"

    coord_range = range(-_OFFSET, _OFFSET + 1)
    base_cells = [
        icosahedron.base_cell_at(face, icosahedron.lattice_point(*point))
        for face in range(len(icosahedron.FACES))
        for point in product(coord_range, repeat=2)
    ]
    lookup_index = f"int((_face * {len(coord_range)} + {i}) * {len(coord_range)} + {j})"
    base_cell_lookup = table(
        [[base, *rotations] for base, rotations in base_cells], "array<int>"
    )
    return [
        *steps,
        _ProjectionStep(
            [f"{digits} AS _digits", f"{base_cell_lookup}[{lookup_index}] AS _place"],
            fenced=True,
        ),
    ]


def _rotate_to_base_cell() -> list[_ProjectionStep]:
    """Build the steps that extract ``_base`` from ``_place`` and rotate ``_digits`` to the base cell's axes.

    A digit's three bits represent three axes 120 degrees apart, so all digits can be rotated at once.
    Flipping the bits of nonzero digits rotates by 180 degrees; a circular bit shift rotates by 120.
    """
    rotations = (
        "_place[if(size(_place) = 2, 1, 1 + int(left(conv(_digits, 10, 8), 1)))]"
    )
    low_bit_mask = int("1" * MAX_RESOLUTION, 8)
    flipped = f"_digits ^ 7 * ((_digits | shiftright(_digits, 1) | shiftright(_digits, 2)) & {low_bit_mask}L)"
    rotated = f"""CASE _turns % 3
        WHEN 1 THEN (shiftleft(_digits, 1) & {6 * low_bit_mask}L) | (shiftright(_digits, 2) & {low_bit_mask}L)
        WHEN 2 THEN (shiftright(_digits, 1) & {3 * low_bit_mask}L) | (shiftleft(_digits, 2) & {4 * low_bit_mask}L)
        ELSE _digits END"""
    return [
        _ProjectionStep(
            [
                "_place",
                f"{rotations} AS _turns",
                f"if({rotations} & 1 = 1, {flipped}, _digits) AS _digits",
            ]
        ),
        _ProjectionStep(["bigint(_place[0]) AS _base", f"{rotated} AS _digits"]),
    ]
