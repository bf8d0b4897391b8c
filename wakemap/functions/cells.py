"""Decode H3 cell ids into resolution, ancestors, centre, boundary and neighbour centres.

Every function takes and returns Spark SQL strings. The geometry functions chain higher-order array functions,
binding intermediate results to lambda variables; they are intended for aggregated grids, not individual pings.
"""

import cmath
import math
from functools import cache

from wakemap.functions import icosahedron
from wakemap.functions.literals import double, table, weighted_sum

MAX_RESOLUTION = 15

# H3 id bit layout: a mode bit, 4 resolution bits, 7 base cell bits and 15 octal digits.
CELL_MODE = 1 << 59
RESOLUTION_SHIFT = 52
BASE_SHIFT = 45

_SIXTY_DEGREES_RAD = double(math.pi / 3)
# Well below the smallest nonzero distance from a vertex to a face edge, and well above floating-point error.
_EDGE_TOLERANCE = double(1e-11)


def hex_id(cell: str) -> str:
    """Format the cell id as lowercase hex, as expected by maps and other H3 tools."""
    return f"lower(hex({cell}))"


def resolution(cell: str) -> str:
    """Extract the resolution from the cell id."""
    return f"int(shiftright({cell}, {RESOLUTION_SHIFT}) & 15)"


def digits(cell: str) -> str:
    """Extract the used index digits as one integer, unique within a base cell and resolution."""
    return f"shiftright({cell} & {(1 << BASE_SHIFT) - 1}L, {BASE_SHIFT} - 3 * {resolution(cell)})"


def unused_digits_mask(res: str) -> str:
    """Return the bitmask of digits finer than ``res``. An id at that resolution has all these bits set."""
    return f"shiftright({(1 << BASE_SHIFT) - 1}L, 3 * {res})"


def parent(cell: str, res: int) -> str:
    """Return the ancestor at resolution ``res`` in the H3 hierarchy, or the cell itself if it is no finer."""
    with_parent_res = (
        f"{cell} & {~(15 << RESOLUTION_SHIFT)}L | {res << RESOLUTION_SHIFT}L"
    )
    return f"if({resolution(cell)} <= {res}, {cell}, {with_parent_res} | {unused_digits_mask(str(res))})"


def centre(cell: str) -> str:
    """Return the cell centre as ``struct<lon, lat>`` in degrees."""
    return f"{_to_lon_lat(_centre_face_coords(cell))}[0]"


def boundary(cell: str) -> str:
    """Return the cell's vertices in counter-clockwise order as an open ring ``array<struct<lon, lat>>``.

    A cell edge bends where it crosses from one icosahedron face to the next, which adds a
    distortion vertex.
    """
    circumradius = f"{_spacing(cell)} * {double(1 / math.sqrt(3))}"
    endpoints = f"""transform({_sides(cell)}, s -> struct(s.face AS face,
        s.x + {circumradius} * cos(s.angle - {_SIXTY_DEGREES_RAD} / 2) AS x, s.y + {circumradius} * sin(s.angle - {_SIXTY_DEGREES_RAD} / 2) AS y,
        s.x + {circumradius} * cos(s.angle + {_SIXTY_DEGREES_RAD} / 2) AS x2, s.y + {circumradius} * sin(s.angle + {_SIXTY_DEGREES_RAD} / 2) AS y2))"""
    crossing_fractions = f"""array_compact(zip_with({_distances_past_edges("s.x", "s.y")}, {_distances_past_edges("s.x2", "s.y2")},
        (a, b) -> if(least(a, b) < -{_EDGE_TOLERANCE} AND greatest(a, b) > {_EDGE_TOLERANCE}, a / (a - b), NULL)))"""
    vertices = f"""flatten(transform({endpoints}, s -> transform(concat(array(0D), {crossing_fractions}),
        t -> struct(s.face AS face, s.x + t * (s.x2 - s.x) AS x, s.y + t * (s.y2 - s.y) AS y))))"""
    return _to_lon_lat(_move_to_adjacent_faces(vertices))


def neighbour_centres(cell: str) -> str:
    """Return the centres of the six adjacent cells (five for a pentagon)."""
    neighbour_coords = f"""transform({_sides(cell)}, s -> struct(s.face AS face,
        s.x + {_spacing(cell)} * cos(s.angle) AS x, s.y + {_spacing(cell)} * sin(s.angle) AS y))"""
    return _to_lon_lat(_move_to_adjacent_faces(neighbour_coords))


def _base_cell(cell: str) -> str:
    return f"int(shiftright({cell}, {BASE_SHIFT}) & 127)"


def _spacing(cell: str) -> str:
    return f"pow(7D, -0.5D * {resolution(cell)})"


@cache
def _places() -> str:
    """Build a lookup of each base cell's position and sector direction on every face where it has a sector."""
    positions = []
    for base_cell in range(len(icosahedron.HOME_FACES)):
        positions.append([])
        for sector, (face, point) in enumerate(icosahedron.base_cell_places(base_cell)):
            i, j = icosahedron.lattice_coordinates(point)
            heading = icosahedron.inward_direction(point) if sector else 3
            rotation = heading - icosahedron.DIGITS.index(
                icosahedron.PENTAGON_DIGITS[sector]
            )
            positions[-1].append(
                {"face": face, "i": i, "j": j, "heading": heading, "turn": rotation}
            )
    return table(positions, "array<struct<face:int,i:int,j:int,heading:int,turn:int>>")


def _centre_face_coords(cell: str) -> str:
    """Return the centre (base cell plus one offset per digit) as a one-element ``array<struct<face, x, y>>``."""
    sectors = table(
        [icosahedron.PENTAGON_DIGITS.index(d) if d > 1 else 0 for d in range(7)], "int"
    )
    sector = f"if(size(p) = 1, 0, {sectors}[int(left(conv({digits(cell)}, 10, 8), 1))])"
    base_position = (
        f"transform(array({_places()}[{_base_cell(cell)}]), p -> p[{sector}])"
    )

    headings = table(
        [icosahedron.DIGITS.index(d) if d else None for d in range(7)], "int"
    )
    heading = f"{headings}[int(shiftright({cell}, {BASE_SHIFT} - 3 * level) & 7)]"
    angle = f"({heading} + p.turn) * {_SIXTY_DEGREES_RAD} + level % 2 * {double(icosahedron.CLASS_III_ROTATION_RAD)}"
    length = "pow(7D, -0.5D * level)"
    return _move_to_adjacent_faces(
        f"""transform({base_position}, p -> aggregate(
        slice(sequence(1, {MAX_RESOLUTION}), 1, {resolution(cell)}),
        struct(p.face AS face, p.i - 0.5D * p.j AS x, {double(math.sqrt(3) / 2)} * p.j AS y),
        (c, level) -> struct(c.face AS face,
            c.x + nvl({length} * cos({angle}), 0D) AS x, c.y + nvl({length} * sin({angle}), 0D) AS y)))"""
    )


def _sides(cell: str) -> str:
    """For each edge, counter-clockwise, return the cell centre on a face and the angle to the edge midpoint."""
    rotation = f"{resolution(cell)} % 2 * {double(icosahedron.CLASS_III_ROTATION_RAD)}"
    base_positions = f"{_places()}[{_base_cell(cell)}]"
    return f"""if({digits(cell)} = 0 AND size({base_positions}) = 5,
        transform({base_positions}, p -> struct(p.face AS face, p.i - 0.5D * p.j AS x,
            {double(math.sqrt(3) / 2)} * p.j AS y, p.heading * {_SIXTY_DEGREES_RAD} + {rotation} AS angle)),
        transform(array_repeat({_centre_face_coords(cell)}[0], 6),
            (c, k) -> struct(c.face AS face, c.x AS x, c.y AS y, k * {_SIXTY_DEGREES_RAD} + {rotation} AS angle)))"""


def _distances_past_edges(x: str, y: str) -> str:
    """Return the signed distance from a point to each of its face's three edges (positive outside)."""
    normals = (icosahedron.direction(2 * edge + 1) for edge in range(3))
    return (
        "array("
        + ", ".join(f"{weighted_sum((n.real, n.imag), (x, y))} - 1" for n in normals)
        + ")"
    )


@cache
def _adjacent_face_transforms() -> str:
    transforms = [
        [
            {
                "face": adjacent_face,
                "turn": round(cmath.phase(rotation) * 3 / math.pi),
                "x": translation.real,
                "y": translation.imag,
            }
            for adjacent_face, rotation, translation in (
                icosahedron.hinge(face, edge) for edge in range(3)
            )
        ]
        for face in range(len(icosahedron.FACES))
    ]
    return table(transforms, "array<struct<face:int,turn:int,x:double,y:double>>")


def _move_to_adjacent_faces(points: str) -> str:
    """Transform points that lie outside their face into the adjacent face's coordinates."""
    with_distances = f"transform({points}, p -> struct(p AS p, {_distances_past_edges('p.x', 'p.y')} AS beyond))"
    face_transform = f"{_adjacent_face_transforms()}[m.p.face][int(array_position(m.beyond, array_max(m.beyond))) - 1]"
    return f"""transform({with_distances}, m -> if(array_max(m.beyond) <= {_EDGE_TOLERANCE}, m.p,
        transform(array({face_transform}), h -> struct(h.face AS face,
            m.p.x * cos(h.turn * {_SIXTY_DEGREES_RAD}) - m.p.y * sin(h.turn * {_SIXTY_DEGREES_RAD}) + h.x AS x,
            m.p.x * sin(h.turn * {_SIXTY_DEGREES_RAD}) + m.p.y * cos(h.turn * {_SIXTY_DEGREES_RAD}) + h.y AS y))[0]))"""


def _to_lon_lat(points: str) -> str:
    """Convert points from face coordinates to longitude and latitude."""
    weights = icosahedron.face_frames().transpose(0, 2, 1) * (
        1,
        icosahedron.RES0_UNIT_LENGTH,
        icosahedron.RES0_UNIT_LENGTH,
    )
    frames = table(weights.tolist(), "array<array<double>>")
    vector = f"transform({frames}[p.face], w -> w[0] + w[1] * p.x + w[2] * p.y)"
    return f"""transform(transform({points}, p -> {vector}),
        v -> struct(degrees(atan2(v[1], v[0])) AS lon, degrees(atan2(v[2], hypot(v[0], v[1]))) AS lat))"""
