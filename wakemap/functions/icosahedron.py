"""H3 grid geometry, used to build small lookup tables for SQL expressions.

H3 defines a hexagonal lattice on the gnomonic projection of each icosahedron face. Points in a face
plane are represented as complex numbers, in units of the resolution 0 cell spacing: the face centre
is 0, its vertices are at distance 2 and its edges at distance 1. Only the icosahedron orientation
and the home faces are H3 conventions; every other table is derived from the geometry.
"""

import cmath
import math
from functools import cache

import numpy as np

# Orientation of the H3 faces, in radians: latitude and longitude of the centre, and the azimuth
# from the centre to the face's first vertex.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# Home face of each of the 122 H3 base cells, in order. A cell's digits are relative to that face's axes.
HOME_FACES = tuple(int(face) for face in """
     1  2  1  2  0  1  1  2  0  2  1  1  3  3 11  4  0  6  0  2
     7  2  0  6 10  6  3 11  4  3  0  4  5  0  7 11  7 10 12  6
     7  4  3  3  4  6 11  8  5 14  5 12 10  4 12  7 11 10 13 10
    11  9  8  6  8  9 14  5 16  8  5 12  7 12 10  9 13 16 15 15
    16 14 13  5  8 14  9 14 17 12 16 17 15 16  9 15 13  8 13 17
    19 14 19 17 13 17 16  9 15 15 18 18 19 17 19 18 18 19 19 18
    19 18
    """.split())

# The H3 digit of a step at 0, 60, ... 300 degrees from a face's first axis. Digit 0 is the centre child.
DIGITS = (4, 6, 2, 3, 1, 5)
# The digits of a pentagon's five sectors, counter-clockwise from the one on its home face.
PENTAGON_DIGITS = (3, 5, 4, 6, 2)

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
# Spacing of resolution 0 cells on a plane tangent to the unit sphere.
RES0_UNIT_LENGTH = 2 - GOLDEN_RATIO
# Odd (Class III) resolutions are rotated counter-clockwise by this angle.
CLASS_III_ROTATION_RAD = math.asin(math.sqrt(3 / 28))


def direction(index: float) -> complex:
    """Return the unit vector at ``index * 60`` degrees counter-clockwise from the first axis."""
    return cmath.rect(1, index * math.pi / 3)


def cell_step(resolution: int) -> complex:
    """Return the offset from a cell to its neighbour in direction 0."""
    return cmath.rect(7 ** (-resolution / 2), CLASS_III_ROTATION_RAD * (resolution % 2))


@cache
def face_frames() -> np.ndarray:
    """Return an orthonormal basis for each face: its centre vector, x axis and y axis."""
    frames = []
    for lat, lon, azimuth in FACES:
        centre = np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        east = np.array([-math.sin(lon), math.cos(lon), 0.0])
        x_axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
        frames.append([centre, x_axis, np.cross(centre, x_axis)])
    return np.array(frames)


def _face_to_sphere(face: int, point: complex) -> np.ndarray:
    vector = (
        np.array([1, RES0_UNIT_LENGTH * point.real, RES0_UNIT_LENGTH * point.imag])
        @ face_frames()[face]
    )
    return vector / np.linalg.norm(vector)


def _sphere_to_face(face: int, vector: np.ndarray) -> complex:
    height, x, y = face_frames()[face] @ vector
    return complex(x, y) / float(height * RES0_UNIT_LENGTH)


def _nearest_face(vector: np.ndarray) -> int:
    return int(np.argmax(face_frames()[:, 0] @ vector))


def _direction_index(step: complex) -> int:
    return round(cmath.phase(step) * 3 / math.pi) % 6


@cache
def mirror_axes() -> np.ndarray:
    """Return three axes along which the icosahedron has reflection symmetry.

    In this basis, :data:`OCTANT_CENTRES` gives the face centres of the first octant.
    """
    z_axis = _face_to_sphere(0, direction(3))
    y_axis = face_frames()[0, 0] - (face_frames()[0, 0] @ z_axis) * z_axis
    y_axis /= np.linalg.norm(y_axis)
    return np.array([np.cross(y_axis, z_axis), y_axis, z_axis])


OCTANT_CENTRES = (
    (1.0, 1.0, 1.0),
    (0.0, 1 / GOLDEN_RATIO, GOLDEN_RATIO),
    (1 / GOLDEN_RATIO, GOLDEN_RATIO, 0.0),
    (GOLDEN_RATIO, 0.0, 1 / GOLDEN_RATIO),
)


def octant_faces(octant: int) -> list[int]:
    """Return the faces at :data:`OCTANT_CENTRES`, reflected along each axis whose bit is set in ``octant``."""
    signs = np.array([-1 if octant >> axis & 1 else 1 for axis in range(3)])
    return [
        _nearest_face((signs * centre) @ mirror_axes()) for centre in OCTANT_CENTRES
    ]


@cache
def hinge(face: int, edge: int) -> tuple[int, complex, complex]:
    """Return the adjacent face across an edge, and the rotation and translation into its coordinates.

    A point maps to ``rotation * point + translation``. Edges 0, 1 and 2 lie in directions 1, 3 and 5 from the centre.
    """
    midpoint = direction(2 * edge + 1)
    adjacent_face = _nearest_face(_face_to_sphere(face, 1.5 * midpoint))
    adjacent_midpoint = direction(
        _direction_index(
            _sphere_to_face(adjacent_face, _face_to_sphere(face, midpoint))
        )
    )
    return adjacent_face, -adjacent_midpoint / midpoint, 2 * adjacent_midpoint


def _distance_past_edge(point: complex) -> tuple[float, int]:
    """Return the signed distance to the nearest edge (negative inside the face) and that edge's index."""
    return max(((point / direction(2 * edge + 1)).real - 1, edge) for edge in range(3))


def lattice_point(i: int, j: int) -> complex:
    """Return the point ``i`` steps in direction 0 and ``j`` steps in direction 2 from the face centre."""
    return i + j * direction(2)


def lattice_coordinates(point: complex) -> tuple[int, int]:
    """Invert :func:`lattice_point`, rounding to the nearest integer coordinates."""
    skew = point.imag / math.sqrt(3)
    return round(point.real + skew), round(2 * skew)


def base_ancestor_and_digits(i: int, j: int, resolution: int) -> tuple[int, int, int]:
    """Return the coordinates of a cell's resolution 0 ancestor and the octal digits of the path to the cell."""
    digits = 0
    for level in range(resolution, 0, -1):
        parent_scale = cell_step(level - 1) / cell_step(level)
        child = lattice_point(i, j)
        i, j = lattice_coordinates(child / parent_scale)
        step = child - lattice_point(i, j) * parent_scale
        if abs(step) > 0.5:
            digits |= DIGITS[_direction_index(step)] << 3 * (resolution - level)
    return i, j, digits


@cache
def _base_centres() -> np.ndarray:
    """Return the base cell centres in H3 order, from north to south."""
    points = [
        0j,
        *(direction(k) for k in range(6)),
        *(2 * direction(k) for k in (0, 2, 4)),
    ]
    vectors = sorted(
        (_face_to_sphere(face, p) for face in range(len(FACES)) for p in points),
        key=lambda v: -v[2],
    )
    is_duplicate = np.linalg.norm(np.diff(vectors, axis=0, prepend=0), axis=1) < 1e-9
    return np.array(vectors)[~is_duplicate]


@cache
def base_cell_places(base: int) -> tuple[tuple[int, complex], ...]:
    """Return a base cell's ``(face, point)`` pairs: the home face, or a pentagon's five faces counter-clockwise."""
    face = HOME_FACES[base]
    locations = [(face, _sphere_to_face(face, _base_centres()[base]))]
    while abs(locations[0][1]) > 1.5 and len(locations) < 5:
        face, vertex = locations[-1]
        adjacent_face, rotation, translation = hinge(
            face, (_direction_index(vertex) // 2 - 1) % 3
        )
        locations.append((adjacent_face, rotation * vertex + translation))
    return tuple(locations)


def inward_direction(vertex: complex) -> int:
    """Return the direction index from a face's vertex to its centre."""
    return _direction_index(-vertex)


def base_cell_at(face: int, point: complex) -> tuple[int, list[int]]:
    """Return the base cell at a lattice point and the 60-degree rotations from this face's digits to the cell's.

    A hexagon has a single rotation count. A pentagon is missing a sector, so it has one per leading digit.
    """
    distance, edge = _distance_past_edge(point)
    adjacent_face, rotation, translation = hinge(face, edge)
    centre = (
        _face_to_sphere(adjacent_face, rotation * point + translation)
        if distance > 1e-9
        else _face_to_sphere(face, point)
    )
    base = int(np.argmax(_base_centres() @ centre))
    faces = [location[0] for location in base_cell_places(base)]
    if len(faces) == 1:
        return base, [0 if face in faces else _direction_index(rotation)]
    if face not in faces:
        return base, [0]
    rotations = [0]
    for leading_digit in range(1, 7):
        digit_direction = DIGITS.index(leading_digit)
        sector = (
            faces.index(face) + (digit_direction - inward_direction(point) + 3) % 6 - 3
        )
        rotations.append(
            (DIGITS.index(PENTAGON_DIGITS[sector % 5]) - digit_direction) % 6
        )
    return base, rotations
