"""Map ship-type codes to labels and categories. The lookup comes from settings, so it is inlined in the query plan."""

from collections.abc import Sequence

from wakemap.functions.literals import is_in, table, text
from wakemap.settings import VesselType

NOT_AVAILABLE = "Not available"
UNKNOWN = "Unknown"
COMMERCIAL_CATEGORIES = ("cargo", "tanker")
COMMERCIAL_CATEGORY = is_in("lower(category)", COMMERCIAL_CATEGORIES)

# Default category for each range of AIS ship-type codes: (first code, last code, name).
CATEGORY_BLOCKS = (
    (1, 19, "Reserved"),
    (20, 29, "WIG"),
    (30, 39, "Special craft"),
    (40, 49, "High-speed craft"),
    (50, 59, "Special craft"),
    (60, 69, "Passenger"),
    (70, 79, "Cargo"),
    (80, 89, "Tanker"),
    (90, 99, "Other"),
)


def _categories_by_code(vessel_types: Sequence[VesselType]) -> dict[int, str]:
    defaults = {
        code: name
        for first, last, name in CATEGORY_BLOCKS
        for code in range(first, last + 1)
    }
    return defaults | {entry.code: entry.category for entry in vessel_types}


def _lookup_type_name(names: dict[int, str]) -> str:
    """Look up the name for ``vessel_type``, or null if unmapped. Codes in the AIS range use an array lookup."""
    dense_names = [
        names.get(code) for code in range(min(max(names, default=0), 255) + 1)
    ]
    map_entries = ", ".join(
        f"{code}L, {text(name)}"
        for code, name in names.items()
        if code not in range(len(dense_names))
    )
    return f"""if(vessel_type >= 0 AND vessel_type < {len(dense_names)},
        {table(dense_names, "string")}[int(vessel_type)], {f"map({map_entries})[vessel_type]" if map_entries else "NULL"})"""


def label(vessel_types: Sequence[VesselType]) -> str:
    """Return the label for ``vessel_type``, or null if the code is missing or not configured."""
    return _lookup_type_name({entry.code: entry.label for entry in vessel_types})


def category(
    vessel_types: Sequence[VesselType], fallback_expr: str = text(UNKNOWN)
) -> str:
    """Return the configured category for ``vessel_type``, else its code range's default, else ``fallback_expr``."""
    return f"if(vessel_type IS NULL, {text(NOT_AVAILABLE)}, coalesce({_lookup_type_name(_categories_by_code(vessel_types))}, {fallback_expr}))"


def category_names(vessel_types: Sequence[VesselType]) -> list[str]:
    """Return all possible values of :func:`category`."""
    return sorted({*_categories_by_code(vessel_types).values(), NOT_AVAILABLE, UNKNOWN})


def is_commercial(vessel_types: Sequence[VesselType]) -> str:
    """Build a predicate for commercial ``vessel_type`` codes that can be pushed down to a Parquet scan."""
    codes = [
        str(code)
        for code, name in _categories_by_code(vessel_types).items()
        if name.lower() in COMMERCIAL_CATEGORIES
    ]
    return f"vessel_type IN ({', '.join(codes)})" if codes else "false"
