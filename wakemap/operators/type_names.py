"""Enrich rows with the label and category of their ship-type code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakemap.execution import broadcast_if_small, create_local_df
from wakemap.functions import ship_types
from wakemap.functions.literals import text
from wakemap.settings import VesselType

# Lookups up to the size of the AIS code range are inlined in the plan. Larger ones use an equivalent join.
MAX_INLINE_CODES = 256


def with_type_names(
    df: DataFrame,
    vessel_types: Sequence[VesselType],
    unknown: str = text(ship_types.UNKNOWN),
) -> DataFrame:
    """Add ``type_label`` and ``category``. Codes outside the lookup and known code ranges get category ``unknown``."""
    if len(vessel_types) <= MAX_INLINE_CODES:
        label = ship_types.label(vessel_types)
        category = ship_types.category(vessel_types, unknown)
        return df.selectExpr("*", f"{label} AS type_label", f"{category} AS category")
    entries = [(entry.code, entry.label, entry.category) for entry in vessel_types]
    lookup = create_local_df(
        df.sparkSession,
        entries,
        "vessel_type bigint, type_label string, category string",
    )
    joined = df.join(broadcast_if_small(lookup), "vessel_type", "left")
    category = f"nvl(category, {ship_types.category((), unknown)}) AS category"
    return joined.selectExpr(*df.columns, "type_label", category)
