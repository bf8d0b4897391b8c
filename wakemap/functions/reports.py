"""Constants and SQL expressions for position reports: validation, vessel type buckets and navigational status."""

MAX_SOG = 40
# A single report is considered stationary below this speed, in knots.
STATIONARY_SOG = 1
STATUS_UNDER_WAY = 0
STATUS_AT_ANCHOR = 1
STATUS_MOORED = 5

VALID_MMSI = "mmsi BETWEEN 100000000 AND 999999999"
VALID = f"(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND sog BETWEEN 0 AND {MAX_SOG} AND {VALID_MMSI})"
DECLARED_AT_REST = f"status IN ({STATUS_AT_ANCHOR}, {STATUS_MOORED})"
COMMERCIAL_CODE = "vessel_type BETWEEN 70 AND 89"

# Bucket ship-type codes by activity, separating fishing vessels and tugs from other special craft.
WORKING_BUCKET = """CASE
    WHEN vessel_type BETWEEN 70 AND 79 THEN 'cargo'
    WHEN vessel_type BETWEEN 80 AND 89 THEN 'tanker'
    WHEN vessel_type = 30 THEN 'fishing'
    WHEN vessel_type BETWEEN 60 AND 69 THEN 'passenger'
    WHEN vessel_type IN (31, 32, 52) THEN 'tug/tow'
    ELSE 'other/unknown' END"""
