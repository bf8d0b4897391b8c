"""Schemas for position reports and the other input tables."""

# Columns of every clean ping, as (name, legacy header name, data type).
PING_FIELDS = (
    ("mmsi", "MMSI", "bigint"),
    ("base_date_time", "BaseDateTime", "timestamp_ntz"),
    ("longitude", "LON", "double"),
    ("latitude", "LAT", "double"),
    ("sog", "SOG", "double"),
    ("cog", "COG", "double"),
    ("heading", "Heading", "bigint"),
    ("vessel_type", "VesselType", "bigint"),
    ("status", "Status", "bigint"),
    ("length", "Length", "bigint"),
    ("width", "Width", "bigint"),
    ("draft", "Draft", "double"),
    ("transceiver", "TransceiverClass", "string"),
)
PING_COLUMNS = tuple(name for name, _, _ in PING_FIELDS)
LEGACY_COLUMNS = tuple(legacy_name for _, legacy_name, _ in PING_FIELDS)
POSITION_COLUMNS = (("longitude", "latitude"), ("LON", "LAT"))
# Expected in raw reports but intentionally dropped: traffic analysis does not need vessel identity.
IDENTITY_COLUMNS = ("vessel_name", "imo", "call_sign", "cargo")

PING_SCHEMA = ", ".join(f"{name} {data_type}" for name, _, data_type in PING_FIELDS)
CLEAN_PINGS_SCHEMA = f"region string, date date, {PING_SCHEMA}"

POSITION_REPORTS_SCHEMA = f"{PING_SCHEMA}, file_date date"
RAW_FILES_SCHEMA = "path string, content binary"
HASH_REGISTRY_SCHEMA = "line_no bigint, line string"
CHART_FILES_SCHEMA = "file_id bigint, layer string, geojson string"
TRANSIT_PIXELS_SCHEMA = "px bigint, py bigint, transits double"
VESSEL_TYPES_SCHEMA = "code bigint, label string, category string"
STUDY_REGIONS_SCHEMA = "region string, min_lon double, min_lat double, max_lon double, max_lat double, resolution int"
STUDY_WINDOWS_SCHEMA = "window_name string, seq int, start_date date, end_date date"
