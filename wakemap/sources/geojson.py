"""Read GeoJSON FeatureCollections into feature rows, and write feature rows as GeoJSON."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakemap.execution import create_local_df, union
from wakemap.functions.literals import text
from wakemap.sources.folders import Folder
from wakemap.sources.schemas import CHART_FILES_SCHEMA

log = logging.getLogger(__name__)

# Nesting depth of the coordinates array for each geometry type.
_COORDINATE_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_OPENING = '{"type":"FeatureCollection","features":['
_CLOSING = "]}"
_FEATURE_PREFIX = '{"type":"Feature",'


def read_layers(spark: SparkSession, layers: Iterable[tuple[str, str]]) -> DataFrame:
    """Read :func:`features` from the GeoJSON file or directory at each ``(layer, path)``, skipping missing paths.

    ``file_id`` is a hash of the file path.
    """
    document_dfs = [create_local_df(spark, [], CHART_FILES_SCHEMA)]
    for layer, path in layers:
        if Folder(spark, path).exists():
            columns = (
                "xxhash64(_metadata.file_path) AS file_id",
                f"{text(layer)} AS layer",
                "value AS geojson",
            )
            document_dfs.append(
                spark.read.text(path, wholetext=True).selectExpr(*columns)
            )
        else:
            log.warning(
                "going on without the %s chart at %s, which is not there", layer, path
            )
    return features(union(*document_dfs))


def features(documents_df: DataFrame) -> DataFrame:
    """Explode each ``geojson`` document into one row per feature, keeping the other input columns.

    Adds ``feature_index``, ``properties``, ``geometry`` (a JSON string), ``geometry_type`` and
    ``parts``. For every geometry type, ``parts`` is normalized to MultiPolygon nesting: parts, paths,
    then positions as ``struct<lon, lat>``. Documents that are not FeatureCollections produce no rows.

    Features are shuffled as strings before parsing, so that one very large document is spread across tasks.
    """
    passthrough_columns = [
        column for column in documents_df.columns if column != "geojson"
    ]
    # The parser returns partial results on error, so a trailing sentinel field confirms that the whole document parsed.
    wrapped_json_expr = """concat('{"document":', geojson, ',"whole":true}')"""
    document_expr = f"from_json({wrapped_json_expr}, 'document struct<features:array<string>>, whole boolean', {_STRICT_JSON_OPTIONS})"
    raw_features_df = (
        documents_df.selectExpr(*passthrough_columns, f"inline(array({document_expr}))")
        .selectExpr(
            *passthrough_columns,
            "posexplode(if(whole, document.features, NULL)) AS (feature_index, feature)",
        )
        .hint("rebalance", *passthrough_columns, "feature_index")
    )
    return _parse_features(raw_features_df)


def _parse_features(raw_features_df: DataFrame) -> DataFrame:
    missing_depth_expr = (
        "CASE geometry_type "
        + " ".join(
            f"WHEN {text(geometry_type)} THEN {4 - depth}"
            for geometry_type, depth in _COORDINATE_DEPTHS.items()
        )
        + " END"
    )
    padded_coordinates_expr = f"concat(repeat('[', {missing_depth_expr}), coordinates, repeat(']', {missing_depth_expr}))"
    parts_expr = f"""transform(from_json({padded_coordinates_expr}, 'array<array<array<array<double>>>>'), part -> transform(part,
        path -> transform(filter(path, p -> size(p) >= 2), p -> struct(p[0] AS lon, p[1] AS lat))))"""
    # Parse each level in a generator so that downstream filters cannot make Spark parse it again.
    feature_columns = [
        *raw_features_df.drop("feature").columns,
        "properties",
        "geometry",
    ]
    return (
        raw_features_df.selectExpr(
            "*",
            "inline(array(from_json(feature, 'properties map<string,string>, geometry string')))",
        )
        .selectExpr(
            *feature_columns,
            "inline(array(from_json(geometry, 'type string, coordinates string')))",
        )
        .withColumnRenamed("type", "geometry_type")
        .selectExpr(
            *feature_columns, "geometry_type", f"explode(array({parts_expr})) AS parts"
        )
    )


def coordinates(path_expr: str) -> str:
    """Return a SQL expression that converts a path to GeoJSON ``[lon, lat]`` positions."""
    return f"transform({path_expr}, p -> array(p.lon, p.lat))"


def geometry_json_expr(geometry_type: str, coordinates_expr: str) -> str:
    """Return a SQL expression that serializes a geometry to a GeoJSON string."""
    return f"to_json(struct({text(geometry_type)} AS type, {coordinates_expr} AS coordinates))"


def _serialize_features(shapes: DataFrame, properties: Sequence[str]) -> DataFrame:
    properties_expr = (
        f"to_json(struct({', '.join(properties)}), map('ignoreNullFields', 'false'))"
    )
    feature_expr = f"""concat({text(_FEATURE_PREFIX)}, '"properties":', {properties_expr}, ',"geometry":', geometry, '}}')"""
    return shapes.selectExpr("region", f"{feature_expr} AS feature")


def write_features(shapes: DataFrame, folder: str, properties: Sequence[str]) -> None:
    """Write ``geometry`` strings to ``folder`` as newline-delimited GeoJSON features, partitioned by ``region``."""
    _serialize_features(shapes, properties).hint(
        "rebalance", "region"
    ).write.partitionBy("region").text(folder)


def write_collections(
    shapes: DataFrame, folder: str, properties: Sequence[str]
) -> None:
    """Write ``geometry`` strings to ``folder`` as one FeatureCollection file per ``region`` partition.

    The header, each feature and the footer are written as separate lines, so regions of any size can be streamed.
    """
    window_clause = "OVER (PARTITION BY region ORDER BY feature)"
    prefix_expr = (
        f"if(lag(true) {window_clause} IS NULL, {text(_OPENING)} || '\\n', '')"
    )
    suffix_expr = (
        f"if(lead(true) {window_clause} IS NULL, '\\n' || {text(_CLOSING)}, ',')"
    )
    lines_df = _serialize_features(shapes, properties).selectExpr(
        "region", f"concat({prefix_expr}, feature, {suffix_expr})"
    )
    lines_df.write.partitionBy("region").option("maxRecordsPerFile", 0).text(folder)


def read_exported_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the features written by :func:`write_features` or :func:`write_collections`, including ``region``."""
    lines_df = spark.read.schema("line string, region string").text(folder)
    lines_df = (lines_df if lines_df.inputFiles() else lines_df.limit(0)).filter(
        f"startswith(line, {text(_FEATURE_PREFIX)})"
    )
    return _parse_features(
        lines_df.selectExpr("region", "trim(TRAILING ',' FROM line) AS feature")
    )
