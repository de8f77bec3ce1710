"""Readers and writers for GeoJSON FeatureCollection documents and newline-delimited GeoJSON.

A small document is parsed by a single task, while a large one is first split into its features.
Newline-delimited files are natively splittable, so jobs store features in that format. Output is
partitioned by ``layer``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import literal, evaluate_once, quoted
from freshet.functions.geometry import vertex_count
from freshet.functions.projections import SRID_WGS84, to_wgs84
from freshet.operators.sizing import broadcast_if_few_rows, repartition_for_write
from freshet.session import checkpoint
from freshet.sources.schemas import OPTIONAL_COLUMNS, SOURCE_COLUMN_NAMES
from freshet.sources.splitting import JSON_SYNTAX, has_large_file, split_records

# Roughly 10 MB of text per document.
VERTICES_PER_DOCUMENT = 250_000

# Source parcel files are named after their state, followed by this suffix.
PARCEL_FILE_SUFFIX = "_landuse.geojson"

# Properties and coordinates are first read as strings, as their JSON types vary between features.
_FEATURE_SCHEMA = "id string, properties map<string, string>, geometry struct<type string, coordinates string>"
_RINGS_TYPE = "array<array<array<double>>>"


def _property_name(column: str) -> str:
    return SOURCE_COLUMN_NAMES.get(column, column)


def _url_decode(text: str) -> str:
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"


def _feature_columns(columns: Mapping[str, str], default_srid: str) -> list[str]:
    """Build select expressions for ``geometry_type`` and ``columns``; ``geom`` is the geometry.

    ID properties fall back to the Feature's top-level ``id``, and the state falls back to the one
    in the file name. Features without an ID of the right type get negative IDs (-1, -2 and lower).
    ``default_srid`` applies when ``srid`` is absent, but not when it is explicitly null.
    """
    polygons = (
        f"CASE geometry.type WHEN 'Polygon' THEN array(from_json(geometry.coordinates, '{_RINGS_TYPE}'))"
        f" WHEN 'MultiPolygon' THEN from_json(geometry.coordinates, 'array<{_RINGS_TYPE}>') END"
    )
    vertex = "struct(get(position, 0) AS x, get(position, 1) AS y)"
    rings = f"transform(part, ring -> transform(ring, position -> {vertex}))"
    # Decode twice: Spark URL-encodes paths, and a browser may already have encoded the file name.
    state_from_filename = _url_decode(
        _url_decode(f"regexp_extract(document, '([^/]+){PARCEL_FILE_SUFFIX}l?$')")
    )

    def build_property_expr(name: str, fallback: str = "NULL") -> str:
        candidates = f"properties['{name}'], properties['{_property_name(name)}']"
        return f"try_cast(coalesce({candidates}, {fallback}) AS {columns[name]})"

    def build_column_expr(name: str) -> str:
        match name:
            case "geom":
                return f"transform({polygons}, part -> {rings})"
            case "feature_id":
                surrogate_id = (
                    f"CAST(-1 - monotonically_increasing_id() AS {columns[name]})"
                )
                return f"coalesce({build_property_expr(name, 'id')}, {surrogate_id})"
            case "source_id":
                return build_property_expr(name, "id")
            case "state_label":
                return build_property_expr(
                    name, f"nullif(lower({state_from_filename}), '')"
                )
            case "srid":
                has_srid = "map_contains_key(properties, 'srid')"
                return build_property_expr(
                    name, f"IF({has_srid}, NULL, {default_srid})"
                )
        return build_property_expr(name)

    return [
        "geometry.type AS geometry_type",
        *(f"{build_column_expr(name)} AS {name}" for name in columns),
    ]


def _parse_json(text: str, *fields: str) -> str:
    """Return SQL to parse JSON ``fields``, setting ``broken`` on a syntax or type error."""
    schema = ", ".join([*fields, "broken string"])
    return f"from_json({text}, '{schema}', map('columnNameOfCorruptRecord', 'broken'))"


def _validate_documents(raw_df: DataFrame) -> DataFrame:
    """Parse each document's ``text`` into ``problem``, ``document_srid`` and ``features``."""
    features_field = f"features array<struct<{_FEATURE_SCHEMA}, _record bigint>>"
    error_expr = (
        "CASE WHEN doc IS NULL OR doc.broken IS NOT NULL THEN 'malformed'"
        " WHEN NOT doc.type <=> 'FeatureCollection' OR doc.features IS NULL"
        " THEN 'not a FeatureCollection' END"
    )
    crs = "get_json_object(doc.crs, '$.properties.name')"
    srid = (
        f"IF(doc.crs IS NULL OR endswith({crs}, 'CRS84'), '{SRID_WGS84}',"
        rf" regexp_extract({crs}, r'(?i)EPSG(?:[:/][\d.]*)?[:/](\d+)$'))"
    )
    parse_expr = evaluate_once(
        _parse_json("text", "type string", "crs string", features_field)
    )
    return raw_df.selectExpr("* EXCEPT (text)", f"{parse_expr} AS doc").selectExpr(
        "* EXCEPT (doc)",
        f"{error_expr} AS problem",
        f"{srid} AS document_srid",
        "doc.features",
    )


def _explode_features(documents: DataFrame) -> DataFrame:
    """Return one row per feature for valid documents and a single row per invalid document."""
    explode_expr = "inline(IF(problem IS NULL, features, array(NULL)))"
    return documents.selectExpr(
        "document", "problem", "document_srid", explode_expr
    ).drop("_record")


def _parse_whole_files(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return _explode_features(
        _validate_documents(
            raw_df.selectExpr("_metadata.file_path AS document", "value AS text")
        )
    )


def _parse_split_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the same rows as ``_parse_whole_files``, parsing each document across many tasks.

    An object that follows another in an array (a sibling) is parsed separately. The remaining text
    forms the document's ``outline``, which is small and is validated like a whole document. Each
    object left in the outline is tagged with its record number, which identifies the ranges of
    siblings that belong to the ``features`` array.
    """
    sibling_json = "substr(text, instr(text, '{'))"
    tagged_text = (
        r"""IF(endswith(text, '}'), concat(left(text, length(text) - 1),"""
        r""" IF(text RLIKE r'\{\s*}\z', '', ','), '"_record":', record_no, '}'), text)"""
    )
    records_df = checkpoint(
        split_records(spark, path, JSON_SYNTAX)
        .selectExpr("*", r"record_no > 0 AND text RLIKE r'^\s*,\s*\{' AS follows")
        .selectExpr(
            "*",
            f"{evaluate_once(f'IF(follows, {_parse_json(sibling_json, _FEATURE_SCHEMA)}, NULL)')} AS parsed",
        )
        .selectExpr(
            "file AS document",
            "record_no",
            f"IF(follows, NULL, {tagged_text}) AS outline",
            "parsed.broken IS NOT NULL AS unfit",
            f"unfit AND {_parse_json(sibling_json)}.broken IS NOT NULL AS malformed",
            "struct(parsed.id, parsed.properties, parsed.geometry) AS feature",
        )
    )
    outlines_df = (
        records_df.filter("outline IS NOT NULL")
        .groupBy("document")
        .agg(expr("sort_array(collect_list(struct(record_no, outline))) AS parts"))
        .selectExpr(
            "document",
            "parts.record_no AS heads",
            "array_join(parts.outline, '') AS text",
        )
    )
    documents_df = checkpoint(_validate_documents(outlines_df))
    feature_ranges = "transform(features._record, n -> array(n, array_min(filter(heads, h -> h > n))))"
    lookup_df = documents_df.selectExpr(
        "document", "problem", "document_srid", f"{feature_ranges} AS runs"
    )
    is_feature = "exists(runs, run -> record_no > run[0] AND record_no < run[1])"
    siblings_df = records_df.filter("outline IS NULL").join(
        broadcast_if_few_rows(lookup_df), "document"
    )
    malformed_df = broadcast_if_few_rows(
        siblings_df.filter(f"malformed OR (unfit AND {is_feature})")
        .selectExpr("document", "'malformed' AS damage")
        .distinct()
    )
    validated_df = documents_df.join(malformed_df, "document", "left")
    features_df = siblings_df.filter(f"problem IS NULL AND {is_feature}").join(
        malformed_df, "document", "anti"
    )
    return _explode_features(
        validated_df.withColumn("problem", expr("coalesce(damage, problem)"))
    ).unionByName(
        features_df.select("document", "problem", "document_srid", "feature.*")
    )


def parse_documents(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per feature of each valid document and one ``problem`` row per invalid one.

    A feature without an ``srid`` inherits the EPSG code of its document's ``crs``. This is null if
    the CRS is unrecognized, and WGS 84 (the GeoJSON default) if the document declares none.
    """
    parsed_df = (
        _parse_split_files if has_large_file(spark, path) else _parse_whole_files
    )(spark, path)
    return parsed_df.selectExpr(
        "document", "problem", *_feature_columns(columns, "document_srid")
    )


def read_documents(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read features from FeatureCollection documents. An invalid document fails the job."""
    return (
        parse_documents(spark, path, columns)
        .filter(
            "assert_true(problem IS NULL, concat(document, ' is ', problem)) IS NULL"
        )
        .drop("document", "problem")
    )


def read_feature_lines(
    spark: SparkSession, path: str, columns: Mapping[str, str], layer: str | None = None
) -> DataFrame:
    """Read newline-delimited features, deriving the ``layer`` column from partition directories."""
    data_columns = {
        name: data_type for name, data_type in columns.items() if name != layer
    }
    select_exprs = _feature_columns(data_columns, f"'{SRID_WGS84}'")
    if layer:
        select_exprs.append(f"url_decode(layer) AS {layer}")
    raw_df = spark.read.json(path, f"{_FEATURE_SCHEMA}, layer string", mode="FAILFAST")
    return raw_df.selectExpr("*", "_metadata.file_path AS document").selectExpr(
        *select_exprs
    )


def _read_documents_or_lines(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    reader = read_feature_lines if path.endswith(".geojsonl") else read_documents
    return reader(spark, path, columns)


def _require_non_null(value: str, path: str, error_detail: str) -> Column:
    return expr(
        f"coalesce({value}, raise_error({literal(f'{path}: a feature has {error_detail}')}))"
    )


def require_states(parcels_df: DataFrame, path: str) -> DataFrame:
    """Fail the job if a parcel has no state in either its properties or its file name."""
    return parcels_df.withColumn(
        "state_label", _require_non_null("state_label", path, "no state")
    )


def read_parcels(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read land-use features, requiring each to have a state."""
    return require_states(_read_documents_or_lines(spark, path, columns), path)


def read_borders(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read state borders and reproject them to WGS 84.

    The job fails if a feature uses an unsupported coordinate system or is missing a required
    property.
    """
    features_df = _read_documents_or_lines(spark, path, {**columns, "srid": "int"})
    required_columns = (
        name for name in columns if name not in OPTIONAL_COLUMNS["states"]
    )
    null_checks = {
        name: _require_non_null(name, path, f"no {_property_name(name)}")
        for name in required_columns
    }
    wgs84_geom = _require_non_null(
        to_wgs84("geom", "srid"), path, "no shape in degrees or web Mercator"
    )
    return features_df.withColumns({**null_checks, "geom": wgs84_geom}).select(*columns)


def feature_json(properties: Sequence[str]) -> str:
    """Return SQL to serialize ``geom`` and the ``properties`` columns as a GeoJSON Feature."""
    rings = "transform(part, ring -> transform(ring, v -> array(v.x, v.y)))"
    coordinates = f"transform(geom, part -> {rings})"
    property_fields = ", ".join(
        f"{name} AS {quoted(_property_name(name))}" for name in properties
    )

    def build_feature_expr(geometry: str) -> str:
        members = f"'Feature' AS type, struct({property_fields}) AS properties, {geometry} AS geometry"
        return f"to_json(struct({members}), map('ignoreNullFields', 'false'))"

    polygon = f"struct('Polygon' AS type, {coordinates}[0] AS coordinates)"
    multi_polygon = f"struct('MultiPolygon' AS type, {coordinates} AS coordinates)"
    return (
        f"CASE WHEN geom IS NULL THEN {build_feature_expr('string(NULL)')}"
        f" WHEN size(geom) = 1 THEN {build_feature_expr(polygon)} ELSE {build_feature_expr(multi_polygon)} END"
    )


def build_feature_collections(
    features: DataFrame, layer: str, feature_id: str
) -> DataFrame:
    """Return one row per FeatureCollection, with the ``layer`` column and the JSON ``text``.

    Each layer's features are hash-partitioned into enough documents to keep each one near
    ``VERTICES_PER_DOCUMENT``, so no task has to hold an entire large layer.
    """
    total_vertices = f"sum(greatest({vertex_count('geom')}, 1))"
    page_counts_df = features.groupBy(layer).agg(
        expr(f"ceil({total_vertices} / {VERTICES_PER_DOCUMENT}) AS pages")
    )
    feature_expr = feature_json([name for name in features.columns if name != "geom"])
    document_expr = (
        """concat('{"type":"FeatureCollection","features":[',"""
        f" array_join(collect_list({feature_expr}), ','), ']}}')"
    )
    return (
        features.join(broadcast_if_few_rows(page_counts_df), layer)
        .groupBy(layer, expr(f"pmod(xxhash64({feature_id}), pages) AS page"))
        .agg(expr(f"{document_expr} AS text"))
        .drop("page")
    )


def _overwrite_layers(
    rows: DataFrame, text: str, path: str, layer: str, **options: int
) -> None:
    (
        rows.selectExpr(f"url_encode({layer}) AS layer", f"{text} AS text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
        .partitionBy("layer")
        .text(path)
    )


def write_feature_lines(
    features: DataFrame, path: str, layer: str, feature_id: str
) -> None:
    """Overwrite ``path`` with newline-delimited features, partitioned by the ``layer`` column."""
    feature_expr = feature_json(
        [name for name in features.columns if name not in ("geom", layer)]
    )
    _overwrite_layers(
        repartition_for_write(features, layer, feature_id), feature_expr, path, layer
    )


def write_documents(
    features: DataFrame, path: str, layer: str, feature_id: str
) -> None:
    """Overwrite ``path`` with one FeatureCollection per file, partitioned by ``layer``."""
    documents_df = build_feature_collections(features, layer, feature_id)
    _overwrite_layers(documents_df, "text", path, layer, maxRecordsPerFile=1)
