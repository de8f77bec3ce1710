"""Jobs that load raw provider downloads into typed tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from freshet.functions.expressions import literal
from freshet.functions.geometry import (
    GEOMETRY,
    bounds,
    polygon_count,
    ring_count,
    vertex_count,
    vertices,
)
from freshet.functions.projections import (
    SRID_WGS84,
    SRID_WEB_MERCATOR,
    is_utm,
    to_wgs84,
)
from freshet.functions.text import strip_padding
from freshet.functions.times import parse_date, parse_timestamp
from freshet.functions.utm import from_utm
from freshet.operators.keys import keep_last
from freshet.operators.numbering import add_global_row_number
from freshet.operators.sizing import broadcast_if_few_rows, spread
from freshet.reporting import ObservedMetrics, checkpoint_with_tally
from freshet.session import checkpoint
from freshet.sources.delimited import validate_csv
from freshet.sources.geojson import parse_documents, read_borders, require_states
from freshet.sources.netcdf import REQUIRED_VARIABLES, decode_contents
from freshet.sources.outputs import CsvFiles, ParquetTable
from freshet.sources.schemas import INPUT_TABLES, OPTIONAL_COLUMNS, VALIDATION_RULES
from freshet.sources.tables import require_table_path
from freshet.workspace import Workspace

__all__ = [
    "decode_grid_files",
    "import_land_use",
    "load_flood_archive",
    "load_gazetteer",
    "load_grid_files",
    "load_land_use",
    "load_state_borders",
    "load_weather_csv",
    "load_weather_grid",
    "screen_csv_download",
]

log = logging.getLogger(__name__)

# These outputs are named after the input tables so that later runs can use them as input.
GAZETTEER = ParquetTable("loaded/gazetteer.parquet", INPUT_TABLES["gazetteer"])
WEATHER_GRID = ParquetTable("loaded/weather_grid.parquet", INPUT_TABLES["weather_grid"])
LAND_USE = ParquetTable(
    "loaded/land_use.parquet", {**INPUT_TABLES["land_use"], "geometry_type": "string"}
)
BORDERS = ParquetTable(
    "loaded/states.parquet",
    {
        "state_name": "string",
        "monitored": "boolean",
        "list_pos": "int",
        "geom": GEOMETRY,
    },
)

REJECTED_GRID_FILES = CsvFiles(
    "weather/rejected_grid_files",
    {"file_id": "bigint", "file_name": "string", "problem": "string"},
)
REJECTED_DOCUMENTS = CsvFiles(
    "landuse/rejected_documents", {"document": "string", "problem": "string"}
)
GRID_CELLS = ParquetTable(
    "weather/grid_cells",
    {"file_id": "bigint", "step_type": "string", "status": "string"}
    | INPUT_TABLES["weather_grid"],
)
GRID_FILE_REPORT = CsvFiles(
    "weather/grid_file_report",
    {"file_id": "bigint", "file_name": "string", "bytes": "bigint", "status": "string"},
)
IMPORTED_LAND_USE = ParquetTable(
    LAND_USE.name,
    {
        **LAND_USE.columns,
        "source_srid": "int",
        "first_x": "double",
        "first_y": "double",
    },
)
TYPED_ARCHIVE = ParquetTable(
    "floods/typed_archive",
    {
        "archive_id": "bigint",
        "event_date": "date",
        "country": "string",
        "lon": "double",
        "lat": "double",
        "severity": "string",
        "notes": "string",
    },
)


def get_csv_outputs(table: str) -> tuple[ParquetTable, ParquetTable, CsvFiles]:
    """Return the outputs for a table's valid records, quarantined records and status counts."""
    columns = INPUT_TABLES[table]
    id_column = next(iter(columns))
    metadata = {
        "status": "string",
        "file": "string",
        "record_no": "bigint",
        "raw_text": "string",
    }
    return (
        ParquetTable(f"loaded/{table}.parquet", columns),
        ParquetTable(
            f"quarantine/{table}", {id_column: columns[id_column], **metadata}
        ),
        CsvFiles(
            f"quarantine/{table}_counts", {"status": "string", "record_count": "bigint"}
        ),
    )


def screen_csv_download(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "weather",
) -> DataFrame:
    """Load the valid records of ``<table>.csv`` and quarantine the rest with their raw text.

    Supports any table of numeric and string columns. Returns the record count per status.
    """
    ws = Workspace(spark, input_dir, output_dir)
    ws.watch(table)
    path = require_table_path(spark, input_dir, table, "csv")
    rules = VALIDATION_RULES.get(table, {})
    optional_cols = OPTIONAL_COLUMNS.get(table, ())
    records_df = checkpoint(
        validate_csv(spark, path, INPUT_TABLES[table], rules, optional_cols)
    )
    valid_output, quarantine_output, counts_output = get_csv_outputs(table)
    ws.write_all(
        {
            valid_output: records_df.filter("status = 'good'"),
            quarantine_output: records_df.filter("status != 'good'"),
            counts_output: records_df.groupBy("status").agg(
                expr("count(*) AS record_count")
            ),
        }
    )
    log.info(
        "Damaged records are in %s, counted in %s",
        ws.path(quarantine_output),
        ws.path(counts_output),
    )
    return ws.read(counts_output)


def load_weather_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``weather.csv``, quarantining malformed measurements instead of reading them as null.

    Returns the stored status of every record, along with the readings of the valid ones.
    """
    ws = Workspace(spark, input_dir, output_dir)
    screen_csv_download(spark, input_dir, ws.output_dir, "weather")
    valid_df, quarantine_df, _ = map(ws.read, get_csv_outputs("weather"))
    readings_df = valid_df.withColumn("obs_time", expr(parse_timestamp("obs_time")))
    return readings_df.selectExpr(
        "obs_id", "'good' AS status", "* EXCEPT (obs_id)"
    ).unionByName(quarantine_df.select("obs_id", "status"), allowMissingColumns=True)


def load_flood_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the quoted, multi-line ``flood_archive.csv`` with real dates and unpadded countries."""
    ws = Workspace(spark, input_dir, output_dir)
    records_df = ws.table("flood_archive").selectExpr(
        "* EXCEPT (country)",
        f"{parse_date('began')} AS event_date",
        f"{strip_padding('country')} AS country",
    )
    return ws.write(TYPED_ARCHIVE, records_df)


def load_gazetteer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the five columns of the ``gazetteer.tsv`` dump that geocoding needs, codes as text."""
    ws = Workspace(spark, input_dir, output_dir)
    return ws.write(GAZETTEER, ws.table("gazetteer"))


def load_weather_grid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the reanalysis downloads in ``weather_grid.nc`` into the long-format grid table."""
    ws = Workspace(spark, input_dir, output_dir)
    return ws.write(WEATHER_GRID, ws.table("weather_grid"))


def load_grid_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the downloads in ``grid_files`` into the grid table and report rejected files.

    Overlapping downloads are deduplicated, keeping each cell from the latest file that contains it.
    """
    ws = Workspace(spark, input_dir, output_dir)
    downloads_df = ws.table("grid_files")
    decoded_df, metrics = checkpoint_with_tally(
        decode_contents(spread(downloads_df)), faulty="count(problem)"
    )
    cell_key = ["valid_time", "latitude", "longitude", "step_type"]
    rejected_df = decoded_df.filter("problem IS NOT NULL").select("file_id", "problem")
    ws.write_all(
        {
            WEATHER_GRID: keep_last(
                decoded_df.filter("problem IS NULL"), cell_key, ["file_id"]
            ),
            REJECTED_GRID_FILES: rejected_df.join(downloads_df, "file_id"),
        }
    )
    if metrics["faulty"]:
        log.warning(
            "Rejected %d files, see %s", metrics["faulty"], ws.path(REJECTED_GRID_FILES)
        )
    return ws.read(WEATHER_GRID)


def decode_grid_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each download in ``grid_files`` independently and report its size and status.

    A valid file produces a row for every cell, with nulls for missing values, so that downloads of
    the same area can be compared. An invalid file produces a single row with its status.
    """
    ws = Workspace(spark, input_dir, output_dir)
    downloads_df = ws.table("grid_files")
    decoded = ObservedMetrics(
        decode_contents(spread(downloads_df), every_cell=True),
        served="collect_set(IF(status = 'good', step_type, NULL))",
    )
    cells_df = ws.write(GRID_CELLS, decoded.rows)
    sizes_df = downloads_df.selectExpr(
        "file_id", "file_name", "coalesce(length(content), 0) AS bytes"
    )
    report_df = sizes_df.join(cells_df.filter("status != 'good'"), "file_id", "left")
    ws.write(GRID_FILE_REPORT, report_df.fillna({"status": "good"}))
    for step_type in sorted(
        REQUIRED_VARIABLES.keys() - set(decoded.values()["served"])
    ):
        log.warning(
            "There is no good %s download, see %s", step_type, ws.path(GRID_FILE_REPORT)
        )
    return cells_df


def load_state_borders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    monitored: Sequence[str] = (),
) -> DataFrame:
    """Store a ``states.geojson`` that has only names, in degrees, marking the ``monitored`` states.

    The flood jobs take the stored table as their ``states``. A monitored name that the file lacks
    is an error. Returns the size and extent of each ring, to compare with the provider's figures.
    """
    path = require_table_path(spark, input_dir, "states", "geojson", "geojsonl")
    is_monitored = f"state_name IN ({', '.join(map(literal, monitored)) or 'NULL'})"
    borders_df, metrics = checkpoint_with_tally(
        read_borders(spark, path, {"state_name": "string", "geom": GEOMETRY}),
        names=f"collect_set(IF({is_monitored}, state_name, NULL))",
    )
    if missing_states := sorted(set(monitored) - set(metrics["names"])):
        raise ValueError(f"{path} has no state named {', '.join(missing_states)}")
    flagged_df = add_global_row_number(borders_df, "before", "state_name").selectExpr(
        "*", f"({is_monitored}) IS TRUE AS monitored", "int(before + 1) AS list_pos"
    )
    return (
        Workspace(spark, input_dir, output_dir)
        .write(BORDERS, flagged_df)
        .selectExpr(
            "state_name", "monitored", "posexplode(geom) AS (polygons_before, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (rings_before, ring)")
        .selectExpr(
            "state_name",
            "polygons_before + 1 AS polygon_no",
            "rings_before + 1 AS ring_no",
            "monitored",
            "size(ring) AS vertex_count",
            *bounds("array(array(ring))"),
        )
    )


def load_land_use(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the features of the documents in ``land_use.geojson``, and list rejected documents.

    Returns the size and extent of each loaded shape, to compare with the provider's figures.
    """
    ws = Workspace(spark, input_dir, output_dir)
    path = require_table_path(spark, input_dir, "land_use", "geojson")
    parsed_df = checkpoint(parse_documents(spark, path, INPUT_TABLES["land_use"]))
    parcels_df = require_states(parsed_df.filter("problem IS NULL"), path)
    rejected = ObservedMetrics(
        parsed_df.filter("problem IS NOT NULL"), documents="count(*)"
    )
    ws.write_all({LAND_USE: parcels_df, REJECTED_DOCUMENTS: rejected.rows})
    if num_rejected := rejected.values()["documents"]:
        log.warning(
            "Rejected %d documents, listed in %s",
            num_rejected,
            ws.path(REJECTED_DOCUMENTS),
        )
    return ws.read(LAND_USE).selectExpr(
        "* EXCEPT (geom)",
        f"{polygon_count('geom')} AS polygon_count",
        f"{ring_count('geom')} AS ring_count",
        f"{vertex_count('geom')} AS vertex_count",
        f"array_min({vertices('geom')}.x) AS min_x",
        f"array_max({vertices('geom')}.y) AS max_y",
    )


def import_land_use(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the features in ``land_use.geojson`` in degrees, from UTM zones or web Mercator too.

    A document with a feature in any other coordinate system is listed with the rejected ones, and
    gives no rows. Returns each feature's code and first vertex as delivered, and its size and
    extent in degrees.
    """
    ws = Workspace(spark, input_dir, output_dir)
    ws.watch("land_use")
    path = require_table_path(spark, input_dir, "land_use", "geojson")
    parsed_df = checkpoint(parse_documents(spark, path, INPUT_TABLES["land_use"]))
    is_supported = f"srid IN ({SRID_WGS84}, {SRID_WEB_MERCATOR}) OR {is_utm('srid')}"
    srid_error = (
        "concat('cannot convert ', coalesce('EPSG:' || srid, 'an unnamed system'))"
    )
    rejected = ObservedMetrics(
        parsed_df.filter(f"problem IS NOT NULL OR ({is_supported}) IS NOT TRUE")
        .groupBy("document")
        .agg(expr(f"min(coalesce(problem, {srid_error})) AS problem")),
        documents="count(*)",
    )
    rejected_df = ws.write(REJECTED_DOCUMENTS, rejected.rows)
    if num_rejected := rejected.values()["documents"]:
        log.warning(
            "Rejected %d documents, listed in %s",
            num_rejected,
            ws.path(REJECTED_DOCUMENTS),
        )
        parsed_df = parsed_df.join(
            broadcast_if_few_rows(rejected_df, num_rejected), "document", "anti"
        )
    geom_from_utm = from_utm(expr(f"IF({is_utm('srid')}, geom, NULL)"), "srid")
    first_vertex = f"get({vertices('geom')}, 0)"
    reprojected_df = require_states(parsed_df, path).withColumns(
        {
            "source_srid": expr("srid"),
            "first_x": expr(f"{first_vertex}.x"),
            "first_y": expr(f"{first_vertex}.y"),
            "srid": expr(str(SRID_WGS84)),
            "geom": coalesce(geom_from_utm, expr(to_wgs84("geom", "srid"))),
        }
    )
    return ws.write(IMPORTED_LAND_USE, reprojected_df).selectExpr(
        "* EXCEPT (srid, geom, geometry_type)",
        f"{vertex_count('geom')} AS vertex_count",
        *bounds("geom"),
    )
