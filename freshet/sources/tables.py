"""Locate and read the input tables.

A table is the file or folder ``<name>.parquet`` in the input folder. If that is missing, the
provider's raw download is read instead, for example ``flood_archive.csv``. Multiple input folders
may be given as a comma-separated list; a table is read from the first folder that contains it.
"""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import ddl
from freshet.sources import delimited, files, geojson, netcdf
from freshet.sources.schemas import (
    CAPITAL_COLUMNS,
    GAZETTEER_FIELDS,
    INPUT_TABLES,
    OPTIONAL_COLUMNS,
)

# These tables have no multi-line fields, so files can be split across tasks without a pre-scan.
_read_csv_by_line = partial(delimited.read_headed_csv, multi_line=False)

DOWNLOAD_READERS = {
    "flood_archive": {"csv": delimited.read_headed_csv},
    "flood_reports": {"csv": _read_csv_by_line},
    "gazetteer": {
        "tsv": partial(delimited.read_tab_separated, fields=GAZETTEER_FIELDS)
    },
    "image_log": {"csv": delimited.read_lines},
    "land_use": {"geojson": geojson.read_parcels, "geojsonl": geojson.read_parcels},
    "states": {"geojson": geojson.read_borders, "geojsonl": geojson.read_borders},
    # Parse strictly: a malformed measure must not become null, which the windows count as 0.
    "weather": {"csv": partial(_read_csv_by_line, strict=True)},
    "weather_grid": {"nc": netcdf.read_grid_downloads},
}

# By default Spark silently skips files modified more than a week before the newest file it has
# seen. Backfill files that are moved in, or copied with timestamps preserved, can be any age.
_MAX_FILE_AGE = "36500d"


def find_table(
    spark: SparkSession, folders: str, name: str, *formats: str
) -> str | None:
    """Return a table's first existing path in ``formats`` (default: all supported), or None."""
    formats = formats or ("parquet", *DOWNLOAD_READERS.get(name, ()))
    paths = (
        f"{folder}/{name}.{fmt}" for folder in folders.split(",") for fmt in formats
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def require_table_path(
    spark: SparkSession, folders: str, name: str, *formats: str
) -> str:
    """Like ``find_table``, but raise ``FileNotFoundError`` if the table is missing."""
    path = find_table(spark, folders, name, *formats)
    if path is None:
        raise FileNotFoundError(f"{folders} has no table {name}")
    return path


@lru_cache(maxsize=256)
def _get_parquet_columns(
    spark: SparkSession, path: str, _modified: int
) -> dict[str, str]:
    """Return the stored column types by name. Cached, as schema inference runs a Spark job."""
    return {name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes}


def _require_columns(
    actual_columns: dict[str, str], name: str, check_types: bool = False
) -> None:
    optional = (
        *OPTIONAL_COLUMNS.get(name, ()),
        *(CAPITAL_COLUMNS if name == "states" else ()),
    )
    errors = [
        f"{column} is {actual_columns.get(column, 'missing')}, expected {dtype}"
        for column, dtype in INPUT_TABLES[name].items()
        if column not in (*actual_columns, *optional)
        or (check_types and actual_columns.get(column, dtype) != dtype)
    ]
    if errors:
        raise ValueError(f"table {name}: {'; '.join(errors)}")


def _load_table(
    spark: SparkSession, path: str, name: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return a table's DataFrame and the columns and types actually present in the source."""
    columns = INPUT_TABLES[name]
    fmt = path.rpartition(".")[2]
    if fmt == "parquet":
        actual_columns = _get_parquet_columns(
            spark, path, files.get_modification_time(spark, path)
        )
        return spark.read.schema(ddl(columns)).parquet(path), actual_columns
    df = DOWNLOAD_READERS[name][fmt](spark, path, columns)
    return df, dict(df.dtypes)


def read_table(spark: SparkSession, folders: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise if a required column is missing.

    If ``states`` lacks the capital columns, only jobs that use those columns fail.
    """
    df, actual_columns = _load_table(
        spark, require_table_path(spark, folders, name), name
    )
    _require_columns(actual_columns, name)

    def fallback_expr(column: str, dtype: str) -> str:
        error_expr = f"raise_error('table {name}: {column} is missing')"
        is_optional = column in OPTIONAL_COLUMNS.get(name, ())
        return f"CAST({'NULL' if is_optional else error_expr} AS {dtype}) AS {column}"

    declared = INPUT_TABLES[name].items()
    return df.selectExpr(
        *(
            c if c in actual_columns else fallback_expr(c, dtype)
            for c, dtype in declared
        )
    )


def check_table(spark: SparkSession, folders: str, name: str) -> None:
    """Validate that the table exists, has all required columns and matches the declared types."""
    path = require_table_path(spark, folders, name)
    _, actual_columns = _load_table(spark, path, name)
    _require_columns(actual_columns, name, check_types=True)
    if (
        not path.endswith(".parquet")
        or not INPUT_TABLES[name].keys() <= actual_columns.keys()
    ):
        read_table(spark, folders, name).first()


def stream_table(
    spark: SparkSession, folders: str, name: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in an input table's folder, oldest first.

    Files never age out, so the Spark driver tracks the name of every file it has processed.
    """
    path = require_table_path(spark, folders, name, "parquet")
    schema = ddl(INPUT_TABLES[name])
    if spark.read.schema(schema).parquet(path).inputFiles():
        _require_columns(_load_table(spark, path, name)[1], name)
    if files.is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        path = f"{path.rpartition('/')[0]}/{{{name}}}.parquet"
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.option("maxFileAge", _MAX_FILE_AGE).schema(schema).parquet(path)
