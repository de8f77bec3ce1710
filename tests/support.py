"""Test helpers for building input data and asserting on results."""

import contextlib
import inspect
import io
import json
import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.functions.expressions import ddl
from freshet.sources.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


class Inputs:
    """An input directory that a test populates with its own data."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.dir = str(folder)
        folder.mkdir(parents=True, exist_ok=True)

    def add(
        self, table: str, rows: Iterable[Sequence | dict], without: Sequence[str] = ()
    ) -> None:
        """Append rows to a table as a new Parquet file, dropping the columns in ``without``."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        arrow_table = _to_arrow_table(ddl(INPUT_TABLES[table]), rows).drop_columns(
            list(without)
        )
        pq.write_table(
            arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )

    def write(self, name: str, content: str | bytes) -> None:
        """Write a raw source file to the input directory."""
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def ring(*vertices: tuple[float, float], closed: bool = True) -> list[dict]:
    """Build a polygon ring from the vertices, repeating the first one if ``closed``."""
    return [{"x": x, "y": y} for x, y in (*vertices, *vertices[: int(closed)])]


def make_rectangle(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a counter-clockwise rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def make_state(name: str, position: int, **overrides) -> dict:
    """Build a monitored square state spanning longitudes ``position`` to ``position + 1``."""
    return {
        "state_name": name,
        "admin1_code": f"{position:02d}",
        "monitored": True,
        "list_pos": position,
        "capital": f"{name} City",
        "capital_lat": 0.5,
        "capital_lon": position + 0.5,
        "min_lon": position + 0.25,
        "min_lat": 0.25,
        "max_lon": position + 0.75,
        "max_lat": 0.75,
        "geom": [[make_rectangle(position, 0, position + 1, 1)]],
        **overrides,
    }


def make_poll(poll_id: int, temperature: float = 20, **overrides) -> dict:
    """Build a synthetic successful weather API response for the capital of state Alpha."""
    return {
        "poll_id": poll_id,
        "api_name": "Alpha City,NG",
        "fetched_at": datetime(2025, 6, 1),
        "http_status": 200,
        "payload": json.dumps({"main": {"temp": temperature, "humidity": 50}}),
        **overrides,
    }


def populate_small_country(inputs: Inputs, leave_out: str | None = None) -> None:
    """Write input tables for two states with one flood each. Only Alpha has any other data."""
    tables = {
        "states": [make_state("Alpha", 1), make_state("Beta", 2)],
        "flood_archive": [(1, "2020-01-01", "Nigeria", 1.5, 0.5, "1.0")],
        "gazetteer": [("1", "Beta Town", None, None, "02")],
        "flood_reports": [(1, "g-1", "2020-02-01", "2020-02-02")],
        "weather": [
            (1, "Alpha", "2020-01-01", 20, 60, 0),
            (2, "Alpha City", "2020-01-01", 30, 80, 2),
        ],
        "land_use": [
            (1, "alpha", "forest", 4326, [[make_rectangle(1, 0, 2, 1)]]),
            (2, "alpha"),
        ],
        "socioeconomic": [("Alpha", "forest", None), ("Alpha", "Salt Pond", 7)],
        "image_log": enumerate(
            ["A,1,ALPHA", "B,1,Alpha City", "C,400000000,Elsewhere"]
        ),
    }
    for name, rows in tables.items():
        if name != leave_out:
            inputs.add(name, rows)


def _row_sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(
    df: DataFrame, input_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result."""
    result = run_sql(input_dir, sql)
    columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(df, result.fetchall(), tolerance)


def run_job(
    job: Callable, spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, passing ``output_dir`` only if the job accepts it."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, input_dir, output_dir)
        if accepts_output_dir
        else job(spark, input_dir)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def read_data_files(directory: str | Path) -> dict[str, bytes]:
    """Return the contents of the part files under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("part-*")
    }


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    delta_lat = math.radians(lat2 - lat1)
    delta_lon = math.radians(lon2 - lon1)
    cos_lat_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
