"""Decode reanalysis downloads in the classic NetCDF format on the executors.

The header determines the byte offset of each time step, so a file can be split across tasks that
each read their own range of steps. Convert NetCDF-4 files first with ``nccopy -k nc6``.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.functions.expressions import ddl

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Required variables for each step type. The step type appears in the download's file name.
REQUIRED_VARIABLES = {"accum": ("tp",), "instant": ("t2m", "d2m")}

BYTES_PER_TASK = 2**24

# From the NetCDF specification: offset width in bytes by magic number, and dtype by type code.
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
_NETCDF_DTYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}

_SECONDS_PER_UNIT = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}
_CELLS_PER_BATCH = 1_000_000
_HEADER_BUFFER_BYTES = 2**16

_DECODED_SCHEMA = pa.schema(
    {
        "valid_time": pa.timestamp("us"),
        **dict.fromkeys(("latitude", "longitude"), pa.float64()),
        "step_type": pa.string(),
        **dict.fromkeys(("tp", "t2m", "d2m"), pa.float64()),
        "file_id": pa.int64(),
        "status": pa.string(),
        "problem": pa.string(),
    }
)


class _DecodeError(ValueError):
    """Raised when a file cannot be decoded. ``status`` holds the error category."""

    def __init__(self, status: str, problem: str):
        super().__init__(problem)
        self.status = status


class _Variable(NamedTuple):
    dimensions: tuple[str, ...]
    attributes: dict[str, np.ndarray]
    kind: np.dtype
    shape: list[int]
    offset: int
    step_bytes: int

    def span(self, steps: int) -> int:
        """Return the length of the byte range covering ``steps`` consecutive steps."""
        last_step_bytes = self.kind.itemsize * math.prod(self.shape[1:])
        return (steps - 1) * self.step_bytes + last_step_bytes if steps else 0

    def read(self, file: pa.NativeFile, steps: range) -> np.ndarray:
        """Read the raw values for a range of steps along the first dimension."""
        content = file.read_at(
            self.span(len(steps)), self.offset + steps.start * self.step_bytes
        )
        shape = len(steps), math.prod(self.shape[1:])
        strides = self.step_bytes, self.kind.itemsize
        return np.ndarray(shape, self.kind, content, 0, strides).reshape(
            -1, *self.shape[1:]
        )


class _HeaderReader:
    """Sequential reader for the big-endian fields of a NetCDF header."""

    def __init__(self, file: pa.NativeFile):
        self._left = file.size()
        self._stream = pa.BufferedInputStream(
            file.get_stream(0, self._left), _HEADER_BUFFER_BYTES
        )

    def take(self, size: int) -> bytes:
        """Read ``size`` bytes and skip the padding up to the next 4-byte boundary."""
        self._left -= size + -size % 4
        if self._left < 0:
            raise _DecodeError("cut_off", "the header is cut off")
        return self._stream.read(size + -size % 4)[:size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def names(self) -> Iterator[str]:
        """Yield the name of each list entry. The caller must consume the rest of the entry."""
        self.take(4)
        for _ in range(self.number()):
            yield self.take(self.number()).decode()

    def value_type(self) -> np.dtype:
        return np.dtype(_NETCDF_DTYPES[self.number()])

    def attributes(self) -> dict[str, np.ndarray]:
        attrs = {}
        for name in self.names():
            dtype = self.value_type()
            attrs[name] = np.frombuffer(
                self.take(self.number() * dtype.itemsize), dtype
            )
        return attrs


def _read_variables(file: pa.NativeFile) -> dict[str, _Variable]:
    """Parse the header and return the metadata and byte layout of each variable."""
    if not file.size():
        raise _DecodeError("missing", "the header is missing, as the file is empty")
    header = _HeaderReader(file)
    offset_bytes = file.read_at(3, 0) == b"CDF" and _OFFSET_BYTES.get(header.take(4))
    if not offset_bytes:
        raise _DecodeError("foreign", "not a classic NetCDF file")
    num_records = header.number()
    dimensions = [(name, header.number()) for name in header.names()]
    header.attributes()
    definitions, record_bytes = {}, 0
    for name in header.names():
        lengths = dict(dimensions[header.number()] for _ in range(header.number()))
        attributes = header.attributes()
        dtype = header.value_type()
        size = header.number()
        definitions[name] = lengths, attributes, dtype, header.number(offset_bytes)
        # A length of 0 marks the unlimited dimension, along which record variables are interleaved.
        record_bytes += size if 0 in lengths.values() else 0

    # A single record variable is stored contiguously without padding, like a fixed-size variable.
    variables = {}
    num_record_vars = sum(0 in lengths.values() for lengths, *_ in definitions.values())
    for name, (lengths, attributes, dtype, offset) in definitions.items():
        shape = [length or num_records for length in lengths.values()] or [1]
        is_interleaved = num_record_vars > 1 and 0 in lengths.values()
        stride = (
            record_bytes if is_interleaved else dtype.itemsize * math.prod(shape[1:])
        )
        variables[name] = _Variable(
            tuple(lengths), attributes, dtype, shape, offset, stride
        )
        if shape[0] and offset + variables[name].span(shape[0]) > file.size():
            raise _DecodeError("cut_off", "the values are cut off")
    return variables


def _decode_times(axis: _Variable, raw_values: np.ndarray) -> np.ndarray:
    """Convert time axis values to timestamps, using units such as 'hours since 1900-01-01'."""
    units = axis.attributes.get("units", np.empty(0)).tobytes().decode().rstrip("\0")
    unit, _, origin = units.partition(" since ")
    if unit not in _SECONDS_PER_UNIT or not origin:
        raise ValueError(f"unknown time units '{units}'")
    elapsed = np.round(raw_values.astype(float) * _SECONDS_PER_UNIT[unit]).astype(
        "timedelta64[s]"
    )
    return np.datetime64(origin, "us") + elapsed


def _unpack_values(
    variable: _Variable, file: pa.NativeFile, steps: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values for ``steps`` (NaN if missing) and a mask of non-fill cells."""
    raw_values = variable.read(file, steps)
    get_attr = variable.attributes.get
    is_fill = np.isin(raw_values, get_attr("_FillValue", []))
    values = raw_values.astype(float) * get_attr("scale_factor", 1) + get_attr(
        "add_offset", 0
    )
    values[is_fill | np.isin(raw_values, get_attr("missing_value", []))] = np.nan
    return values, ~is_fill


def _get_axes(
    variables: Mapping[str, _Variable], measures: tuple[str, ...]
) -> list[_Variable]:
    """Return the time, latitude and longitude axes, using the measures' first dimension as time."""
    grid_dims = None
    for name in measures:
        dims = variables[name].dimensions if name in variables else ()
        grid_dims = grid_dims or (*dims[:1], "latitude", "longitude")
        if dims != grid_dims or not variables.keys() >= set(grid_dims):
            problem = f"no variable {name} on a grid of time, latitude and longitude"
            raise _DecodeError("no_measure", problem)
    return [variables[name] for name in grid_dims]


def _read_grid_batches(
    file: pa.NativeFile,
    step_type: str,
    share: int = 0,
    shares: int = 1,
    every_cell: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per cell for split ``share`` of ``shares`` along the time axis.

    Cells that hold only fill values are skipped unless ``every_cell`` is set.
    """
    variables = _read_variables(file)
    required = REQUIRED_VARIABLES[step_type]
    time, *spatial_axes = _get_axes(variables, required)
    latitudes, longitudes = (
        axis.read(file, range(axis.shape[0])).astype(float) for axis in spatial_axes
    )
    split_steps = range(
        time.shape[0] * share // shares, time.shape[0] * (share + 1) // shares
    )
    steps_per_batch = max(1, _CELLS_PER_BATCH // (len(latitudes) * len(longitudes)))
    for start in range(0, len(split_steps), steps_per_batch):
        steps = split_steps[start : start + steps_per_batch]
        unpacked = {
            name: _unpack_values(variables[name], file, steps) for name in required
        }
        cell_mask = (
            np.logical_or.reduce([mask for _, mask in unpacked.values()]) | every_cell
        )
        time_idx, lat_idx, lon_idx = np.nonzero(cell_mask)
        batch = {
            "valid_time": _decode_times(time, time.read(file, steps))[time_idx],
            "latitude": latitudes[lat_idx],
            "longitude": longitudes[lon_idx],
            "step_type": pa.repeat(step_type, len(time_idx)),
        }
        for name in sum(REQUIRED_VARIABLES.values(), ()):
            values = (
                unpacked[name][0][cell_mask]
                if name in unpacked
                else np.full(len(time_idx), np.nan)
            )
            batch[name] = pa.array(values, from_pandas=True)
        yield pa.record_batch(batch)


def _decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            filesystem, path = fs.FileSystem.from_uri(split.pop("uri"))
            with filesystem.open_input_file(path) as file:
                try:
                    yield from _read_grid_batches(file, **split)
                except ValueError as error:
                    raise ValueError(f"can't decode {path}: {error}") from error


def read_grid_downloads(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the ``*accum*.nc`` and ``*instant*.nc`` files under ``path`` as a long-format grid.

    Tasks open the files through Arrow, which supports local and mounted paths, HDFS, S3 and GCS.

    Fails immediately if either step type has no files. A truncated file or missing variable only
    fails once the data is read. Fill-value cells produce no row; other missing values become null.
    """
    download_dfs = []
    for step_type in REQUIRED_VARIABLES:
        files_df = spark.read.load(
            path,
            "binaryFile",
            pathGlobFilter=f"*{step_type}*.nc",
            recursiveFileLookup=True,
        )
        if not files_df.inputFiles():
            raise FileNotFoundError(f"no {step_type} download in {path}")
        download_dfs.append(
            files_df.selectExpr(
                "regexp_replace(_metadata.file_path, '^s3a:', 's3:') AS uri",
                f"'{step_type}' AS step_type",
                f"length DIV {BYTES_PER_TASK} + 1 AS shares",
            )
        )
    files_df = DataFrame.union(*download_dfs)
    splits_df = files_df.selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    return splits_df.repartition(max(splits_df.count(), 1)).mapInArrow(
        _decode_splits, ddl(columns)
    )


def _decode_contents(every_cell: bool, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for file_id, step_type, content in zip(*batch.columns, strict=True):
            file = pa.BufferReader(content.as_buffer())
            step_type_str = step_type.as_py()
            try:
                for cells in _read_grid_batches(
                    file, step_type_str, every_cell=every_cell
                ):
                    metadata = file_id, "good", pa.scalar(None, pa.string())
                    metadata_cols = (pa.repeat(value, len(cells)) for value in metadata)
                    yield pa.record_batch(
                        [*cells.columns, *metadata_cols], schema=_DECODED_SCHEMA
                    )
            except ValueError as error:
                status = (
                    error.status if isinstance(error, _DecodeError) else "undecodable"
                )
                error_row = {
                    "file_id": file_id.as_py(),
                    "step_type": step_type_str,
                    "status": status,
                }
                yield pa.RecordBatch.from_pylist(
                    [error_row | {"problem": str(error)}], _DECODED_SCHEMA
                )


def decode_contents(downloads_df: DataFrame, every_cell: bool = False) -> DataFrame:
    """Decode NetCDF files stored as rows of ``file_id``, ``step_type`` and ``content``.

    A valid file produces its grid rows with its ``file_id`` and the ``status`` 'good'. Fill-value
    cells are skipped unless ``every_cell`` is set, in which case their measures are null. An
    invalid file produces a single row with the error message in ``problem`` and a ``status`` of
    'missing', 'foreign', 'cut_off', 'no_measure' or, for any other decoding error, 'undecodable'.
    """
    files_df = downloads_df.selectExpr(
        "file_id", "step_type", "coalesce(content, X'') AS content"
    )
    schema = from_arrow_schema(_DECODED_SCHEMA, prefer_timestamp_ntz=True)
    return files_df.mapInArrow(partial(_decode_contents, every_cell), schema)
