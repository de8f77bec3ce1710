"""Output formats for job results. Each output is a directory of files written in parallel."""

import csv
import io
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from freshet.functions.expressions import ddl, literal, quoted
from freshet.sources import files, geojson
from freshet.sources.delimited import CSV_OPTIONS, format_csv_field

# Spark's default format would drop the microseconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


@dataclass(frozen=True, eq=False)
class Output(ABC):
    """A job output, defined by its path relative to the output directory and its schema."""

    name: str
    columns: Mapping[str, str]

    def exists(self, spark: SparkSession, path: str) -> bool:
        """Return whether the output has been completely written."""
        return files.is_write_complete(spark, path)

    @abstractmethod
    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the output using the declared schema."""

    @abstractmethod
    def write(self, df: DataFrame, path: str) -> None:
        """Overwrite the output with the declared columns of ``df``."""

    def _declared(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        if not extra_exprs and df.dtypes == list(self.columns.items()):
            return df
        casts = (
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts, *extra_exprs)

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


class ParquetTable(Output):
    """A typed Parquet table for downstream jobs."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(ddl(self.columns)).parquet(path)

    def write(self, df: DataFrame, path: str) -> None:
        self._declared(df).write.parquet(path, "overwrite")


@dataclass(frozen=True, eq=False)
class PartitionedTable(ParquetTable):
    """A Parquet table partitioned by the column named in ``partition``."""

    partition: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return super().read(spark, path).select(*map(quoted, self.columns))

    def write(self, df: DataFrame, path: str) -> None:
        writer = self._declared(df).write.option("partitionOverwriteMode", "static")
        writer.parquet(path, "overwrite", self.partition)


class BatchedTable(ParquetTable):
    """A table that a stream appends to. A replayed micro-batch overwrites its own partition."""

    def batch(self, batch_id: int) -> ParquetTable:
        """Return the partition for one micro-batch."""
        return ParquetTable(f"{self.name}/batch={batch_id}", self.columns)

    def exists(self, spark: SparkSession, path: str) -> bool:
        return files.exists(spark, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        if not self.exists(spark, path):
            return self._no_rows(spark)
        return super().read(spark, path).drop("batch")


class CsvFiles(Output):
    """CSV with a header and ISO dates.

    Whitespace, quotes, line breaks, empty strings and nulls are all preserved on a round trip.
    """

    _OPTIONS = {**CSV_OPTIONS, "lineSep": "\n"}

    # With a Unicode noncharacter as the null marker, only an unquoted empty field is read as null.
    _UNUSED_NULL_MARKER = chr(0xFFFF)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.csv(
            path, ddl(self.columns), nullValue=self._UNUSED_NULL_MARKER, **self._OPTIONS
        )

    def write(self, df: DataFrame, path: str) -> None:
        self._writer(self._declared(df)).csv(path, "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(
            **self._OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat=TIME_FORMAT,
        )


@dataclass(frozen=True, eq=False)
class WideCsvFiles(CsvFiles):
    """Wide CSV of strings, numbers and dates, where many rows share groups of adjacent values.

    Write cost scales with the number of fields. The input therefore provides each column group in
    ``runs`` as an extra column, already comma-joined, and each record is passed to the writer as a
    single field. The output is identical to that of ``CsvFiles``.

    String columns are first scanned for unsafe characters (see ``awkward``), which force a regular
    write. Set ``plain_texts`` to skip the scan if the caller has already verified there are none.
    """

    runs: Mapping[str, Sequence[str]]
    plain_texts: bool = False

    # With these options, the writer emits a string verbatim unless it matches _NEVER_VERBATIM.
    _VERBATIM = {"sep": "\x01", "comment": "\x02", "quote": "", "escape": ""}
    _NEVER_VERBATIM = r"[\x00-\x02\n\r]"

    @classmethod
    def awkward(cls, string_cols: Sequence[str]) -> str:
        """Return a SQL predicate for rows whose ``string_cols`` cannot be written verbatim."""
        return f"concat_ws({', '.join([literal(''), *string_cols])}) RLIKE r'{cls._NEVER_VERBATIM}'"

    def write(self, df: DataFrame, path: str) -> None:
        if self._is_verbatim(df):
            records_df = df.selectExpr(self._record()).toDF(self._header())
            self._writer(records_df).options(**self._VERBATIM).csv(path, "overwrite")
        else:
            super().write(df, path)

    def _is_verbatim(self, df: DataFrame) -> bool:
        if re.search(self._NEVER_VERBATIM, self._header()):
            return False
        if self.plain_texts:
            return True
        string_cols = [
            quoted(name) for name, dtype in self.columns.items() if dtype == "string"
        ]
        is_unsafe = self.awkward(string_cols)
        return (
            df.select(*string_cols)
            .distinct()
            .selectExpr(f"count_if({is_unsafe})")
            .first()[0]
            == 0
        )

    def _header(self) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(self.columns)
        return buffer.getvalue().removesuffix("\r\n")

    def _record(self) -> str:
        fields = {
            name: format_csv_field(quoted(name), dtype)
            for name, dtype in self.columns.items()
        }
        for group_col, names in self.runs.items():
            fields |= dict.fromkeys(
                names, f"coalesce({group_col}, repeat(',', {len(names) - 1}))"
            )
        return f"concat_ws(',', {', '.join(dict.fromkeys(fields.values()))})"


@dataclass(frozen=True, eq=False)
class CsvLog(CsvFiles):
    """An append-only CSV log with a header, partitioned by the month of ``time_column``."""

    time_column: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.read_months(spark, path, date.min, date.max)

    def read_months(
        self, spark: SparkSession, path: str, start: date, end: date
    ) -> DataFrame:
        """Read only the partitions from the month of ``start`` through the month of ``end``."""
        if not files.exists(spark, path):
            return self._no_rows(spark)
        df = CsvFiles(self.name, {**self.columns, "month": "date"}).read(spark, path)
        month_filter = (
            f"month BETWEEN {literal(start.replace(day=1))} AND {literal(end)}"
        )
        return df.filter(month_filter).drop("month")

    def write(self, df: DataFrame, path: str) -> None:
        self._by_month(df).csv(path, "overwrite")

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._by_month(df).csv(path, "append")

    def _by_month(self, df: DataFrame) -> DataFrameWriter:
        month_expr = f"trunc(CAST({self.time_column} AS DATE), 'month') AS month"
        return self._writer(self._declared(df, month_expr)).partitionBy("month")


class JsonRecords(Output):
    """JSON Lines output with explicit null fields."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.json(path, ddl(self.columns), mode="FAILFAST")

    def write(self, df: DataFrame, path: str) -> None:
        self._declared(df).write.options(
            ignoreNullFields=False, timestampNTZFormat=TIME_FORMAT
        ).json(path, "overwrite")


class GeoJsonLayers(Output):
    """GeoJSON features partitioned by ``state_label``. Reading adds a ``geometry_type`` column."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return geojson.read_feature_lines(spark, path, self.columns, "state_label")

    def write(self, df: DataFrame, path: str) -> None:
        geojson.write_feature_lines(
            self._declared(df), path, "state_label", "feature_id"
        )


class GeoJsonDocuments(Output):
    """Like ``GeoJsonLayers``, but as FeatureCollections that a web map can load directly."""

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return geojson.read_documents(spark, path, self.columns)

    def write(self, df: DataFrame, path: str) -> None:
        geojson.write_documents(self._declared(df), path, "state_label", "feature_id")
