"""Readers for raw text downloads: CSV with a header, headerless TSV and plain text lines."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from freshet.functions.expressions import ddl, literal, evaluate_once, quoted
from freshet.operators.numbering import add_global_row_number
from freshet.session import checkpoint
from freshet.sources.schemas import SOURCE_COLUMN_NAMES
from freshet.sources.splitting import (
    CSV_SYNTAX,
    LENIENT_CSV_SYNTAX,
    RecordSyntax,
    has_large_file,
    split_records,
)

# RFC 4180: quotes inside a quoted field are doubled, and quoted fields may span lines.
# A header that doesn't match the schema is an error; columns are never matched by position.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False}

# A plain cast would also accept NaN, Infinity, 0x1p3 and 7f as numbers.
_NUMBER_PATTERN = r"^\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\z"

# Matches a record in which every quoted field has a closing quote.
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|)(?!")[^,]*+'
_CLOSED_QUOTES_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def format_csv_field(value: str, data_type: str) -> str:
    """Return SQL to format a string, number or date as a CSV field. Only null is left blank."""
    if data_type != "string":
        return f"coalesce(string({value}), '')"
    needs_quoting = " OR ".join(
        f"contains({value}, {literal(char)})" for char in ',"\n\r'
    )
    quoted_value = f"""concat('"', replace({value}, '"', '""'), '"')"""
    return f"IF({value} = '' OR {needs_quoting}, {quoted_value}, coalesce({value}, ''))"


def add_row_numbers(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file path and position in the file.

    Rows are counted within each file split, so only one row per split needs to be sorted.
    """
    rows_df = checkpoint(
        scan_df.selectExpr(
            "*",
            "struct(_metadata.file_path, _metadata.file_block_start) AS _split",
            "monotonically_increasing_id() AS _read",
        )
    )
    offsets_df = (
        rows_df.groupBy("_split")
        .agg(expr("max(_read) AS last_read"), expr("count(*) AS size"))
        .selectExpr("_split", "sum(size) OVER (ORDER BY _split) - last_read AS _shift")
    )
    return rows_df.join(offsets_df, "_split").selectExpr(
        f"_read + _shift AS {output_col}", "* EXCEPT (_split, _read, _shift)"
    )


def _header(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> dict[str, str | None]:
    """Map each header name to the matching name in ``columns``, or to None if there is no match."""
    column_lookup = {name: name for name in columns}
    column_lookup.update(
        {SOURCE_COLUMN_NAMES.get(name, name).lower(): name for name in columns}
    )
    source_names = spark.read.csv(path, **CSV_OPTIONS).columns
    return {
        source_name: column_lookup.get(source_name.lower())
        for source_name in source_names
    }


def _parse_records(
    spark: SparkSession,
    path: str,
    source_schema: Mapping[str, str],
    syntax: RecordSyntax = CSV_SYNTAX,
) -> DataFrame:
    """Parse CSV files into ``file``, ``record_no``, ``raw_text`` and ``fields`` columns.

    ``fields`` is a struct of ``f0``, ``f1``, etc., plus ``broken``, which is set if the field count
    or a type is wrong. A file can be split across any number of tasks. Headers and blank lines are
    skipped, and a header that doesn't match ``source_schema`` is an error.
    """

    def build_parse_expr(types: Sequence[str]) -> str:
        schema = ", ".join(
            [
                *(f"f{i} {data_type}" for i, data_type in enumerate(types)),
                "broken string",
            ]
        )
        options = """map('escape', '"', 'columnNameOfCorruptRecord', 'broken')"""
        return f"from_csv(raw_text, '{schema}', {options})"

    # Spark generates names for empty header fields and appends the column index to duplicates.
    header_matches = " AND ".join(
        f"{literal(source_name.lower())} IN (lower(h.f{i}), coalesce(lower(h.f{i}), '_c') || {i})"
        for i, source_name in enumerate(source_schema)
    )
    first_column_pattern = literal(f'(?i)^"?{re.escape(next(iter(source_schema)))}')
    is_header = (
        f"(record_no = 0 OR raw_text RLIKE {first_column_pattern})"
        f" AND exists(array({build_parse_expr(['string'] * len(source_schema))}), h -> ({header_matches}) IS TRUE)"
    )
    header_error = (
        "raise_error(concat(file, ' does not start with the header of the others'))"
    )
    normalized_text = (
        r"IF(right(text, 2) RLIKE r'\r\n?\z', replace(text, '\r\n', '\n'), text)"
    )
    return (
        split_records(spark, path, syntax)
        .selectExpr(
            "file",
            "record_no",
            evaluate_once(rf"rtrim('\r\n', {normalized_text})") + " AS raw_text",
        )
        .filter(
            f"raw_text != '' AND IF({is_header}, false, record_no > 0 OR {header_error})"
        )
        .selectExpr(
            "*",
            f"{evaluate_once(build_parse_expr(list(source_schema.values())))} AS fields",
        )
    )


def _assign_row_ids(records_df: DataFrame, id_col: str) -> DataFrame:
    """Assign 1-based IDs in file and record order, unless ``id_col`` already exists."""
    if id_col in records_df.columns:
        return records_df
    numbered_df = add_global_row_number(
        checkpoint(records_df), id_col, "file", "record_no"
    )
    return numbered_df.withColumn(id_col, expr(f"{id_col} + 1"))


def read_headed_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    multi_line: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Read the ``columns`` found in the header, matching internal or source names ignoring case.

    The first entry in ``columns`` is the ID column. If the files lack it, row numbers are used. A
    file with a mismatched header is an error. Values that don't parse as their type become null, or
    fail the job in ``strict`` mode. Use ``validate_csv`` to flag such records instead.

    With ``multi_line``, quoted fields may span lines. Large files are split across tasks either
    way, but multi-line mode needs an extra pass to find the record boundaries.
    """
    column_mapping = _header(spark, path, columns)
    id_col = next(iter(columns))
    source_schema = {
        source_name: columns.get(name, "string")
        for source_name, name in column_mapping.items()
    }
    if multi_line and has_large_file(spark, path):
        records_df = _parse_records(spark, path, source_schema)
        if strict:
            error_message = "concat('a damaged record in ', file, ': ', raw_text)"
            records_df = records_df.filter(
                f"assert_true(fields.broken IS NULL, {error_message}) IS NULL"
            )
        select_exprs = (
            f"fields.f{i} AS {name}"
            for i, name in enumerate(column_mapping.values())
            if name
        )
        rows_df = _assign_row_ids(
            records_df.selectExpr("file", "record_no", *select_exprs), id_col
        )
        return rows_df.drop("file", "record_no")
    mode = "FAILFAST" if strict else "PERMISSIVE"
    scan_df = spark.read.csv(
        path, ddl(source_schema), **{**CSV_OPTIONS, "multiLine": multi_line}, mode=mode
    )
    selected_df = scan_df.selectExpr(
        [f"{quoted(src)} AS {name}" for src, name in column_mapping.items() if name]
    )
    return (
        selected_df
        if id_col in selected_df.columns
        else add_row_numbers(selected_df, id_col)
    )


def validate_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    rejection_rules: Mapping[str, str],
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Return every CSV record with its numeric and string ``columns`` and a validation ``status``.

    The status is the first that applies: 'bad_shape' if the field count differs from the header's,
    'bad_number' if a non-empty numeric field is not a finite number of its type, the name of a
    matching SQL condition in ``rejection_rules``, or else 'good'. ``file``, ``record_no`` and
    ``raw_text`` give the record's location and original text. Columns and IDs are resolved as in
    ``read_headed_csv``, except that only ``optional_columns`` and the ID may be missing.

    Quoted fields may span lines. A line with an unclosed quote is flagged as 'bad_shape', and the
    following lines are validated independently.
    """
    # Empty files have no header or records, so fall back to the declared columns.
    column_mapping = _header(spark, path, columns) or {name: name for name in columns}
    field_exprs = {
        name: f"fields.f{i}" for i, name in enumerate(column_mapping.values()) if name
    }
    field_exprs, id_col = dict.fromkeys(
        optional_columns, "string(NULL)"
    ) | field_exprs, next(iter(columns))
    if missing_columns := [
        name for name in columns if name not in (*field_exprs, id_col)
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    cast_exprs = {
        name: f"try_cast({field} AS {columns[name]})"
        for name, field in field_exprs.items()
    }
    invalid_number_conditions = (
        f"{field} IS NOT NULL AND"
        f" ({field} RLIKE r'{_NUMBER_PATTERN}' AND abs(double({cast_exprs[name]})) < double('inf')) IS NOT TRUE"
        for name, field in field_exprs.items()
        if columns[name] != "string"
    )
    has_unclosed_quote = f"""contains(raw_text, '"') AND raw_text NOT RLIKE {literal(_CLOSED_QUOTES_PATTERN)}"""
    parse_status_expr = (
        f"CASE WHEN fields.broken IS NOT NULL OR {has_unclosed_quote} THEN 'bad_shape'"
        f" WHEN {' OR '.join(invalid_number_conditions) or 'false'} THEN 'bad_number' END AS status"
    )
    select_exprs = (f"{cast_expr} AS {name}" for name, cast_expr in cast_exprs.items())
    records_df = _parse_records(
        spark, path, dict.fromkeys(column_mapping, "string"), LENIENT_CSV_SYNTAX
    )
    rows_df = _assign_row_ids(
        records_df.selectExpr("* EXCEPT (fields)", *select_exprs, parse_status_expr),
        id_col,
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in rejection_rules.items()
    )
    status_expr = f"CASE WHEN status IS NOT NULL THEN status {when_clauses} ELSE 'good' END AS status"
    return rows_df.selectExpr(*columns, status_expr, "file", "record_no", "raw_text")


def read_tab_separated(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    fields: Mapping[str, int],
) -> DataFrame:
    """Read ``columns`` by position from headerless, unquoted TSV. Empty fields become null."""
    return (
        spark.read.text(path)
        .selectExpr(rf"split(value, '\t', {max(fields.values()) + 2}) AS fields")
        .selectExpr(
            *(
                f"try_cast(nullif(get(fields, {fields[name]}), '') AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
        )
    )


def read_lines(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read text files line by line. ``columns`` names the line number and text columns."""
    line_number_col, text_col = columns
    return add_row_numbers(
        spark.read.text(path).selectExpr(f"value AS {text_col}"), line_number_col
    )
