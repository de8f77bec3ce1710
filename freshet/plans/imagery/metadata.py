"""Parse the manually maintained log of fetched scenes and build the image metadata table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import evaluate_once
from freshet.operators.keys import keep_first
from freshet.sources.outputs import ParquetTable
from freshet.workspace import Workspace

log = logging.getLogger(__name__)

LOG_HEADER = "image_id,date,region"

_RECORD_COLUMNS = {
    "image_id": "string",
    "time_start": "bigint",
    "region": "string",
    "line_no": "bigint",
}
IMAGE_METADATA = ParquetTable("imagery/metadata", _RECORD_COLUMNS)
LOG_RECORDS = ParquetTable("imagery/log_records", _RECORD_COLUMNS)
LOG_QUARANTINE = ParquetTable(
    "imagery/log_quarantine",
    {**_RECORD_COLUMNS, "status": "string", "csv_line": "string"},
)

_STATUS_EXPR = (
    f"CASE WHEN csv_line = '' THEN 'blank' WHEN csv_line = '{LOG_HEADER}' THEN 'header'"
    " WHEN image_id IS NULL THEN 'no_id' WHEN time_start IS NULL THEN 'bad_date'"
    " WHEN region IS NULL THEN 'no_region' ELSE 'good' END"
)


def parse_log(log_lines: DataFrame) -> DataFrame:
    """Parse ``image_id``, ``time_start`` and ``region``, and add a validation ``status``."""
    split_expr = "split(csv_line, ',', 4)"
    return (
        log_lines.selectExpr("*", f"{evaluate_once(split_expr)} AS fields")
        .selectExpr(
            "* EXCEPT (fields)",
            "nullif(fields[0], '') AS image_id",
            r"IF(get(fields, 1) RLIKE r'^\d{1,13}\z', bigint(get(fields, 1)), NULL) AS time_start",
            "nullif(get(fields, 2), '') AS region",
        )
        .selectExpr("*", f"{_STATUS_EXPR} AS status")
    )


def deduplicate_image_records(
    parsed: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return the first record for each image.

    An image whose first record is incomplete is dropped, even if a later record is valid.
    """
    records_with_id = parsed.filter("image_id IS NOT NULL").drop("csv_line", "status")
    deduplicated = keep_first(records_with_id, ["image_id"], order_by)
    return deduplicated.filter("time_start IS NOT NULL AND region IS NOT NULL")


def screen_image_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid log records, and quarantine the rest with their raw text and rejection reason."""
    ws = Workspace(spark, input_dir, output_dir)
    parsed = parse_log(ws.table("image_log"))
    ws.write_all(
        {
            LOG_RECORDS: parsed.filter("status = 'good'"),
            LOG_QUARANTINE: parsed.filter("status != 'good'"),
        }
    )
    columns = ("line_no", "image_id", "time_start", "region")
    valid = ws.read(LOG_RECORDS).selectExpr(*columns, "'good' AS status")
    return valid.unionByName(ws.read(LOG_QUARANTINE).select(*columns, "status"))


def init_image_metadata(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the metadata table from the log, one row per image, unless it already has rows."""
    ws = Workspace(spark, input_dir, output_dir)
    if ws.has(IMAGE_METADATA) and not ws.read(IMAGE_METADATA).isEmpty():
        log.info("The image metadata table is already filled")
    else:
        parsed = parse_log(ws.table("image_log"))
        invalid = parsed.filter("status != 'good'")
        ws.write_all(
            {IMAGE_METADATA: deduplicate_image_records(parsed), LOG_QUARANTINE: invalid}
        )
    return ws.read(IMAGE_METADATA)


def verify_metadata_init(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise the metadata table, then verify that a second run does not rewrite its files.

    This fails on storage that doesn't preserve Spark's ``_SUCCESS`` markers, where every run would
    otherwise reload the table.
    """
    output_dir = Workspace(spark, input_dir, output_dir).output_dir
    initial_files = set(init_image_metadata(spark, input_dir, output_dir).inputFiles())
    table = init_image_metadata(spark, input_dir, output_dir)
    if set(table.inputFiles()) != initial_files and not table.isEmpty():
        raise RuntimeError(
            f"the image metadata in {output_dir} was rewritten by a second start"
        )
    return table
