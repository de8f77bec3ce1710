"""Split large text files across tasks when record boundaries depend on the preceding text.

In CSV a line break may be inside quotes, and in JSON a brace may be inside a string or at any
nesting depth. Spark's text splits are therefore read in chunks, and each chunk is scanned for both
possible start states: inside and outside quotes. Prefix sums over the scan summaries resolve each
chunk's actual start state, which is then used to split it into records. Only fragments of records
that span chunks are shuffled.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.operators.sizing import broadcast_if_few_rows
from freshet.session import checkpoint
from freshet.sources import files

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files up to this size are read by a single task, avoiding the extra passes needed to split them.
MAX_UNSPLIT_FILE_BYTES = 2**24

# RFC 4180 patterns for the text after a field's opening quote, and for a complete field. A quote
# only starts quoting as a field's first character, so a mid-field quote (an inch mark) is literal.
_QUOTED_TAIL_PATTERN = '(?:[^"]|"")*"(?:[^,"][^,]*)?'
_FIELD_PATTERN = f'(?:"{_QUOTED_TAIL_PATTERN}|[^,"][^,]*)?'

_SCAN_SUMMARY_TYPE = pa.struct(
    {
        "quoted": pa.bool_(),
        "depth": pa.int64(),
        "ends": pa.map_(pa.int64(), pa.int64()),
        "spare_ends": pa.int64(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "split": pa.int64(),
        "text": pa.binary(),
        "outcomes": pa.list_(_SCAN_SUMMARY_TYPE),
    }
)


class _ScanResult(NamedTuple):
    """A chunk's candidate record end offsets, their nesting depths, and the final parser state.

    Depths are relative to the start of the chunk. ``spare_ends`` are fallback offsets that follow
    ``ends`` and apply only if the record containing them has an unclosed quote at end of file.
    """

    ends: np.ndarray
    end_depths: np.ndarray
    quoted: bool
    depth: int
    spare_ends: np.ndarray = np.empty(0, np.int64)


class RecordSyntax(NamedTuple):
    """The ``separator`` at which Spark may split a file, and the ``depth`` at which records end.

    With ``one_document``, a file's content is discarded unless its quotes and braces are balanced.
    """

    separator: str
    scan: Callable[[bytes, bool], _ScanResult]
    depth: int
    one_document: bool = False


def _scan_csv(text: bytes, quoted: bool, recover: bool = False) -> _ScanResult:
    lines = pc.split_pattern(pa.array([text], pa.large_binary()), "\n").flatten()
    opens_quote, stays_quoted = (
        ~pc.match_substring_regex(
            lines, f"^{first_field}(?:,{_FIELD_PATTERN})*$"
        ).to_numpy(zero_copy_only=False)
        for first_field in (_FIELD_PATTERN, _QUOTED_TAIL_PATTERN)
    )
    # Quotes toggle the state. Parity resets at a line whose end state is independent of its start.
    toggles = np.append(quoted, opens_quote)
    resets = np.append(True, opens_quote == stays_quoted)
    toggle_counts = np.cumsum(toggles)
    in_quotes = (
        toggle_counts - np.maximum.accumulate((toggle_counts - toggles) * resets)
    ) % 2 == 1
    line_ends = np.cumsum(pc.binary_length(lines).to_numpy() + 1)[:-1]
    ends = line_ends[~in_quotes[1:-1]]
    fallback_ends = line_ends[recover & (line_ends > ends.max(initial=0))]
    return _ScanResult(ends, np.zeros_like(ends), bool(in_quotes[-1]), 0, fallback_ends)


def _scan_json(text: bytes, quoted: bool) -> _ScanResult:
    data = np.frombuffer(text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    braces = np.flatnonzero((data == ord("{")) | (data == ord("}")))
    braces = braces[quotes.searchsorted(braces) % 2 == quoted]
    deltas = np.where(data[braces] == ord("{"), 1, -1)
    ends_quoted = len(quotes) % 2 != quoted
    return _ScanResult(
        braces[deltas < 0] + 1,
        np.cumsum(deltas)[deltas < 0],
        ends_quoted,
        int(deltas.sum()),
    )


# Each record is a CSV row, including its line terminator.
CSV_SYNTAX = RecordSyntax("\n", _scan_csv, 0)

# Like CSV_SYNTAX, but a row with an unclosed quote doesn't consume the rest of the file. From that
# row on, each line is treated as a record.
LENIENT_CSV_SYNTAX = RecordSyntax("\n", partial(_scan_csv, recover=True), 0)

# Each record is an object nested in the root object, plus all text since the previous record.
JSON_SYNTAX = RecordSyntax("{", _scan_json, 1, one_document=True)


def _summarize_scan(scan: _ScanResult) -> dict:
    ends_by_depth = zip(
        *(column.tolist() for column in np.unique(scan.end_depths, return_counts=True))
    )
    counts = {"ends": list(ends_by_depth), "spare_ends": len(scan.spare_ends)}
    return {"quoted": scan.quoted, "depth": scan.depth, **counts}


def _build_chunks(
    syntax: RecordSyntax, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces of each split in a batch into a chunk and summarize its scans.

    The separator is restored before every piece except the first in a file.
    """
    previous_key = None
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("file", "split")
        )
        for start, end in pairwise([0, *np.union1d(*run_ends).tolist()]):
            split_key = {name: batch[name][start].as_py() for name in ("file", "split")}
            prefix = [b""] if split_key["split"] or split_key == previous_key else []
            text = syntax.separator.encode().join(
                prefix + batch["piece"][start:end].to_pylist()
            )
            summaries = [
                _summarize_scan(syntax.scan(text, quoted)) for quoted in (False, True)
            ]
            yield pa.RecordBatch.from_pylist(
                [split_key | {"text": text, "outcomes": summaries}], _CHUNK_SCHEMA
            )
            previous_key = split_key


def _resolve_start_states(chunks_df: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute the start state of each ``chunk``: ``quoted``, ``depth`` and ``record_no``.

    ``unclosed`` is true if the chunk ends in a record that has an unclosed quote at end of file.
    ``balanced`` is true if the file ends outside all quotes and braces.
    """

    def over_preceding(aggregate: str) -> str:
        frame = "ORDER BY split, chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce({aggregate} OVER (PARTITION BY file {frame}), 0)"

    toggles_at_reset = "max(IF(outcomes[0].quoted = outcomes[1].quoted, flips, 0))"
    num_ends = (
        f"coalesce(try_element_at(outcomes[quoted].ends, {syntax.depth} - depth), 0)"
    )
    file_window = "OVER (PARTITION BY file)"
    quoted_at_eof = (
        f"max_by(outcomes[quoted].quoted, struct(split, chunk)) {file_window}"
    )
    is_unclosed = f"{quoted_at_eof} AND {over_preceding('sum(ends)')} + ends = sum(ends) {file_window}"
    is_balanced = (
        f"NOT {quoted_at_eof} AND sum(outcomes[quoted].depth) {file_window} = 0"
    )
    record_no = over_preceding(
        "sum(ends + IF(unclosed, outcomes[quoted].spare_ends, 0))"
    )
    return (
        chunks_df.selectExpr(
            "*", f"{over_preceding('sum(int(outcomes[0].quoted))')} AS flips"
        )
        .selectExpr(
            "*", f"int((flips - {over_preceding(toggles_at_reset)}) % 2) AS quoted"
        )
        .selectExpr("*", f"{over_preceding('sum(outcomes[quoted].depth)')} AS depth")
        .selectExpr("*", f"{num_ends} AS ends")
        .selectExpr("*", f"{is_unclosed} AS unclosed", f"{is_balanced} AS balanced")
        .selectExpr("*", f"{record_no} AS record_no")
        .selectExpr(
            "chunk",
            "quoted = 1 AS quoted",
            "depth",
            "unclosed",
            "balanced",
            "record_no",
        )
    )


def _split_chunks(syntax: RecordSyntax, whole: bool, batches: Iterator[pa.RecordBatch]):
    """Yield each chunk's complete records if ``whole``, else its leading and trailing fragments."""
    for chunk in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        scan = syntax.scan(chunk["text"], chunk["quoted"])
        ends = scan.ends[scan.end_depths + chunk["depth"] == syntax.depth]
        if chunk["unclosed"]:
            ends = np.append(ends, scan.spare_ends)
        offsets = np.concatenate([[0], ends, [len(chunk["text"])]]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chunk["text"])]
        indices = np.arange(1, len(ends)) if whole else np.unique([0, len(ends)])
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(chunk[name], len(indices))
                    for name in ("file", "split", "chunk")
                },
                "record_no": chunk["record_no"] + indices,
                "text": pa.Array.from_buffers(pa.binary(), len(ends) + 1, buffers).take(
                    indices
                ),
            }
        )


def split_records(spark: SparkSession, path: str, syntax: RecordSyntax) -> DataFrame:
    """Split the files at ``path`` into rows of ``file``, zero-based ``record_no`` and ``text``.

    Concatenating a file's records reproduces the file, except for a trailing separator. An
    unbalanced document produces a single empty record, because everything after the syntax error
    could otherwise end up in one huge record.
    """
    pieces_df = spark.read.text(
        path, lineSep=syntax.separator, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS piece",
    )
    # Checkpoint the chunks, since a rescan could split the files at different offsets.
    chunks_df = checkpoint(
        pieces_df.mapInArrow(
            partial(_build_chunks, syntax), from_arrow_schema(_CHUNK_SCHEMA)
        ).selectExpr("*", "monotonically_increasing_id() AS chunk")
    )
    resolved_df = chunks_df.drop("outcomes").join(
        broadcast_if_few_rows(_resolve_start_states(chunks_df, syntax)), "chunk"
    )
    if syntax.one_document:
        resolved_df = resolved_df.selectExpr(
            "* EXCEPT (text, record_no)",
            "IF(balanced, text, X'') AS text",
            "IF(balanced, record_no, 0) AS record_no",
        )
    schema = "file string, split bigint, chunk bigint, record_no bigint, text binary"
    complete_df, fragments_df = (
        resolved_df.mapInArrow(partial(_split_chunks, syntax, whole), schema)
        for whole in (True, False)
    )
    sorted_fragments = (
        "sort_array(collect_list(struct(split, chunk, string(text) AS text)))"
    )
    reassembled_df = fragments_df.groupBy("file", "record_no").agg(
        expr(f"array_join({sorted_fragments}.text, '')")
    )
    return complete_df.selectExpr("file", "record_no", "string(text) AS text").union(
        reassembled_df
    )


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` is too large for a single task."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return files.summarize_files(spark, path).largest > min(
        max_partition_bytes, MAX_UNSPLIT_FILE_BYTES
    )
