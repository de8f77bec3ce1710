"""Stream deduplication with bounded state, supporting arbitrarily late duplicates.

Spark's state store holds the ids for the last few days of event time, which covers nearly all rows.
It evicts older ids and would drop their rows as late, so all rows also bypass the stateful
operator. Rows that may be behind the watermark are looked up in an id table partitioned by day.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.session import checkpoint, run_concurrently
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import Output
from freshet.streaming.runner import BatchWriter, run_stream
from freshet.workspace import Workspace

# State retention in days of event time. Must not change during the lifetime of a stream.
DEDUP_WINDOW_DAYS = 2

_DEDUP_KEYS = ("row_id", "day")


def _deduplicate_ids(ids: DataFrame) -> DataFrame:
    """Return the ids that Spark's state store identifies as new within the watermark."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["row_id"].to_numpy(), return_index=True)[1]
            )

    # All duplicates of an id are shuffled to one task, so deduplicate each Arrow batch first.
    return (
        ids.mapInArrow(deduplicate_batches, ids.schema)
        .selectExpr("*", "timestamp_seconds(day * 86400L) AS midnight")
        .withWatermark("midnight", f"{DEDUP_WINDOW_DAYS} days")
        .dropDuplicatesWithinWatermark(list(_DEDUP_KEYS))
        .selectExpr(*_DEDUP_KEYS, "true AS new")
    )


@dataclass(frozen=True)
class StreamDeduplicator:
    """Deduplicates a stream written to ``target``. Duplicates have the same id and event time."""

    target: Output
    row_id: str
    event_time: str

    @property
    def seen(self) -> KeyedTable:
        """The table of processed ids, each with the batch that first emitted it."""
        columns = {"row_id": "bigint", "day": "int", "batch": "bigint"}
        return KeyedTable(f"{self.target.name}_ids", columns, _DEDUP_KEYS, period="day")

    def _firsts(self, ws: Workspace, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one ``row`` for each id in the batch that no earlier batch contained."""
        # The watermark lags the latest day seen, so this day gives an upper bound for it.
        latest_day = max(
            [DEDUP_WINDOW_DAYS, *self.seen.periods(ws.spark, ws.path(self.seen))]
        )
        is_late = f"day <= {latest_day - DEDUP_WINDOW_DAYS}"
        agg_exprs = (
            "collect_set(day)",
            "coalesce(min(row_id), 0)",
            "coalesce(max(row_id), 0)",
        )
        late_days, min_id, max_id = (
            batch_df.filter(is_late).selectExpr(*agg_exprs).first()
        )
        seen_ids = (
            ws.read_periods(self.seen, late_days)
            .filter(f"batch < {batch_id} AND row_id BETWEEN {min_id} AND {max_id}")
            .selectExpr(*_DEDUP_KEYS, "false AS new")
        )
        return (
            batch_df.unionByName(seen_ids, allowMissingColumns=True)
            .groupBy(*_DEDUP_KEYS)
            .agg(expr("any_value(row, true) AS row"), expr("min(new) AS new"))
            .filter(f"coalesce(new, {is_late})")
        )

    def follow(
        self,
        ws: Workspace,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: BatchWriter,
        interval: str | None,
    ) -> None:
        """Run ``stream_df`` and pass the first occurrence of each row to ``write_batch``.

        ``transform`` is applied before the shuffle. It must preserve every row, along with its id
        and event time. A batch that is replayed after a restart receives the same rows.
        """
        day_expr = f"coalesce(unix_date(CAST({self.event_time} AS DATE)), 0)"
        key_exprs = f"{self.row_id} AS row_id", f"{day_expr} AS day"
        rows = transform(stream_df).selectExpr(*key_exprs, "struct(*) AS row")
        new_ids = _deduplicate_ids(stream_df.selectExpr(*key_exprs))

        def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            # Spark runs an empty micro-batch whenever it has state to evict.
            if batch_df.isEmpty():
                return
            new_rows = checkpoint(self._firsts(ws, batch_df, batch_id))
            run_concurrently(
                ws.spark,
                partial(
                    ws.upsert,
                    self.seen,
                    new_rows.selectExpr("*", f"{batch_id} AS batch"),
                ),
                partial(write_batch, new_rows.select("row.*"), batch_id),
            )

        combined = rows.unionByName(new_ids, allowMissingColumns=True)
        run_stream(
            ws, combined, self.target, write_new_rows, interval, ledger=self.seen
        )
