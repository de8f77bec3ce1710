"""Access to a job's input and output folders, with lineage tracking."""

import inspect
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from freshet.origins import (
    FreshnessChecker,
    Lineage,
    load_lineage,
    bump_output_version,
    save_lineage,
    fingerprint_input,
    invalidate_lineage,
)
from freshet.session import new_scratch_path, run_concurrently
from freshet.sources.keyed import KeyedTable
from freshet.sources.outputs import BatchedTable, CsvLog, Output
from freshet.sources.tables import check_table, read_table

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, str], DataFrame]


class Workspace:
    """An input folder with the source tables, and an output folder shared by the jobs.

    ``input_dir`` may be a comma-separated list; a table is read from the first folder that has it.
    Without an ``output_dir``, results go to a new folder under ``spark.checkpoint.dir``.

    A workspace tracks what its job reads and records that as the lineage of every output it writes,
    along with the ``options`` that affect the job's result.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        **options: Any,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self._chosen_output_dir = output_dir
        self._options = options
        self._tables: dict[str, DataFrame] = {}
        self._stamps: dict[str, dict | None] = {}
        self._editions: dict[str, str | None] = {}
        self._written: set[str] = set()

    @cached_property
    def output_dir(self) -> str:
        """The folder that outputs are stored in."""
        return self._chosen_output_dir or new_scratch_path(self.spark)

    def watch(self, *names: str) -> None:
        """Fingerprint input tables and register them as dependencies of this job's outputs."""
        for name in set(names) - self._stamps.keys():
            self._stamps[name] = fingerprint_input(self.spark, self.input_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read an input table and register it as a dependency."""
        if name not in self._tables:
            # Fingerprint before reading, so a file arriving in between counts as a change next run.
            self.watch(name)
            self._tables[name] = read_table(self.spark, self.input_dir, name)
        return self._tables[name]

    def has_table(self, name: str) -> bool:
        """Return whether an input table exists in any supported format."""
        self.watch(name)
        return self._stamps[name] is not None

    def check_tables(self, *names: str) -> None:
        """Validate that the input tables exist and match their declared schemas."""
        checks = (
            partial(check_table, self.spark, self.input_dir, name) for name in names
        )
        run_concurrently(self.spark, *checks)

    def path(self, output: Output) -> str:
        """Return the storage path of an output."""
        return f"{self.output_dir}/{output.name}"

    def has(self, output: Output) -> bool:
        """Return whether an output has been completely written."""
        return output.exists(self.spark, self.path(output))

    def audit(self) -> FreshnessChecker:
        """Create a new checker for detecting stale outputs."""
        return FreshnessChecker(self.spark, self.input_dir, self.output_dir)

    def is_current(self, output: Output) -> bool:
        """Return whether an output exists and its dependencies are unchanged since it was built."""
        return self.has(output) and not self.audit().change(output.name)

    def predates(self, output: Output, table_name: str) -> bool:
        """Return whether an input table's files have changed since an output was built from it."""
        lineage = load_lineage(self.spark, self.output_dir, output.name) or Lineage()
        fingerprint = lineage.inputs.get(table_name)
        return self.has_table(table_name) and fingerprint not in (
            None,
            self._stamps[table_name],
        )

    def read(self, output: Output) -> DataFrame:
        """Read a stored output, tracking its version as a dependency unless this job built it."""
        if output.name not in self._written:
            lineage = load_lineage(self.spark, self.output_dir, output.name)
            self._editions[output.name] = lineage and lineage.edition
        return output.read(self.spark, self.path(output))

    def read_periods(self, table: KeyedTable, periods: Collection[int]) -> DataFrame:
        """Read the given period partitions of a keyed table."""
        return table.read(self.spark, self.path(table), periods)

    def _record(
        self, output: Output, source_versions: Mapping[str, str | None]
    ) -> None:
        upstream = {
            name: version
            for name, version in source_versions.items()
            if name not in self._written
        }
        lineage = Lineage(dict(self._stamps), upstream, self._options)
        save_lineage(self.spark, self.output_dir, output.name, lineage)

    @contextmanager
    def _making(self, *outputs: Output) -> Iterator[None]:
        """Mark the outputs as stale until all are written, then record their lineage."""
        for output in outputs:
            invalidate_lineage(self.spark, self.output_dir, output.name)
            self._written.add(output.name)
        yield
        for output in outputs:
            self._record(output, dict(self._editions))

    @contextmanager
    def _adding_to(self, *tables: Output) -> Iterator[None]:
        """Bump the tables' versions first, so downstream outputs go stale even if the job fails.

        Incrementally updated tables change together, so none is recorded as another's dependency.
        """
        for table in tables:
            bump_output_version(self.spark, self.output_dir, table.name)
        yield
        for table in tables:
            self._record(table, {})

    def write(self, output: Output, df: DataFrame) -> DataFrame:
        """Overwrite an output and return the stored result."""
        with self._making(output):
            output.write(df, self.path(output))
        return self.read(output)

    def write_all(self, results: Mapping[Output, DataFrame]) -> None:
        """Overwrite multiple outputs concurrently."""
        writes = (
            partial(output.write, df, self.path(output))
            for output, df in results.items()
        )
        with self._making(*results):
            run_concurrently(self.spark, *writes)

    def append(self, output: CsvLog, df: DataFrame, complete: bool) -> None:
        """Append rows to a log. It stays stale unless ``complete`` says it covers all the input."""
        if complete:
            with self._making(output):
                output.append(df, self.path(output))
        else:
            invalidate_lineage(self.spark, self.output_dir, output.name)
            output.append(df, self.path(output))

    def write_batch(
        self, batch_id: int, results: Mapping[BatchedTable, DataFrame]
    ) -> None:
        """Write a micro-batch to multiple tables. Lineage is recorded per table, not per batch."""
        partitions = {table.batch(batch_id): df for table, df in results.items()}
        writes = (
            partial(part.write, df, self.path(part)) for part, df in partitions.items()
        )
        with self._adding_to(*results):
            run_concurrently(self.spark, *writes)

    def upsert(
        self, table: KeyedTable, df: DataFrame, delete_where: str = "false"
    ) -> None:
        """Upsert the rows of ``df`` into a keyed table, leaving its other rows unchanged."""
        with self._adding_to(table):
            table.upsert(df, self.path(table), delete_where)

    def merge(
        self, table: KeyedTable, df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``upsert``, but for changes that affect most of a table. Return the stored table."""
        with self._making(table):
            table.merge(df, self.path(table), by)
        return self.read(table)

    def run(self, *jobs: Job) -> None:
        """Run independent jobs concurrently on this workspace's folders."""
        steps = (
            partial(job, self.spark, self.input_dir, self.output_dir) for job in jobs
        )
        run_concurrently(self.spark, *steps)

    def update(self, jobs_by_output: Mapping[Output, Job]) -> None:
        """Rebuild missing or stale outputs, running each job at most once.

        A job reuses the options that its output was last built with. Options bound by a ``partial``
        override those, and an output built with different values is stale.
        """
        checker, pending_jobs = self.audit(), {}
        for output, job in jobs_by_output.items():
            overrides = job.keywords if isinstance(job, partial) else {}
            reason = (
                checker.change(output.name, **overrides)
                if self.has(output)
                else "it is missing"
            )
            if reason:
                log.info("Making %s, since %s", output.name, reason)
                saved_options = (checker.origin(output.name) or Lineage()).options
                reused_keys = (
                    saved_options.keys()
                    & inspect.signature(job).parameters.keys() - overrides.keys()
                )
                pending_jobs[job] = partial(
                    job, **{option: saved_options[option] for option in reused_keys}
                )
        self.run(*pending_jobs.values())

    def need(self, jobs_by_output: Mapping[Output, Job]) -> list[DataFrame]:
        """Read the outputs, first rebuilding any that are missing or stale."""
        self.update(jobs_by_output)
        return [self.read(output) for output in jobs_by_output]
