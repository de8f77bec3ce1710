"""Lineage tracking and staleness detection for stored outputs.

An output's lineage records fingerprints of the input tables and versions of the upstream outputs
that its job read. Workspaces capture these at runtime, so jobs need not declare their dependencies.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

from freshet.sources import files
from freshet.sources.tables import find_table


@dataclass(frozen=True)
class Lineage:
    """The input fingerprints, upstream output versions and job options used to build an output.

    ``edition`` is the output's own version ID, regenerated on every write.
    """

    inputs: dict[str, dict | None] = field(default_factory=dict)
    outputs: dict[str, str | None] = field(default_factory=dict)
    options: dict[str, Any] = field(default_factory=dict)
    edition: str = field(default_factory=lambda: uuid.uuid4().hex)


def fingerprint_input(spark: SparkSession, input_dir: str, table: str) -> dict | None:
    """Return a fingerprint that changes when a table's files are added, rewritten or removed."""
    path = find_table(spark, input_dir, table)
    return path and {"path": path, **files.summarize_files(spark, path)._asdict()}


def _get_lineage_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/_origins/{name}.json"


def list_tracked_outputs(
    spark: SparkSession, output_dir: str, prefix: str = ""
) -> Iterator[str]:
    """Yield the names of all outputs with a lineage file, including invalidated ones."""
    for name in files.list_names(spark, f"{output_dir}/_origins/{prefix}"):
        if name.endswith(".json"):
            yield prefix + name.removesuffix(".json")
        else:
            yield from list_tracked_outputs(spark, output_dir, f"{prefix}{name}/")


def load_lineage(spark: SparkSession, output_dir: str, name: str) -> Lineage | None:
    """Load an output's lineage, or return None if it is missing or the last write is incomplete."""
    payload = files.read_json(spark, _get_lineage_path(output_dir, name))
    if not payload:
        return None
    date_options = {
        option: date.fromisoformat(iso_date)
        for option, iso_date in payload.pop("days").items()
    }
    return Lineage(**{**payload, "options": payload["options"] | date_options})


def save_lineage(
    spark: SparkSession, output_dir: str, name: str, lineage: Lineage
) -> None:
    """Save the lineage of a fully written output."""
    date_options = {
        k: value.isoformat()
        for k, value in lineage.options.items()
        if isinstance(value, date)
    }
    other_options = {
        k: value for k, value in lineage.options.items() if k not in date_options
    }
    payload = {**asdict(lineage), "options": other_options, "days": date_options}
    files.write_json(spark, _get_lineage_path(output_dir, name), payload)


def invalidate_lineage(spark: SparkSession, output_dir: str, name: str) -> None:
    """Clear an output's lineage before a write, so that an interrupted write leaves it stale."""
    if files.exists(spark, _get_lineage_path(output_dir, name)):
        files.write_json(spark, _get_lineage_path(output_dir, name), {})


def bump_output_version(spark: SparkSession, output_dir: str, name: str) -> None:
    """Mark downstream outputs as stale before an append, without invalidating this output."""
    if lineage := load_lineage(spark, output_dir, name):
        save_lineage(
            spark, output_dir, name, replace(lineage, edition=Lineage().edition)
        )


class FreshnessChecker:
    """Check outputs for staleness, caching each input fingerprint and lineage on first read."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.origin = cache(lambda name: load_lineage(spark, output_dir, name))
        self._stamp = cache(lambda table: fingerprint_input(spark, input_dir, table))

    def change(self, name: str, **options: Any) -> str | None:
        """Return the reason an output is stale, or None if it is up to date.

        Only ``options`` recorded by the output's job are compared. A missing input table is
        ignored, since the output couldn't be rebuilt without it.
        """
        lineage = self.origin(name)
        if lineage is None:
            return f"{name} has not been written in full"
        for option, value in options.items():
            if lineage.options.get(option, value) != value:
                return f"{name} was made with another {option}"
        for table, saved_fingerprint in lineage.inputs.items():
            if self._stamp(table) not in (saved_fingerprint, None):
                return f"the input {table} has changed"
        for upstream, saved_version in lineage.outputs.items():
            # Compare versions before recursing: a dependency cycle always has an outdated version.
            if (
                upstream_lineage := self.origin(upstream)
            ) and upstream_lineage.edition != saved_version:
                return f"{upstream} has been rewritten"
            if reason := self.change(upstream):
                return reason
        return None
