"""A versioned Parquet table that supports atomic upserts and deletes."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.expressions import ddl
from freshet.operators.keys import keep_last, anti_join_null_safe
from freshet.sources import files
from freshet.sources.outputs import ParquetTable

# A partition is compacted into a new snapshot once it accumulates this many change sets.
MAX_CHANGE_SETS = 16

MANIFEST_FILE = "_manifest.json"
_VERSION_KINDS = ("changes", "folded", "full")


def _version_number(version: str) -> int:
    return int(version.partition("-")[0])


@dataclass
class _Manifest:
    """The state of a table after applying all versions numbered below ``next``.

    ``base`` is the latest full snapshot. ``live`` maps each partition to its latest snapshot and
    subsequent change sets.
    """

    next: int = 0
    base: str | None = None
    live: dict[str, list[str]] = field(default_factory=dict)

    def add(self, version: str, partitions: Collection[str]) -> None:
        """Register a committed version and the partitions it contains."""
        if version.endswith("-full"):
            self.base, self.live = version, {}
        for partition in partitions:
            prior_versions = (
                self.live.get(partition, []) if version.endswith("-changes") else []
            )
            self.live[partition] = [*prior_versions, version]

    def folders(
        self, partitions: Collection[str] | None = None
    ) -> list[tuple[str, str]]:
        """Return the live (version, partition) pairs for ``partitions``, or for all by default."""
        selected = self.live if partitions is None else sorted(partitions)
        return [
            (version, partition)
            for partition in selected
            for version in self.live.get(partition, ())
        ]


@dataclass(frozen=True, eq=False)
class KeyedTable(ParquetTable):
    """A table with primary key ``keys``, stored as a sequence of numbered versions.

    A version is a ``full`` snapshot, the ``changes`` from one upsert, or a compacted (``folded``)
    snapshot of some partitions. Versions are immutable and only become visible once Spark marks the
    write complete, so a failure at any point leaves the previous state readable. Only a single
    writer is supported.

    ``period`` is an optional integer expression derived from the keys, such as the year of a date.
    If set, each version is partitioned by it, and partitions are read and compacted independently.

    A manifest of the live directories is written after every version, so finding them takes a
    constant number of file system calls regardless of the table's history. The manifest is only a
    cache: versions missing from it after a failure are found by probing subsequent version numbers,
    and a lost manifest is rebuilt from the version directories.
    """

    keys: Sequence[str]
    period: str | None = None

    def exists(self, spark: SparkSession, path: str) -> bool:
        return self._manifest(spark, path).base is not None

    def periods(self, spark: SparkSession, path: str) -> list[int]:
        """Return the sorted periods that have been written to."""
        return sorted(
            int(partition.partition("=")[2])
            for partition in self._manifest(spark, path).live
        )

    def read(
        self, spark: SparkSession, path: str, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows. If ``periods`` is given, all other partitions are pruned."""
        partitions = (
            None if periods is None else {f"period={period}" for period in periods}
        )
        return self._rows_in(
            spark, path, self._manifest(spark, path).folders(partitions)
        )

    def write(self, df: DataFrame, path: str) -> None:
        self._add_version(self._manifest(df.sparkSession, path), df, path, "full")

    def merge(self, df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
        """Write a full snapshot of ``df`` plus the existing rows whose keys are not in ``df``.

        Intended for updates that affect most of the table. If ``by`` names a subset of the keys,
        ``df`` replaces every existing row that matches one of its rows on those columns.
        """
        if self.exists(df.sparkSession, path):
            existing_df = self.read(df.sparkSession, path).selectExpr(
                "*", "false AS _new"
            )
            replaced_expr = f"max(_new) OVER (PARTITION BY {', '.join(by or self.keys)}) AS _replaced"
            combined_df = existing_df.unionByName(self._declared(df, "true AS _new"))
            df = combined_df.selectExpr("*", replaced_expr).filter(
                "_new OR NOT _replaced"
            )
        self.write(df, path)

    def upsert(self, df: DataFrame, path: str, delete_where: str = "false") -> None:
        """Upsert ``df``, which must have one row per key, by writing it as a change set.

        Rows matching ``delete_where`` are tombstones that delete the existing row. The table is
        created if it doesn't exist.
        """
        spark = df.sparkSession
        is_deleted = f"({delete_where}) IS TRUE"
        manifest = self._manifest(spark, path)
        if manifest.base is None:
            self._add_version(manifest, df.filter(f"NOT ({is_deleted})"), path, "full")
            return
        changed_partitions = self._add_version(
            manifest, df, path, "changes", f"{is_deleted} AS _deleted"
        )
        if partitions_to_compact := [
            p for p in changed_partitions if len(manifest.live[p]) > MAX_CHANGE_SETS
        ]:
            compacted_df = self._rows_in(
                spark, path, manifest.folders(partitions_to_compact)
            )
            self._add_version(
                manifest, compacted_df, path, "folded" if self.period else "full"
            )

    def superseded(self, spark: SparkSession, path: str) -> list[str]:
        """Return obsolete directories, which can be deleted once running jobs have finished."""
        # Versions newer than the saved manifest are found by sequential probing, so leave no gaps.
        saved_manifest = files.read_json(spark, f"{path}/{MANIFEST_FILE}")
        versions = self._versions(spark, path)
        candidates = [
            v
            for v in versions[:-1]
            if not saved_manifest or _version_number(v) < saved_manifest["next"]
        ]
        manifest = self._manifest(spark, path)
        live = set(manifest.folders())
        live_versions = {manifest.base, *(version for version, _ in live)}
        stale_partitions = [
            f"{version}/{partition}"
            for version in live_versions.intersection(candidates)
            for partition in self._parts(spark, f"{path}/{version}")
            if self.period and (version, partition) not in live
        ]
        return sorted(
            f"{path}/{name}"
            for name in (*set(candidates) - live_versions, *stale_partitions)
        )

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        if self.period:
            partitioned_df = rows.selectExpr("*", f"{self.period} AS period").hint(
                "rebalance", "period"
            )
            partitioned_df.write.parquet(folder, partitionBy="period")
        else:
            rows.write.parquet(folder)

    def _add_version(
        self,
        manifest: _Manifest,
        df: DataFrame,
        path: str,
        kind: str,
        *metadata_exprs: str,
    ) -> set[str]:
        """Write the next version, update the manifest and return the partitions written."""
        spark = df.sparkSession
        version = f"{manifest.next:09d}-{kind}"
        versioned_df = self._declared(
            df, f"{manifest.next} AS _version", *metadata_exprs
        )
        self._write_folder(versioned_df, f"{path}/{version}")
        partitions = self._parts(spark, f"{path}/{version}")
        manifest.add(version, partitions)
        manifest.next += 1
        files.write_json(spark, f"{path}/{MANIFEST_FILE}", asdict(manifest))
        return partitions

    @staticmethod
    def _versions(spark: SparkSession, path: str) -> list[str]:
        """List all version names, including uncommitted ones, oldest first."""
        return [
            name
            for name in files.list_names(spark, path)
            if name.endswith(_VERSION_KINDS)
        ]

    @staticmethod
    def _versions_from(spark: SparkSession, path: str, first: int) -> Iterator[str]:
        """Like ``_versions``, but probe from version ``first`` instead of listing the directory."""
        for number in count(first):
            names = (f"{number:09d}-{kind}" for kind in _VERSION_KINDS)
            version = next(
                (name for name in names if files.exists(spark, f"{path}/{name}")), None
            )
            if version is None:
                return
            yield version

    def _parts(self, spark: SparkSession, folder: str) -> set[str]:
        """Return a version's partition directory names, or a single empty name if unpartitioned."""
        if not self.period:
            return {""}
        return {
            name
            for name in files.list_names(spark, folder)
            if name.startswith("period=")
        }

    def _manifest(self, spark: SparkSession, path: str) -> _Manifest:
        """Load the saved manifest and apply any committed versions it doesn't include yet."""
        if saved_manifest := files.read_json(spark, f"{path}/{MANIFEST_FILE}"):
            manifest = _Manifest(**saved_manifest)
            new_versions = self._versions_from(spark, path, saved_manifest["next"])
        else:
            manifest = _Manifest()
            new_versions = self._versions(spark, path)
        for version in new_versions:
            if files.is_write_complete(spark, f"{path}/{version}"):
                manifest.add(version, self._parts(spark, f"{path}/{version}"))
            manifest.next = _version_number(version) + 1
        return manifest

    def _rows_in(
        self, spark: SparkSession, path: str, live: list[tuple[str, str]]
    ) -> DataFrame:
        snapshot_paths = [
            f"{path}/{v}/{partition}"
            for v, partition in live
            if not v.endswith("-changes")
        ]
        change_paths = [
            f"{path}/{v}/{partition}" for v, partition in live if v.endswith("-changes")
        ]
        reader = spark.read.schema(ddl(self.columns))
        snapshot_df = (
            reader.parquet(*snapshot_paths) if snapshot_paths else self._no_rows(spark)
        )
        if not change_paths:
            return snapshot_df
        schema = ddl({**self.columns, "_version": "int", "_deleted": "boolean"})
        changes_df = spark.read.schema(schema).parquet(*change_paths)
        has_multiple_versions = (
            len({folder.rpartition("/")[0] for folder in change_paths}) > 1
        )
        latest_df = (
            keep_last(changes_df, self.keys, ["_version"])
            if has_multiple_versions
            else changes_df
        )
        upserts_df = latest_df.filter("NOT _deleted").drop("_version", "_deleted")
        return anti_join_null_safe(snapshot_df, changes_df, self.keys).unionByName(
            upserts_df
        )
