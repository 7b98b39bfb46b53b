"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new
directory, and a small versioned commit file then lists the directories that make up the table::

    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_commits/<version>.json

A failed or interrupted write leaves no commit, so readers still see the previous version. Commits also
record which loads have been applied, making retries idempotent. Concurrent writers are not supported.

After a commit, obsolete directories are removed from the table so that plain Parquet readers see only current
rows. Those written by the current run are deleted; those from earlier runs are moved to ``<table>/_replaced``.
"""

import json
import logging
import math
import re
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptally.files import HadoopFileSystem

MAX_LAYERS = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_REPLACED = "_replaced"
_RETAINED_COMMITS = 3
_WRITE_NAME = re.compile("write=w[0-9a-f]{32}")

# Maps each partition to the write directories that contain its rows, oldest first.
Writes = dict[str, list[str]]

_log = logging.getLogger(__name__)


class LoadId(NamedTuple):
    """Identifies a unit of input, such as a micro-batch. Load numbers must increase within each source."""

    source: str
    number: int = 0


class Table:
    """Table at ``path``, optionally partitioned by a column of dates, numbers or plain ASCII words.

    Rows are rebalanced by partition before writing, so small partitions get one file and large
    ones get several. Disable ``regroup`` if writes touch only a few partitions.

    Every write method takes an optional ``load_id`` and is a no-op if that load is already committed.
    With ``keep_replaced``, obsolete directories are left in place for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        regroup: bool = True,
        keep_replaced: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._regroup = regroup
        self._keep_replaced = keep_replaced
        self._files = HadoopFileSystem(spark, path)
        self._commits = f"{self.path}/_commits"
        self._tidy = False

    def exists(self) -> bool:
        return self._latest()["schema"] is not None

    def loads(self) -> dict[str, int]:
        """Return the last committed load number for each source."""
        return self._latest()["loads"]

    def holds(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self.loads().get(load_id.source, -math.inf) >= load_id.number
        )

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table does not exist."""
        schema = self._latest()["schema"]
        return StructType.fromJson(schema).names if schema else []

    def partitions(self, min_layers: int = 1) -> list[str | None]:
        """Return the values, as strings, of partitions with rows from at least ``min_layers`` writes."""
        writes = self._latest()["writes"]
        values = (
            name.partition("=")[2] for name in writes if len(writes[name]) >= min_layers
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the distinct partition values in ``df``, or None (the whole table) if unpartitioned."""
        if self.partition_by is None:
            return None
        return [row[0] for row in df.select(self.partition_by).distinct().collect()]

    def layers(self, partitions: Iterable | None = None) -> int:
        """Return the maximum number of layers (writes) in any selected partition."""
        return max(
            map(len, self._select(self._latest(), partitions).values()), default=0
        )

    def folders(self) -> list[str]:
        """List the table's current data directories, for tools that read Parquet directly."""
        return self._folders(self._latest()["writes"])

    def obsolete_folders(self) -> list[str]:
        """List the directories of replaced, failed or in-progress writes."""
        archived_dirs = (
            f"{_REPLACED}/{name}"
            for name in self._files.names_in(f"{self.path}/{_REPLACED}")
        )
        return [
            f"{self.path}/{name}"
            for name in (*self._unused(self._writes_on_disk()), *archived_dirs)
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. It stays valid until its rows are replaced."""
        commit = self._latest()
        return self._read(commit, self._select(commit, partitions))

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the table with ``df``, creating the table if needed."""
        self._write(df, load_id, keep=lambda partition, writes: [])

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df``, creating the table if needed."""
        self._write(df, load_id, keep=lambda partition, writes: writes)

    def replace_partitions(
        self, partitions: Iterable, df: DataFrame, load_id: LoadId | None = None
    ) -> None:
        """Atomically truncate the given partitions and append ``df``."""
        truncated = set(map(self._partition_name, partitions))
        self._write(
            df,
            load_id,
            keep=lambda partition, writes: [] if partition in truncated else writes,
        )

    def add_layer(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_layers: int = MAX_LAYERS,
    ) -> None:
        """Append ``merge_fn(df)``, compacting any partition that would exceed ``max_layers`` layers.

        Compaction merges a partition's newest layers with ``df`` and rewrites them. To limit write
        amplification, an older, larger layer is included only once the newer ones total half its size.
        """
        commit, to_compact = self._latest(), {}
        if self.layers() >= max_layers:
            for partition, writes in self._select(
                commit, self.partitions_of(df)
            ).items():
                if len(writes) >= max_layers:
                    to_compact[partition] = writes[
                        self._settled_layers(partition, writes[:max_layers]) :
                    ]
        if to_compact:
            df = self._read(commit, to_compact).unionByName(df)

        def get_retained_writes(partition: str, writes: list[str]) -> list[str]:
            return [
                write_dir
                for write_dir in writes
                if write_dir not in to_compact.get(partition, ())
            ]

        self._write(merge_fn(df), load_id, get_retained_writes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
        partitions: Collection | None = None,
    ) -> None:
        """Union the existing rows with ``changes``, apply ``merge_fn``, and overwrite or create the table.

        If ``partitions`` is given, only those are read and rewritten. They must cover all of ``changes``.
        """
        if self.exists():
            changes = self.read(partitions).unionByName(
                changes, allowMissingColumns=True
            )
        if partitions is None:
            self.replace(merge_fn(changes), load_id)
        else:
            self.replace_partitions(partitions, merge_fn(changes), load_id)

    def _settled_layers(self, partition: str, writes: list[str]) -> int:
        sizes = [self._files.size(path) for path in self._folders({partition: writes})]
        return next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(sizes) - 1,
        )

    def _read(self, commit: dict, writes: Writes) -> DataFrame:
        if commit["schema"] is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*self._folders(writes)).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        load_id: LoadId | None,
        keep: Callable[[str, list[str]], list[str]],
    ) -> None:
        if self.holds(load_id):
            _log.info(
                "%s already holds load %d of %s",
                self.path,
                load_id.number,
                load_id.source,
            )
            self._retire({})
            return
        previous = self._latest()
        writes = {
            name: retained
            for name, layers in previous["writes"].items()
            if (retained := keep(name, layers))
        }
        if (
            writes
            and StructType.fromJson(previous["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"{df.schema.simpleString()} does not fit the table at {self.path}"
            )

        write_dir = self._files.claim_name(self.path, "write=w")
        try:
            for partition in self._write_files(df, f"{self.path}/{write_dir}"):
                writes[partition] = [*writes.get(partition, []), write_dir]
            commit = {
                "version": previous["version"] + 1,
                "schema": df.schema.jsonValue(),
                "writes": writes,
                "loads": previous["loads"]
                | ({load_id.source: load_id.number} if load_id else {}),
            }
            if self._latest()["version"] != previous["version"]:
                raise FileExistsError(
                    f"another writer has changed the table at {self.path}"
                )
            self._files.publish_text(
                self._commits, _commit_name(commit["version"]), json.dumps(commit)
            )
        except BaseException:
            for orphaned_dir in self._unused({_WHOLE_TABLE: [write_dir]}):
                self._files.remove_if_own(f"{self.path}/{orphaned_dir}")
            raise
        _log.info(
            "%s is now at version %d, with %s", self.path, commit["version"], write_dir
        )
        # Include the new write in the cleanup: if it is empty, no partition references it.
        self._retire(
            previous["writes"]
            | {_WHOLE_TABLE: [*previous["writes"].get(_WHOLE_TABLE, ()), write_dir]}
        )

    def _retire(self, candidates: Writes) -> None:
        """Clean up unreferenced data and old commits. The first call also scans for orphans from interrupted runs."""
        if self._keep_replaced:
            return
        expired_commits = self._files.names_in(self._commits)[:-_RETAINED_COMMITS]
        unreferenced = self._unused(
            candidates if self._tidy else self._writes_on_disk()
        )
        for name in (*unreferenced, *(f"_commits/{name}" for name in expired_commits)):
            if not self._files.remove_if_own(f"{self.path}/{name}"):
                self._files.move(
                    f"{self.path}/{name}",
                    f"{self.path}/{_REPLACED}/{name.lstrip('_').replace('/', ',')}",
                )
        self._tidy = True

    def _unused(self, candidates: Writes) -> list[str]:
        """Return the candidate writes that no partition references, plus the replaced partitions of the rest."""
        current = self._latest()["writes"]
        active = {write_dir for writes in current.values() for write_dir in writes}
        unreferenced = set()
        for partition, writes in candidates.items():
            replaced = set(writes).difference(current.get(partition, ()))
            unreferenced |= replaced - active
            unreferenced |= {
                f"{write_dir}/{partition}"
                for write_dir in replaced & active
                if partition != _WHOLE_TABLE
            }
        return sorted(unreferenced)

    def _writes_on_disk(self) -> Writes:
        writes = {
            _WHOLE_TABLE: list(
                filter(_WRITE_NAME.fullmatch, self._files.names_in(self.path))
            )
        }
        if _WHOLE_TABLE not in self._latest()["writes"]:
            for write_dir in writes[_WHOLE_TABLE]:
                for partition in self._files.names_in(f"{self.path}/{write_dir}"):
                    writes.setdefault(partition, []).append(write_dir)
        return writes

    def _write_files(self, df: DataFrame, path: str) -> list[str]:
        if self.partition_by is None:
            df.write.parquet(path)
            return [_WHOLE_TABLE]
        if self._regroup:
            df = df.hint("rebalance", F.col(self.partition_by))
        df.write.partitionBy(self.partition_by).parquet(path)
        return self._files.names_in(path)

    def _latest(self) -> dict:
        commit_files = self._files.names_in(self._commits)
        if not commit_files:
            return {"version": 0, "schema": None, "writes": {}, "loads": {}}
        return json.loads(self._files.read_text(f"{self._commits}/{commit_files[-1]}"))

    def _partition_name(self, value: object) -> str:
        if self.partition_by is None:
            raise ValueError(
                f"the table at {self.path} was opened without a partition column"
            )
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _select(self, commit: dict, partitions: Iterable | None) -> Writes:
        if partitions is None:
            return commit["writes"]
        selected = set(map(self._partition_name, partitions))
        return {
            partition: writes
            for partition, writes in commit["writes"].items()
            if partition in selected
        }

    def _folders(self, writes: Writes) -> list[str]:
        return [
            f"{self.path}/{write_dir}/{partition}"
            for partition, layers in writes.items()
            for write_dir in layers
        ]


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
