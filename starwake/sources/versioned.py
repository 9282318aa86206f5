"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they rename, so an interrupted job can lose data, and a
table cannot be overwritten by a query that reads it. Here every write goes to new folders, and a
small manifest then lists the folders (parts) that make up the table::

    <root>/data/<write id>/part=<key>/*.parquet
    <root>/manifests/<version>.json

A table supports one writer at a time; on a version conflict the commit fails and changes nothing.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from math import inf
from posixpath import dirname
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwake.session import configured
from starwake.sources.files import Folder
from starwake.sources.scratch import cached
from starwake.sources.tables import columns_of, create_empty_df

_MANAGED_PATH_PATTERN = re.compile(
    r"data/[0-9a-f]{32}(/part=[\w-]+)?|manifests/[0-9]{12}\.json(\.draft-[0-9a-f]{32})?"
)


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its folders, each with a label, and the batches committed so far."""

    version: int = 0
    parts: dict[str, Any] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None and self.batches.get(batch.source, -inf) >= batch.number
        )


class VersionedTable:
    """A partitioned zstd Parquet table whose parts are added and replaced atomically.

    ``part_key`` is the partition expression. Its values are collected on the driver, so its
    cardinality must not grow with data volume: use a date or a fixed set of labels. ``regroup``
    rebalances by key before writing, which is not worth the shuffle if each task has few keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        part_key: Column | None = None,
        regroup: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, root)
        self._part_key = lit("all") if part_key is None else part_key
        self._regroup = regroup and part_key is not None
        self._newest_seen = Manifest()
        # Maps each folder and manifest written by this instance to the last version that uses it.
        self._own_parts: dict[str, int] = {}

    def manifest(self) -> Manifest:
        """Return the current manifest, which is empty if the table has never been written."""
        cached_name, next_name = (
            _manifest_name(self._newest_seen.version + i) for i in (0, 1)
        )
        if not self.folder.exists(cached_name) or self.folder.exists(next_name):
            for name in self.folder.glob(f"manifests/{'[0-9]' * 12}.json")[-1:]:
                self._newest_seen = Manifest(**json.loads(self.folder.read_text(name)))
        return self._newest_seen

    def keys(self) -> set[str]:
        """Return the keys of all non-empty partitions."""
        return set(self.manifest().parts.values())

    def part_sizes(self, key: str) -> list[int]:
        """Return the size in bytes of each part with the given partition key."""
        parts = self.manifest().parts
        return [self.folder.size(part) for part, label in parts.items() if label == key]

    def read(self, keys: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partition keys."""
        parts = self.manifest().parts
        return self.scan(
            part for part, key in parts.items() if keys is None or key in keys
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, (), batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.replace(df, self.keys(), batch)

    def replace(
        self, df: DataFrame, keys: Collection[str], batch: Batch | None = None
    ) -> None:
        """Atomically append ``df`` and drop the existing parts with the given partition keys."""
        base = self.manifest()
        if not base.includes(batch):
            retained = {
                part: key for part, key in base.parts.items() if key not in keys
            }
            self.commit(
                base, retained | self.stage(df, self._part_key, self._regroup), batch
            )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> list[str]:
        """Rewrite only the affected partitions, as ``merge_fn(current_df, changes_df)``.

        Returns the affected partition keys, even if the batch was already committed.
        """
        with cached(changes_df):
            affected_keys_df = changes_df.select(
                self._part_key.cast("string")
            ).distinct()
            keys = sorted(key for (key,) in affected_keys_df.collect())
            if keys:
                self.replace(merge_fn(self.read(keys), changes_df), keys, batch)
        return keys

    def fold_parts(self, most: int) -> None:
        """Compact the smaller half of the parts in each partition with more than ``most`` parts."""
        base = self.manifest()
        small_parts = []
        for key, part_count in Counter(base.parts.values()).items():
            if part_count > most:
                parts = [part for part, label in base.parts.items() if label == key]
                small_parts += sorted(parts, key=self.folder.size)[
                    : part_count // 2 + 1
                ]
        if small_parts:
            retained = {
                part: key for part, key in base.parts.items() if part not in small_parts
            }
            self.commit(
                base,
                retained
                | self.stage(self.scan(small_parts), self._part_key, regroup=True),
            )

    def scan(self, parts: Iterable[str], key_type: str | None = None) -> DataFrame:
        """Read the given parts, adding the partition column ``part`` if ``key_type`` is set."""
        schema = f"{self.schema}, part {key_type}" if key_type else self.schema
        paths = [self.folder / part for part in parts]
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if key_type:
            reader = reader.options(
                basePath=self.folder / "data", ignoreInvalidPartitionPaths=True
            )
        # Cap file listing parallelism; Spark would otherwise launch one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with configured(self.spark, listing_conf):
            return reader.parquet(*paths)

    def stage(
        self, df: DataFrame, part_key: Column, regroup: bool, order: Sequence[str] = ()
    ) -> dict[str, str]:
        """Write ``df`` to new, uncommitted folders and return each folder's partition key."""
        typed_df = df.selectExpr(
            *(
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in columns_of(self.schema)
            )
        )
        keyed_df = typed_df.withColumn("part", part_key)
        if regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            keyed_df = keyed_df.hint("rebalance", "part").sortWithinPartitions(
                "part", *order
            )
        write_dir = f"data/{uuid4().hex}"
        # Opening a small file costs more than writing it, so use many tasks for small partitions.
        coalesce_conf = {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
        }
        with configured(self.spark, coalesce_conf if regroup else {}):
            keyed_df.write.partitionBy("part").parquet(
                self.folder / write_dir, compression="zstd"
            )
        parts = self.folder.glob(f"{write_dir}/part=*")
        self._own_parts |= dict.fromkeys(parts, 0)
        return {part: unquote(part.rpartition("=")[2]) for part in parts}

    def commit(
        self, base: Manifest, parts: dict[str, Any], batch: Batch | None = None
    ) -> None:
        """Commit the version after ``base``, containing exactly the given parts."""
        batches = base.batches | ({batch.source: batch.number} if batch else {})
        manifest = Manifest(base.version + 1, parts, batches)
        name = _manifest_name(manifest.version)
        if self.manifest().version != base.version:
            raise FileExistsError(self.folder / name)
        self.folder.create_text(name, json.dumps(vars(manifest), separators=(",", ":")))
        self._newest_seen = manifest
        self._own_parts |= dict.fromkeys(
            [*self._own_parts.keys() & parts, name], manifest.version
        )

    def sweep(self, keep_versions: int = 0) -> None:
        """Delete the unreferenced folders and manifests written by this instance.

        The previous ``keep_versions`` versions stay readable for queries that are still running.
        Files written by other runs are never deleted; :meth:`retired` lists them.
        """
        current = self.manifest()
        for part, last_version in list(self._own_parts.items()):
            if (
                part not in current.parts
                and last_version < current.version - keep_versions
            ):
                self.folder.fs.delete(self.folder.path(part), True)
                del self._own_parts[part]

    def retired(self) -> list[str]:
        """List the folders and manifests that the current version does not reference.

        They are safe to clean up while no job is using the table.
        """
        current = self.manifest()
        write_dirs = set(map(dirname, current.parts))
        referenced = {*current.parts, *write_dirs, _manifest_name(current.version)}
        parts = [
            part
            for part in self.folder.glob("data/*/part=*")
            if dirname(part) in write_dirs
        ]
        paths = filter(
            _MANAGED_PATH_PATTERN.fullmatch,
            self.folder.glob("{data,manifests}/*") + parts,
        )
        return [self.folder / path for path in paths if path not in referenced]


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"
