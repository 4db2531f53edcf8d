"""Versioned Parquet tables under one root directory, with atomic overwrites and upserts.

Overwriting a Parquet directory deletes it first, so an interrupted job loses the table. Here every
write goes to a new directory, ``<table>/table_version=N``, and is committed by ``_table.json``.
This metadata file maps each partition to its base version and any later patch versions.
Files are never deleted, and each table supports only one writer at a time.

A keyed table is partitioned by the key's season or month and by a hash of the first remaining key
column, usually the division. Lookups, patches and compaction touch only the affected partitions.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from matchform.scaling.counts import with_packed_counts
from matchform.scaling.groups import is_large_input
from matchform.scaling.joins import (
    MAX_BROADCAST_ROWS,
    join_lookup,
    join_null_safe,
    split_by_key_hashes,
)
from matchform.scaling.lineage import new_scratch_dir

MAX_PATCHES = 32
# Number of the session's shuffle partitions per hash bucket in a new table.
TASKS_PER_BUCKET = 16
MIN_BUCKETS = 8

_VERSION_COLUMN = "table_version"
_PARTITION_COLUMN = "table_part"
_TOMBSTONE_COLUMN = "key_removed"
_METADATA_FILE = "_table.json"
_DEFAULT_PARTITION = ""


@dataclass
class _Table:
    """Metadata for one table version. An unkeyed table has only ``_DEFAULT_PARTITION``."""

    schema: dict
    key: list[str]
    buckets: int
    copies: dict[str, int] = field(default_factory=dict)
    patches: dict[str, list[int]] = field(default_factory=dict)

    def uses(self, partition: str, version: int) -> bool:
        """Return whether ``version`` holds the partition's base data or one of its patches."""
        return version in (self.copies.get(partition), *self.patches.get(partition, ()))

    def partition_columns(self) -> tuple[list[str], list[str]]:
        """Return the key's period column and hash column, each as a list of at most one name."""
        schema = StructType.fromJson(self.schema)
        period_columns = [
            c for c in self.key if c == "season" or schema[c].dataType == DateType()
        ]
        return period_columns[:1], [c for c in self.key if c not in period_columns][:1]

    def partition(self) -> Column:
        """Build the expression for a row's partition value, such as ``2425_7``."""
        period_columns, hash_columns = self.partition_columns()
        # Seven characters cover a full season, or the year and month of a date.
        period_exprs = [
            f"regexp_replace(left(string({c}), 7), '[^0-9A-Za-z]', '')"
            for c in period_columns
        ]
        bucket_expr = f"pmod(xxhash64({', '.join(hash_columns) or 0}), {self.buckets})"
        return F.expr(f"concat_ws('_', {', '.join([*period_exprs, bucket_expr])})")


class Store:
    """Versioned tables stored under ``root``, on any file system that Spark can write to.

    If ``root`` is omitted, an empty store is created in the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_dir(spark)).rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(name for name in self._children(self.root) if self.has(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been committed and not retired since."""
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        table = self._existing(name)
        return self._read(name, table, {*table.copies, *table.patches})

    def replace(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``. A ``key`` is required to patch the table later."""
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(MIN_BUCKETS, shuffle_partitions // TASKS_PER_BUCKET)
        table = _Table(df.schema.jsonValue(), list(key), num_buckets)
        version, partitions = self._write(name, table, df)
        table.copies = dict.fromkeys(partitions, version)
        self._commit(name, version, table)

    def retire(self, name: str) -> None:
        """Soft-delete the table if it exists."""
        if self.has(name):
            self._commit(name, self._next_version(name), None)

    def patch(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``key`` and delete the keys that appear only in ``cleared``.

        Only the changes are written, and the operation is idempotent. The key need not be unique:
        all stored rows with a matching key are replaced. A partition that reaches ``MAX_PATCHES``
        patches is compacted into a new base version.
        """
        table = self._current(name)
        if table is None:
            self.replace(name, df, key)
            return
        if table.key != list(key):
            raise ValueError(f"Table {name!r} has the key {table.key}, not {list(key)}")
        changes = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*key, F.lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version, partitions = self._write(name, table, changes)
        for partition in partitions:
            table.patches.setdefault(partition, []).append(version)
        self._commit(name, version, table)
        if to_compact := [
            p for p in partitions if len(table.patches[p]) >= MAX_PATCHES
        ]:
            self._fold(name, table, to_compact)

    def read_matching(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Read the stored rows whose non-null ``key`` value appears in ``df``.

        Partitions are pruned if ``key`` includes the table's partition columns. A large table is
        filtered during the scan to avoid a full shuffle. ``df`` may be evaluated more than once.
        """
        table = self._existing(name)
        partitions = {*table.copies, *table.patches}
        period_columns, hash_columns = table.partition_columns()
        if table.key and {*period_columns, *hash_columns} <= set(key):
            partitions &= {
                p for (p,) in df.select(table.partition()).distinct().collect()
            }
        stored_df = self._read(name, table, partitions)
        lookup_keys = df.select(*key).distinct()
        if is_large_input(stored_df):
            if lookup_keys.count() * len(key) <= MAX_BROADCAST_ROWS:
                lookup_keys = F.broadcast(lookup_keys)
            else:
                stored_df, _ = split_by_key_hashes(
                    stored_df, key, df.select(F.xxhash64(*key))
                )
        return join_lookup(stored_df, lookup_keys, key, "left_semi")

    def with_stored(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Union ``df`` with the stored rows from ``read_matching``, if the table exists."""
        if not self.has(name):
            return df
        return df.unionByName(self.read_matching(name, df, key).select(*df.columns))

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention policy to expire."""
        directories = []
        for name in sorted(self._children(self.root)):
            table, latest_version = self._current(name), self._newest_version(name) or 0
            for version in (v for v in self._versions(name) if v < latest_version):
                partitions = self._parts(name, version) or [_DEFAULT_PARTITION]
                unreferenced = [
                    p for p in partitions if not (table and table.uses(p, version))
                ]
                unreferenced = (
                    [_DEFAULT_PARTITION] if unreferenced == partitions else unreferenced
                )
                directories += [self._folder(name, version, p) for p in unreferenced]
        return directories

    def _read(self, name: str, table: _Table, partitions: Collection[str]) -> DataFrame:
        """Merge base data and patches on read. Only patched partitions need a join."""

        def scan(locations: list[tuple[int, str]], schema: StructType) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{name}"
            )
            return reader.parquet(
                *(self._folder(name, *location) for location in sorted(locations))
            )

        def read_base(selected_partitions: set[str]) -> DataFrame:
            locations = [
                (table.copies[p], p) for p in selected_partitions & table.copies.keys()
            ]
            return scan(locations, StructType.fromJson(table.schema)).drop(
                _VERSION_COLUMN, _PARTITION_COLUMN
            )

        patched_partitions = table.patches.keys() & partitions
        unaffected_df = read_base(set(partitions) - patched_partitions)
        if not patched_partitions:
            return unaffected_df
        patch_locations = [
            (version, p) for p in patched_partitions for version in table.patches[p]
        ]
        patch_schema = (
            StructType.fromJson(table.schema)
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        changes = scan(patch_locations, patch_schema)
        latest_versions = changes.groupBy(*table.key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        if len(patch_locations) > len(patched_partitions):
            changes = join_null_safe(
                changes, latest_versions, [*table.key, _VERSION_COLUMN], "left_semi"
            )
        candidate_df = read_base(patched_partitions)
        if is_large_input(candidate_df):
            key_hashes = scan(patch_locations, patch_schema).select(
                F.xxhash64(*table.key)
            )
            candidate_df, unmatched_df = split_by_key_hashes(
                candidate_df, table.key, key_hashes
            )
            unaffected_df = unaffected_df.union(unmatched_df)
        retained_df = join_null_safe(
            candidate_df, latest_versions, table.key, "left_anti"
        )
        return unaffected_df.union(retained_df).union(
            changes.filter(f"NOT {_TOMBSTONE_COLUMN}").select(*unaffected_df.columns)
        )

    def _fold(self, name: str, table: _Table, partitions: list[str]) -> None:
        version, written_partitions = self._write(
            name, table, self._read(name, table, partitions)
        )
        for partition in partitions:
            table.copies.pop(partition, None)
            del table.patches[partition]
        table.copies |= dict.fromkeys(written_partitions, version)
        self._commit(name, version, table)

    def _write(self, name: str, table: _Table, df: DataFrame) -> tuple[int, list[str]]:
        """Write a new version, and return its number and the partitions written."""
        version = self._next_version(name)
        if not table.key:
            df.write.parquet(self._folder(name, version))
            return version, [_DEFAULT_PARTITION]

        def rebalance_and_sort(input_df: DataFrame) -> DataFrame:
            """Rebalance so small partitions get one file and skewed ones several, then sort."""
            return input_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
                _PARTITION_COLUMN, *table.key
            )

        df = df.withColumn(_PARTITION_COLUMN, table.partition())
        sorted_df = (
            with_packed_counts(df, rebalance_and_sort, table.key)
            if is_large_input(df)
            else rebalance_and_sort(df)
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self._folder(name, version)
        )
        return version, self._parts(name, version)

    def _commit(self, name: str, version: int, table: _Table | None) -> None:
        file_system, path = self._locate(
            f"{self._folder(name, version)}/{_METADATA_FILE}"
        )
        temp_path = path.suffix(".draft")
        stream = file_system.create(temp_path)
        stream.write(json.dumps(table and asdict(table)).encode())
        stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"Could not commit version {version} of table {name!r}")

    def _current(self, name: str) -> _Table | None:
        if (version := self._newest_version(name)) is None:
            return None
        file_system, path = self._locate(
            f"{self._folder(name, version)}/{_METADATA_FILE}"
        )
        stream = file_system.open(path)
        metadata = json.loads(stream.readAllBytes())
        stream.close()
        return metadata and _Table(**metadata)

    def _existing(self, name: str) -> _Table:
        if (table := self._current(name)) is None:
            raise KeyError(f"No table {name!r} under {self.root}")
        return table

    def _newest_version(self, name: str) -> int | None:
        for version in reversed(self._versions(name)):
            file_system, path = self._locate(
                f"{self._folder(name, version)}/{_METADATA_FILE}"
            )
            if file_system.exists(path):
                return version
        return None

    def _next_version(self, name: str) -> int:
        return 1 + max(self._versions(name), default=0)

    def _versions(self, name: str) -> list[int]:
        return sorted(map(int, self._labelled(f"{self.root}/{name}", _VERSION_COLUMN)))

    def _parts(self, name: str, version: int) -> list[str]:
        return sorted(self._labelled(self._folder(name, version), _PARTITION_COLUMN))

    def _folder(
        self, name: str, version: int, partition: str = _DEFAULT_PARTITION
    ) -> str:
        version_dir = f"{self.root}/{name}/{_VERSION_COLUMN}={version}"
        return (
            version_dir
            if partition == _DEFAULT_PARTITION
            else f"{version_dir}/{_PARTITION_COLUMN}={partition}"
        )

    def _labelled(self, directory: str, column: str) -> list[str]:
        children = (child.partition("=") for child in self._children(directory))
        return [value for prefix, _, value in children if prefix == column]

    def _children(self, directory: str) -> list[str]:
        file_system, path = self._locate(directory)
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def _locate(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
