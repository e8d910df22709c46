"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet table in place leaves partial output if a job fails, and rewrites all data
to update a few keys. Instead, each load is written to a new directory that becomes visible only
once a small commit record references it. Tables are merge-on-read: the base (the last full write)
is unioned with the deltas loaded since, and an anti-join filters out replaced rows. A DataFrame
stays pinned to the version it was read from.

A table is registered in the catalog as an external table, or as a view while it has deltas.

Concurrent writers are not supported, and a table's directories are never deleted.
"""

import dataclasses
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.errors import InputError
from larder.storage import buckets, catalog, files
from larder.storage.buckets import BucketSpec
from larder.storage.scratch import materialize, write_and_read_back

CommitMetadata = Mapping[str, object]

# IDs are strings over a small alphabet, which Snappy compresses poorly.
CODEC = "zstd"

# Small deltas are merged once there are COMPACT_AFTER directories. Full compaction runs only when
# the deltas reach COMPACTION_THRESHOLD of the base size, keeping write amplification logarithmic.
COMPACT_AFTER = 50
COMPACTION_THRESHOLD = 0.25

# Sorted keys compress to under a byte each, so file size is a poor estimate of in-memory size.
MAX_BROADCAST_KEYS = 100_000

SNAPSHOT_SQL = """
    SELECT * EXCEPT (_version)
    FROM (SELECT *, 0L AS _version FROM {base} UNION ALL SELECT * FROM {added}) stored
"""
EXCLUDE_REPLACED_SQL = (
    "LEFT ANTI JOIN {replaced} newer ON newer._version > stored._version"
)


@dataclasses.dataclass(frozen=True)
class Version:
    """Metadata for a committed table snapshot."""

    number: int
    schema: dict
    notes: CommitMetadata
    base: str
    """The path of the last full write."""
    added: Sequence[str] = ()
    """Delta directories holding the rows added since the last full write."""
    replaced: Sequence[str] = ()
    """Delta directories holding the `key` values whose older rows are superseded."""
    key: Sequence[str] = ()
    edition: int = 0
    """The version number of the last full overwrite."""
    basis: int | None = None
    replaced_keys: int = 0
    """The number of rows in the `replaced` directories."""
    buckets: Sequence[str | int] = ()
    """The `BucketSpec` that `base` was written with, if any."""

    def followed_by(self, **changes: object) -> "Version":
        """Return the next version with `changes` applied."""
        return dataclasses.replace(self, number=self.number + 1, **changes)

    def query(self) -> str:
        """Build the snapshot SQL, with placeholders {base}, {added} and {replaced}."""
        if not self.added:
            return "SELECT * FROM {base}"
        if not self.replaced:
            return SNAPSHOT_SQL
        key_conditions = (f"stored.`{name}` <=> newer.`{name}`" for name in self.key)
        return SNAPSHOT_SQL + " AND ".join([EXCLUDE_REPLACED_SQL, *key_conditions])


class Table:
    """A versioned Parquet table. Each write returns the written rows, read back from storage.

    `sql_name` is the table's optional catalog name. `notes` is commit metadata, recorded atomically
    with each write. A table that is valid only for a specific state of an upstream table passes
    that state as `basis`, and is treated as missing if it was written with a different one.
    Bucketed reads and writes require a `bucket_database` to register the bucketed directories in.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sql_name: str | None,
        notes: CommitMetadata,
        basis: int | None = None,
        bucket_database: str | None = None,
    ):
        self.folder = folder
        self._spark = spark
        self._sql_name = sql_name
        self._new_notes = notes
        self._basis = basis
        self._bucket_database = bucket_database
        self._versions = files.Journal(spark, f"{folder}/_versions")

    def exists(self) -> bool:
        """Return whether the table has a commit and its basis matches, if one was given."""
        record = self._versions.latest()
        return record is not None and self._basis in (None, record.get("basis"))

    def version(self) -> int:
        """Return the version number, which increases with each write, or 0 before the first."""
        return self._latest().number if self.exists() else 0

    def edition(self) -> int:
        """Return the version number of the last full overwrite, or 0 before the first write."""
        return self._latest().edition if self.exists() else 0

    def notes(self) -> CommitMetadata:
        """Return the commit metadata accumulated since the last full overwrite."""
        return self._latest().notes if self.exists() else {}

    def already_written(self) -> bool:
        """Return whether a write with the current commit metadata has already been committed."""
        return bool(self._new_notes) and self._new_notes.items() <= self.notes().items()

    def layout(self) -> BucketSpec | None:
        """Return the bucket spec that `read` uses, if any."""
        return (
            self._layout(self._latest())
            if self._bucket_database and self.exists()
            else None
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        version = self._latest()
        schema = StructType.fromJson(version.schema)
        if bucket_spec := self._layout(version):
            return buckets.read(
                self._spark, version.base, schema, bucket_spec, self._bucket_database
            )
        base_df = self._spark.read.schema(schema).parquet(version.base)
        if not version.added:
            return base_df
        delta_reader = self._spark.read.schema(schema.add("_version", "long"))
        added_df = delta_reader.parquet(*map(self._path, version.added))
        replaced_df = (
            delta_reader.parquet(*map(self._path, version.replaced))
            if version.replaced
            else None
        )
        if version.replaced_keys > MAX_BROADCAST_KEYS:
            replaced_df = replaced_df.hint("merge")
        return self._spark.sql(
            version.query(), base=base_df, added=added_df, replaced=replaced_df
        )

    def replace(
        self, rows: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite the table's data and schema with `rows`."""
        if self._name_is_taken():
            # Materialize first: `rows` may read from the managed table, whose files are about to move.
            rows = materialize(rows)
            catalog.archive_managed_table(self._spark, self._sql_name)
        path = self._path(uuid.uuid4().hex)
        if bucket_spec and self._bucket_database:
            path = files.qualify_path(self._spark, path)
            buckets.write(
                rows, path, bucket_spec, self._bucket_database, compression=CODEC
            )
            self.link(path, rows.schema.toNullable(), bucket_spec)
            return self.read()
        written_df = write_and_read_back(self._spark, rows, path, compression=CODEC)
        self.link(path, written_df.schema)
        return written_df

    def link(
        self, path: str, schema: StructType, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Commit the Parquet files in `path` as a full overwrite, without copying them."""
        record = self._versions.latest()
        version_number = record["number"] + 1 if record else 1
        base_path = files.qualify_path(self._spark, path)
        version = Version(
            version_number,
            schema.jsonValue(),
            self._new_notes,
            base_path,
            buckets=bucket_spec or (),
        )
        self._commit(
            dataclasses.replace(version, edition=version_number, basis=self._basis)
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table."""
        return self._load(rows)

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Insert `rows`, replacing existing rows that match on `key_columns`."""
        return self._load(rows, key_columns)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Atomically delete rows matching `keys_df`, which must be distinct, and insert `rows`."""
        return self._load(rows, keys_df.columns, keys_df)

    def compact(self) -> None:
        """Rewrite the table into one directory, range-partitioned by key, so reads need no join."""
        latest, df = self._latest(), self.read()
        if not latest.added:
            return
        if latest.key:
            df = df.orderBy(*latest.key, F.xxhash64(*df.columns))
        base_path = files.qualify_path(self._spark, self._path(uuid.uuid4().hex))
        df.write.parquet(base_path, compression=CODEC)
        compacted = latest.followed_by(
            base=base_path, added=(), replaced=(), key=(), replaced_keys=0
        )
        self._commit(dataclasses.replace(compacted, buckets=()))

    def retired_folders(self) -> list[str]:
        """List unreferenced directories left by older versions and failed writes, for cleanup."""
        version = self._latest()
        in_use = {version.base.rsplit("/", 1)[-1], *version.added, *version.replaced}
        dir_names = files.list_subfolders(self._spark, self.folder)
        return [self._path(name) for name in dir_names if name not in in_use]

    def publish(self) -> None:
        """Point the table's catalog entry at its latest version."""
        self._publish(self._latest())

    def _load(
        self,
        rows: DataFrame,
        key_columns: Sequence[str] = (),
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add `rows`. With `key_columns`, replace rows matching `keys_df` (default: `rows`)."""
        if not self.exists():
            return self.replace(rows)
        latest = self._latest()
        if key_columns and latest.key and list(key_columns) != list(latest.key):
            raise InputError(
                f"{self.folder} has loads by {latest.key}; compact it to use {key_columns}"
            )
        version_number = latest.number + 1

        def write_delta(df: DataFrame) -> tuple[str, DataFrame]:
            dir_name = uuid.uuid4().hex
            versioned_df = df.withColumn("_version", F.lit(version_number).cast("long"))
            return dir_name, write_and_read_back(
                self._spark, versioned_df, self._path(dir_name), compression=CODEC
            )

        schema = StructType.fromJson(latest.schema)
        added_dir, written_df = write_delta(
            rows.select([rows[field.name].cast(field.dataType) for field in schema])
        )
        replaced_dir, replaced_df = (
            (added_dir, written_df) if keys_df is None else write_delta(keys_df)
        )
        version = latest.followed_by(
            notes={**latest.notes, **self._new_notes},
            added=[*latest.added, added_dir],
            replaced=(
                [*latest.replaced, replaced_dir] if key_columns else latest.replaced
            ),
            key=list(key_columns or latest.key),
            replaced_keys=latest.replaced_keys
            + (replaced_df.count() if key_columns else 0),
        )
        self._commit(version)
        if max(len(version.added), len(version.replaced)) >= COMPACT_AFTER:
            self._merge_loads(version)
        return written_df.drop("_version")

    def _merge_loads(self, version: Version) -> None:
        """Compact the deltas. Rows and keys carry their `_version`, so a plain union is safe."""
        delta_dirs = {*version.added, *version.replaced}
        sizes = {
            name: files.size_in_bytes(self._spark, self._path(name))
            for name in delta_dirs
        }
        if sum(sizes.values()) >= COMPACTION_THRESHOLD * files.size_in_bytes(
            self._spark, version.base
        ):
            self.compact()
            return
        delta_reader = self._spark.read.schema(
            StructType.fromJson(version.schema).add("_version", "long")
        )

        def merge_small_deltas(dir_names: Sequence[str]) -> list[str]:
            """Merge deltas, skipping the largest while it exceeds all smaller ones combined."""
            small_dirs = sorted(dir_names, key=sizes.get)
            output_dirs = []
            while len(small_dirs) > 2 and sizes[small_dirs[-1]] > sum(
                map(sizes.get, small_dirs[:-1])
            ):
                output_dirs.append(small_dirs.pop())
            if small_dirs:
                output_dirs.append(uuid.uuid4().hex)
                df = delta_reader.parquet(*map(self._path, small_dirs))
                df.hint("rebalance").write.parquet(
                    self._path(output_dirs[-1]), compression=CODEC
                )
            return output_dirs

        added_dirs = merge_small_deltas(version.added)
        replaced_dirs = merge_small_deltas(version.replaced)
        self._commit(version.followed_by(added=added_dirs, replaced=replaced_dirs))

    def _layout(self, version: Version) -> BucketSpec | None:
        can_use_buckets = (
            self._bucket_database and version.buckets and not version.added
        )
        return BucketSpec(*version.buckets) if can_use_buckets else None

    def _latest(self) -> Version:
        record = self._versions.latest()
        if record is None:
            raise InputError(f"no table in {self.folder}")
        return Version(**record)

    def _commit(self, version: Version) -> None:
        """Update the catalog, then commit. Roll back on failure so SQL and jobs stay consistent."""
        try:
            self._publish(version)
            self._versions.add(dataclasses.asdict(version))
        except BaseException:
            if self._versions.latest():
                self.publish()
            raise

    def _publish(self, version: Version) -> None:
        if not self._sql_name:
            return
        if self._name_is_taken():
            catalog.archive_managed_table(self._spark, self._sql_name)
        if not version.added:
            schema = StructType.fromJson(version.schema)
            catalog.register_external_table(
                self._spark, self._sql_name, version.base, schema
            )
            return
        query = version.query().format(
            base=_to_parquet_relation(version.base),
            added=_to_parquet_relation(self._path(_to_brace_glob(version.added))),
            replaced=_to_parquet_relation(self._path(_to_brace_glob(version.replaced))),
        )
        catalog.register_view(self._spark, self._sql_name, query)

    def _name_is_taken(self) -> bool:
        return bool(self._sql_name) and catalog.is_managed(self._spark, self._sql_name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _to_brace_glob(names: Sequence[str]) -> str:
    return "{" + ",".join(names) + "}"


def _to_parquet_relation(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"
