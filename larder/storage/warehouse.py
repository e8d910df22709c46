"""A directory of tables, registered in a catalog database."""

import dataclasses
import re

from pyspark.sql import DataFrame, SparkSession

from larder.errors import InputError
from larder.storage import files
from larder.storage.scratch import new_scratch_path
from larder.storage.table import CommitMetadata, Table

PREVIEW_ROWS = 5


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """The tables stored under `location`, optionally registered in the catalog `database`."""

    spark: SparkSession
    location: str
    database: str | None = None
    notes: CommitMetadata = dataclasses.field(default_factory=dict)
    bucket_database: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Open the warehouse for a catalog database, creating the database if it does not exist.

        Tables are stored under `location`, which defaults to the database location.
        """
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
        if location is None:
            spark.sql(statement)
            return cls(spark, spark.catalog.getDatabase(database).locationUri, database)
        location = files.qualify_path(spark, location)
        spark.sql(f"{statement} LOCATION :location", args={"location": location})
        return cls(spark, location, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, with no catalog database."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def with_notes(self, metadata: CommitMetadata) -> "Warehouse":
        """Return a copy of this warehouse that commits `metadata` atomically with each write.

        A restarted job uses the metadata to detect writes it has already committed.
        """
        return dataclasses.replace(self, notes=metadata)

    def with_buckets(self) -> "Warehouse":
        """Return a copy of this warehouse that buckets large tables (see `storage.buckets`).

        Bucketing costs a shuffle, which pays off if a job joins or groups them several times.
        """
        return dataclasses.replace(self, bucket_database=self.database)

    def use(self) -> None:
        """Register all tables, in case the catalog is new, and set the current database."""
        for name in self.table_names():
            self.table(name).publish()
        self.spark.catalog.setCurrentDatabase(self.database)

    def table(self, name: str, basis: int | None = None) -> Table:
        """Return a handle for reading or writing a table, which need not exist yet."""
        table_path = f"{self.location}/{name}"
        sql_name = self.sql_name(name)
        return Table(
            self.spark, table_path, sql_name, self.notes, basis, self.bucket_database
        )

    def table_names(self) -> list[str]:
        """List the tables stored in this warehouse."""
        dir_names = files.list_subfolders(self.spark, self.location)
        return [
            name
            for name in dir_names
            if _is_valid_identifier(name) and self.table(name).exists()
        ]

    def find(self, name: str) -> DataFrame | None:
        """Read a warehouse table, falling back to the catalog. Return None if it is not found."""
        table = self.table(name)
        sql_name = self.sql_name(name)
        if table.exists():
            return table.read()
        if sql_name and self.spark.catalog.tableExists(sql_name):
            return self.spark.table(sql_name)
        return None

    def read(self, name: str) -> DataFrame:
        """Read a table like `find`, but raise `InputError` if it does not exist."""
        df = self.find(name)
        if df is None:
            raise InputError(f"no table {name} in {self.location}")
        return df

    def preview(self, name: str, row_count: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to `row_count` arbitrary rows, for spot-checking a load."""
        return self.read(name).limit(row_count)

    def sql_name(self, name: str) -> str | None:
        """Return the quoted, qualified table name, or None if the warehouse has no database."""
        quoted_name = _quote_identifier(name)
        return (
            f"{_quote_identifier(self.database)}.{quoted_name}"
            if self.database
            else None
        )


def _is_valid_identifier(name: str) -> bool:
    return bool(re.fullmatch(r"\w+", name, re.ASCII))


def _quote_identifier(name: str) -> str:
    if not _is_valid_identifier(name):
        raise InputError(f"{name!r} is not a plain database or table name")
    return f"`{name}`"
