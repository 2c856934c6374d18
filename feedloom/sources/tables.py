"""Interfaces for the named tables that jobs read and write, and their Parquet implementation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import TableSpec, to_schema_ddl
from feedloom.sources.files import Folder, write_parquet


class Source(Protocol):
    """A readable table."""

    location: str

    def read(self) -> DataFrame:
        """Return the table's rows. The table must exist."""


class Table(Source, Protocol):
    """A readable and writable table. Writing creates it if it does not exist."""

    spec: TableSpec

    def create(self) -> Table:
        """Create the table if it does not exist, so that it can be read before its first write."""

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows. If a ``load`` id is given, retries with the same id are idempotent."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""


class Catalog(Protocol):
    """A collection of readable tables."""

    def table(self, spec: TableSpec) -> Source:
        """Return the table with the name and schema in ``spec``."""


class Warehouse(Protocol):
    """A collection of readable and writable tables."""

    def table(self, spec: TableSpec) -> Table:
        """Return the table with the name and schema in ``spec``."""


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {data_type})" for name, data_type in spec.columns.items())
    )


def save(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and read it back."""
    table = warehouse.table(TableSpec(name, dict(rows.dtypes)))
    table.replace(rows)
    return table.read()


class ParquetTable:
    """A table stored as Parquet files under ``<table>/generation=<number>/load=<name>/``.

    Every write is staged and then committed with a single rename. An append adds a load to the latest
    generation and an overwrite starts the next one, so a failed write leaves the table unchanged, and active
    readers keep the files they started with. Only one job may overwrite a table at a time.
    """

    _GENERATION = "generation="

    def __init__(self, folder: Folder, spec: TableSpec):
        self.spec = spec
        self.location = folder.path
        self._folder = folder

    def create(self) -> ParquetTable:
        self._generation().create()
        return self

    def read(self) -> DataFrame:
        reader = self._folder.spark.read.schema(to_schema_ddl(self.spec.columns))
        return reader.parquet(self._generation().path, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Stream the table's existing rows and later appends. Overwrites are not picked up."""
        reader = self._folder.spark.readStream.schema(to_schema_ddl(self.spec.columns))
        return reader.parquet(
            self._generation().create().path, recursiveFileLookup=True
        )

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        target = self._generation() / f"load={load or uuid4().hex}"
        if not target.exists():
            with self._folder.staging() as staging:
                write_parquet(conform_to_schema(rows, self.spec), staging.path)
                staging.move_to(target)

    def replace(self, rows: DataFrame) -> None:
        with self._folder.staging() as staging:
            write_parquet(
                conform_to_schema(rows, self.spec), f"{staging.path}/load={uuid4().hex}"
            )
            staging.move_to(self._generation(ahead=1))

    def _generation(self, ahead: int = 0) -> Folder:
        generations = [
            int(name.removeprefix(self._GENERATION))
            for name in self._folder.names(self._GENERATION)
        ]
        return (
            self._folder
            / f"{self._GENERATION}{max(generations, default=0) + ahead:08d}"
        )


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse with one Parquet table per subdirectory of ``root``."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(Folder(self.spark, self.root) / spec.name, spec)
