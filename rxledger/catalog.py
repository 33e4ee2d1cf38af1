"""Where the tables of one delivery or warehouse live, and their cleansed forms.

A place is one of

* a folder of raw tables, ``<folder>/<table>.parquet``;
* ``csv:<folder>``, a folder of delivered CSV files, ``<folder>/<table>/<file>.csv``;
* ``warehouse:<name>``, a named warehouse below the session's shared folder;
* ``archived:<name>``, the same together with its archive of old claims.

``open_sources`` gives all of them the same interface, so every job that needs
only cleansed tables runs on any. Each DataFrame is built once per object, so a
job that uses clean claims three times plans one lineage; Spark reuses the
exchanges it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .model import LOAD_ORDER, TABLES
from .operators import cleanse
from .plans.archive import archived
from .session import shared_dir
from .sources.raw import bind_raw, read_csv_delivery, read_delivered
from .sources.warehouse import Warehouse


def _spec_name(table: str) -> str:
    return "claims" if table == "claims_delta" else table


class Sources:
    """Raw tables stored as Parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._raw: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}

    def delivered(self, table: str) -> DataFrame:
        """The raw table with missing-value markers left as text."""
        return read_delivered(self.spark, f"{self.folder}/{table}.parquet")

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = bind_raw(self.delivered(table), TABLES[_spec_name(table)])
        return self._raw[table]

    def staged(self, table: str) -> DataFrame:
        """Deduplicated, parsed rows with their reject label (see ``cleanse.stage``)."""
        if table not in self._staged:
            self._staged[table] = cleanse.stage(self.raw(table), _spec_name(table))
        return self._staged[table]

    def clean(self, table: str) -> DataFrame:
        return cleanse.kept(self.staged(table), _spec_name(table))

    def clean_all(self) -> dict[str, DataFrame]:
        return {t: self.clean(t) for t in LOAD_ORDER}


class DeliveredFiles(Sources):
    """Raw tables as delivered CSV files. They don't say when a line arrived."""

    def delivered(self, table: str) -> DataFrame:
        return read_csv_delivery(self.spark, f"{self.folder}/{table}", TABLES[_spec_name(table)])


class StoredTables(Sources):
    """The tables of a warehouse, which are cleansed already."""

    def __init__(self, wh: Warehouse, with_archive: bool = False):
        super().__init__(wh.spark, wh.root)
        self.warehouse = wh
        self.with_archive = with_archive

    def delivered(self, table: str) -> DataFrame:
        raise ValueError(f"a warehouse holds no raw lines of {table}")

    def staged(self, table: str) -> DataFrame:
        spec = TABLES[table]
        rows = self.warehouse.read(table, spec.stored_schema)
        if self.with_archive:
            rows = rows.unionByName(self.warehouse.read(archived(table), spec.stored_schema))
        return rows.select(*spec.column_names, F.lit(None).cast("string").alias(cleanse.REJECT))


def named_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """The warehouse of this name, which stays when the session ends."""
    return Warehouse(spark, f"{shared_dir(spark)}/rxledger/named/{name}")


def open_sources(spark: SparkSession, place: str) -> Sources:
    kind, _, rest = place.partition(":")
    if kind in ("warehouse", "archived"):
        return StoredTables(named_warehouse(spark, rest), with_archive=kind == "archived")
    return DeliveredFiles(spark, rest) if kind == "csv" else Sources(spark, place)
