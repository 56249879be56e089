"""The fourteen silver and gold tables: their dependencies, and stored and on-demand readers."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartlake.models import gold
from cartlake.models.silver import SILVER_MODELS, quarantine
from cartlake.schemas import UPDATED_AT
from cartlake.sources.bronze import Bronze
from cartlake.storage.files import Folder
from cartlake.storage.keyed import KeyedTable

ORDERS = "silver_orders"
ITEMS = "silver_order_items"
CUSTOMERS = "silver_customers"
PRODUCTS = "silver_products"
QUARANTINE = "silver_quarantine_order_items"
FACT = "fct_order_items"
DAILY_SALES = "fct_daily_sales"

ALL_COLUMNS: tuple[str, ...] = ()


class TableReader(Protocol):
    """Read interface for checks and reports, implemented by `Warehouse` and `Derived`."""

    spark: SparkSession

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a silver or gold table, optionally selecting only `columns`."""


@dataclass(frozen=True)
class View:
    """A query over other tables. `inputs` maps each table to the columns `define` requires."""

    define: Callable[..., DataFrame]
    inputs: Mapping[str, tuple[str, ...]]

    def rows(self, tables: TableReader) -> DataFrame:
        return self.define(
            *(tables.read(name, *cols) for name, cols in self.inputs.items())
        )


@dataclass(frozen=True)
class Model(View):
    """A view that builds materialize, with one row per `key`.

    `define_stored` returns the same rows as `define`, but is cheaper on materialized inputs.
    """

    key: str
    define_stored: Callable[..., DataFrame] | None = None

    def to_store(self, warehouse: "Warehouse") -> DataFrame:
        return View(self.define_stored or self.define, self.inputs).rows(warehouse)


MODELS = {
    QUARANTINE: Model(quarantine, {ITEMS: ALL_COLUMNS}, key="order_item_key"),
    "dim_customer": Model(
        gold.dim_customer,
        {CUSTOMERS: (*gold.BUYER_COLUMNS, *gold.ADDRESS_COLUMNS, UPDATED_AT)},
        key="customer_sk",
        define_stored=gold.dim_customer_to_store,
    ),
    "dim_product": Model(gold.dim_product, {PRODUCTS: ALL_COLUMNS}, key="product_sk"),
    "dim_date": Model(gold.dim_date, {ORDERS: ("order_date",)}, key="date_key"),
    FACT: Model(
        gold.fct_order_items,
        {
            ITEMS: gold.LINE_COLUMNS,
            ORDERS: gold.ORDER_COLUMNS,
            CUSTOMERS: gold.BUYER_COLUMNS,
        },
        key="order_item_key",
    ),
    DAILY_SALES: Model(gold.fct_daily_sales, {FACT: ALL_COLUMNS}, key="date_key"),
}

PRIMARY_KEYS = {name: model.key for name, model in (SILVER_MODELS | MODELS).items()}
TABLE_NAMES = tuple(PRIMARY_KEYS)

# Reports and the daily sales refresh filter the order item fact table by date.
SORT_COLUMNS = {FACT: "order_date"}


def get_layer(name: str) -> str:
    return "silver" if name.startswith("silver_") else "gold"


def get_upstream_tables(name: str) -> set[str]:
    """Return a table's direct and transitive dependencies."""
    parents = MODELS[name].inputs if name in MODELS else ()
    return {
        table for parent in parents for table in (parent, *get_upstream_tables(parent))
    }


def with_upstream(names: Iterable[str]) -> list[str]:
    """Return the named tables and all their upstream tables, in dependency order."""
    required = {table for name in names for table in (name, *get_upstream_tables(name))}
    if unknown := required - set(TABLE_NAMES):
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    return [name for name in TABLE_NAMES if name in required]


class Warehouse:
    """The tables materialized by builds. `calendar` bounds the date range of `dim_date`."""

    def __init__(self, folder: Folder, calendar: Sequence[date] = gold.CALENDAR):
        self.spark = folder.spark
        date_model = replace(
            MODELS["dim_date"], define=lambda orders: gold.dim_date(orders, *calendar)
        )
        self.models = MODELS | {"dim_date": date_model}
        self.tables = {
            name: KeyedTable(
                folder / name,
                key,
                SORT_COLUMNS.get(name),
                nullable_key=name == DAILY_SALES,
            )
            for name, key in PRIMARY_KEYS.items()
        }

    def __getitem__(self, name: str) -> KeyedTable:
        return self.tables[name]

    def read(self, name: str, *columns: str) -> DataFrame:
        df = self[name].read()
        return df.selectExpr(*columns) if columns else df

    def register_views(self) -> None:
        """Register the current rows of every stored table as a temporary view."""
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def tidy(self) -> None:
        """Delete the files that this run wrote and has since superseded."""
        for table in self.tables.values():
            table.tidy()


class CachingTableReader:
    """Opens each table on first access and reuses that DataFrame for later reads."""

    def __init__(self, tables: TableReader):
        self.spark = tables.spark
        self._open = cache(tables.read)
        self._opening = {name: Lock() for name in TABLE_NAMES}

    def read(self, name: str, *columns: str) -> DataFrame:
        with self._opening[name]:
            df = self._open(name)
        return df.selectExpr(*columns) if columns else df


@dataclass(frozen=True)
class Derived:
    """Computes the tables of a full build from bronze on demand, without materializing them.

    The silver tables in `whole` skip column pruning before their shuffle, so a query that needs
    all their columns anyway can reuse one shuffle across all its reads.
    """

    spark: SparkSession
    bronze: Bronze
    whole: frozenset[str] = frozenset()

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "Derived":
        return cls(spark, Bronze.in_folder(spark, path))

    def read(self, name: str, *columns: str) -> DataFrame:
        if name in SILVER_MODELS:
            model = SILVER_MODELS[name]
            raw_df = self.bronze.read(model.source)
            if name not in self.whole:
                return model.current(raw_df, self.bronze, columns=columns)
            df = model.current(raw_df, self.bronze)
        else:
            df = MODELS[name].rows(self)
        return df.selectExpr(*columns) if columns else df


def read_referenced_columns(
    tables: TableReader, name: str, expressions: Iterable[str]
) -> DataFrame:
    """Read a table with at least the columns referenced by the SQL `expressions`.

    Spark prunes the columns of a stored table automatically, but cannot tell which tie-breakers
    a derived table needs.
    """
    df = tables.read(name)
    if not isinstance(tables, Derived) or name not in SILVER_MODELS:
        return df
    tokens = set(re.findall(r"\w+", " ".join(expressions).lower()))
    return tables.read(name, *(column for column in df.columns if column in tokens))


class TableReaderWithBronze:
    """Adds the raw tables, as `bronze_<source>`, so that checks can run on them too."""

    def __init__(self, tables: TableReader, bronze: Bronze):
        self.spark = tables.spark
        self._tables = tables
        self._bronze = bronze

    def read(self, name: str, *columns: str) -> DataFrame:
        if not name.startswith("bronze_"):
            return self._tables.read(name, *columns)
        df = self._bronze.read(name.removeprefix("bronze_"))
        return df.selectExpr(*columns) if columns else df
