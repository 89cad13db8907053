"""The star schema: one fact table, three dimensions with surrogate keys, and a date dimension."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    isnull,
    lit,
    month,
    when,
    year,
)

from mirante.functions.columns import ColumnOrName, any_of, as_column
from mirante.operators.lookup import join_lookup
from mirante.operators.ranking import number_rows
from mirante.sources import schemas
from mirante.sources.store import Store, Table
from mirante.sources.tables import conform_to_schema, read_table

FACT_KEY = ["sk_produto", "sk_cliente", "sk_canal", "sk_data"]
MEASURES = ["quantidade", "valor_venda"]

PRODUCTS = Table("dim_produto", schemas.PRODUCTS)
CUSTOMERS = Table("dim_cliente", schemas.CUSTOMERS)
CHANNELS = Table("dim_canal", schemas.CHANNELS)
DATES = Table(
    "dim_data",
    {
        "sk_data": "int",
        "data_completa": "date",
        "dia": "int",
        "mes": "int",
        "ano": "int",
    },
)

# Source record ID and batch ID of each fact row; both are null for rows from the initial load.
LINEAGE_COLUMNS = {"carga_id": "bigint", "lote": "bigint"}
MONTH_COLUMN = "ano_mes"
FACTS = Table(
    "fato_venda",
    {**schemas.SALES_FACTS, **LINEAGE_COLUMNS, MONTH_COLUMN: "int"},
    partition_by=(MONTH_COLUMN,),
)


def is_incomplete() -> Column:
    """Return a condition that is true when any required fact key or measure is null."""
    return any_of(map(isnull, FACT_KEY + MEASURES))


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from ``start`` to ``end``, with sequential date keys starting at 1.

    Keys and dates are converted arithmetically, so neither loads nor reports have to join the date dimension.
    """

    start: date = date(2021, 1, 1)
    end: date = date(2031, 12, 31)

    @property
    def days(self) -> int:
        """The number of days, which is also the maximum date key."""
        return max((self.end - self.start).days + 1, 0)

    def has_key(self, key: ColumnOrName) -> Column:
        """Check whether ``key`` is within this calendar's date key range."""
        return as_column(key).between(1, self.days)

    def key_of(self, day: ColumnOrName) -> Column:
        """Convert a date to its date key, or null if it is out of range."""
        key = datediff(day, lit(self.start)) + 1
        return when(self.has_key(key), key)

    def date_of(self, key: ColumnOrName) -> Column:
        """Convert a date key to its date."""
        return date_add(lit(self.start), as_column(key) - 1)

    def month_of(self, key: ColumnOrName) -> Column:
        """Convert a date key to a yyyyMM integer, or 0 if it is out of range."""
        day = self.date_of(key)
        return when(self.has_key(key), year(day) * 100 + month(day)).otherwise(0)

    def by_month(self, facts: DataFrame) -> DataFrame:
        """Add the month partition column and rebalance on it to produce reasonably sized output files."""
        return facts.withColumn(MONTH_COLUMN, self.month_of("sk_data")).hint(
            "rebalance", MONTH_COLUMN
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        keys = spark.range(1, self.days + 1, numPartitions=1).select(
            col("id").cast("int").alias("sk_data")
        )
        day = self.date_of("sk_data")
        return keys.withColumns(
            {
                "data_completa": day,
                "dia": F.day(day),
                "mes": month(day),
                "ano": year(day),
            }
        )


@dataclass(frozen=True)
class Star:
    """The fact and dimension tables of a sales warehouse."""

    facts: DataFrame
    products: DataFrame
    customers: DataFrame
    channels: DataFrame
    calendar: Calendar = Calendar()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Star:
        """Read the star schema from a folder of input tables."""
        return cls(
            *(
                read_table(spark, folder, table.name)
                for table in (FACTS, PRODUCTS, CUSTOMERS, CHANNELS)
            )
        )

    @classmethod
    def from_store(cls, store: Store) -> Star:
        """Read the latest published star schema from ``store``."""
        if "calendar" not in store.progress:
            raise LookupError(f"{store.path} holds no warehouse")
        calendar = Calendar(*map(date.fromisoformat, store.progress["calendar"]))
        return cls(*map(store.read, (FACTS, PRODUCTS, CUSTOMERS, CHANNELS)), calendar)

    def publish(
        self, store: Store, along_with: Mapping[Table, DataFrame] | None = None
    ) -> None:
        """Overwrite the star schema tables in ``store``, plus any extra tables in ``along_with``."""
        tables = {
            FACTS: conform_to_schema(
                self.calendar.by_month(self.facts), FACTS.schema, fill_missing=True
            ),
            PRODUCTS: self.products,
            CUSTOMERS: self.customers,
            CHANNELS: self.channels,
            DATES: self.calendar.dimension(store.spark),
            **(along_with or {}),
        }
        date_range = [self.calendar.start.isoformat(), self.calendar.end.isoformat()]
        store.publish(
            replace=tables, progress={"calendar": date_range, "last_change": {}}
        )


def open_warehouse(spark: SparkSession, source: str, target: str) -> Store:
    """Open the warehouse at ``target`` and add any new customers, channels and products from the ``source`` folder.

    The first call initializes the warehouse from the source star schema. Later calls only append missing dimension
    members; existing members are updated only through change requests.
    """
    store = Store(spark, target)
    incoming = Star.from_folder(spark, source)
    if FACTS not in store:
        incoming.publish(store)
        return store
    existing = Star.from_store(store)
    new_members = {
        CUSTOMERS: incoming.customers.join(
            existing.customers, "sk_cliente", "left_anti"
        ),
        CHANNELS: incoming.channels.join(existing.channels, "sk_canal", "left_anti"),
        PRODUCTS: _get_new_product_versions(incoming.products, existing.products),
    }
    writes = {table: store.write(table, df) for table, df in new_members.items()}
    if any(write.row_count for write in writes.values()):
        store.publish(append=writes)
    return store


def _get_new_product_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return all versions of new products, assigning the next free surrogate key where one is already in use."""
    existing_ids = existing.select("id_produto").distinct()
    new_versions = join_lookup(
        incoming.where("id_produto IS NOT NULL"),
        existing_ids,
        "id_produto",
        "left_anti",
    )
    key_collisions = new_versions.join(existing, "sk_produto", "left_semi")
    rekeyed = number_rows(
        key_collisions,
        "sk_produto",
        ["sk_produto"],
        after=incoming.unionByName(existing),
    )
    return new_versions.join(existing, "sk_produto", "left_anti").unionByName(rekeyed)
