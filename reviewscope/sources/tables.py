"""Access to the stored tables and the relations derived from them.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files). ``Marketplace`` reads each table once and builds the shared
relations lazily, so a report that uses a relation many times plans it from
one file listing: one consistent read of the tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewscope.plans import relations as R
from reviewscope.schema import LOAD_ORDER
from reviewscope.sources.store import spool


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Marketplace:
    """The nine tables under ``root`` and the order populations built on them.

    With ``database``, tables are read from the catalog instead, which keeps
    their bucketing (see ``store_bucketed``) so order-keyed joins need no shuffle.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root and database")
        self.spark = spark
        self.root = root
        self.database = database
        self._tables: dict[str, DataFrame] = {}

    def materialize(self, *names: str) -> "Marketplace":
        """Store the named shared relations, in order, for jobs that read them several times.

        Each is computed once, later relations build on the stored copy, and each
        use reads only its own columns. All base tables are listed first, so that the
        relations belong to one state of them.
        """
        if self.root:
            for spec in LOAD_ORDER:
                self.table(spec.name)
        for name in names:
            setattr(self, name, spool(getattr(self, name)))
        return self

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = (self.spark.table(f"{self.database}.{name}") if self.database
                                  else read_table(self.spark, self.root, name))
        return self._tables[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @cached_property
    def reviewed(self) -> DataFrame:
        return R.reviewed_orders(self.orders, self.reviews)

    @cached_property
    def facts(self) -> DataFrame:
        return R.delivery_facts(self.reviewed)

    @cached_property
    def on_time(self) -> DataFrame:
        return R.on_time_orders(self.facts)

    @cached_property
    def seller_pairs(self) -> DataFrame:
        return R.order_seller_pairs(self.on_time, self.items)

    @cached_property
    def category_pairs(self) -> DataFrame:
        return R.order_category_pairs(self.on_time, self.items, self.products, self.translation)

    @cached_property
    def primary(self) -> DataFrame:
        return R.primary_payments(self.payments)

    @cached_property
    def paid(self) -> DataFrame:
        return R.payment_facts(self.facts, self.primary)
