"""Declared shape of the nine marketplace tables.

Each ``TableSpec`` states the column types, the widths that text columns must
respect, the required (NOT NULL) columns, the primary key and the references
to parent tables. ``LOAD_ORDER`` lists parents before children.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


S = T.StringType()
I16 = T.ShortType()
I32 = T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()

# Text widths declared for the stored tables: ids 32, states 2, cities 50,
# status and payment type 20, source category 60, English category name 50.
ID_WIDTH = 32
STATE_WIDTH = 2
CITY_WIDTH = 50
STATUS_WIDTH = 20
CATEGORY_WIDTH = 60
ENGLISH_NAME_WIDTH = 50

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (("product_category_name", S), ("product_category_name_english", S)),
    required=("product_category_name",),
    key=("product_category_name",),
    widths={"product_category_name": CATEGORY_WIDTH,
            "product_category_name_english": ENGLISH_NAME_WIDTH},
)

SELLERS = TableSpec(
    "sellers",
    (("seller_id", S), ("seller_zip_code_prefix", I32), ("seller_city", S), ("seller_state", S)),
    required=("seller_id",),
    key=("seller_id",),
    widths={"seller_id": ID_WIDTH, "seller_city": CITY_WIDTH, "seller_state": STATE_WIDTH},
)

CUSTOMERS = TableSpec(
    "customers",
    (("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I32),
     ("customer_city", S), ("customer_state", S)),
    required=("customer_id", "customer_unique_id"),
    key=("customer_id",),
    widths={"customer_id": ID_WIDTH, "customer_unique_id": ID_WIDTH,
            "customer_city": CITY_WIDTH, "customer_state": STATE_WIDTH},
)

GEOLOCATION = TableSpec(
    "geolocation",
    (("geolocation_zip_code_prefix", I32), ("geolocation_lat", T.DecimalType(12, 8)),
     ("geolocation_lng", T.DecimalType(12, 8)), ("geolocation_city", S), ("geolocation_state", S)),
    required=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    widths={"geolocation_city": CITY_WIDTH, "geolocation_state": STATE_WIDTH},
)

PRODUCTS = TableSpec(
    "products",
    (("product_id", S), ("product_category_name", S), ("product_name_lenght", I16),
     ("product_description_lenght", I16), ("product_photos_qty", I16), ("product_weight_g", I32),
     ("product_length_cm", I16), ("product_height_cm", I16), ("product_width_cm", I16)),
    required=("product_id",),
    key=("product_id",),
    widths={"product_id": ID_WIDTH, "product_category_name": CATEGORY_WIDTH},
    references=(Reference("product_category_name", "category_translation", "product_category_name"),),
)

ORDERS = TableSpec(
    "shop_orders",
    (("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", TS),
     ("order_approved_at", TS), ("order_delivered_carrier_date", TS),
     ("order_delivered_customer_date", TS), ("order_estimated_delivery_date", DATE)),
    required=("order_id", "customer_id", "order_purchase_timestamp"),
    key=("order_id",),
    widths={"order_id": ID_WIDTH, "customer_id": ID_WIDTH, "order_status": STATUS_WIDTH},
    references=(Reference("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (("order_id", S), ("order_item_id", I16), ("product_id", S), ("seller_id", S),
     ("shipping_limit_date", TS), ("price", T.DecimalType(7, 2)), ("freight_value", T.DecimalType(6, 2))),
    required=("order_id", "order_item_id", "product_id", "seller_id"),
    key=("order_id", "order_item_id"),
    widths={"order_id": ID_WIDTH, "product_id": ID_WIDTH, "seller_id": ID_WIDTH},
    references=(Reference("order_id", "shop_orders", "order_id"),
                Reference("product_id", "products", "product_id"),
                Reference("seller_id", "sellers", "seller_id")),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (("order_id", S), ("payment_sequential", I16), ("payment_type", S),
     ("payment_installments", I16), ("payment_value", T.DecimalType(8, 2))),
    required=("order_id", "payment_sequential", "payment_value"),
    key=("order_id", "payment_sequential"),
    widths={"order_id": ID_WIDTH, "payment_type": STATUS_WIDTH},
    references=(Reference("order_id", "shop_orders", "order_id"),),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (("review_id", S), ("order_id", S), ("review_score", I16), ("review_comment_title", S),
     ("review_comment_message", S), ("review_creation_date", DATE), ("review_answer_timestamp", TS)),
    required=("review_id", "order_id", "review_score"),
    key=("review_id", "order_id"),
    widths={"review_id": ID_WIDTH, "order_id": ID_WIDTH},
    references=(Reference("order_id", "shop_orders", "order_id"),),
)

LOAD_ORDER: tuple[TableSpec, ...] = (
    CATEGORY_TRANSLATION, SELLERS, CUSTOMERS, GEOLOCATION, PRODUCTS,
    ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}

# Raw landing batches hold the columns of their stored table as text.
LANDING_TABLES = {"landing_orders": ORDERS, "landing_reviews": ORDER_REVIEWS}
