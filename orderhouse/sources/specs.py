"""Declared schemas and rules of every table the warehouse reads or writes.

A ``TableSpec`` holds what a relational table declaration would: column types, the primary
key, required columns, unique columns, check rules, text length limits, load-time defaults and
generated columns. Parquet enforces none of these, so the constraint operators check them in
bulk before a write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
TS, DATE = T.TimestampNTZType(), T.DateType()
PRICE = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)
MONEY = T.DecimalType(38, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    # rule name -> (column reported, SQL predicate that must not be FALSE; NULL passes)
    checks: dict[str, tuple[str, str]] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    # columns filled with the load time when a batch omits them
    default_now: tuple[str, ...] = ()
    # column -> SQL expression computed at write time; callers never supply it
    generated: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(("customer_id", LONG), ("name", STR), ("email", STR), ("created_at", TS)),
    primary_key=("customer_id",),
    not_null=("email",),
    unique=("email",),
    max_length={"name": 100, "email": 100},
    default_now=("created_at",),
)

PRODUCTS = TableSpec(
    name="products",
    schema=_schema(("product_id", LONG), ("name", STR), ("category", STR), ("price", PRICE)),
    primary_key=("product_id",),
    not_null=("name",),
    checks={"check": ("price", "price > 0")},
    max_length={"name": 100, "category": 100},
)

ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(("order_id", LONG), ("customer_id", LONG), ("product_id", LONG),
                   ("quantity", INT), ("order_date", TS)),
    primary_key=("order_id",),
    checks={"check": ("quantity", "quantity > 0")},
    default_now=("order_date",),
)

ORDER_REQUESTS = TableSpec(
    name="order_requests",
    schema=_schema(("request_id", LONG), ("customer_email", STR), ("product_name", STR),
                   ("quantity", INT), ("order_date", TS), ("received_at", TS)),
    primary_key=("request_id",),
)

DIM_CUSTOMERS = TableSpec(
    name="dim_customers",
    schema=_schema(("customer_sk", LONG), ("customer_id", STR), ("name", STR), ("email", STR),
                   ("effective_date", DATE), ("end_date", DATE), ("is_active", STR)),
    primary_key=("customer_sk",),
    not_null=("customer_id", "effective_date"),
    checks={"check": ("is_active", "is_active IN ('Y', 'N')")},
    max_length={"customer_id": 50, "name": 100, "email": 100},
)

CUSTOMER_UPDATES = TableSpec(
    name="customer_updates",
    schema=_schema(("update_id", LONG), ("customer_id", STR),
                   ("changed_fields", T.ArrayType(STR, True)), ("name", STR), ("email", STR),
                   ("change_date", DATE), ("close_date", DATE), ("received_at", TS)),
    primary_key=("update_id",),
)

DIM_PRODUCTS = TableSpec(
    name="dim_products",
    schema=_schema(("product_sk", LONG), ("product_id", STR), ("name", STR), ("category", STR)),
    primary_key=("product_sk",),
    not_null=("product_id",),
    max_length={"product_id": 50, "name": 100, "category": 100},
)

DIM_DATE = TableSpec(
    name="dim_date",
    schema=_schema(("date_sk", INT), ("full_date", DATE), ("year", INT), ("month", INT),
                   ("day_of_week", INT)),
    primary_key=("date_sk",),
    not_null=("full_date", "year", "month", "day_of_week"),
)

FACT_ORDERS = TableSpec(
    name="fact_orders",
    schema=_schema(("order_id", LONG), ("order_date_sk", INT), ("customer_sk", LONG),
                   ("product_sk", LONG), ("quantity", INT), ("price", PRICE)),
    primary_key=("order_id",),
)

# The stored fact carries the generated line amount next to the exported columns.
FACT_ORDERS_STORED = TableSpec(
    name="fact_orders",
    schema=_schema(("order_id", LONG), ("order_date_sk", INT), ("customer_sk", LONG),
                   ("product_sk", LONG), ("quantity", INT), ("price", PRICE),
                   ("total_amount", AMOUNT)),
    primary_key=("order_id",),
    generated={"total_amount": "CAST(quantity * price AS DECIMAL(12,2))"},
)

SPECS = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_REQUESTS, DIM_CUSTOMERS,
                             CUSTOMER_UPDATES, DIM_PRODUCTS, DIM_DATE, FACT_ORDERS)}


@dataclass(frozen=True)
class Reference:
    """Rows of ``child`` belong to the row of ``parent`` whose ``key`` equals their ``column``."""

    child: str
    column: str
    parent: str
    key: str


REFERENCES = (
    Reference("shop_orders", "customer_id", "customers", "customer_id"),
    Reference("shop_orders", "product_id", "products", "product_id"),
    Reference("customer_updates", "customer_id", "customers", "customer_id"),
    Reference("dim_customers", "customer_id", "customers", "customer_id"),
    Reference("dim_products", "product_id", "products", "product_id"),
    Reference("fact_orders", "customer_sk", "dim_customers", "customer_sk"),
    Reference("fact_orders", "product_sk", "dim_products", "product_sk"),
    Reference("fact_orders", "order_date_sk", "dim_date", "date_sk"),
)
