"""Schema definitions for the replicated tables, used by every job.

Jobs process several tables in one pass as *stacked rows*: ``src_table`` is a row's source table,
``row_key`` is its primary key as a string, and the remaining columns are the union of the tables'
columns, null where a column belongs to another table.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

ROW_ID_COLUMNS = ("src_table", "row_key")
# The same columns as grouping and join keys. Spark sorts fastest with high cardinality first.
ROW_KEY_COLUMNS = ["row_key", "src_table"]


class ColumnType(Enum):
    """The type of a source column; the value is its Spark SQL type."""

    TEXT = "string"
    INT = "int"
    MONEY = "decimal(10,2)"
    TIME = "timestamp_ntz"

    @property
    def is_number(self) -> bool:
        return self in (ColumnType.INT, ColumnType.MONEY)


TEXT = ColumnType.TEXT
INT = ColumnType.INT
MONEY = ColumnType.MONEY
TIME = ColumnType.TIME


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A source table schema. ``parents`` maps each foreign key column to its referenced table."""

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, ColumnType]
    parents: Mapping[str, str] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The names of the non-primary-key columns."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def numbers(self) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype.is_number]

    @property
    def required(self) -> tuple[str, ...]:
        return self.keys + self.not_null

    def with_columns(self, new_columns: Mapping[str, ColumnType]) -> "TableSpec":
        return replace(self, columns={**self.columns, **new_columns})

    def narrowed(self, column_names: Iterable[str]) -> "TableSpec":
        """Return a copy with only the primary key and the given columns, ignoring unknown names."""
        selected = {*self.keys, *column_names}
        return replace(
            self,
            columns={c: dtype for c, dtype in self.columns.items() if c in selected},
        )


CUSTOMERS = TableSpec(
    "customers",
    keys=("customer_id",),
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
)
SELLERS = TableSpec(
    "sellers",
    keys=("seller_id",),
    columns={
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
)
# "lenght" is how the source database spells these two columns.
PRODUCTS = TableSpec(
    "products",
    keys=("product_id",),
    columns={
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INT,
        "product_description_lenght": INT,
        "product_photos_qty": INT,
        "product_weight_g": INT,
        "product_length_cm": INT,
        "product_height_cm": INT,
        "product_width_cm": INT,
    },
)
TRANSLATIONS = TableSpec(
    "product_category_name_translation",
    keys=("product_category_name",),
    columns={"product_category_name": TEXT, "product_category_name_english": TEXT},
)
ORDERS = TableSpec(
    "orders",
    keys=("order_id",),
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    parents={"customer_id": "customers"},
    not_null=("customer_id",),
)
ITEMS = TableSpec(
    "order_items",
    keys=("order_id", "order_item_id"),
    columns={
        "order_id": TEXT,
        "order_item_id": INT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    parents={"order_id": "orders", "product_id": "products", "seller_id": "sellers"},
)
PAYMENTS = TableSpec(
    "order_payments",
    keys=("order_id", "payment_sequential"),
    columns={
        "order_id": TEXT,
        "payment_sequential": INT,
        "payment_type": TEXT,
        "payment_installments": INT,
        "payment_value": MONEY,
    },
    parents={"order_id": "orders"},
)
# Present in the CDC feed, but not mirrored until it is explicitly added.
REVIEWS = TableSpec(
    "order_reviews",
    keys=("review_id",),
    columns={
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_text": TEXT,
    },
)

# In dependency order: parent tables come before the tables that reference them.
ALL_TABLES = (CUSTOMERS, SELLERS, PRODUCTS, TRANSLATIONS, ORDERS, ITEMS, PAYMENTS)
ORDER_TABLES = (ORDERS, ITEMS, PAYMENTS)

MAX_TEXT_LENGTH = 255


def get_table_names(tables: Iterable[TableSpec]) -> list[str]:
    return [table.name for table in tables]


def get_foreign_keys(tables: Iterable[TableSpec]) -> dict[str, str]:
    """Map each foreign key column in the given tables to the table it references."""
    return {
        column: parent for table in tables for column, parent in table.parents.items()
    }


def get_column_types(tables: Iterable[TableSpec]) -> dict[str, ColumnType]:
    """Return the type of every column across the given tables, in order of first appearance."""
    column_types: dict[str, ColumnType] = {}
    for table in tables:
        for name, dtype in table.columns.items():
            if column_types.setdefault(name, dtype) is not dtype:
                raise ValueError(
                    f"column {name} has another type in {table.name} than elsewhere"
                )
    return column_types


def get_sql_types(tables: Iterable[TableSpec]) -> dict[str, str]:
    """Return the SQL type of each column of the tables' stacked rows, ``ROW_ID_COLUMNS`` first."""
    sql_types = {name: dtype.value for name, dtype in get_column_types(tables).items()}
    return {**dict.fromkeys(ROW_ID_COLUMNS, "string"), **sql_types}
