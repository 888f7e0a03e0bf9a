"""Catalogue table schemas, with the keys, limits and defaults shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the single-column primary key of a parent table."""

    column: str
    parent: Table

    @property
    def parent_column(self) -> str:
        return self.parent.key[0]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ordered columns, their SQL types, and constraints."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [self.key, *((name,) for name in self.unique)]


PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "asin": "string",
        "title": "string",
        "product_group": "string",
        "salesrank": "int",
    },
    key=("asin",),
    unique=("product_id",),
    optional=("salesrank",),
)
CATEGORIES = Table(
    "categories",
    {"category_id": "bigint", "category_name": "string"},
    key=("category_id",),
    unique=("category_name",),
)
PRODUCT_CATEGORIES = Table(
    "product_categories",
    {"asin": "string", "category_id": "bigint"},
    key=("asin", "category_id"),
    foreign_keys=(ForeignKey("asin", PRODUCTS), ForeignKey("category_id", CATEGORIES)),
)
CUSTOMERS = Table("customers", {"customer_id": "string"}, key=("customer_id",))
REVIEWS = Table(
    "reviews",
    {
        "review_id": "bigint",
        "asin": "string",
        "customer_id": "string",
        "review_date": "date",
        "review_time": "string",
        "rating": "int",
        "votes": "int",
        "helpful": "int",
    },
    key=("review_id",),
    optional=("review_time",),
    foreign_keys=(ForeignKey("asin", PRODUCTS), ForeignKey("customer_id", CUSTOMERS)),
)
SIMILAR_PRODUCTS = Table(
    "similar_products",
    {"asin": "string", "similar_asin": "string"},
    key=("asin", "similar_asin"),
    foreign_keys=(ForeignKey("asin", PRODUCTS), ForeignKey("similar_asin", PRODUCTS)),
)

DUMP_LINES = Table(
    "dump_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    key=("file_name", "line_no"),
)
STAGED_PRODUCTS = Table(
    "staged_products",
    {
        "seq": "bigint",
        "product_id": "bigint",
        "asin": "string",
        "title": "string",
        "product_group": "string",
        "salesrank": "bigint",
        "category_tags": "array<string>",
        "similar_asins": "array<string>",
    },
    key=("seq",),
    optional=("title", "product_group", "salesrank", "category_tags", "similar_asins"),
)
STAGED_REVIEWS = Table(
    "staged_reviews",
    {
        "seq": "bigint",
        "asin": "string",
        "customer_id": "string",
        "review_date": "date",
        "rating": "int",
        "votes": "bigint",
        "helpful": "bigint",
        "received_at": "timestamp_ntz",
    },
    key=("seq",),
)
QUEUED_REVIEWS = Table(
    "queued_reviews",
    {
        "queue_id": "bigint",
        "asin": "string",
        "customer_id": "string",
        "review_date": "date",
        "rating": "int",
    },
    key=("queue_id",),
)
DELETE_REQUESTS = Table(
    "delete_requests",
    {"entity": "string", "entity_key": "string"},
    optional=("entity", "entity_key"),
)

# In dependency order: each table follows the tables it references.
STORE_TABLES = (
    PRODUCTS,
    CATEGORIES,
    PRODUCT_CATEGORIES,
    CUSTOMERS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
PARENT_TABLES = tuple(table for table in STORE_TABLES if not table.foreign_keys)
CHILD_TABLES = tuple(table for table in STORE_TABLES if table.foreign_keys)
INPUT_TABLES = (
    DUMP_LINES,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    QUEUED_REVIEWS,
    DELETE_REQUESTS,
)
TABLES = {table.name: table for table in STORE_TABLES + INPUT_TABLES}

# Surrogate keys generated by the store.
SERIAL_IDS = {"categories": "category_id", "reviews": "review_id"}

# Review content columns, excluding storage metadata (time and surrogate key).
REVIEW_FIELDS = ("asin", "customer_id", "review_date", "rating", "votes", "helpful")

# Column limits of the store. String length is measured in Unicode code points.
TEXT_LIMITS = {"asin": 10, "similar_asin": 10, "product_group": 50, "customer_id": 70}
INT32_COLUMNS = ("salesrank", "votes", "helpful")
INT32_RANGE = (-(2**31), 2**31 - 1)
RATING_RANGE = (1, 5)

# Defaults stored for missing input values.
MISSING_TITLE = "Sem Nome"
MISSING_GROUP = "Sem Grupo"
REVIEW_TIME = "00:00:00"

# Placeholder customer ID shared by all anonymous reviews; it does not identify one person.
GUEST_CUSTOMER = "CGUEST0000"
