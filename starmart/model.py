"""Schema of the sales feed and specification of the star schema built from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 50 columns of the delivered sales feed, in file order.  Every file binds
# its fields to these names by position.
FEED_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
)

# Feed columns converted to whole numbers.
INTEGER_COLUMNS: tuple[str, ...] = (
    "id", "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "product_reviews",
)

# Feed columns converted to fixed-point decimals: name -> (precision, scale).
DECIMAL_COLUMNS: dict[str, tuple[int, int]] = {
    "product_price": (10, 2),
    "product_weight": (10, 2),
    "sale_total_price": (12, 2),
    "product_rating": (3, 2),
}

# Feed date columns (M/d/yyyy text) and the parsed date column beside each.
DATE_COLUMNS: dict[str, str] = {
    "sale_date": "sale_dt",
    "product_release_date": "product_release_dt",
    "product_expiry_date": "product_expiry_dt",
}

# Columns whose text must convert; the profiling jobs report values that do not.
CONVERTED_COLUMNS: tuple[str, ...] = INTEGER_COLUMNS + tuple(DECIMAL_COLUMNS) + tuple(DATE_COLUMNS)

# Feed columns that a clean load may leave empty.
OPTIONAL_FEED_COLUMNS: tuple[str, ...] = (
    "customer_postal_code", "seller_postal_code", "store_state",
    "sale_customer_id", "sale_seller_id", "sale_product_id",
)

# Values a staged row needs to reach the fact, in the order a missing one is reported.
FACT_KEY_COLUMNS: tuple[str, ...] = (
    "customer_email", "seller_email", "store_email", "supplier_email", "sale_date",
)

# Attributes hashed into the content keys, in hashing order.
PRODUCT_KEY_COLUMNS: tuple[str, ...] = (
    "product_name", "product_category", "pet_category", "supplier_email", "product_price",
    "product_quantity", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_dt", "product_expiry_dt",
)
PET_KEY_COLUMNS: tuple[str, ...] = (
    "customer_pet_type", "customer_pet_name", "customer_pet_breed", "customer_email",
)


def feed_type(column: str) -> T.DataType:
    """Spark type of a feed column after typing (dates stay text)."""
    if column in INTEGER_COLUMNS:
        return T.IntegerType()
    if column in DECIMAL_COLUMNS:
        precision, scale = DECIMAL_COLUMNS[column]
        return T.DecimalType(precision, scale)
    return T.StringType()


RAW_FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS])
TYPED_FEED_SCHEMA = T.StructType([T.StructField(c, feed_type(c), True) for c in FEED_COLUMNS])


@dataclass(frozen=True)
class Dimension:
    """One dimension of the star.

    ``columns`` maps each output column to the prepared-feed column it is taken
    from, in output order (the surrogate key is added in front).
    """

    table: str
    id_column: str
    natural_key: str          # output column that identifies a member
    source_key: str           # prepared-feed column holding the natural key
    columns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    few: bool = False         # far fewer members than sales rows

    @property
    def output_columns(self) -> list[str]:
        return [self.id_column] + [out for out, _ in self.columns]


DIM_CUSTOMER = Dimension(
    "dim_customer", "customer_id", "email", "customer_email",
    (("first_name", "customer_first_name"), ("last_name", "customer_last_name"),
     ("age", "customer_age"), ("email", "customer_email"), ("country", "customer_country"),
     ("postal_code", "customer_postal_code")),
    optional=("postal_code",),
)
DIM_SELLER = Dimension(
    "dim_seller", "seller_id", "email", "seller_email",
    (("first_name", "seller_first_name"), ("last_name", "seller_last_name"),
     ("email", "seller_email"), ("country", "seller_country"),
     ("postal_code", "seller_postal_code")),
    optional=("postal_code",),
    few=True,
)
DIM_STORE = Dimension(
    "dim_store", "store_id", "email", "store_email",
    (("store_name", "store_name"), ("store_location", "store_location"), ("city", "store_city"),
     ("state", "store_state"), ("country", "store_country"), ("phone", "store_phone"),
     ("email", "store_email")),
    optional=("state",),
    few=True,
)
DIM_SUPPLIER = Dimension(
    "dim_supplier", "supplier_id", "email", "supplier_email",
    (("supplier_name", "supplier_name"), ("contact_name", "supplier_contact"),
     ("email", "supplier_email"), ("phone", "supplier_phone"), ("address", "supplier_address"),
     ("city", "supplier_city"), ("country", "supplier_country")),
    few=True,
)
DIM_PET = Dimension(
    "dim_pet", "pet_id", "pet_key", "pet_key",
    (("pet_key", "pet_key"), ("pet_type", "customer_pet_type"), ("pet_name", "customer_pet_name"),
     ("pet_breed", "customer_pet_breed"), ("customer_email", "customer_email")),
)
DIM_PRODUCT = Dimension(
    "dim_product", "product_id", "product_key", "product_key",
    (("product_key", "product_key"), ("product_name", "product_name"),
     ("product_category", "product_category"), ("pet_category", "pet_category"),
     ("supplier_email", "supplier_email"), ("product_price", "product_price"),
     ("stock_quantity", "product_quantity"), ("product_weight", "product_weight"),
     ("product_color", "product_color"), ("product_size", "product_size"),
     ("product_brand", "product_brand"), ("product_material", "product_material"),
     ("product_description", "product_description"), ("product_rating", "product_rating"),
     ("product_reviews", "product_reviews"), ("release_date", "product_release_dt"),
     ("expiry_date", "product_expiry_dt")),
)

# Email- and content-keyed dimensions, in load order.
KEYED_DIMENSIONS: tuple[Dimension, ...] = (
    DIM_CUSTOMER, DIM_SELLER, DIM_STORE, DIM_SUPPLIER, DIM_PET, DIM_PRODUCT,
)

DIM_DATE_COLUMNS: tuple[str, ...] = (
    "date_id", "full_date", "day_number", "month_number", "month_name", "quarter_number",
    "year_number",
)

FACT_COLUMNS: tuple[str, ...] = (
    "sale_id", "source_stage_id", "source_sale_id", "sale_date_id", "customer_id", "seller_id",
    "store_id", "supplier_id", "product_id", "pet_id", "sale_quantity", "sale_total_price",
)

# Fact foreign keys: fact column -> (parent table, parent key column).
FACT_REFERENCES: dict[str, tuple[str, str]] = {
    "sale_date_id": ("dim_date", "date_id"),
    "customer_id": ("dim_customer", "customer_id"),
    "seller_id": ("dim_seller", "seller_id"),
    "store_id": ("dim_store", "store_id"),
    "supplier_id": ("dim_supplier", "supplier_id"),
    "product_id": ("dim_product", "product_id"),
    "pet_id": ("dim_pet", "pet_id"),
}

# The nine warehouse tables in load order: staging, dimensions, then the fact.
WAREHOUSE_TABLES: tuple[str, ...] = (
    "staging", "dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_pet",
    "dim_product", "dim_date", "fact_sale",
)
STAR_TABLES: tuple[str, ...] = (
    "fact_sale", "dim_date", "dim_customer", "dim_seller", "dim_store", "dim_supplier",
    "dim_product", "dim_pet",
)

# Columns that may be NULL in the star: every other column is required.
OPTIONAL_STAR_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("postal_code",),
    "dim_seller": ("postal_code",),
    "dim_store": ("state",),
}

# Primary and natural keys that must be unique, per star table.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id", "email"),
    "dim_seller": ("seller_id", "email"),
    "dim_store": ("store_id", "email"),
    "dim_supplier": ("supplier_id", "email"),
    "dim_pet": ("pet_id", "pet_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_date": ("date_id", "full_date"),
    "fact_sale": ("sale_id", "source_stage_id"),
}

REPORT_NAMES: tuple[str, ...] = (
    "product_sales_report", "customer_sales_report", "time_sales_report",
    "store_sales_report", "supplier_sales_report", "product_quality_report",
)
