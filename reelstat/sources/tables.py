"""Declared schemas and Parquet loaders for the rental database and the feed capture.

Schemas are declared rather than inferred so that a job fails loudly when a file
drifts, and so that Parquet scans only read the columns a plan selects. Every column
is nullable: the data promises non-NULL keys, but a reader should not reject a file
for a NULL it can carry.

Entity ids are 64-bit; timestamps carry no zone (``timestamp_ntz``), so elapsed
times never shift across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# One DDL string per table, columns in stored order.
TABLE_DDL: dict[str, str] = {
    "film": (
        "film_id bigint, title string, description string, release_year int, "
        "rental_duration int, rental_rate decimal(4,2), length int, "
        "replacement_cost decimal(5,2), rating string, special_features array<string>, "
        "last_update timestamp_ntz"
    ),
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id int, last_update timestamp_ntz",
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id int, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id int, rental_id bigint, "
        "amount decimal(5,2), payment_date timestamp_ntz"
    ),
    "renter": (
        "customer_id bigint, store_id int, first_name string, last_name string, email string, "
        "address_id bigint, active int, create_date timestamp_ntz, last_update timestamp_ntz"
    ),
    "address": (
        "address_id bigint, address string, address2 string, district string, city_id bigint, "
        "postal_code string, phone string, last_update timestamp_ntz"
    ),
    "city": "city_id bigint, city string, country_id bigint, last_update timestamp_ntz",
    "stock_feed": (
        "response_id bigint, process_date string, fetched_at timestamp_ntz, status int, "
        "body string, error string"
    ),
}

RENTAL_TABLES = (
    "film", "category", "film_category", "actor", "film_actor", "inventory",
    "rental", "payment", "renter", "address", "city",
)


def schema_of(name: str) -> StructType:
    """The declared schema of a table, every field nullable."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_part(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read one part of a store; a part never written yet reads as empty."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


class RentalTables:
    """The rental tables under one root, loaded lazily and once per instance.

    Reusing one instance across several reports lets Spark reuse identical scans
    and exchanges inside a plan; each attribute is an ordinary lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL:
            return self.table(name)
        raise AttributeError(name)


def table_scan(spark: SparkSession, root: str, name: str = "rental") -> DataFrame:
    """Every stored row and column of a table, read with its declared schema."""
    return read_table(spark, root, name)
