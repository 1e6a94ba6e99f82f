"""Raw point-of-sale (POS) tables: Parquet files or directories named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from tillbook.functions.json_lists import allow_duplicate_keys
from tillbook.sources import schemas
from tillbook.support.files import data_files

ORDERS = "pos_orders"
LINES = "pos_order_details"
PRODUCT_MASTER = "product_master"
ORDER_UPDATES = "pos_order_updates"
LINE_UPDATES = "pos_detail_updates"
FEED = "pos_order_feed"

SCHEMAS = {
    ORDERS: schemas.ORDERS,
    LINES: schemas.LINES,
    PRODUCT_MASTER: schemas.PRODUCT_MASTER,
    ORDER_UPDATES: schemas.ORDER_UPDATES,
    LINE_UPDATES: schemas.LINE_UPDATES,
    FEED: schemas.FEED,
}


class SchemaError(ValueError):
    """Raised when a raw table is missing or doesn't match its declared schema."""


class RawTables:
    """Reader for the raw tables in one input directory, applying each table's declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir.rstrip("/")
        allow_duplicate_keys(spark)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.read(LINES)

    @property
    def product_master(self) -> DataFrame:
        return self.read(PRODUCT_MASTER)

    @property
    def order_updates(self) -> DataFrame:
        return self.read(ORDER_UPDATES)

    @property
    def line_updates(self) -> DataFrame:
        return self.read(LINE_UPDATES)

    @property
    def feed(self) -> DataFrame:
        return self.read(FEED)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(SCHEMAS[table])).parquet(
            self.path(table)
        )

    def check_schemas(self, *tables: str) -> None:
        """Raise a single ``SchemaError`` listing any missing columns and type mismatches.

        Reading with an explicit schema fills missing columns with nulls, which would silently
        propagate to the fact tables. Extra columns are allowed.
        """
        errors = [error for table in tables for error in self._schema_problems(table)]
        if errors:
            raise SchemaError("; ".join(errors))

    def fingerprint(self, *tables: str) -> str:
        """Hash the tables' file metadata to detect changes without reading file contents."""
        files = data_files(self.spark, *map(self.path, tables))
        return files.agg(F.hex(bit_xor(xxhash64(*files.columns)))).first()[0]

    def _schema_problems(self, table: str) -> list[str]:
        try:
            dtypes = self.spark.read.parquet(self.path(table)).dtypes
        except AnalysisException as error:
            return [f"{table} cannot be read ({error.getCondition()})"]
        actual_types = {name.lower(): data_type for name, data_type in dtypes}
        return [
            f"{table}.{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in SCHEMAS[table].items()
            if actual_types.get(name) != data_type
        ]
