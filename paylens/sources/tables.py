"""Typed readers for the landed input tables.

Each table is read lazily from Parquet with its declared column types, so
Catalyst prunes unused columns and pushes filters into the scan. Extra
columns are kept for later steps; a missing input is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYMENTS = "order_payments"
ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
FX_RESPONSES = "fx_responses"
CSV_LINES = "landed_csv_lines"
STATE_CODES = "state_codes"

# Declared types of the known columns of each input; other columns pass as read.
DECLARED_TYPES: dict[str, dict[str, T.DataType]] = {
    PAYMENTS: {
        "order_id": T.StringType(), "payment_sequential": T.LongType(),
        "payment_type": T.StringType(), "payment_installments": T.LongType(),
        "payment_value": T.DoubleType(), "loaded_at": T.TimestampType(),
    },
    ORDERS: {
        "order_id": T.StringType(), "customer_id": T.StringType(), "order_status": T.StringType(),
        "order_purchase_timestamp": T.TimestampType(), "order_approved_at": T.TimestampType(),
        "order_delivered_carrier_date": T.TimestampType(),
        "order_delivered_customer_date": T.TimestampType(),
        "order_estimated_delivery_date": T.TimestampType(), "loaded_at": T.TimestampType(),
    },
    CUSTOMERS: {
        "customer_id": T.StringType(), "customer_unique_id": T.StringType(),
        "customer_zip_code_prefix": T.StringType(), "customer_city": T.StringType(),
        "customer_state": T.StringType(),
    },
    FX_RESPONSES: {
        "response_id": T.LongType(), "requested_at": T.TimestampType(),
        "source_url": T.StringType(), "http_status": T.LongType(), "body": T.StringType(),
    },
    CSV_LINES: {"file_name": T.StringType(), "line_no": T.LongType(), "line": T.StringType()},
    STATE_CODES: {"state_code": T.StringType(), "state_name": T.StringType(),
                  "macro_region": T.StringType()},
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def with_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Cast the known columns of ``df`` to their declared types, by name.

    A cast is only added where the stored type differs, so scans of correctly
    typed files keep their plain column references (and their pushdown). An
    amount stored as text stays text, so that the contract on its type can fail.
    """
    declared = DECLARED_TYPES.get(name, {})
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for col_name in df.columns:
        want = declared.get(col_name)
        column = F.col("`" + col_name.replace("`", "``") + "`")
        stored_text = col_name == "payment_value" and fields[col_name].typeName() == "string"
        if want is not None and fields[col_name] != want and not stored_text:
            cols.append(column.cast(want).alias(col_name))
        else:
            cols.append(column)
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table, with declared types, lazily."""
    df = spark.read.format(fmt).load(table_path(source_dir, name) if fmt == "parquet" else source_dir)
    return with_declared_types(df, name)


class Inputs:
    """The landed inputs of one payments run, each read when first used."""

    def __init__(self, payments=None, orders=None, customers=None, fx_responses=None,
                 spark: SparkSession | None = None, source_dir: str | None = None):
        self._frames = {PAYMENTS: payments, ORDERS: orders, CUSTOMERS: customers,
                        FX_RESPONSES: fx_responses}
        self._spark = spark
        self._source_dir = source_dir

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Inputs":
        return cls(spark=spark, source_dir=source_dir)

    def _get(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = read_table(self._spark, self._source_dir, name)
        return self._frames[name]

    def replace(self, **frames) -> "Inputs":
        """A copy with some inputs replaced (keyword names as the properties)."""
        names = {"payments": PAYMENTS, "orders": ORDERS, "customers": CUSTOMERS,
                 "fx_responses": FX_RESPONSES}
        current = {k: self._frames[v] for k, v in names.items()}
        current.update(frames)
        return Inputs(spark=self._spark, source_dir=self._source_dir, **current)

    @property
    def payments(self) -> DataFrame:
        return self._get(PAYMENTS)

    @property
    def orders(self) -> DataFrame:
        return self._get(ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self._get(CUSTOMERS)

    @property
    def fx_responses(self) -> DataFrame:
        return self._get(FX_RESPONSES)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, computed in one Spark job."""
    parts = [df.select(F.lit(name).alias("table")) for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the payments, orders and customers inputs, read in full."""
    inputs = Inputs.from_dir(spark, source_dir)
    return row_counts({PAYMENTS: inputs.payments, ORDERS: inputs.orders,
                       CUSTOMERS: inputs.customers})
