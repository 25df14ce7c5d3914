"""Declared schemas of the five raw inputs and their readers.

Codes are strings compared exactly as stored; times are naive timestamps.
Reading with a declared schema keeps a changed upstream type from slipping
through, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

ORDERS = "vehicle_orders"
QUOTES = "quote_requests"
PRICES = "price_list_entries"
STOCK = "stock_weekly"
RATES = "credit_rates"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


ORDERS_SCHEMA = _schema(
    ("order_id", LongType), ("fe_pedi_cli", TimestampNTZType), ("cd_mode_come", StringType),
    ("cd_cia", StringType), ("cd_uneg_cont", StringType), ("cd_sucu", StringType),
    ("cd_marca", StringType), ("cd_line_vehi", StringType), ("tx_observacion", StringType),
    ("fe_carga", TimestampNTZType),
)
QUOTES_SCHEMA = _schema(
    ("quote_id", LongType), ("fe_grab_pros", TimestampNTZType), ("cd_cia", StringType),
    ("cd_uneg_cont", StringType), ("cd_sucu", StringType), ("cd_cope", StringType),
    ("cd_marca", StringType), ("cd_line_vehi", StringType), ("cd_mode_come", StringType),
)
PRICES_SCHEMA = _schema(
    ("entry_id", LongType), ("fe_grab_list", TimestampNTZType), ("cd_mode_come", StringType),
    ("cd_marca", StringType), ("vl_lista", DoubleType),
)
STOCK_SCHEMA = _schema(
    ("SEMANA", TimestampNTZType), ("cd_mode_come", StringType), ("disponibles", DoubleType),
)
# Names given to the rate sheet's seven columns, by position.
RATE_COLUMNS = ["periodo", "banrep_colocacion", "colocacion", "consumo",
                "ordinarios", "comercial", "tesoreria"]
RATES_SCHEMA = _schema(("periodo", TimestampNTZType),
                       *[(name, DoubleType) for name in RATE_COLUMNS[1:]])

SCHEMAS = {ORDERS: ORDERS_SCHEMA, QUOTES: QUOTES_SCHEMA, PRICES: PRICES_SCHEMA,
           STOCK: STOCK_SCHEMA, RATES: RATES_SCHEMA}

# The codes that, with the week, identify one weekly sales row.
ATTRIBUTES = ["cd_cia", "cd_uneg_cont", "cd_marca", "cd_line_vehi"]
MODEL = "cd_mode_come"
WEEK = "SEMANA"
SALES_KEYS = [WEEK, MODEL, *ATTRIBUTES]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw input with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDERS)


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, QUOTES)


def read_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRICES)


def read_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STOCK)


def read_rate_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the rate sheet as stored, without imposing names: jobs address it by position."""
    return spark.read.parquet(table_path(base_dir, RATES))


def name_rate_columns(sheet: DataFrame) -> DataFrame:
    """Name the sheet's columns by position; a sheet without exactly seven columns is an error."""
    if len(sheet.columns) != len(RATE_COLUMNS):
        raise ValueError(
            f"rate sheet must have exactly {len(RATE_COLUMNS)} columns, found {len(sheet.columns)}"
        )
    named = sheet.toDF(*RATE_COLUMNS)
    return named.select(
        F.col("periodo").cast("timestamp_ntz").alias("periodo"),
        *[F.col(c).cast("double").alias(c) for c in RATE_COLUMNS[1:]],
    )
