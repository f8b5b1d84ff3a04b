"""Schemas and readers for the broker's raw tables.

A data directory holds one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.operators.columns import normalize_headers, require_columns
from quayside.session import run_concurrently
from quayside.sources.files import find_any_data_file, require_path

log = logging.getLogger(__name__)

_TEXT = StringType()
_ID = LongType()
_INT = IntegerType()
_DATE = DateType()
_TIME = TimestampNTZType()
_MONEY = DecimalType(18, 2)
_RATE = DecimalType(18, 6)


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


SCHEMAS = {
    "operations": _build_schema(
        (_ID, "operation_id"),
        (
            _TEXT,
            "branch reference declaration_no declaration_code operation_type client importer business_unit",
        ),
        (_TEXT, "customs_office licence goods"),
        (
            _TEXT,
            "entry_date declaration_pay_date delivery_date billing_receipt_date stamp_date invoice_date",
        ),
        (
            _TEXT,
            "invoice_series invoice_folio expense_account containers packaging supplier_invoices suppliers",
        ),
        (
            _TEXT,
            "tariff_codes permits incoterm origin_country seller_country currency master_waybill house_waybill",
        ),
        (
            _TEXT,
            "goods_type refrigerated carrier rented_unit rented_plates express_unit express_plates",
        ),
        (_TEXT, "delay_reason delay_reason_other delay_party"),
        (_DATE, "pay_date partner_pay_date crossing_date"),
        (_MONEY, "fee_subtotal fee_vat fee_total fee_balance"),
        (_MONEY, "duty surcharge processing_fee vat prevalidation prevalidation_vat"),
        (
            _MONEY,
            "commercial_value customs_value insurance freight packing other_charges",
        ),
        (_RATE, "exchange_rate gross_weight duty_rate"),
        (_TIME, "recorded_at"),
    ),
    "entry_references": _build_schema((_TEXT, "reference declaration_no goods")),
    "payments": _build_schema(
        (_ID, "payment_id"),
        (_TEXT, "invoice_key expense_date invoice_no vendor concept uuid"),
        (_MONEY, "subtotal vat withholding total"),
        (_TIME, "recorded_at"),
    ),
    "invoices": _build_schema((_ID, "invoice_id"), (_TEXT, "prefix"), (_ID, "folio")),
    "invoice_stamps": _build_schema((_ID, "invoice_id"), (_TEXT, "uuid")),
    "receivables": _build_schema(
        (_ID, "receivable_id"),
        (
            _TEXT,
            "invoice_no status invoice_date reference declaration_no goods order_no notes operation_type",
        ),
        (_TEXT, "client uuid"),
        (_MONEY, "third_party fees extras vat advances total settlement balance"),
        (_INT, "credit_days"),
    ),
    "portal_invoices": _build_schema(
        (_ID, "portal_id"),
        (_TEXT, "reference amount pay_date goods invoice_no vendor"),
        (_TIME, "fetched_at"),
    ),
    "declaration_pages": _build_schema(
        (_TEXT, "file_name"), (_INT, "page_no"), (_TEXT, "text"), (_TIME, "fetched_at")
    ),
    "invoice_archives": _build_schema(
        (_TEXT, "archive_name"), (BinaryType(), "content"), (_TIME, "fetched_at")
    ),
    "tracking_rows": _build_schema(
        (_TEXT, "file_name"),
        (_TIME, "modified_at"),
        (_TEXT, "sheet"),
        (_INT, "row_no"),
        (ArrayType(_TEXT), "cells"),
    ),
    "tracking_workbooks": _build_schema(
        (_TEXT, "file_name"), (BinaryType(), "content"), (_TIME, "modified_at")
    ),
    "balance_changes": _build_schema(
        (_ID, "change_id receivable_id"),
        (_MONEY, "balance"),
        (_TIME, "changed_at recorded_at"),
    ),
    "goods_catalog": _build_schema((_TEXT, "description list_name")),
    "label_rules": _build_schema(
        (_TEXT, "rule_set"), (_INT, "priority"), (_TEXT, "field pattern label")
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Read a table with its declared types, trimming whitespace from column names.

    Raise an error listing any missing ``required`` columns (by default, all declared ones), since
    Spark would read them as nulls. Missing optional columns and undeclared columns are omitted.
    """
    declared_types = {field.name: field.dataType for field in SCHEMAS[name]}
    path = require_path(spark, table_path(data_dir, name), name)
    source_cols = [
        column
        for column in spark.read.parquet(path).columns
        if column.strip() in declared_types
    ]
    schema = StructType(
        [StructField(column, declared_types[column.strip()]) for column in source_cols]
    )
    df = normalize_headers(spark.read.schema(schema).parquet(path))
    return require_columns(df, declared_types if required is None else required, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently with ``read_table``."""
    return run_concurrently(
        *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it is missing."""
    if find_any_data_file(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    log.warning("no %s in %s; going on without them", name, data_dir)
    return literal_table(spark, SCHEMAS[name])


def literal_table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, using Arrow so that the optimizer knows its size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
