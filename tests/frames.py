"""Small hand-built frames shaped like the assembled backlog."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow.sources.tables import TABLE_SCHEMAS, BacklogTables

BACKLOG_FIELDS = [
    ("po_item_wid", T.LongType()), ("purchase_order_wid", T.LongType()),
    ("po_number", T.StringType()), ("po_line_number", T.IntegerType()),
    ("vendor", T.StringType()), ("po_status", T.StringType()),
    ("factory_status", T.StringType()), ("so_num_ns", T.StringType()),
    ("so_num_co", T.StringType()), ("so_status", T.StringType()),
    ("std_index", T.StringType()), ("fulfillment_classification", T.StringType()),
    ("sku", T.StringType()), ("mto_dropship", T.StringType()), ("po_date", T.DateType()),
    ("so_date", T.DateType()), ("bndl_date", T.DateType()), ("so_launch_date", T.DateType()),
    ("confirmation_date", T.TimestampType()), ("act_factory_finish_date", T.TimestampType()),
    ("act_loading_date", T.TimestampType()), ("est_cbm", T.DecimalType(18, 4)),
    ("actual_departure_date", T.DateType()), ("actual_arrival_port_date", T.DateType()),
    ("actual_arrival_wh_date", T.DateType()), ("delivery_pod_wid", T.IntegerType()),
    ("container_name", T.StringType()), ("flexport_container_number", T.StringType()),
    ("departure_port_actual_departure_date", T.StringType()),
    ("arrival_port_actual_arrival_date", T.StringType()),
    ("arrival_port_actual_departure_date", T.StringType()),
    ("destination_actual_arrival_date", T.StringType()),
    ("house_bill_of_lading_release_date", T.StringType()),
    ("comp_qty", T.LongType()), ("total_amount", T.DecimalType(18, 4)),
    ("cbm", T.DecimalType(28, 4)), ("email", T.StringType()), ("shipping_zip", T.StringType()),
]
BACKLOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BACKLOG_FIELDS])

TS = dt.datetime(2022, 6, 1, 12, 0, 0)
DAY = dt.date(2022, 6, 1)


def backlog_rows(spark: SparkSession, rows: list[dict], extra: T.StructType | None = None) -> DataFrame:
    """Backlog-shaped frame; unspecified columns are NULL, ``po_item_wid`` numbers rows."""
    schema = BACKLOG_SCHEMA
    if extra is not None:
        schema = T.StructType(list(schema.fields) + list(extra.fields))
    names = schema.fieldNames()
    data = []
    for i, r in enumerate(rows):
        unknown = set(r) - set(names)
        if unknown:
            raise KeyError(unknown)
        row = {"po_item_wid": i + 1, **r}
        data.append(tuple(row.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def config(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """backlog_config rows (kind, value, amount); made-up settings for the tests."""
    rows = rows if rows is not None else [
        ("exclude_container", "XCON0000001", None),
        ("exclude_vendor", "Excluded Vendor", None),
        ("exclude_po", "PO-EXCLUDED-1", None),
        ("exclude_po", "PO-EXCLUDED-2", None),
        ("path_b_vendor", "Vendor B", 21),
        ("path_c_vendor", "Vendor C1", 5),
        ("path_c_vendor", "Vendor C2", 20),
        ("restart_a_container", "ACON0000001", None),
        ("restart_a_container", "ACON0000002", None),
    ]
    schema = "kind string, value string, amount int"
    return spark.createDataFrame(rows, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> BacklogTables:
    """Backlog tables with the given rows; unspecified columns are NULL, other tables empty."""
    return BacklogTables(spark, "").replacing(**{
        name: spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames())
                                     for r in rows.get(name, [])], schema)
        for name, schema in TABLE_SCHEMAS.items()})


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))
