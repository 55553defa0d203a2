"""Warehouse tables of the order backlog, read with declared schemas.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``).
Declaring the schema avoids a schema-inference pass over the files and pins
the types the rules depend on (decimal(18,4) measures, int date keys).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
_DEC = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "purchase_orders": _schema(
        ("purchase_order_wid", _L), ("po_number", _S), ("store_order_id", _S),
        ("order_wid", _L), ("erp_po_id", _L), ("status", _S), ("factory_status", _S),
        ("vendor", _S), ("po_created_date_wid", _I),
    ),
    "po_lines": _schema(
        ("po_item_wid", _L), ("purchase_order_wid", _L), ("sales_order_item_wid", _L),
        ("created_at_wid", _I), ("po_line_number", _I), ("piece_description", _S),
        ("container_name", _S), ("quantity", _L), ("rate", _DEC), ("total_amount", _DEC),
    ),
    "erp_transactions": _schema(
        ("transaction_id", _L), ("transaction_type", _S), ("tran_number", _S),
        ("created_at", _TS),
    ),
    "erp_lines": _schema(
        ("transaction_id", _L), ("transaction_line_id", _I),
        ("act_factory_finish_date", _TS), ("confirmation_date", _TS),
        ("act_loading_date", _TS), ("carton_height", _DEC), ("carton_length", _DEC),
        ("carton_width", _DEC), ("est_cbm", _DEC), ("location_id", _L),
        ("quantity_received_in_shipment", _L), ("shipment_received", _B),
    ),
    "sales_orders": _schema(
        ("order_wid", _L), ("store_order_id", _S), ("order_type", _S), ("status", _S),
        ("multifactory", _B), ("email", _S), ("shipping_first_name", _S),
        ("shipping_last_name", _S), ("shipping_zip", _S), ("created_at_wid_ct", _I),
    ),
    "sales_order_items": _schema(
        ("sales_order_item_wid", _L), ("order_wid", _L), ("external_item_id", _L),
        ("sku", _S), ("fulfillment_classification", _S), ("bndl", _B),
        ("bndl_fabric_selected_wid", _I), ("product_name", _S), ("collection", _S),
    ),
    "containers": _schema(
        ("container_wid", _L), ("container_name", _S), ("container_tracking_id", _S),
        ("actual_departure_wid", _I), ("actual_arrival_port_wid", _I),
        ("actual_arrival_wh_wid", _I),
    ),
    "container_details": _schema(
        ("container_detail_wid", _L), ("po_item_wid", _L), ("container_wid", _L),
        ("quantity", _L), ("unit_cbm", _DEC),
    ),
    "deliveries": _schema(
        ("domestic_shipment_details_wid", _L), ("domestic_shipment_wid", _L),
        ("domestic_shipment_id", _L), ("domestic_shipment_name", _S),
        ("shipment_status", _S), ("order_wid", _L), ("po_item_wid", _L),
        ("quantity", _L), ("delivery_pod_wid", _I), ("sales_order_line_detail_id", _L),
        ("tracking_number", _S), ("order_complete_status_id", _I),
    ),
    "carrier_feed": _schema(
        ("container_number", _S), ("delivered_at", _TS), ("feed_file", _S),
        ("departure_port_actual_departure_date", _S),
        ("arrival_port_actual_arrival_date", _S),
        ("arrival_port_actual_departure_date", _S),
        ("destination_actual_arrival_date", _S),
        ("house_bill_of_lading_release_date", _S),
    ),
    "merch_hierarchy": _schema(
        ("clean_sku", _S), ("division", _S), ("class", _S), ("sub_class", _S),
        ("micro_class", _S), ("nano_class", _S), ("pico_class", _S), ("mto_dropship", _S),
    ),
    "backlog_config": _schema(("kind", _S), ("value", _S), ("amount", _I)),
}

# The five milestone dates of the carrier feed, as delivered (ISO text).
FEED_DATE_COLUMNS = (
    "departure_port_actual_departure_date",
    "arrival_port_actual_arrival_date",
    "arrival_port_actual_departure_date",
    "destination_actual_arrival_date",
    "house_bill_of_lading_release_date",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown backlog table: {name}")
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class BacklogTables:
    """Lazy accessors for the backlog tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.assembled: DataFrame | None = None

    def replacing(self, **tables: DataFrame) -> BacklogTables:
        """The same tables with the named ones replaced, such as another carrier feed."""
        unknown = set(tables) - set(TABLE_SCHEMAS)
        if unknown:
            raise KeyError(f"unknown backlog tables: {sorted(unknown)}")
        other = BacklogTables(self.spark, self.base_dir)
        vars(other).update({**vars(self), **tables, "assembled": None})
        return other

    def with_assembled(self, backlog: DataFrame) -> BacklogTables:
        """The same tables with their PO-line backlog, for several plans that start from it."""
        other = self.replacing()
        other.assembled = backlog
        return other

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self._read("purchase_orders")

    @cached_property
    def po_lines(self) -> DataFrame:
        return self._read("po_lines")

    @cached_property
    def erp_transactions(self) -> DataFrame:
        return self._read("erp_transactions")

    @cached_property
    def erp_lines(self) -> DataFrame:
        return self._read("erp_lines")

    @cached_property
    def sales_orders(self) -> DataFrame:
        return self._read("sales_orders")

    @cached_property
    def sales_order_items(self) -> DataFrame:
        return self._read("sales_order_items")

    @cached_property
    def containers(self) -> DataFrame:
        return self._read("containers")

    @cached_property
    def container_details(self) -> DataFrame:
        return self._read("container_details")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries")

    @cached_property
    def carrier_feed(self) -> DataFrame:
        return self._read("carrier_feed")

    @cached_property
    def merch_hierarchy(self) -> DataFrame:
        return self._read("merch_hierarchy")

    @cached_property
    def backlog_config(self) -> DataFrame:
        return self._read("backlog_config")
