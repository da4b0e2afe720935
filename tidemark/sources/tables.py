"""Declared schemas of the raw inputs and a reader for Parquet tables.

Schemas are fixed and declared, never inferred: a streaming reader needs them up front,
and a batch reader that is told the schema skips footer sampling on huge folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_PROFILE_ROW = (
    "struct<user_id:string, full_name:string, device_id:string, home_region:string, "
    "home_city:string, home_state:string, home_country:string, "
    "associated_accounts:array<string>, credit_cards:array<string>, email:string, "
    "phone_number:string, ssn_or_tax_id:string, date_of_birth:int, created_at:string>"
)

SCHEMAS: dict[str, str] = {
    "payments": (
        "transaction_id string, user_id string, user_name string, device_id string, "
        "payer_account_no string, payee_account_no string, category string, "
        "payment_method string, amount double, currency string, timestamp bigint, "
        "address struct<city:string, state:string, country:string>, event_time timestamp"
    ),
    "profile_changes": (
        f"before {_PROFILE_ROW}, after {_PROFILE_ROW}, "
        "source struct<version:string, connector:string, name:string, ts_ms:bigint, "
        "snapshot:string, db:string, sequence:string, schema:string, table:string, "
        "txId:bigint, lsn:bigint, xmin:bigint>, op string, ts_ms bigint, "
        "transaction struct<id:string, total_order:bigint, data_collection_order:bigint>, "
        "event_time timestamp"
    ),
    "product_changes": (
        "before struct<product_id:string, product_name:string, quantity:int>, "
        "after struct<product_id:string, product_name:string, quantity:int>, "
        "source struct<version:string, connector:string, name:string, ts_ms:bigint, "
        "snapshot:string, db:string, table:string, server_id:bigint, file:string, "
        "pos:bigint, row:int>, op string, ts_ms bigint, event_time timestamp"
    ),
    "trades": (
        "trade_id bigint, key binary, side string, quantity int, symbol string, price int, "
        "account string, userid string, event_time timestamp"
    ),
    "trade_users": (
        "userid string, registertime bigint, regionid string, gender string, "
        "event_time timestamp, seq bigint"
    ),
    "interaction_docs": "interaction_id string, document string, event_time timestamp",
    "shop_items": (
        "item_id bigint, item_name string, description string, category_id int, "
        "price decimal(10,2), availability_status string, image_url string, release_date date, "
        "average_rating decimal(3,2), number_of_ratings int, author_id int, brand_id int, "
        "creation_timestamp timestamp, last_updated_timestamp timestamp"
    ),
    "shop_reviews": (
        "review_id bigint, user_id bigint, item_id bigint, rating_score int, "
        "review_text string, review_date timestamp"
    ),
    "sensor_readings": (
        "event_id bigint, workorder_id string, item_id string, batch_number string, "
        "line_number string, routing_stage string, temperature double, pressure double, "
        "is_defective boolean, defect_reason string, operator_id string, "
        "sensor_timestamp timestamp, event_time timestamp"
    ),
    "shop_users": "user_id bigint, username string, location string, gender string",
    "work_orders": (
        "workorder_id string, product_category string, product_code string, "
        "planned_quantity int, start_date timestamp, end_date timestamp"
    ),
    "camera_log": (
        "log_offset bigint, log_partition int, key binary, value binary, log_time timestamp"
    ),
    "metro_stops": (
        "line string, seq int, station string, km double, line_seconds int, raw_name string, "
        "lat double, lng double"
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (one Parquet file or folder each)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a Parquet table; the declared schema is applied when one exists."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
