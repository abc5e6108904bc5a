"""Schemas of the tables shared between jobs, as ordered mappings of column name to data type."""

from collections.abc import Mapping

RAW_FIELDS = (
    "title",
    "name",
    "product_current_price",
    "product_old_price",
    "product_discount",
    "product_url",
    "product_image_url",
    "product_seller",
    "product_availability",
    "product_category",
    "product_subcategory",
    "product_unit",
    "product_weight",
    "scraping_time",
    "timestamp_timezone",
    "product_brand",
    "product_ram",
    "product_storage",
)
RAW_SCHEMA = dict.fromkeys(RAW_FIELDS, "string")

PRODUCT_SCHEMA = {
    "product_url": "string",
    "product_name": "string",
    "product_seller": "string",
    "product_is_platform_seller": "boolean",
    "product_category": "string",
    "product_subcategory": "string",
    "product_brand": "string",
    "product_current_price": "double",
    "product_old_price": "double",
    "product_discount_amount": "double",
    "product_discount_percentage": "double",
    "product_has_discount": "int",
    "product_availability": "int",
    "product_measuring_unit": "string",
    "product_count": "double",
    "product_weight": "double",
    "product_image_url": "string",
    "product_has_image_url": "int",
    "product_ram": "string",
    "product_has_ram": "int",
    "product_storage": "string",
    "product_has_storage": "int",
    "timestamp_timezone": "string",
}

CALENDAR_SCHEMA = {
    "date_id": "bigint",
    "scrape_date": "date",
    "day_of_month": "int",
    "year_number": "int",
    "month_number": "int",
    "quarter_number": "int",
    "month_name": "string",
    "day_name": "string",
    "day_of_week": "int",
    "day_of_year": "int",
    "week_of_year": "int",
    "is_weekend": "boolean",
    "is_holyday": "int",
    "holyday_name": "string",
    "is_workday": "boolean",
    "is_leap_year": "boolean",
    "is_month_start": "boolean",
    "is_month_end": "boolean",
    "is_quarter_start": "boolean",
    "is_quarter_end": "boolean",
    "is_year_start": "boolean",
    "is_year_end": "boolean",
    "is_week_start": "boolean",
    "is_week_end": "boolean",
    "season": "string",
    "is_winter": "boolean",
    "is_spring": "boolean",
    "is_summer": "boolean",
    "is_autumn": "boolean",
}

CLOCK_SCHEMA = {
    "time_id": "int",
    "time_12": "string",
    "time_24": "string",
    "hour_12": "int",
    "hour_24": "int",
    "minute_of_hour": "int",
    "second_of_minute": "int",
    "meridiem": "string",
    "is_am": "boolean",
    "is_pm": "boolean",
    "part_of_day": "string",
    "is_morning": "boolean",
    "is_afternoon": "boolean",
    "is_evening": "boolean",
    "is_night": "boolean",
    "is_noon": "boolean",
    "is_midnight": "boolean",
    "is_midday": "boolean",
}

STAGING_SCHEMA = PRODUCT_SCHEMA | CALENDAR_SCHEMA | CLOCK_SCHEMA

# Staging columns, excluding those derived from the date and time keys.
STAGING_SUMMARY_COLUMNS = (
    *PRODUCT_SCHEMA,
    "date_id",
    "scrape_date",
    "holyday_name",
    "time_id",
)

PREDICTION_CACHE_SCHEMA = {
    "target_column": "string",
    "input_key": "string",
    "predicted_value": "string",
}

INPUT_TABLES = {
    "raw_listings": {"listing_id": "bigint", "seller": "string", "run_date": "date"}
    | RAW_SCHEMA,
    "seller_files": {
        "file_id": "bigint",
        "seller": "string",
        "run_date": "date",
        "file_name": "string",
        "csv_text": "string",
    },
    "listing_messages": {
        "message_id": "bigint",
        "message_key": "string",
        "payload": "string",
        "broker_time": "timestamp",
    },
    "avro_messages": {
        "message_id": "bigint",
        "message_key": "binary",
        "payload": "binary",
        "broker_time": "timestamp",
    },
    "staged_listings": STAGING_SCHEMA,
    "prediction_cache": PREDICTION_CACHE_SCHEMA,
    "model_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "target_column": "string",
        "response_text": "string",
        "error_text": "string",
    },
    "seller_profiles": {
        "seller": "string",
        "price_strategy": "string",
        "availability_strategy": "string",
        "image_handling": "string",
        "brand_strategy": "string",
        "dedup_key": "string",
        "keep_csv_product_seller": "boolean",
    },
    "taxonomy_terms": {
        "term_kind": "string",
        "term": "string",
        "target_value": "string",
    },
    "taxonomy_rules": {
        "priority": "bigint",
        "rule_kind": "string",
        "regex_pattern": "string",
        "target_value": "string",
    },
    "holiday_calendar": {
        "entry_no": "bigint",
        "date_iso": "string",
        "holiday_name": "string",
        "holiday_types": "array<string>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
