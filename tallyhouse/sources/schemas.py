"""Schema definitions for the twelve source tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
CENTS = DecimalType(18, 2)
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Spreadsheet exports contain extra columns with no header, which are named by position.
UNNAMED_PREFIX = "unnamed_"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _unnamed_columns(first: int, last: int, data_type: DataType) -> dict[str, DataType]:
    return {
        f"{UNNAMED_PREFIX}{position}": data_type for position in range(first, last + 1)
    }


_PERSON_FIELDS = {
    "first_name": STRING,
    "last_name": STRING,
    "gender": STRING,
    "past_3_years_purchases": INT,
    "dob": STRING,
    "job_title": STRING,
    "job_industry_category": STRING,
    "wealth_segment": STRING,
    "deceased_indicator": STRING,
    "owns_car": STRING,
    "tenure": DOUBLE,
}

_ADDRESS_FIELDS = {
    "address": STRING,
    "postcode": INT,
    "state": STRING,
    "country": STRING,
    "property_valuation": INT,
}

SCHEMAS = {
    "website_sessions": build_schema(
        website_session_id=LONG,
        created_at=TIMESTAMP,
        utm_source=STRING,
        utm_campaign=STRING,
        http_referer=STRING,
        device_type=STRING,
    ),
    "website_pageviews": build_schema(
        website_pageview_id=LONG,
        website_session_id=LONG,
        created_at=TIMESTAMP,
        pageview_url=STRING,
    ),
    "web_orders": build_schema(
        order_id=LONG,
        website_session_id=LONG,
        created_at=TIMESTAMP,
        primary_product_id=LONG,
        items_purchased=INT,
        price_usd=CENTS,
        cogs_usd=CENTS,
    ),
    "order_items": build_schema(
        order_item_id=LONG,
        order_id=LONG,
        created_at=TIMESTAMP,
        product_id=LONG,
        price_usd=CENTS,
    ),
    "order_item_refunds": build_schema(
        order_item_refund_id=LONG,
        order_item_id=LONG,
        created_at=TIMESTAMP,
        refund_amount_usd=CENTS,
    ),
    "transaction_messages": build_schema(
        msg_offset=LONG, received_at=TIMESTAMP, msg_key=STRING, msg_value=STRING
    ),
    "flight_records": build_schema(
        icao24=STRING,
        callsign=STRING,
        est_departure_airport=STRING,
        est_arrival_airport=STRING,
        first_seen=LONG,
        last_seen=LONG,
        est_departure_airport_horiz_distance=LONG,
        est_departure_airport_vert_distance=LONG,
        est_arrival_airport_horiz_distance=LONG,
        est_arrival_airport_vert_distance=LONG,
        departure_airport_candidates_count=LONG,
        arrival_airport_candidates_count=LONG,
        direction=STRING,
        extract_date=DATE,
    ),
    "airport_rows": build_schema(**{f"c{position}": STRING for position in range(14)}),
    "customer_demographics": build_schema(
        row_no=LONG, customer_id=LONG, **_PERSON_FIELDS, default_text=STRING
    ),
    "customer_addresses": build_schema(
        row_no=LONG, customer_id=LONG, **_ADDRESS_FIELDS
    ),
    "customer_transactions": build_schema(
        transaction_id=LONG,
        product_id=LONG,
        customer_id=LONG,
        transaction_date=STRING,
        online_order=BOOLEAN,
        order_status=STRING,
        brand=STRING,
        product_line=STRING,
        product_class=STRING,
        product_size=STRING,
        list_price=DOUBLE,
        standard_cost=STRING,
        product_first_sold_date=DOUBLE,
        **_unnamed_columns(13, 25, STRING),
    ),
    "prospects": build_schema(
        row_no=LONG,
        **_PERSON_FIELDS,
        **_ADDRESS_FIELDS,
        **_unnamed_columns(16, 20, DOUBLE),
        list_rank=INT,
    ),
}
