"""Fixed schemas of the shop's tables.

Inputs are always read against these schemas, never inferred, so a bad file
fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("regular_price", T.DoubleType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("in_stock", T.BooleanType()),
    ]
)
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("on_sale", T.BooleanType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("delivery_attempt", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("forecast_ts", T.TimestampType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
    ]
)

# The event types the shop emits, in funnel order.
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
ADD_TO_CART_FAILURE = "add_to_cart_failure"
PURCHASE = "purchase"
SUBMIT_REVIEW = "submit_review"
RETURN_ITEM = "return_item"
EVENT_TYPES = (PRODUCT_VIEW, ADD_TO_CART, ADD_TO_CART_FAILURE, PURCHASE, SUBMIT_REVIEW, RETURN_ITEM)
