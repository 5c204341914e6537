"""Explicit schemas for sources where schema inference is unavailable or undesirable."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()

# The numeric columns of an inventory export, in export order.
_RAW_FEATURE_TYPES = {
    "mproductid": _LONG,
    "storeid": _LONG,
    "aisle": _LONG,
    "section": _LONG,
    "positionnumber": _LONG,
    "dayofweek": _LONG,
    "salesquantity": _DOUBLE,
    "avg_sales_50to8": _DOUBLE,
    "avg_sales_last7": _DOUBLE,
    "dmdforecastquantity": _DOUBLE,
    "ldefforecastquantity": _DOUBLE,
    "currentboh": _DOUBLE,
    "dailyboh": _DOUBLE,
    "positivebohflag": _LONG,
    "mdq": _DOUBLE,
    "bohgtmdqflag": _LONG,
    "ooscount": _LONG,
    "imsquantity": _DOUBLE,
    "imspickquantity": _DOUBLE,
    "imsbackroomquantity": _DOUBLE,
    "imsboh": _DOUBLE,
    "imsbackroomboh": _DOUBLE,
    "shippedquantity": _DOUBLE,
    "dayssincelastsale": _DOUBLE,
}
RAW_FEATURES = tuple(_RAW_FEATURE_TYPES)

_SNAPSHOT_TYPES = {
    "itemsku": _LONG,
    "daydate": _DATE,
    **_RAW_FEATURE_TYPES,
    "department": _STRING,
    "item_desc": _STRING,
}


def _build_schema(column_types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


INVENTORY = _build_schema({"row_id": _LONG, **_SNAPSHOT_TYPES})

FEED = _build_schema({"message_id": _LONG, "sent_at": _TIMESTAMP, **_SNAPSHOT_TYPES})

FORECASTS = _build_schema(
    {
        "forecast_id": _LONG,
        "issued_at": _TIMESTAMP,
        "run_id": _LONG,
        "storeid": _LONG,
        "itemsku": _LONG,
        "daydate": _DATE,
        "pred": _DOUBLE,
    }
)

SCORE_REQUESTS = _build_schema(
    {
        "request_id": _LONG,
        "sent_at": _TIMESTAMP,
        "storeid": _LONG,
        "itemsku": _LONG,
        "payload": _STRING,
    }
)


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, deduplicated and in the given order."""
    return StructType([schema[name] for name in dict.fromkeys(names)])
