"""Small input tables in which nearly every row covers an edge case.

All data is synthetic, including the deliberately malformed lines and payloads.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from shelfcast.sources import schemas
from tests.builders import (
    NAN,
    WORKED_EXAMPLE,
    timestamp_at_hour,
    make_forecast,
    make_message,
    add_row_ids,
    series,
    write_parquet,
)

STORES = (1, 2, 3)
SKUS = (1, 2, 4, 10, 11, 12, 13, 9999999999, 90000000007)
BALANCES = (
    0.0,
    0.0,
    -0.0,
    None,
    NAN,
    -2.0,
    0.1,
    0.1,
    3.0,
    7.5,
    12.0,
    20.0,
    31.0,
    40.0,
    55.0,
)
DEPARTMENTS = ("dairy", " Dairy ", "DELI", "", "  ", None, "frozen/ice = cold")
DESCRIPTIONS = (
    "milk",
    'a "big", round\nloaf',
    "back\\slash\\",
    "açaí",
    " padded ",
    None,
)
PREDICTIONS = (
    None,
    NAN,
    -1.5,
    -0.0,
    0.0,
    0.5,
    1.5,
    2.5,
    2.6,
    3.5,
    3.4,
    7.5,
    12.0,
    999.0,
)

HEADER = "ItemSKU, storeid ,DAYDATE,DailyBOH,item_desc,aisle"
# Maps each data line of the first file to its expected load status.
LINE_STATUSES = {
    "10,1,2024-10-01,5,milk,3": "ok",
    ' 0010 , 1 ,2024-10-02, -1.5e1 ,"a ""big"", loaf ",3.0': "ok",
    '"10","1","2024-10-03","NA","",x': "ok",
    "10,1,2024-10-04,,,": "ok",
    "9223372036854775807,1,2024-02-29,.5," + '"' + 'x"",' * 3000 + '",1': "ok",
    '10,1,2024-10-05,5,"cut short': "bad_shape",
    '10,1,2024-10-05,5,12" pizza,3': "bad_shape",
    '10,1,2024-10-05,5,"milk"s,3': "bad_shape",
    "10,1,2024-10-05,5,milk": "bad_shape",
    "10,1,2024-10-05,5,milk,3,": "bad_shape",
    " ": "bad_shape",
    "9223372036854775808,1,2024-10-06,5,milk,3": "bad_key",
    "+10,1,2024-13-06,x,milk,3": "bad_key",
    "10.0,1,2024-10-06,5,milk,3": "bad_key",
    "10,NA,2024-10-06,5,milk,3": "bad_key",
    "١٠,1,2024-10-06,5,milk,3": "bad_key",
    "10,1,2023-02-29,x,milk,3": "bad_date",
    "10,1,2024-10-7,5,milk,3": "bad_date",
    "10,1,null,5,milk,3": "bad_date",
    "10,1,2024-10-08,nan,milk,3": "bad_balance",
    "10,1,2024-10-08,1e999,milk,3": "bad_balance",
    "10,1,2024-10-08,5d,milk,3": "bad_balance",
}
EXPORT_FILES = {
    "a.csv": [HEADER, *LINE_STATUSES, "", HEADER, "10,1,2024-10-01,5,milk,3"],
    "extra.csv": [
        "daydate,dailyboh,storeid,itemsku,itemsku_old,Promo.Flag,spare,status",
        "2024-10-01,0,2,11,7,+1,,open",
    ],
    "no_balance.csv": ["itemsku,storeid,daydate", "10,3,2024-10-01"],
    "twice.csv": ["itemsku,storeid,daydate,dailyboh,DAILYBOH", "10,3,2024-10-01,1,2"],
    "only_header.csv": ["itemsku,unused"],
    "headless.csv": [None, "10,3,2024-10-01,1", ""],
}
EXPORT_LINES_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("raw_text", pa.string())]
)

VALID_PAYLOADS = (
    '{"dailyboh": 40, "avg_sales_last7": 2.5}',
    ' {"dailyboh": "40", "aisle": {"dailyboh": 1}, "note": [1, 2], "avg_sales_last7": 2.5} ',
    '{"avg_sales_last7": 2.5, "dailyboh": null}',
    "{}",
)
INVALID_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "ping",
    "7",
    '{"mdq": 1',
    "{} x",
    "{},{}",
    "{}]",
)


def export_lines(files: dict[str, list[str | None]]) -> list[dict]:
    """Convert the files to one row per raw line. None represents a missing line."""
    return [
        {"file_name": file_name, "line_no": line_no, "raw_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def _generate_features(rng: random.Random) -> dict:
    return {
        "mproductid": 7,
        "aisle": rng.choice([1, 2, None]),
        "section": rng.choice([4, None]),
        "dayofweek": rng.choice([0, 9, None]),
        "salesquantity": rng.choice([0.0, 0.1, 0.1, 4.0, -1.0, None, NAN]),
        "avg_sales_last7": rng.choice([0.0, 1.5, 3.0, -1.0, None, NAN]),
        "dmdforecastquantity": rng.choice([0.0, 2.5, None, NAN]),
        "mdq": 0.1,
        "ooscount": 0,
        "imsboh": NAN,
        "department": rng.choice(DEPARTMENTS),
        "item_desc": rng.choice(DESCRIPTIONS),
    }


def _generate_inventory(rng: random.Random) -> list[dict]:
    rows = [row for series_rows in WORKED_EXAMPLE for row in series_rows]
    rows += series(9999999999, [0, 0], start=29, store=4) + series(
        90000000007, [0], store=4
    )
    rows += series(20, [0] * 17 + [5] * 13, start=1, store=5)
    rows += series(21, [4, 2, 0], start=27, store=5)
    for store in STORES[1:]:
        for sku in SKUS:
            for day in rng.choices(range(1, 31), k=rng.choice([1, 8, 40])):
                rows += series(sku, [rng.choice(BALANCES)], day, store)
    rng.shuffle(rows)
    return add_row_ids({**row, **_generate_features(rng)} for row in rows)


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = [
        make_message(
            message_id,
            hour=rng.choice([0, 0, 23.9, 24, 100, 200]),
            sku=rng.choice([*SKUS, 77, None]),
            day=rng.choice([None, 3, 24, 26, 30, 31, 31, 32, 33, 35, 38]),
            boh=rng.choice(BALANCES),
            storeid=rng.choice([*STORES, *STORES, None]),
            **_generate_features(rng)
            | {"ooscount": rng.choice([0, 1]), "imsquantity": 2.0},
        )
        for message_id in range(400)
    ]
    return _add_duplicates(rows, rng)


def _generate_forecasts(rng: random.Random) -> list[dict]:
    rows = [
        make_forecast(
            forecast_id,
            sku=rng.choice([*SKUS, 77]),
            day=rng.choice([0, 1, 2, 3, 12, 23, 24, 26, 27, 29, 31, 32, 33, 35]),
            pred=rng.choice(PREDICTIONS),
            run=rng.choice([1, 2, 99]),
            hour=rng.choice([0, 1]),
            storeid=rng.choice(STORES),
        )
        for forecast_id in range(900)
    ]
    rows += [make_forecast(1000, 1, 37, None), make_forecast(1001, 1, 26, 1.0, run=3)]
    return _add_duplicates(rows, rng)


def _add_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        (1, sku, payload)
        for sku in (2, 77)
        for payload in (*VALID_PAYLOADS, *INVALID_PAYLOADS)
    ]
    requests += [(None, 2, "{}"), (1, None, "{}")]
    rows = [
        dict(
            zip(
                schemas.SCORE_REQUESTS.names,
                (request_id, timestamp_at_hour(request_id), *request),
                strict=True,
            )
        )
        for request_id, request in enumerate(requests)
    ]
    return _add_duplicates(rows, rng)


_STRING_LIST_TYPE = pa.list_(pa.string())
_MANIFEST_SCHEMA = pa.schema(
    [
        ("manifest_id", pa.int64()),
        ("storeid", pa.int64()),
        ("generated_on", pa.string()),
        ("sku_count", pa.int64()),
        ("itemsku", _STRING_LIST_TYPE),
    ]
)
_MANIFEST_ROWS = [
    (1, 1, "2024-10-02", 9, ["4"]),
    (2, 1, "2024-10-02", None, ["2", "2", None, "1.0", "03", " 5", "nan", "6", "404"]),
    (3, 1, "2024-09-30", 1, ["90000000007"]),
    (4, 2, "2024-09-01", 1, ["10"]),
    (5, 2, "2024-10-01", 0, None),
    (6, 3, "2024-10-01", 0, []),
    (7, 9, "2024-10-01", 1, ["11"]),
]
_RUN_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("generated_on", pa.timestamp("us")),
        ("categorical_features", _STRING_LIST_TYPE),
        ("numeric_features", _STRING_LIST_TYPE),
        ("holdout_mae", pa.float64()),
    ]
)
_LATEST_RUN_FEATURES = [
    " DailyBOH",
    None,
    "storeid",
    "ooscount",
    "is_holiday",
    "boh_mean_3",
]
_RUN_ROWS = [
    (1, datetime(2024, 10, 31, 8), ["itemsku"], ["mdq"], NAN),
    (2, datetime(2024, 10, 31, 8), ["itemsku", None], _LATEST_RUN_FEATURES, 2.5),
    (3, datetime(2024, 1, 31), [], [], None),
    (4, datetime(2024, 2, 1), [], [], 1.0),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        "inventory_daily": (_generate_inventory(rng), schemas.INVENTORY),
        "inventory_feed": (_generate_feed(rng), schemas.FEED),
        "forecast_log": (_generate_forecasts(rng), schemas.FORECASTS),
        "score_requests": (_generate_requests(rng), schemas.SCORE_REQUESTS),
        "export_lines": (export_lines(EXPORT_FILES), EXPORT_LINES_SCHEMA),
        "oos_manifests": (
            [dict(zip(_MANIFEST_SCHEMA.names, row)) for row in _MANIFEST_ROWS],
            _MANIFEST_SCHEMA,
        ),
        "model_runs": (
            [dict(zip(_RUN_SCHEMA.names, row)) for row in _RUN_ROWS],
            _RUN_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", rows, schema)
