"""Test data builders. All stores, SKUs and values are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources import schemas
from shelfcast.streaming.sources import read_parquet_stream

NAN = float("nan")
ABSENT = object()


def november_date(day: int) -> date:
    """Return the given day of November 2024, rolling over so that 31 is 1 December."""
    return date(2024, 10, 31) + timedelta(days=day)


def timestamp_at_hour(hour: float) -> datetime:
    """Return the timestamp ``hour`` hours after the start of 2 December 2024."""
    return datetime(2024, 12, 2) + timedelta(hours=hour)


def series(
    sku: int, balances: Sequence, start: int = 23, store: int = 1, **extra_fields
) -> list[dict]:
    """Build the rows of one series on consecutive days. ``ABSENT`` skips a day."""
    return [
        {
            "storeid": store,
            "itemsku": sku,
            "daydate": november_date(start + offset),
            "dailyboh": boh,
            **extra_fields,
        }
        for offset, boh in enumerate(balances)
        if boh is not ABSENT
    ]


def add_row_ids(rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a sequential ``row_id``, starting at 1."""
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows, 1)]


def make_message(
    message_id: int, hour: float, sku: int | None, day: int | None, boh, **extra_fields
) -> dict:
    """Build a feed message. The store defaults to 1."""
    return {
        "message_id": message_id,
        "sent_at": timestamp_at_hour(hour),
        "storeid": 1,
        "itemsku": sku,
        "daydate": None if day is None else november_date(day),
        "dailyboh": boh,
        **extra_fields,
    }


def make_forecast(
    forecast_id: int,
    sku: int,
    day: int,
    pred,
    run: int = 1,
    hour: float = 0,
    **extra_fields,
) -> dict:
    """Build a forecast log row. The store defaults to 1."""
    return {
        "forecast_id": forecast_id,
        "issued_at": timestamp_at_hour(hour),
        "run_id": run,
        "storeid": 1,
        "itemsku": sku,
        "daydate": november_date(day),
        "pred": pred,
        **extra_fields,
    }


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Build a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def panel(spark: SparkSession, *all_series: list[dict]) -> DataFrame:
    """Build an inventory DataFrame from the given series."""
    return make_dataframe(
        spark,
        add_row_ids(row for rows in all_series for row in rows),
        schemas.INVENTORY,
    )


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType | pa.Schema
) -> None:
    """Write the rows as one Parquet file, without Spark."""
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


class FileStreamSource:
    """A test input directory whose ``stream`` reads one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType) -> None:
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *rows: dict) -> None:
        """Atomically add a file that is streamed after all earlier files."""
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / "_arriving"
        write_parquet(staging_path, rows, self.schema)
        os.utime(staging_path, (file_index + 1, file_index + 1))
        staging_path.rename(self.folder / f"{file_index}.parquet")


def make_depleting_series() -> list[list[dict]]:
    """Build a month of series that deplete at a constant rate. SKU 2 is always out of stock."""
    all_series = [series(2, [0] * 30, start=1, department="dairy")]
    for sku in range(10, 66):
        daily_sales, days_of_supply = 1 + sku % 3, 3 + sku % 35
        balances = [daily_sales * max(days_of_supply - day, 0) for day in range(30)]
        department = "Dairy " if sku % 2 else "ice/cold"
        all_series.append(
            series(
                sku,
                balances,
                start=1,
                avg_sales_last7=daily_sales,
                department=department,
            )
        )
    return all_series


# Six days, 23 to 28 November, split evenly by the cutoff on the 25th.
WORKED_EXAMPLE = (
    series(1, [6, 4, 2, 0, 5, 0]),
    series(2, [0, 0, 0, 0, 0, 0]),
    series(3, [9, 9, 9, 9, 9, 9]),
    series(4, [3, 0, 4, 4, 4, 4]),
    series(5, [None, 4, NAN, 2, -1, 1]),
    series(6, [0, None, 0, 0, 0, 0]),
    series(90000000007, [8, ABSENT, ABSENT, ABSENT, 2, 0]),
)
