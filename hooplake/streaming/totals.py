"""Low-cardinality streaming aggregates: payment totals per method and lake object counts per load day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.plans.payments import method_totals
from hooplake.schemas import LAKE_OBJECTS, PAYMENTS
from hooplake.sources.listing import is_data_file, parse_object_key
from hooplake.sources.warehouse import AUDIT, GOLD, Warehouse
from hooplake.streaming.runner import read_parquet_stream, run_streaming_aggregate

# The daily loads run at 07:00 UTC, so a load day starts then.
LOAD_DAY_START = "7 hours"


def update_payment_totals(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Add new payments to the running totals per payment method. New methods get a row as they appear."""
    totals_df = method_totals(read_parquet_stream(warehouse.spark, inbox, PAYMENTS))
    return run_streaming_aggregate(warehouse, GOLD, "payment_totals", totals_df)


def aggregate_by_load_day(listing_df: DataFrame) -> DataFrame:
    """Count objects, bytes, data files, late files and empty objects per load day, for batch or streaming input.

    A file is late if its load day is more than one day after its game date.
    """
    windowed_df = listing_df.withColumn(
        "load_day", F.window("modified_at", "1 day", startTime=LOAD_DAY_START)
    )
    game_date = parse_object_key(F.col("object_key"))["game_date"].try_cast("date")
    is_late = F.datediff(F.col("load_day.start").cast("date"), game_date) > 1
    counts_df = windowed_df.groupBy("load_day").agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(is_data_file()).alias("data_files"),
        F.count_if(is_data_file() & is_late).alias("late_files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
    )
    return counts_df.select(
        F.col("load_day.start").alias("window_start"), *counts_df.columns[1:]
    )


def update_landing_monitor(warehouse: Warehouse, inbox: str) -> DataFrame:
    """Add newly listed lake objects to the counts per load day."""
    counts_df = aggregate_by_load_day(
        read_parquet_stream(warehouse.spark, inbox, LAKE_OBJECTS)
    )
    return run_streaming_aggregate(warehouse, AUDIT, "load_days", counts_df)
