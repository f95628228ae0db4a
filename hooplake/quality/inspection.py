"""Column profiling for warehouse tables: row counts, non-null counts and maximum values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake import schemas
from hooplake.plans.payments import SUMMARY_VIEW
from hooplake.sources.warehouse import GOLD, SILVER, Warehouse

# Each model's layer and columns, excluding columns stored only for table maintenance.
_MODELS = {
    "stg_gamelogs": (SILVER, schemas.STAGED_GAMELOGS),
    "stg_plays": (SILVER, schemas.STAGED_PLAYS),
    "int_possessions": (SILVER, schemas.POSSESSION_FLAGS),
    "fct_season_overview": (GOLD, schemas.STANDINGS),
    SUMMARY_VIEW: (GOLD, ["*"]),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's `row_count`, non-null count (`filled`) and maximum value in a single scan.

    The maximum is in `mark_number` for doubles, where NaN sorts highest, and in `mark_text` for other types.
    """
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled"),
            (F.lit(None) if dtype == "double" else F.max(column))
            .cast("string")
            .alias("mark_text"),
            (F.max(column) if dtype == "double" else F.lit(None))
            .cast("double")
            .alias("mark_number"),
        )
        for column, (name, dtype) in zip(renamed.columns, df.dtypes, strict=True)
    )
    return renamed.agg(F.array(*column_stats).alias("marks")).select(F.inline("marks"))


def inspect_models(warehouse: Warehouse) -> DataFrame:
    """Run `profile_columns` on every model, reading each by its catalog name. Nothing is written."""
    tables = {
        model: warehouse.spark.table(f"{warehouse.namespace(layer)}.{model}").select(
            *columns
        )
        for model, (layer, columns) in _MODELS.items()
    }
    profiles = (
        profile_columns(df).select(F.lit(model).alias("model"), "*")
        for model, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)
