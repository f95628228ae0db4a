"""Schema discovery for archived CSV files: column names, season coverage and inferred types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.sources.csv_archive import explode_data_lines, split_archive_files

# Numbers with leading zeros count as text, so zero-padded ids aren't inferred as integers.
_INTEGER_PART_PATTERN = r"\A-?(?:0|[1-9][0-9]*)"
_VALUE_COUNT_COLUMNS = ("empty_values", "whole_values", "decimal_values", "text_values")


def crawl_schema(files_df: DataFrame) -> DataFrame:
    """Return one row per column name with its file count, season range, value type counts and inferred type."""
    split_files_df = split_archive_files(files_df)
    columns_df = split_files_df.select(
        "partition_0", F.explode_outer(F.array_distinct("header")).alias("column_name")
    )
    coverage_df = columns_df.groupBy("column_name").agg(
        F.count("*").alias("files"),
        F.min("partition_0").alias("first_season"),
        F.max("partition_0").alias("last_season"),
    )
    inferred_type = (
        F.when(F.col("text_values") > 0, "string")
        .when(F.col("decimal_values") > 0, "double")
        .when(F.col("whole_values") > 0, "bigint")
        .otherwise("string")
    )
    profile_df = coverage_df.join(
        _count_value_types(split_files_df), "column_name", "left"
    ).fillna(0, list(_VALUE_COUNT_COLUMNS))
    return profile_df.withColumn("inferred_type", inferred_type)


def _count_value_types(split_files_df: DataFrame) -> DataFrame:
    """Count empty, integer, decimal and text values per column. For duplicate header names, use the first."""
    deduped_header = F.transform(
        "header",
        lambda name, index: F.when(F.array_position("header", name) == index + 1, name),
    )
    valid_df = explode_data_lines(
        split_files_df, deduped_header.alias("column_name")
    ).filter(F.col("problem").isNull())
    cells_df = valid_df.select(F.inline_outer(F.arrays_zip("column_name", "fields")))
    value = F.col("fields")
    value_type = (
        F.when(value == "", "empty_values")
        .when(value.rlike(_INTEGER_PART_PATTERN + r"\z"), "whole_values")
        .when(value.rlike(_INTEGER_PART_PATTERN + r"\.[0-9]+\z"), "decimal_values")
        .otherwise("text_values")
    )
    value_types_df = cells_df.filter(F.col("column_name").isNotNull()).select(
        "column_name", value_type.alias("kind")
    )
    counts = (
        F.count_if(F.col("kind") == name).alias(name) for name in _VALUE_COUNT_COLUMNS
    )
    return value_types_df.groupBy("column_name").agg(*counts)
