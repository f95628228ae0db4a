"""Parse archived box score CSV files, whose headers differ from file to file.

Spark's CSV reader maps fields by position using one header for all files, which would silently misalign
these files' columns. This module maps fields using each file's own header instead. The header is resolved once
per file, and lines are split and cast with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.schemas import GAMELOG_FEED, Columns
from hooplake.session import materialize
from hooplake.sources.folders import file_path
from hooplake.sources.warehouse import AUDIT, Warehouse

_PATH_PATTERN = r"/gamelogs/([^/]+)/([^/]+)/[^/]+\.csv\z"
_LINE_END_PATTERN = r"\r?\n"

# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),'

_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV files under `root` as (file_path, csv_text) rows, this module's input format."""
    files_df = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.select(
        file_path().alias("file_path"), F.col("value").alias("csv_text")
    )


def split_archive_files(files_df: DataFrame) -> DataFrame:
    """Split non-empty files under `gamelogs/SEASON/TYPE/` into partition values, a lowercase `header` and `lines`."""
    path, text = F.col("file_path"), F.col("csv_text")
    lines = F.split(
        F.regexp_replace(text, _LINE_END_PATTERN + r"\z", ""), _LINE_END_PATTERN
    )
    partition_columns = (
        F.regexp_extract(path, _PATH_PATTERN, level + 1).alias(f"partition_{level}")
        for level in range(2)
    )
    return with_header(
        files_df.filter(path.rlike(_PATH_PATTERN) & (text != "")).select(
            path, *partition_columns, lines.alias("lines")
        )
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Parse each file's first line into a lowercase `header` and remove it from `lines`."""
    header = F.transform(_split_fields(F.get("lines", 0)), lambda name: F.lower(name))
    return files_df.withColumns(
        {"header": header, "lines": F.slice("lines", 2, F.size("lines"))}
    )


def explode_data_lines(
    split_files_df: DataFrame, *file_columns: str | Column, spread: bool = True
) -> DataFrame:
    """Explode files into one row per data line, with `file_columns`, `line`, `fields` and `problem`.

    `problem` is null if the line has no unclosed quote and its field count matches the header. `spread` rebalances
    lines across tasks. Parsing costs far more than the shuffle, so disable it only for files known to be small.
    """
    files_df = split_files_df.select(
        *file_columns, F.size("header").alias("width"), "lines"
    )
    lines_df = (
        files_df.withColumn("line", F.explode_outer("lines"))
        .dropna(subset="line")
        .drop("lines")
    )
    if spread:
        lines_df = lines_df.hint("rebalance")
    # Using a generator stops the optimizer from inlining and re-evaluating the split in every downstream filter.
    fields_df = lines_df.withColumn(
        "fields", F.explode_outer(F.array(_split_fields(F.col("line"))))
    )
    parse_error = F.when(F.col("fields").isNull(), "unclosed quote").when(
        F.size("fields") != F.col("width"), "field count"
    )
    return fields_df.withColumn("problem", parse_error).drop("width")


def parse_typed_lines(
    split_files_df: DataFrame,
    schema: Columns,
    file_columns: Sequence[str],
    spread: bool = True,
    plain_decimals: bool = True,
) -> DataFrame:
    """Parse data lines into `schema`, keeping `file_columns`. Only malformed lines have `line` and `problem` set.

    Unknown columns are ignored. Missing columns, empty fields and values invalid for their type become null. With
    `plain_decimals`, so do doubles in scientific notation and literals such as NaN.
    """
    names_by_type = {
        dtype: [name for name in schema if schema[name] == dtype]
        for dtype in schema.values()
    }
    lines_df = explode_data_lines(
        split_files_df,
        *file_columns,
        *(
            _header_indices(names_by_type[dtype]).alias(dtype)
            for dtype in names_by_type
        ),
        spread=spread,
    )
    # Cast in one loop per type: an expression per column would generate a method too large for the JVM to compile.
    typed_df = lines_df.withColumns(
        {dtype: _cast_fields(dtype, plain_decimals) for dtype in names_by_type}
    )
    data_columns = (
        F.col(dtype)[names_by_type[dtype].index(name)].alias(name)
        for name, dtype in schema.items()
    )
    malformed_line = F.when(F.col("problem").isNotNull(), F.col("line")).alias("line")
    return typed_df.select(*file_columns, *data_columns, malformed_line, "problem")


def parse_archive_lines(files_df: DataFrame) -> DataFrame:
    """Apply `parse_typed_lines` to archived files, keeping the file path and both partition columns."""
    return parse_typed_lines(
        split_archive_files(files_df),
        GAMELOG_FEED,
        ("file_path", "partition_0", "partition_1"),
    )


def select_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `parse_typed_lines`."""
    return lines_df.filter(F.col("problem").isNull()).drop("line", "problem")


def select_malformed_lines(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the malformed lines with their file path, parse error and any `extra_columns`."""
    return lines_df.filter(F.col("problem").isNotNull()).select(
        "file_path", "line", "problem", *extra_columns
    )


def parse_archived_gamelogs(files_df: DataFrame) -> DataFrame:
    """Parse archived files into typed box score rows, dropping malformed lines."""
    return select_valid_lines(parse_archive_lines(files_df))


def read_and_quarantine(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Parse files once, returning valid rows and saving malformed lines to the audit table `rejected_csv_lines`."""
    lines_df = materialize(parse_archive_lines(files_df))
    warehouse.save(AUDIT, "rejected_csv_lines", select_malformed_lines(lines_df))
    return select_valid_lines(lines_df)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has an unclosed quote."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 1)
    unquoted_fields = F.when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        F.transform(raw_fields, _unquote),
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _header_indices(names: list[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(names), lambda name: F.array_position("header", name).cast("int") - 1
    )


def _cast_fields(dtype: str, plain_decimals: bool) -> Column:
    """Cast fields to `dtype`, taking their indices from the array column named after that type."""
    return F.transform(
        dtype, lambda index: _cast_value(F.get("fields", index), dtype, plain_decimals)
    )


def _cast_value(text: Column, dtype: str, plain_decimals: bool) -> Column:
    if dtype == "bigint":
        # Counts may be written as '240.0'. Strip the fraction, since casting through double would lose id precision.
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(dtype),
        )
    if dtype == "double":
        return (
            F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(dtype))
            if plain_decimals
            else text.try_cast(dtype)
        )
    return F.when(text != "", text)
