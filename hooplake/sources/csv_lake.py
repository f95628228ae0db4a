"""Read landed box score CSV files, resolving columns by name.

Spark maps CSV fields by position and parses a count written as `240.0` to null. Column order can change after
files land, and other tools write to the lake too. Each file is therefore read once, in full, and its header is
resolved in the same task, as for the archive.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.schemas import LAKE_PARTITION_COLUMNS, ddl
from hooplake.sources.csv_archive import parse_typed_lines, with_header
from hooplake.sources.folders import file_path
from hooplake.sources.tables import Partition, Table

# Quoted fields may span lines. Fall back to matching a single line, so an unmatched quote corrupts only that line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?|[^\n]*+)\n"


def read_parsed_lines(lake: Table, partitions: Collection[Partition]) -> DataFrame:
    """Read each data line in the given partitions as a typed row with its `file_path`.

    Lines that can't be split to match their header have `line` and `problem` set. Columns missing from a file
    are null, and columns not in the schema are ignored.
    """
    path_template = "/".join(f"{name}={{}}" for name in LAKE_PARTITION_COLUMNS)
    partition_paths = [
        f"{lake.location}/{path_template.format(*partition)}"
        for partition in partitions
    ]
    schema = ddl(dict.fromkeys(("value", *LAKE_PARTITION_COLUMNS), "string"))
    if partition_paths:
        reader = lake.spark.read.schema(schema).option("basePath", lake.location)
        files_df = reader.text(partition_paths, wholetext=True).withColumn(
            "file_path", file_path()
        )
    else:
        files_df = lake.spark.createDataFrame([], f"{schema}, file_path string").limit(
            0
        )

    text = F.concat(F.regexp_replace("value", r"\A\x{FEFF}", ""), F.lit("\n"))
    records = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    lines = F.array_remove(
        F.transform(records, lambda line: F.regexp_replace(line, r"\r\z", "")), ""
    ).alias("lines")
    split_files_df = with_header(
        files_df.select("file_path", *LAKE_PARTITION_COLUMNS, lines)
    )
    return parse_typed_lines(
        split_files_df,
        lake.spec.data_columns,
        ("file_path", *LAKE_PARTITION_COLUMNS),
        spread=False,
        plain_decimals=False,
    )
