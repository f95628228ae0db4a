"""Compact event serialization to reduce shuffle size.

A shuffled row uses eight bytes per column and pads every string, so the overhead exceeds an event's many short
values. Concatenating them into one delimited string roughly halves the size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.schemas import FEED_EVENT_KEY, RAW_PLAYS

_SEPARATOR, _NULL = "\x1f", "\x1e"
_KEY_COLUMNS = ("game_date", *FEED_EVENT_KEY)
_PAYLOAD_SCHEMA = {
    name: dtype for name, dtype in RAW_PLAYS.items() if name not in _KEY_COLUMNS
}


def serialize_events(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialize each event's payload into a delimited string, keeping its date, key and `passthrough_cols` as columns.

    Events that would not round-trip (invalid UTF-8 or reserved characters) keep their payload in a struct instead.
    """
    payload_cols = [
        F.col(name).cast(dtype).alias(name) for name, dtype in _PAYLOAD_SCHEMA.items()
    ]
    text = F.concat_ws(
        " ", *(name for name, dtype in _PAYLOAD_SCHEMA.items() if dtype == "string")
    )
    is_serializable = (
        F.is_valid_utf8("text")
        & ~F.col("text").contains(_SEPARATOR)
        & ~F.col("text").contains(_NULL)
    )
    serialized = F.concat_ws(
        _SEPARATOR,
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL))
            for name in _PAYLOAD_SCHEMA
        ),
    )
    flagged = events.select(
        *_KEY_COLUMNS, *passthrough_cols, *payload_cols, text.alias("text")
    ).withColumn("is_plain", is_serializable)
    return flagged.select(
        *_KEY_COLUMNS,
        *passthrough_cols,
        F.when(~F.col("is_plain"), F.struct(*_PAYLOAD_SCHEMA)).alias("verbatim"),
        F.when(F.col("is_plain"), serialized).alias("line"),
    )


def deserialize_events(events: DataFrame) -> DataFrame:
    """Restore the output of `serialize_events` to the `RAW_PLAYS` schema."""
    with_fields = events.withColumn("fields", F.split("line", _SEPARATOR))
    # Every line has all its fields, so `get` is safe. The error handling of `fields[index]` would push the generated
    # method for staged events past the JVM's 8,000-byte limit for JIT compilation.
    payload_exprs = (
        f"coalesce(verbatim.{name}, CAST(nullif(get(fields, {index}), '{_NULL}') AS {dtype})) AS {name}"
        for index, (name, dtype) in enumerate(_PAYLOAD_SCHEMA.items())
    )
    return with_fields.selectExpr(*_KEY_COLUMNS, *payload_exprs).select(*RAW_PLAYS)
