"""The warehouse: a root directory, a catalog namespace per layer, and the table specs shared across jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hooplake import schemas
from hooplake.functions.sql_text import quote_literal
from hooplake.schemas import EVENT_KEY, FEED_EVENT_KEY, LAKE_PARTITION_COLUMNS, SEASON
from hooplake.session import (
    configure_partitioned_reads,
    scoped_settings,
    scratch_folder,
)
from hooplake.sources.definitions import DefinitionStore
from hooplake.sources.folders import Folder
from hooplake.sources.tables import Layout, Table, TableSpec

RAW = "raw"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"

# About 100 MB of Parquet.
EVENTS_PER_FILE = 4_000_000

# Strings round-trip with these options, including newlines and surrounding whitespace; only '' is read as null.
# With `enforceSchema` off, a plain read fails on a header mismatch instead of misaligning the columns.
# Staging reads each file without splitting it, so files are limited to about 15 MB.
CSV_OPTIONS = {
    "header": "true",
    "maxRecordsPerFile": "100000",
    "enforceSchema": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

RAW_GAMELOGS = TableSpec(
    RAW,
    "gamelogs",
    schemas.RAW_GAMELOGS,
    LAKE_PARTITION_COLUMNS,
    file_format="csv",
    options=CSV_OPTIONS,
)
RAW_PLAYS = TableSpec(
    RAW, "plays", schemas.RAW_PLAYS, LAKE_PARTITION_COLUMNS, sort_by=FEED_EVENT_KEY
)
RAW_PAYMENTS = TableSpec(RAW, "payment_transactions", schemas.PAYMENTS)

# `fetched_at` is null until a refetched row is merged in.
STAGED_GAMELOGS = TableSpec(
    SILVER,
    "stg_gamelogs",
    schemas.STAGED_GAMELOGS | schemas.FETCH_TIME,
    (*SEASON, "game_date"),
)
STAGED_PLAYS = TableSpec(
    SILVER,
    "stg_plays",
    schemas.STAGED_PLAYS,
    SEASON,
    cluster_by=("game_date",),
    sort_by=("game_date", *EVENT_KEY),
)
POSSESSION_FLAGS = TableSpec(
    SILVER,
    "int_possessions",
    schemas.STORED_POSSESSION_FLAGS,
    (*SEASON, "game_date"),
    sort_by=EVENT_KEY,
)
STANDINGS = TableSpec(
    GOLD, "fct_season_overview", schemas.STANDINGS, SEASON, sort_by=("rnk",)
)


class Warehouse:
    """Manages tables stored at `<root>/<layer>/<table>` and registered as `<name>_<layer>.<table>`."""

    def __init__(self, spark: SparkSession, root: str, name: str = "hooplake"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A warehouse name takes lower-case letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.root = Folder(spark, str(root)).path.rstrip("/")
        self.name = name
        self._namespaces: set[str] = set()
        self._defined: set[str] = set()
        configure_partitioned_reads(spark)

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str = "hooplake") -> Warehouse:
        """Open an existing warehouse and register its tables and views in this session. Nothing is written."""
        warehouse = cls(spark, root, name)
        for spec in warehouse._definitions("tables").current():
            warehouse._open(TableSpec(**spec))
        for view in warehouse._definitions("views").current():
            warehouse._register_view(**view)
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's shared scratch directory."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def namespace(self, layer: str) -> str:
        """Return the layer's catalog namespace, creating it on first use."""
        namespace = f"{self.name}_{layer}"
        location = f"{self.root}/{layer}"
        if namespace not in self._namespaces:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {quote_literal(location)}"
            )
            if (
                unquote(self.spark.catalog.getDatabase(namespace).locationUri)
                != location
            ):
                raise ValueError(
                    f"The namespace {namespace} already belongs to another warehouse"
                )
            self._namespaces.add(namespace)
        return namespace

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, recovering any interrupted writes first."""
        table = self._open(spec).recover()
        if table.name not in self._defined:
            self._definitions("tables").put(f"{spec.layer}.{spec.name}", asdict(spec))
            self._defined.add(table.name)
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without running recovery, for read-only callers."""
        return self._open(spec).read()

    def save(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        layout: Layout | None = None,
    ) -> DataFrame:
        """Create or overwrite a table using the schema and rows of `df`, and read it back."""
        table = self.table(TableSpec(layer, name, dict(df.dtypes), tuple(partition_by)))
        table.replace(df, layout=layout)
        return table.read()

    def create_view(
        self,
        layer: str,
        name: str,
        select: str,
        source: TableSpec,
        settings: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create a view that `open` can restore, and read it. `select` refers to its input table as `source`.

        The view retains the session `settings` it was created with.
        """
        self.table(source)
        view = {
            "layer": layer,
            "name": name,
            "select": select,
            "source": [source.layer, source.name],
        }
        view["settings"] = dict(settings or {})
        df = self._register_view(**view)
        self._definitions("views").put(f"{layer}.{name}", view)
        return df

    def new_model_folder(self, model_name: str) -> str:
        """Return a unique path for a newly trained model, so that earlier versions are preserved."""
        return f"{self.root}/models/{model_name}/{uuid.uuid4().hex}"

    def _definitions(self, object_type: str) -> DefinitionStore:
        return DefinitionStore(Folder(self.spark, f"{self.root}/catalog/{object_type}"))

    def _register_view(
        self,
        layer: str,
        name: str,
        select: str,
        source: Sequence[str],
        settings: Mapping[str, str],
    ) -> DataFrame:
        view = f"{self.namespace(layer)}.{name}"
        table = f"{self.namespace(source[0])}.{source[1]}"
        with scoped_settings(self.spark, settings):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS WITH source AS (SELECT * FROM {table}) {select}"
            )
            return self.spark.table(view)

    def _open(self, spec: TableSpec) -> Table:
        name = f"{self.namespace(spec.layer)}.{spec.name}"
        subpath = f"{spec.layer}/{spec.name}"
        return Table(
            self.spark,
            spec,
            name,
            f"{self.root}/{subpath}",
            journals=f"{self.root}/journal/{subpath}",
        )
