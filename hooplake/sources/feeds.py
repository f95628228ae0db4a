"""Readers for the source Parquet feeds used by every job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hooplake import schemas


@dataclass(frozen=True)
class Feeds:
    """A feed directory with one `<name>.parquet` file or subdirectory per table.

    Rows are returned as delivered: they may contain duplicates, and only ids are guaranteed to be non-null.
    """

    spark: SparkSession
    folder: str

    @property
    def gamelogs(self) -> DataFrame:
        """Box scores, one row per team and game."""
        return self._read("gamelog_feed", schemas.GAMELOG_FEED)

    @property
    def plays(self) -> DataFrame:
        """Play-by-play, one row per event. Events have no date column; dates come from the box scores."""
        return self._read("play_feed", schemas.PLAY_FEED)

    @property
    def gamelog_refetches(self) -> DataFrame:
        """Refetched box scores, covering complete days."""
        return self._read("gamelog_refetch", schemas.GAMELOG_FEED | schemas.FETCH_TIME)

    @property
    def play_refetches(self) -> DataFrame:
        """Refetched play-by-play, covering complete games."""
        return self._read("play_refetch", schemas.PLAY_FEED | schemas.FETCH_TIME)

    @property
    def archived_files(self) -> DataFrame:
        """Archived box score CSV files, one row per file."""
        return self._read("gamelog_files", schemas.GAMELOG_FILES)

    @property
    def lake_listing(self) -> DataFrame:
        """The object listing of a play-by-play lake with one file per game."""
        return self._read("lake_objects", schemas.LAKE_OBJECTS)

    @property
    def payments(self) -> DataFrame:
        """Payment transactions."""
        return self._read("payment_transactions", schemas.PAYMENTS)

    def _read(self, name: str, schema: schemas.Columns) -> DataFrame:
        return self.spark.read.schema(schemas.ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )
