"""Access to a data directory's input tables and the base views used by most queries."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.plans.cleaning import clean_records, nullify_missing_tokens
from recallmill.plans.events import build_events_from_raw
from recallmill.sources.lookups import Lookups
from recallmill.sources.tables import read_table, stream_table


class RecallData:
    """Input tables and derived views. Views read only the lookups the requested columns need."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.lookups = Lookups(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_table(self._spark, self._data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_table(self._spark, self._data_dir, name)

    @property
    def raw(self) -> DataFrame:
        """The raw recall records."""
        return self.table("raw_recalls")

    def cleaned(self, *columns: str) -> DataFrame:
        """Return the requested columns of the cleaned fact table."""
        return clean_records(self.raw, self.lookups, columns)

    def recalls(self, *columns: str) -> DataFrame:
        """Return the requested fact table columns, with missing-value tokens replaced by null."""
        return nullify_missing_tokens(
            self.cleaned(*columns), self.lookups.missing_tokens
        )

    def events(self, *measures: str) -> DataFrame:
        """Return ``event_id`` and the requested measures of the event table."""
        return build_events_from_raw(self.raw, self.lookups, measures)
