"""Manually maintained lookup tables that configure cleaning."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from recallmill.functions.keywords import KeywordRule
from recallmill.sources.tables import read_table, table_path

LOOKUP_TABLES = ("date_corrections", "state_codes", "reason_rules", "missing_tokens")
MAX_SETTING_ROWS = 1000


class Lookups:
    """Lazily loaded lookup tables from a single folder.

    Rules, state codes and missing-value tokens are small tables that are inlined into the query
    plan. Exceeding ``max_setting_rows`` raises an error rather than truncating them. Date
    corrections grow with the data, so they remain a DataFrame.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_setting_rows: int = MAX_SETTING_ROWS
    ) -> None:
        self._max_setting_rows = max_setting_rows
        self._spark = spark
        self._folder = folder
        self.locations = [table_path(folder, name) for name in LOOKUP_TABLES]

    def table(self, name: str) -> DataFrame:
        """Read a lookup table by name."""
        return read_table(self._spark, self._folder, name)

    @cached_property
    def date_corrections(self) -> DataFrame:
        """Corrected initiation dates, one per recall number."""
        return self.table("date_corrections")

    @cached_property
    def state_names(self) -> dict[str, str]:
        """State names keyed by postal code."""
        return dict(self._settings("state_codes"))

    @property
    def state_codes(self) -> list[str]:
        """Valid state postal codes for the map."""
        return list(self.state_names)

    @cached_property
    def missing_tokens(self) -> list[str]:
        """Exact-match tokens treated as missing values by every stage after cleaning."""
        return [row.token for row in self._settings("missing_tokens")]

    @property
    def reason_rules(self) -> list[KeywordRule]:
        """Active keyword rules in evaluation order."""
        return [
            KeywordRule(row.rule_id, row.category, row.rule_pattern)
            for row in self._rule_rows
        ]

    @property
    def draft_rules(self) -> list[KeywordRule]:
        """Keyword rules with draft patterns replacing the active ones where present."""
        return [
            KeywordRule(
                rule_id, category, pattern if draft_pattern is None else draft_pattern
            )
            for rule_id, category, pattern, draft_pattern in self._rule_rows
        ]

    @cached_property
    def _rule_rows(self) -> list[Row]:
        return sorted(self._settings("reason_rules"), key=lambda row: row.rule_id)

    def _settings(self, name: str) -> list[Row]:
        table = self.table(name)
        max_rows = self._max_setting_rows
        rows = table.take(max_rows + 1)
        if len(rows) > max_rows:
            raise ValueError(
                f"{name} has more than {max_rows} rows; raise max_setting_rows to use it"
            )
        # A misnamed column reads as null, which would silently empty the list.
        if any(row[0] is None for row in rows):
            raise ValueError(f"{name} has rows without a {table.columns[0]}")
        return rows
