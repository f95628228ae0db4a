"""Non-blocking data quality checks that log warnings instead of failing the run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.functions.seasons import KNOWN_GAME_TYPES, extract_game_type
from hooplake.functions.sql_text import quote_identifier

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of a data quality check: the failing rows and their count."""

    name: str
    failing_rows: DataFrame
    failures: int

    @property
    def status(self) -> str:
        """Return 'warn' if any rows failed, otherwise 'pass'."""
        return "warn" if self.failures else "pass"


def check_season_codes(df: DataFrame, column: str = "season_id") -> CheckResult:
    """Check a column for unknown game type prefixes. Nulls pass, and duplicates are counted individually."""
    season_code = F.col(quote_identifier(column))
    failing_rows = df.filter(
        ~extract_game_type(season_code).isin(*KNOWN_GAME_TYPES)
    ).select(season_code)
    result = CheckResult("check_season_ids", failing_rows, failing_rows.count())
    level = logging.WARNING if result.failures else logging.INFO
    log.log(
        level,
        "%s: %s, %d rows have an unknown %s",
        result.name,
        result.status,
        result.failures,
        column,
    )
    return result
