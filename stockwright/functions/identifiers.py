"""IDs composed of a prefix and a sequence number."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, nullif, regexp_extract, repeat


@dataclass(frozen=True)
class IdFormat:
    prefix: str
    min_digits: int

    def render(self, sequence_number: Column) -> Column:
        """Format a sequence number as an ID. Numbers are never truncated, so IDs stay unique."""
        digits = sequence_number.cast("string")
        padding = repeat(lit("0"), self.min_digits - length(digits))
        return concat(lit(self.prefix), padding, digits)


# ID format for each record type.
ALERT_ID = IdFormat("ALR-", 8)
AUDIT_ID = IdFormat("AUD-", 12)
TRANSFER_ID = IdFormat("TRAN-", 3)
PERFORMANCE_ID = IdFormat("PERF-", 10)
ERROR_ID = IdFormat("", 1)


def trailing_number(identifier: Column) -> Column:
    """Extract an ID's numeric suffix (at most the last 18 digits), or null if it has none."""
    digits = regexp_extract(identifier.cast("string"), r"([0-9]{1,18})\z", 1)
    return nullif(digits, lit("")).cast("bigint")
