"""Helpers for reporting period labels (``2025-Năm``, ``2025-Q3``) and period column names."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, when

from marketlake.functions.literals import ColumnOrName, as_column

YEAR_SUFFIX = "-Năm"
QUARTER_INFIX = "-Q"
DEFAULT_LOOKBACK_YEARS = 10

_PERIOD_COLUMN = re.compile(r"y?(20\d\d)(?:[-_](?:q([1-4])|năm))?", re.IGNORECASE)


@dataclass(frozen=True)
class Period:
    """A fiscal year or quarter."""

    year: int
    quarter: int | None = None

    @property
    def label(self) -> str:
        suffix = (
            YEAR_SUFFIX if self.quarter is None else f"{QUARTER_INFIX}{self.quarter}"
        )
        return f"{self.year}{suffix}"


def find_period_columns(column_names: Iterable[str]) -> dict[str, Period]:
    """Map each period column (``y2025``, ``y2025_q3`` or a period label) to its ``Period``."""
    return {
        name: Period(int(match[1]), int(match[2]) if match[2] else None)
        for name in column_names
        if (match := _PERIOD_COLUMN.fullmatch(name))
    }


def first_lookback_year(as_of: date, years: int = DEFAULT_LOOKBACK_YEARS) -> int:
    """Return the first year of the lookback window, which includes the year of ``as_of``."""
    if years < 1:
        raise ValueError(f"the lookback must be at least one year, not {years}")
    return as_of.year - years + 1


def is_quarter(quarter: ColumnOrName) -> Column:
    """Check whether a provider's quarter number is 1 to 4; 5 and null denote the full year."""
    return coalesce(as_column(quarter).between(1, 4), lit(False))


def period_label(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Build the period label from a provider's year and quarter; null if the year is null."""
    quarter_suffix = concat(lit(QUARTER_INFIX), as_column(quarter).cast("string"))
    return concat(
        year, when(is_quarter(quarter), quarter_suffix).otherwise(YEAR_SUFFIX)
    )


def extract_year(label: ColumnOrName) -> Column:
    """Extract the first four-digit number from a period label; null if there is none."""
    return regexp_extract(label, r"(\d{4})", 1).try_cast("int")


def extract_quarter(label: ColumnOrName) -> Column:
    """Extract the quarter from a period label (case-insensitive); null for annual periods."""
    return regexp_extract(label, "[Qq]([1-4])", 1).try_cast("int")
