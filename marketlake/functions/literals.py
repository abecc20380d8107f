"""Convert Python values and column names to Spark expressions."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def literal_table(rows: Iterable[Mapping[str, Any]], schema_ddl: str) -> Column:
    """Build a small lookup table as a literal struct array, to search or explode without a join."""
    return from_json(lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")
