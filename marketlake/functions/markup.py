"""Extract table rows and cells from HTML pages.

Pages are scanned in the JVM; only cells that contain an HTML entity are sent to the Python UDF.
The regexes use possessive quantifiers to avoid backtracking on large or malformed pages.
"""

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from marketlake.functions.literals import ColumnOrName, as_column
from marketlake.functions.text import trimmed

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_ID = r"[\s/]*+id(?=[\s/>=])"
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+"

# Matches all markup. The replacement groups capture only row and cell tags, normalizing them to
# a form without attributes: <tr>, <trid> for a row with an id, <td>, </td> and so on.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<(script|style){_NAME_END}{_TAG_END}.*?(?:</\1{_NAME_END}[^>]*+>|\z)",
        rf"(</?t[rdh]){_NAME_END}(?=(?:(?!{_ID}){_ATTRIBUTE})*+[\s/]*+(id)?){_TAG_END}(>?)",
        rf"</?[a-z][^\s/>]*+{_TAG_END}>?",
        r"<[!?][^>]*+>?",
    ]
)
_TABLE_TAG_REPLACEMENT = "$2$3$4"
_ROW_WITH_ID = r"(?is)<trid>(.*?)(?=</?tr(?:id)?>|\z)"
_DATA_CELL = r"(?is)<td(?:id)?>(.*?)(?=</?t[dh](?:id)?>|\z)"


def extract_rows_with_id(page: ColumnOrName) -> Column:
    """Extract table rows with an ``id`` in document order, ignoring comments and scripts."""
    return regexp_extract_all(
        regexp_replace(page, _MARKUP, _TABLE_TAG_REPLACEMENT), lit(_ROW_WITH_ID)
    )


def extract_data_cells(row: ColumnOrName) -> Column:
    """Extract the contents of each ``td`` cell in a row returned by ``extract_rows_with_id``."""
    return regexp_extract_all(row, lit(_DATA_CELL))


def extract_cell_text(cell: ColumnOrName) -> Column:
    """Return a cell's text with HTML entities decoded and surrounding whitespace trimmed."""

    @pandas_udf(StringType())
    def decode_entities(cells: pd.Series) -> pd.Series:
        return cells.map(html.unescape, na_action="ignore")

    cell = as_column(cell)
    return trimmed(coalesce(decode_entities(when(cell.contains("&"), cell)), cell))
