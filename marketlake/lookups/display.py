"""Format financial statements and amounts for display using Vietnamese conventions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lower, when
from pyspark.sql.types import NumericType

from marketlake.functions.literals import quoted
from marketlake.functions.numbers import convert_to_unit, vietnamese_number_text
from marketlake.functions.text import contains_any

# Maps each report section to the statement type keywords that identify it.
SECTION_KEYWORDS = {
    "balance": ("balance", "bs", "can_doi"),
    "income": ("income", "is", "ket_qua"),
    "cash_flow": ("cash_flow", "cashflow", "cf", "luu_chuyen"),
}

# Numeric columns with one of these words in their name are not treated as amounts.
NON_AMOUNT_WORDS = frozenset({"year", "period", "quarter", "month", "id"})


def format_statement_sections(lines_df: DataFrame, unit: str = "billion") -> DataFrame:
    """Return the distinct line items of each section, with ``amount_text`` in the given unit."""
    statement_type = lower("statement_type")
    sections = [
        when(contains_any(statement_type, keywords), name)
        for name, keywords in SECTION_KEYWORDS.items()
    ]
    section = explode(array(*sections)).alias("section")
    return (
        lines_df.select(section, "ticker", "report_period", "item", "value")
        .filter("section IS NOT NULL")
        .distinct()
        .withColumn(
            "amount_text", vietnamese_number_text(convert_to_unit("value", unit))
        )
    )


def format_amounts(df: DataFrame, unit: str = "billion") -> DataFrame:
    """Scale and format the amount columns of a wide table. Years, periods and ids stay numeric."""
    amount_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and NON_AMOUNT_WORDS.isdisjoint(field.name.lower().split("_"))
    ]
    return df.withColumns(
        {
            name: vietnamese_number_text(convert_to_unit(quoted(name), unit))
            for name in amount_columns
        }
    )
