"""Credit ratings based on leverage and return on equity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, first, lit, when

from marketlake.analytics.ratios import get_latest_ratios
from marketlake.functions.numbers import as_percent

# Risk description for each rating, ordered from best to worst.
RISK_DESCRIPTIONS = {
    "AAA": "Rủi ro cực thấp",
    "A+": "Rủi ro thấp",
    "BBB": "Trung bình",
    "CCC": "Rủi ro cao",
}


def with_rating(ratios: DataFrame) -> DataFrame:
    """Add ``roe_pct`` and ``rating`` columns derived from ``roe`` and ``debt_to_equity``."""
    debt_to_equity = col("debt_to_equity")
    roe = col("roe_pct")
    rating = (
        when((debt_to_equity < 1) & (roe > 15), "AAA")
        .when((debt_to_equity < 2) & (roe > 10), "A+")
        .when(debt_to_equity < 3.5, "BBB")
        .when(debt_to_equity >= 3.5, "CCC")
    )
    return ratios.withColumn("roe_pct", as_percent("roe")).withColumn("rating", rating)


def compute_credit_ratings(ratios: DataFrame) -> DataFrame:
    """Rate each company from its latest ratios. Negative equity makes leverage look low and
    inflates the rating, so those rows are flagged with ``negative_equity``."""
    risk_map = create_map(
        *(lit(text) for pair in RISK_DESCRIPTIONS.items() for text in pair)
    )
    return with_rating(get_latest_ratios(ratios, ["debt_to_equity", "roe"])).select(
        "ticker",
        "debt_to_equity",
        "roe_pct",
        "rating",
        risk_map[col("rating")].alias("risk"),
        (col("debt_to_equity") < 0).alias("negative_equity"),
    )


def count_rating_transitions(ratios: DataFrame) -> DataFrame:
    """Count companies for each rating transition between consecutive years."""
    valid_ratios = ratios.filter(col("year").rlike(r"\A[0-9]{4}\z"))
    yearly = with_rating(
        get_latest_ratios(valid_ratios, ["debt_to_equity", "roe"], ["ticker", "year"])
    )
    ratings = yearly.selectExpr("ticker", "int(year) AS to_year", "rating AS to_rating")
    # Both windows have small partitions: one row per company year and per rating, respectively.
    prev_year_window = (
        Window.partitionBy("ticker").orderBy("to_year").rangeBetween(-1, -1)
    )
    from_rating_window = Window.partitionBy("to_year", "from_rating")
    return (
        ratings.withColumn("from_rating", first("to_rating").over(prev_year_window))
        .dropna(subset="from_rating")
        .groupBy("to_year", "from_rating", "to_rating")
        .agg(count("*").alias("companies"))
        .withColumn(
            "share", col("companies") / F.sum("companies").over(from_rating_window)
        )
    )
