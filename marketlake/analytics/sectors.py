"""Sector-level aggregates: company counts, price risk and ratio benchmarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, lit, percentile_approx, struct

from marketlake.analytics.ratios import HEADLINE_RATIOS
from marketlake.operators.groups import exact_quantile
from marketlake.operators.latest import FETCH_ORDER, latest_per_key
from marketlake.plans.overviews import newest_overviews
from marketlake.sources.scratch import materialize

# Labels for a null sector: the analytics default, and the one used in per-sector company counts.
UNCLASSIFIED_LABEL = "Chưa phân loại"
NO_SECTOR_LABEL = "Chưa phân ngành"

QUARTILE_ACCURACY = 1_000


def sector_or_unclassified(default_label: str = UNCLASSIFIED_LABEL) -> Column:
    """Return the overview's sector, or ``default_label`` if it is null."""
    return coalesce("sector_vci", lit(default_label))


def with_sector(df: DataFrame, overviews: DataFrame) -> DataFrame:
    """Add a ``sector`` column from each ticker's latest overview."""
    joined = df.join(newest_overviews(overviews, "sector_vci"), "ticker", "left")
    return joined.withColumn("sector", sector_or_unclassified()).drop("sector_vci")


def count_companies_by_sector(overviews: DataFrame) -> DataFrame:
    """Count the companies in each sector."""
    return (
        newest_overviews(overviews, "sector_vci")
        .groupBy(sector_or_unclassified(NO_SECTOR_LABEL).alias("sector"))
        .agg(count("*").alias("companies"))
    )


def compute_sector_risk(risk_metrics: DataFrame, overviews: DataFrame) -> DataFrame:
    """Compute the mean expected return and exact median volatility per sector, over stocks with
    at least two daily returns."""
    stocks = materialize(
        with_sector(risk_metrics.filter("n_returns >= 2"), overviews), "risk"
    ).rows
    means = stocks.groupBy("sector").agg(
        count("*").alias("tickers"), avg("exp_return").alias("mean_return")
    )
    medians = exact_quantile(stocks, ["sector"], "volatility", 0.5)
    return means.join(
        medians.withColumnRenamed("quantile", "median_volatility"), "sector"
    )


def compute_sector_quartiles(ratios: DataFrame, overviews: DataFrame) -> DataFrame:
    """Compute peer benchmarks: quartiles of each headline ratio per sector, across all periods.
    The quartiles are approximated with mergeable sketches and have a rank error of at most 0.1%.
    """
    periods = latest_per_key(
        ratios, ["ticker", "year", "quarter"], FETCH_ORDER, HEADLINE_RATIOS
    )
    agg_exprs = [
        struct(
            count(name).alias("n"),
            percentile_approx(name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias(
                "quartiles"
            ),
        ).alias(name)
        for name in HEADLINE_RATIOS
    ]
    return (
        with_sector(periods, overviews)
        .groupBy("sector")
        .agg(*agg_exprs)
        .unpivot("sector", list(HEADLINE_RATIOS), "metric", "summary")
        .select("sector", "metric", "summary.*")
        .filter("n > 0")
        .selectExpr(
            "*", "quartiles[0] AS p25", "quartiles[1] AS p50", "quartiles[2] AS p75"
        )
        .drop("quartiles")
    )
