"""Return and risk metrics from daily prices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    stddev_samp,
    unix_seconds,
    when,
)

from marketlake.operators.groups import with_sequence
from marketlake.operators.latest import FETCH_ORDER, latest_per_key

TRADING_DAYS_PER_YEAR = 252
RISK_FREE_RATE = 0.045

# Time bucket size, which bounds how much of one ticker's history a task has to sort.
SPAN_SECONDS = 90 * 24 * 3600


def compute_daily_returns(prices: DataFrame, has_copies: bool = True) -> DataFrame:
    """Compute ``close`` and ``daily_return`` per ticker and timestamp from its latest fetch.

    Missing closes are forward-filled. The return is null when the previous close is 0.

    Raw prices may contain any number of duplicate bars, so they are deduplicated in a separate
    shuffle. With ``has_copies=False``, deduplication reuses the shuffle that orders the bars. The
    result is the same either way.
    """
    valid_prices = prices.filter("time IS NOT NULL")
    keys = ["ticker"]
    time_bucket = floor(unix_seconds("time") / SPAN_SECONDS)
    if not has_copies:
        keys = ["ticker", "span"]
        valid_prices = valid_prices.withColumn("span", time_bucket).repartition(*keys)
        time_bucket = col("span")
    bars = latest_per_key(valid_prices, [*keys, "time"], FETCH_ORDER, ["close"])
    return with_sequence(bars, ["ticker"], "time", time_bucket, "close").selectExpr(
        "ticker",
        "time",
        "coalesce(close, previous) AS close",
        "try_divide(coalesce(close, previous), previous) - 1 AS daily_return",
    )


def compute_annualized_risk(
    returns: DataFrame, risk_free_rate: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute annualized expected return, volatility and Sharpe ratio per ticker, as fractions."""
    moments = returns.groupBy("ticker").agg(
        count("daily_return").alias("n_returns"),
        (avg("daily_return") * TRADING_DAYS_PER_YEAR).alias("exp_return"),
        (stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
    )
    volatility = col("volatility")
    sharpe = when(volatility > 0, (col("exp_return") - risk_free_rate) / volatility)
    return moments.withColumn("sharpe", sharpe.otherwise(0.0))
