"""Skew-tolerant alternatives to window functions, for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    signum,
    struct,
    when,
    zeroifnull,
)

_SKETCH_ACCURACY = 10_000
_BANDS_PER_MAGNITUDE = 64


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate that has one row per key.

    The join key is a struct of ``keys``. This makes the join null-safe and forces it to have its
    own shuffles: AQE cannot split a skewed partition in a join that reuses the aggregate's shuffle.
    """
    join_key = struct(*keys)
    right_df = agg_df.withColumn("_group", join_key).drop(*keys)
    return (
        rows.withColumn("_group", join_key)
        .join(right_df, "_group", "left")
        .drop("_group")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates as columns, or global aggregates if ``keys`` is empty."""
    agg_struct = struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
        "_totals"
    )
    if keys:
        joined_df = join_aggregate(rows, rows.groupBy(*keys).agg(agg_struct), keys)
    else:
        joined_df = rows.withColumn("_totals", rows.agg(agg_struct).scalar())
    return joined_df.select("*", "_totals.*").drop("_totals")


def with_sequence(
    rows: DataFrame, keys: Sequence[str], order: str, span: Column, value: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the nearest non-null ``value`` before
    it (``previous``) and after it (``following``).

    ``span`` splits a group into buckets that are sorted in separate tasks. It must be
    non-decreasing in ``order``, e.g. a date truncated to the month. The group-wide window processes
    only one summary row per bucket. Rows with a null key or span are dropped.
    """
    bucket_keys = [*keys, "_span"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(order)
    group_window = Window.partitionBy(*keys).orderBy("_span")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)

    # Filter and repartition up front so the rows and bucket summaries compute the input only once.
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in bucket_keys)
    bucketed_df = (
        rows.withColumn("_span", span).filter(not_null_filter).repartition(*bucket_keys)
    )
    order_if_not_null = when(isnotnull(value), col(order))
    boundaries_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            count("*").alias("size"),
            min_by(value, order_if_not_null).alias("opening"),
            max_by(value, order_if_not_null).alias("closing"),
        )
        .select(
            *bucket_keys,
            coalesce(F.sum("size").over(preceding_window), lit(0)).alias("_offset"),
            expr("lag(closing) IGNORE NULLS").over(group_window).alias("_before"),
            expr("lead(opening) IGNORE NULLS").over(group_window).alias("_after"),
        )
    )
    sequenced_df = bucketed_df.withColumns(
        {
            "position": row_number().over(bucket_window),
            "previous": expr(f"lag({value}) IGNORE NULLS").over(bucket_window),
            "following": expr(f"lead({value}) IGNORE NULLS").over(bucket_window),
        }
    )
    return sequenced_df.join(boundaries_df, bucket_keys, "left").selectExpr(
        *rows.columns,
        "position + _offset AS position",
        "coalesce(previous, _before) AS previous",
        "coalesce(following, _after) AS following",
    )


def with_rank(rows: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the descending rank of ``column``, with gaps after ties; null values get a null rank.

    Equal values are counted before any shuffle, then ranked within narrow log-scale bands. The
    global window processes only one row per band. ``rows`` is read twice.
    """
    value = col(column)
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_MAGNITUDE).alias(
        "_band"
    )
    counts_df = rows.dropna(subset=column).groupBy(band, column).count()
    preceding_window = Window.orderBy(desc("_band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bands_df = counts_df.groupBy("_band").agg(F.sum("count").alias("size"))
    bands_df = bands_df.select(
        "_band", zeroifnull(F.sum("size").over(preceding_window)).alias("_above")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_band").orderBy(value.desc())
    )
    rank = col("_above") + cumulative_count - col("count") + 1
    return join_aggregate(
        rows,
        counts_df.join(bands_df, "_band").select(column, rank.alias(output_col)),
        [column],
    )


def exact_quantile(
    rows: DataFrame, keys: Sequence[str], column: str, fraction: float
) -> DataFrame:
    """Return the keys and exact ``quantile`` of ``column`` per group, with linear interpolation.

    Spark's ``percentile`` holds all values of a group in one task. Instead, this first bounds the
    target rank with a quantile sketch. The values beyond each bound are reduced to a count and the
    closest value, leaving under 0.1% of a large group to sort. ``rows`` is read twice.
    """
    margin = 2 / _SKETCH_ACCURACY
    quantile_bounds = [max(fraction - margin, 0.0), min(fraction + margin, 1.0)]
    values_df = with_group_aggregates(
        rows.select(*keys, col(column).alias("value")).dropna(subset="value"),
        keys,
        size=count("*"),
        bracket=percentile_approx("value", quantile_bounds, _SKETCH_ACCURACY),
    )
    side = expr(
        "CASE WHEN value < bracket[0] THEN -1 WHEN value > bracket[1] THEN 1 ELSE 0 END"
    )
    cumulative_window = Window.partitionBy(*keys, "size").orderBy("step")
    histogram_df = (
        values_df.withColumn("side", side)
        .groupBy(*keys, "size", "side", expr("if(side = 0, value, NULL) AS inside"))
        .agg(
            count("*").alias("n"), expr("if(side < 0, max(value), min(value)) AS step")
        )
        .withColumn("reached", F.sum("n").over(cumulative_window))
        .withColumn("rank", (col("size") - 1) * fraction)
    )
    neighbours_df = histogram_df.groupBy(*keys, "rank").agg(
        expr("min(step) FILTER (WHERE reached > floor(rank)) AS low"),
        expr("min(step) FILTER (WHERE reached > ceil(rank)) AS high"),
    )
    return neighbours_df.selectExpr(
        *keys, "low + (high - low) * (rank - floor(rank)) AS quantile"
    )
