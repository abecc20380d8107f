"""Entity resolution for companies across ticker, exchange and ISIN changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    max_by,
    sort_array,
    struct,
    substring,
)

from marketlake.functions.text import normalize_code
from marketlake.operators.graph import connected_components
from marketlake.operators.groups import with_group_aggregates, with_sequence
from marketlake.operators.latest import FETCH_ORDER
from marketlake.plans.listings import LISTING_KEY
from marketlake.sources.scratch import materialize


def find_multi_ticker_companies(history: DataFrame) -> DataFrame:
    """Return companies with multiple tickers, whose history a ticker-keyed analysis would miss.

    Deduplicates first, so ``collect_list`` holds only a company's tickers, not all its records.
    """
    company_tickers = history.select("company_id", "ticker").distinct()
    return (
        company_tickers.groupBy("company_id")
        .agg(
            count("*").alias("n_tickers"),
            array_join(sort_array(collect_list("ticker")), ",").alias("tickers"),
        )
        .filter("n_tickers > 1")
    )


def build_listing_timeline(
    history: DataFrame, company_id: str | None = None
) -> DataFrame:
    """Sequence the listings of one or all companies, ending each when the next one starts."""
    if company_id is not None:
        history = history.filter(col("company_id") == company_id)
    listings = history.groupBy("company_id", *LISTING_KEY).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "retrieved_at").alias("delisted"),
    )
    listings = listings.withColumn("entry", struct("valid_from", *LISTING_KEY))
    # Guard against skew: a placeholder ISIN can put a large share of all listings under one ID.
    range_bucket = struct("valid_from", substring("ticker", 1, 1).alias("initial"))
    sequenced = with_sequence(
        listings, ["company_id"], order="entry", span=range_bucket, value="entry"
    )
    return sequenced.selectExpr(
        "company_id",
        *LISTING_KEY,
        "int(position) AS seq",
        "valid_from",
        "coalesce(following.valid_from, delisted) AS valid_to",
        """CASE WHEN following.ticker != ticker THEN 'ticker_changed'
                WHEN following.ticker = ticker THEN 'exchange_changed' END AS ended_by""",
    )


def resolve_company_ids(accepted: DataFrame) -> DataFrame:
    """Resolve each listing to its company's earliest ``company_id``.

    Listings linked by a shared ISIN, directly or transitively, belong to one company. Each listing
    is labelled with its oldest record, so a connected component's minimum label holds that ID.
    """
    listing_isins = accepted.groupBy(
        *LISTING_KEY, normalize_code("isin").alias("isin")
    ).agg(F.min(struct(*FETCH_ORDER, "company_id", *LISTING_KEY)).alias("oldest"))
    nodes = materialize(
        with_group_aggregates(listing_isins, LISTING_KEY, node=F.min("oldest")),
        "sightings",
    ).rows
    nodes_with_isin = nodes.dropna(subset="isin").selectExpr("isin", "node AS a")
    components = connected_components(
        with_group_aggregates(nodes_with_isin, ["isin"], b=F.min("a"))
    )
    resolved = (
        nodes.filter("oldest = node")
        .join(components, "node", "left")
        .selectExpr(*LISTING_KEY, "coalesce(root, node) AS root")
    )
    return with_group_aggregates(resolved, ["root"], listings=count("*")).selectExpr(
        *LISTING_KEY, "root.company_id AS resolved_id", "listings"
    )
