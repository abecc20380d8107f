"""Named analytics queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import (
    balance,
    credit,
    geography,
    officers,
    ownership,
    performance,
    prices,
    profiles,
    ratios,
    scorecard,
    sectors,
    valuation,
)
from marketlake.analytics.valuation import DcfModel
from marketlake.plans.inputs import read_lines_and_rules
from marketlake.plans.layers import refresh_lake
from marketlake.plans.measures import get_last_reports_by_label, get_latest_measures
from marketlake.plans.overviews import newest_overviews
from marketlake.sources.lake import Lake
from marketlake.sources.raw import DELIVERY_DATE, read_raw_inferred_schema, read_raw


def ratio_series_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Return the provider's distinct ratio rows with canonical column names."""
    series = ratios.to_canonical_series(
        read_raw_inferred_schema(spark, folder, "ratio_summaries")
    )
    columns = ["row_id", "ticker", "report_period", "quarter", *ratios.RATIO_ALIASES]
    return series.select(columns).distinct()


def key_ratio_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's five headline ratios for its latest period, formatted for display."""
    return ratios.build_ratio_cards(read_raw(spark, folder, "ratio_summaries"))


def dupont_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each company's latest return on equity into return on assets and leverage."""
    return ratios.compute_dupont_breakdown(read_raw(spark, folder, "ratio_summaries"))


def credit_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's credit rating from its latest leverage and return on equity."""
    return credit.compute_credit_ratings(read_raw(spark, folder, "ratio_summaries"))


def rating_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count year-over-year transitions between credit ratings."""
    return credit.count_rating_transitions(read_raw(spark, folder, "ratio_summaries"))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the closing price and daily return per ticker and trading day."""
    return prices.compute_daily_returns(read_raw(spark, folder, "price_history"))


def price_risk(
    spark: SparkSession, folder: str, *, risk_free_rate: float = prices.RISK_FREE_RATE
) -> DataFrame:
    """Compute each ticker's annualized expected return, volatility and Sharpe ratio."""
    return prices.compute_annualized_risk(daily_returns(spark, folder), risk_free_rate)


def dcf_valuation(
    spark: SparkSession,
    folder: str,
    *,
    cost_of_capital: float = DcfModel.cost_of_capital,
    terminal_growth: float = DcfModel.terminal_growth,
    years: int = DcfModel.years,
) -> DataFrame:
    """Compute each company's discounted cash flow (DCF) value from its latest net income."""
    model = DcfModel(cost_of_capital, terminal_growth, years)
    reports = get_latest_measures(*read_lines_and_rules(spark, folder), ["net_income"])
    return valuation.with_dcf_value(reports, model)


def dcf_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Value each profitable company over a grid of discount rates, growth rates and horizons."""
    reports = get_last_reports_by_label(
        *read_lines_and_rules(spark, folder), ["net_income"]
    )
    return valuation.build_sensitivity_grid(reports)


def altman_z_score(
    spark: SparkSession, folder: str, *, list_missing: bool = False
) -> DataFrame:
    """Compute each company's Altman Z-score and its zone: safe, grey or distress."""
    reports = get_latest_measures(
        *read_lines_and_rules(spark, folder), valuation.DISTRESS_MEASURES
    )
    market_caps = ratios.get_latest_ratios(
        read_raw(spark, folder, "ratio_summaries"), ["market_cap"]
    )
    scored = valuation.with_altman_z_score(reports.join(market_caps, "ticker", "left"))
    extra_cols = ["inputs_missing"] if list_missing else []
    return scored.select("ticker", "report_period", "z_score", "zone", *extra_cols)


def asset_structure(
    spark: SparkSession, folder: str, *, impute: bool = False
) -> DataFrame:
    """Break down each company's latest assets into five known types plus ``other``."""
    reports = get_last_reports_by_label(
        *read_lines_and_rules(spark, folder), balance.ASSET_TYPES
    )
    return balance.get_asset_components(reports, impute)


def capital_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each company's funding into equity and liabilities."""
    reports = get_last_reports_by_label(
        *read_lines_and_rules(spark, folder), balance.FUNDING_MEASURES
    )
    return balance.get_funding_components(
        reports, read_raw(spark, folder, "ratio_summaries")
    )


def performance_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's quarterly revenue, profit and return series."""
    series = read_raw(spark, folder, "ratio_summaries")
    return performance.build_quarterly_series(
        series, *read_lines_and_rules(spark, folder)
    )


def performance_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's yearly revenue, profit and return series."""
    series = read_raw(spark, folder, "ratio_summaries")
    return performance.build_yearly_series(series, *read_lines_and_rules(spark, folder))


def company_profile_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's profile, formatted for display."""
    overviews = read_raw(spark, folder, "company_overviews")
    return profiles.build_profile_cards(
        overviews, read_raw(spark, folder, "place_keywords")
    )


def company_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each company's address to a region and map marker."""
    return geography.build_map_markers(_load_geocoded_companies(spark, folder))


def region_sector_counts(
    spark: SparkSession, folder: str, *, merge_spellings: bool = False
) -> DataFrame:
    """Return the company count and total market cap per region and sector."""
    geocoded = _load_geocoded_companies(
        spark, folder, "sector_vci", "market_cap_vci", merge=merge_spellings
    )
    return geography.aggregate_by_region_sector(geocoded)


def dominant_sector_by_region(
    spark: SparkSession, folder: str, *, regions: int = 6, merge_spellings: bool = False
) -> DataFrame:
    """Return the largest industry clusters: the leading sector in each of the top regions."""
    counts = region_sector_counts(spark, folder, merge_spellings=merge_spellings)
    return geography.get_dominant_sectors(counts, regions)


def sector_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the companies in each sector."""
    return sectors.count_companies_by_sector(
        read_raw(spark, folder, "company_overviews")
    )


def sector_risk_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean return and median volatility of the stocks in each sector."""
    overviews = read_raw(spark, folder, "company_overviews")
    return sectors.compute_sector_risk(price_risk(spark, folder), overviews)


def approx_sector_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the five headline ratios for each sector."""
    overviews = read_raw(spark, folder, "company_overviews")
    return sectors.compute_sector_quartiles(
        read_raw(spark, folder, "ratio_summaries"), overviews
    )


def officer_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's current officers from both providers in a unified schema."""
    return officers.build_roster(read_raw(spark, folder, "company_officers"))


def officer_provider_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per company and person, matching the two providers' officers by name."""
    return officers.deduplicate_officers(read_raw(spark, folder, "company_officers"))


def ownership_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's current ownership by shareholder."""
    return ownership.get_latest_holdings(
        read_raw(spark, folder, "company_shareholders")
    )


def ultimate_listed_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each chain of majority holdings to its ultimate listed parent."""
    shareholders = read_raw(spark, folder, "company_shareholders")
    parents = ownership.find_listed_parents(
        shareholders, read_raw(spark, folder, "company_overviews")
    )
    return ownership.resolve_ultimate_parents(parents)


def market_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dashboard table: sector, credit rating, price risk, valuation and
    Z-score zone per company."""
    scorecard_df = scorecard.scorecard(
        read_raw(spark, folder, "company_overviews"),
        read_raw(spark, folder, "ratio_summaries"),
        read_raw(spark, folder, "price_history"),
        *read_lines_and_rules(spark, folder),
    )
    return scorecard.write_scorecard(scorecard_df, Lake.scratch(spark)).rows


def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a scratch lake and return each company's rank and scores from its gold tables."""
    lake = Lake.scratch(spark)
    refresh_lake(
        spark, folder, read_raw(spark, folder, "listing_records"), lake, DELIVERY_DATE
    )
    return scorecard.ranking(spark, lake)


def _load_geocoded_companies(
    spark: SparkSession, folder: str, *columns: str, merge: bool = False
) -> DataFrame:
    overviews = read_raw(spark, folder, "company_overviews")
    latest_overviews = newest_overviews(overviews, "address_kbs", *columns)
    places = read_raw(spark, folder, "place_keywords")
    return geography.with_location(latest_overviews, places, merge_spellings=merge)
