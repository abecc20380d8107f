"""Discounted cash flow (DCF) valuations and Altman Z-scores from each company's latest report."""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, inline, isnull, when

from marketlake.functions.literals import literal_table
from marketlake.functions.numbers import to_billions
from marketlake.parameters import require_between

DISTRESS_MEASURES = (
    "net_revenue",
    "net_income",
    "total_assets",
    "total_liabilities",
    "current_assets",
    "current_liabilities",
    "retained_earnings",
)

# The statements do not report EBIT, so it is estimated from net income.
EBIT_TO_NET_INCOME_RATIO = 1.25
SAFE_ABOVE, DISTRESS_BELOW = 2.99, 1.81


@dataclass(frozen=True)
class DcfModel:
    """Two-stage DCF model that estimates free cash flow as a share of net income.

    Cash flow grows at ``growth`` for ``years`` years, then at ``terminal_growth`` in perpetuity.
    A valuation is a constant multiple of the base cash flow, so the series is summed once rather
    than per company.
    """

    cost_of_capital: float = 0.115
    terminal_growth: float = 0.025
    years: int = 5
    growth: float = 0.08
    cash_flow_share: float = 0.8

    def __post_init__(self) -> None:
        require_between("cost_of_capital", self.cost_of_capital, 0.08, 0.18)
        require_between("terminal_growth", self.terminal_growth, 0.01, 0.05)
        require_between("years", self.years, 3, 10)

    @property
    def flows_multiple(self) -> float:
        """Present value of the forecast cash flows per unit of base cash flow."""
        return sum(self._present_value(year) for year in range(1, self.years + 1))

    @property
    def terminal_multiple(self) -> float:
        """Discounted terminal value per unit of base cash flow."""
        perpetuity = (1 + self.terminal_growth) / (
            self.cost_of_capital - self.terminal_growth
        )
        return self._present_value(self.years) * perpetuity

    @property
    def income_multiple(self) -> float:
        """Intrinsic value per unit of net income."""
        return self.cash_flow_share * (self.flows_multiple + self.terminal_multiple)

    def _present_value(self, year: int) -> float:
        return ((1 + self.growth) / (1 + self.cost_of_capital)) ** year


def with_dcf_value(reports_df: DataFrame, model: DcfModel = DcfModel()) -> DataFrame:
    """Add ``intrinsic_value`` and its components, all null unless ``net_income`` is positive."""
    net_income = col("net_income")
    fcf_base = when(net_income > 0, net_income * model.cash_flow_share)
    pv_flows = fcf_base * model.flows_multiple
    pv_terminal = fcf_base * model.terminal_multiple
    return reports_df.withColumns(
        {
            "fcf_base": fcf_base,
            "pv_flows": pv_flows,
            "pv_terminal": pv_terminal,
            "intrinsic_value": pv_flows + pv_terminal,
        }
    )


def build_sensitivity_grid(
    reports_df: DataFrame,
    wacc_percents: Iterable[int] = range(8, 19),
    growth_percents: Iterable[int] = range(1, 6),
    horizons: Iterable[int] = (3, 5, 10),
) -> DataFrame:
    """Return each profitable company's intrinsic value by WACC, terminal growth and horizon."""
    scenarios = [
        {
            "wacc_pct": wacc,
            "growth_pct": growth,
            "years": years,
            "multiple": DcfModel(wacc / 100, growth / 100, years).income_multiple,
        }
        for wacc, growth, years in itertools.product(
            wacc_percents, growth_percents, horizons
        )
    ]
    grid = literal_table(
        scenarios, "wacc_pct int, growth_pct int, years int, multiple double"
    )
    return (
        reports_df.filter("net_income > 0")
        .select("ticker", "net_income", inline(grid))
        .withColumn("intrinsic_value", col("net_income") * col("multiple"))
        .drop("net_income", "multiple")
    )


def with_altman_z_score(
    reports_df: DataFrame, market_cap_in_billions: bool = True
) -> DataFrame:
    """Add the Altman (1968) ``z_score`` and its ``zone``.

    Requires the ``DISTRESS_MEASURES`` columns and ``market_cap``. Null inputs default to 0 and
    null denominators to 1. ``inputs_missing`` lists those columns, since missing data alone can
    cause a low score.

    Market cap is converted to billions by default, which makes its term negligible when the
    statements are in VND. Pass ``market_cap_in_billions=False`` to skip the conversion.
    """
    input_cols = [*DISTRESS_MEASURES, "market_cap"]
    missing_inputs = concat_ws(",", *(when(isnull(name), name) for name in input_cols))
    filled_df = reports_df.withColumn("inputs_missing", missing_inputs).fillna(
        0, input_cols
    )
    assets = expr("if(total_assets = 0, 1, total_assets)")
    liabilities = expr("if(total_liabilities > 0, total_liabilities, 1)")
    market_cap = (
        to_billions("market_cap") if market_cap_in_billions else col("market_cap")
    )
    weighted_sum = (
        1.2 * (col("current_assets") - col("current_liabilities"))
        + 1.4 * col("retained_earnings")
        + 3.3 * EBIT_TO_NET_INCOME_RATIO * col("net_income")
        + col("net_revenue")
    )
    z_score = col("z_score")
    zone = when(z_score > SAFE_ABOVE, "safe").when(z_score >= DISTRESS_BELOW, "grey")
    scored_df = filled_df.withColumn(
        "z_score", weighted_sum / assets + 0.6 * market_cap / liabilities
    )
    return scored_df.withColumn("zone", zone.otherwise("distress"))
