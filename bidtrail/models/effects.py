"""Estimate the price lift on lots with a bidder from the focus source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sqrt, when

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import money_sum, ratio
from bidtrail.functions.traffic import is_focus
from bidtrail.models.linear import PRIOR_ROWS, with_additive_fit
from bidtrail.operators.columns import LOT_KEY
from bidtrail.settings import TrafficSources

_LOT_NUMERIC_FEATURES = {
    "log_opening": "ln(initial_price)",
    "log_rivals": "log1p(rivals)",
    "log_rivals_squared": "pow(log1p(rivals), 2)",
}
# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def estimate_price_effect(increments: DataFrame) -> DataFrame:
    """Regress log hammer price on focus participation and log opening price, using OLS with house fixed effects.

    Demeaning every variable by house absorbs the fixed effects and leaves two normal equations in f (focus),
    x (opening) and y (hammer). Results are null if there is no unique solution.
    """
    lots = increments.filter("hammer_price > 0 AND initial_price > 0").selectExpr(
        "house_id",
        "IF(has_focus, 1D, 0D) AS f",
        "ln(initial_price) AS x",
        "ln(hammer_price) AS y",
    )
    pairs = ["ff", "fx", "fy", "xx", "xy", "yy"]
    cross_products = {
        pair: f"count(*) * covar_pop({pair[0]}, {pair[1]})" for pair in pairs
    }
    pooled_stats = (
        lots.groupBy("house_id")
        .agg(*aliased_columns(lots="count(*)", **cross_products))
        .agg(
            *aliased_columns(
                lots="nvl(sum(lots), 0)",
                houses="count(*)",
                **{pair: f"sum({pair})" for pair in pairs},
            )
        )
    )
    # The tolerances distinguish real variance from floating-point error.
    is_solvable = "lots > houses + 2 AND ff > 0.1 AND xx > 1e-20 * lots AND ff * xx - fx * fx > 1e-12 * ff * xx"
    residual_variance = "greatest(yy - focus_slope * fy - opening_slope * xy, 0) / nullif(lots - houses - 2, 0)"
    terms_expr = """stack(
        2,
        'has_focus', focus_slope, sqrt(variance * xx / determinant),
        'log_initial_price', opening_slope, sqrt(variance * ff / determinant)
    ) AS (term, coefficient, std_error)"""
    slopes = column_map(
        focus_slope="(fy * xx - xy * fx) / determinant",
        opening_slope="(xy * ff - fy * fx) / determinant",
    )
    return (
        pooled_stats.withColumn(
            "determinant", expr(f"IF({is_solvable}, ff * xx - fx * fx, NULL)")
        )
        .withColumns(slopes)
        .withColumn("variance", expr(residual_variance))
        .selectExpr(terms_expr, "lots")
    )


def lots_with_rivals(
    lots: DataFrame, entered_bids: DataFrame, bids: DataFrame, traffic: TrafficSources
) -> DataFrame:
    """Return sold lots with `has_focus` and `rivals`, the count of recorded bidders without focus attribution."""
    focus_bidders = bids.filter(is_focus("bidder_source", traffic)).select(
        *LOT_KEY, "user_id"
    )
    rival_counts = (
        entered_bids.filter("user_id IS NOT NULL")
        .select(*LOT_KEY, "user_id")
        .distinct()
        .join(focus_bidders.distinct(), [*LOT_KEY, "user_id"], "left_anti")
        .groupBy(*LOT_KEY)
        .agg(*aliased_columns(rivals="count(*)"))
    )
    return (
        lots.filter("hammer_price IS NOT NULL")
        .join(
            focus_bidders.select(*LOT_KEY)
            .distinct()
            .withColumn("has_focus", lit(True)),
            LOT_KEY,
            "left",
        )
        .join(rival_counts, LOT_KEY, "left")
        .selectExpr(
            *LOT_KEY,
            "lot_category AS category",
            "hammer_price",
            "initial_price",
            "has_focus",
            "rivals",
        )
        .fillna({"has_focus": False, "rivals": 0})
    )


def estimate_causal_lift(lots: DataFrame) -> DataFrame:
    """Estimate the hammer value each house would have lost without focus bidders, given `lots_with_rivals` output.

    The counterfactual assumes a lot keeps its other bidders. Its increase over the opening price is predicted from
    control lots (those with no focus bidder), given house, category, opening price and rival count. A house's own
    controls get more weight as their number grows. The estimate assumes no unobserved confounding and covers every
    lot with positive opening and hammer prices. It is null only if there are no control lots at all.

    A lot with only focus bidders is assumed to have sold like one with no recorded bidders. `lost_value_if_unsold`
    is the total if those lots had gone unsold instead. Amounts are in the house's currency.
    """
    features = column_map(
        label="ln(hammer_price) - ln(initial_price)", **_LOT_NUMERIC_FEATURES
    )
    lots = (
        lots.filter("hammer_price > 0 AND initial_price > 0")
        .withColumns(features)
        .checkpoint()
    )
    lots = with_additive_fit(
        lots,
        "NOT has_focus",
        list(_LOT_NUMERIC_FEATURES),
        ["rivals", "house_id", "category"],
    )
    # Exponentiating a log-scale fit underestimates the mean price. Correct it with the smearing estimator (Duan 1983).
    exp_residuals = lots.filter("NOT has_focus").selectExpr(
        "exp(label - fitted) AS surprise"
    )
    n_control, mean, variance = exp_residuals.selectExpr(
        "count(*)", "avg(surprise)", "var_samp(surprise)"
    ).first()

    house_stats = (
        lots.withColumn(
            "typical", expr("IF(has_focus, initial_price * exp(fitted), 0)")
        )
        .withColumn(
            "lost",
            when(
                col("has_focus"), col("hammer_price") - col("typical") * mean
            ).otherwise(0),
        )
        .withColumn("is_uncontested", expr("has_focus AND rivals = 0"))
        .groupBy("house_id")
        .agg(
            *aliased_columns(
                sold_lots="count(*)",
                hammer_value=money_sum("hammer_price"),
                focus_lots="count_if(has_focus)",
                uncontested_lots="count_if(is_uncontested)",
                uncontested_value=money_sum("hammer_price", where="is_uncontested"),
                lost_value="sum(lost)",
                lost_value_if_unsold="sum(IF(is_uncontested, hammer_price, lost))",
                typical="sum(typical)",
                typical_squares="sum(typical * typical)",
            )
        )
    )
    # Residual noise is independent per lot, while errors in the house effect and the global fit are shared by all lots.
    fit_var = 1 / (expr("sold_lots - focus_lots") + PRIOR_ROWS) + (
        len(_LOT_NUMERIC_FEATURES) + 1
    ) / max(n_control, 1)
    std_error = sqrt(
        (col("typical_squares") + col("typical") ** 2 * fit_var) * variance
    )
    interval = column_map(
        lost_value_low=f"lost_value - {_Z_95} * std_error",
        lost_value_high=f"lost_value + {_Z_95} * std_error",
        lost_share=ratio("lost_value", "hammer_value"),
    )
    return (
        house_stats.withColumn("std_error", std_error)
        .withColumns(interval)
        .drop("typical", "typical_squares")
    )
