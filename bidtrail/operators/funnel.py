"""Conversion funnel metrics (clicks, registrations, bids, wins) per house and traffic source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, when, zeroifnull

from bidtrail.functions.expressions import column_map, aliased_columns
from bidtrail.functions.numbers import money_sum, rounded_ratio
from bidtrail.functions.times import month_of, not_in_months
from bidtrail.functions.traffic import is_focus, source_label
from bidtrail.operators.columns import LOT_KEY, TOTAL_LABEL
from bidtrail.operators.relational import label_total_rows, union_by_name
from bidtrail.operators.wins import IS_WIN
from bidtrail.settings import TrafficSources

GROUP_KEY = ["house_id", "user_source"]
BIDDER_METRICS = [
    "lots_with_bids",
    "bidders",
    "bids",
    "underbidders",
    "avg_bids_per_user",
    "multi_lot_bidders",
]
WINNER_METRICS = [
    "winners",
    "won_lots",
    "won_value",
    "won_value_eur",
    "avg_won_lots_per_user",
    "buyers_premium",
    "commission",
    "total_commission",
    "total_commission_eur",
    "price_increment",
    "price_increment_eur",
]
METRICS = ["clicks", "registered", *BIDDER_METRICS, *WINNER_METRICS]
# Display order of the metrics in the report.
REPORT_ORDER = [
    "clicks",
    "registered",
    "bidders",
    "winners",
    "bids",
    "won_lots",
    "won_value",
    "avg_bids_per_user",
    "avg_won_lots_per_user",
    "lots_with_bids",
    "underbidders",
    "multi_lot_bidders",
    "buyers_premium",
    "commission",
    "total_commission",
    "price_increment",
    "won_value_eur",
    "total_commission_eur",
    "price_increment_eur",
]
# Metrics computed per house and repeated on each of its source rows.
_HOUSE_LEVEL_METRICS = ["clicks", "lots_with_bids"]
_AVERAGES = {
    "avg_bids_per_user": ("bids", "bidders"),
    "avg_won_lots_per_user": ("won_lots", "winners"),
}
_SHARE_OF_TOTAL_METRICS = [
    "registered",
    "bidders",
    "bids",
    "winners",
    "won_lots",
    "won_value",
]
_SHARE_OF_CLICKS_METRICS = ["registered", "bidders", "winners"]


def filter_reported_months(df: DataFrame, excluded_months: Sequence[str]) -> DataFrame:
    """Filter out rows whose sale month is excluded from reporting."""
    return df.filter(not_in_months("sale_month", excluded_months))


def get_house_winners(wins: DataFrame, excluded_months: Sequence[str]) -> DataFrame:
    """Return the distinct (user, house) pairs with at least one win in the reported months."""
    reported_wins = filter_reported_months(wins, excluded_months).filter(
        f"{IS_WIN} AND user_id IS NOT NULL"
    )
    return reported_wins.select("user_id", "house_id").distinct()


def compute_bidder_metrics(
    bids: DataFrame, wins: DataFrame, excluded_months: Sequence[str]
) -> DataFrame:
    """Compute bidder metrics per house and source. Underbidders have no wins at the house under any source."""
    bids, wins = (filter_reported_months(df, excluded_months) for df in (bids, wins))
    return (
        _aggregate_contributions(
            _user_contributions(bids, wins), _lot_contributions(bids)
        )
        .filter("bids > 0")
        .selectExpr(*GROUP_KEY, *BIDDER_METRICS)
    )


def compute_winner_metrics(
    wins: DataFrame, increments: DataFrame, excluded_months: Sequence[str]
) -> DataFrame:
    """Compute win counts and amounts per house and source. A lot's increment is attributed to its winner's source."""
    wins, increments = (
        filter_reported_months(df, excluded_months) for df in (wins, increments)
    )
    metrics = _aggregate_contributions(
        _user_contributions(wins.limit(0), wins), _increment_contributions(increments)
    )
    return metrics.selectExpr(*GROUP_KEY, *WINNER_METRICS)


def compute_metrics_by_source(
    monthly_clicks: DataFrame,
    registrations: DataFrame,
    bids: DataFrame,
    wins: DataFrame,
    increments: DataFrame,
    excluded_months: Sequence[str],
) -> DataFrame:
    """Compute all metrics for each house and source with bids or registrations.

    Clicks are only available per house, so each source with bids shows the house total.
    """
    bids, wins, increments = (
        filter_reported_months(df, excluded_months) for df in (bids, wins, increments)
    )
    clicks = monthly_clicks.filter(
        not_in_months("click_month", excluded_months)
    ).select("house_id", "clicks")
    registration_flags = (
        registrations.withColumn("month", month_of("event_ts"))
        .filter(not_in_months("month", excluded_months))
        .select(
            *_group_key_columns("traffic_source"),
            *aliased_columns(registered="int(session_id IS NOT NULL)"),
        )
    )
    metrics = _aggregate_contributions(
        clicks,
        registration_flags,
        _user_contributions(bids, wins),
        _lot_contributions(bids),
        _increment_contributions(increments),
    )
    return metrics.selectExpr(*GROUP_KEY, *METRICS)


def _group_key_columns(source_column: str) -> list[Column]:
    return [col("house_id"), source_label(source_column).alias("user_source")]


def _user_contributions(bids: DataFrame, wins: DataFrame) -> DataFrame:
    """Compute partial metrics per user, house and source. Null user ids count towards bids but not user counts."""
    money_columns = {
        "won_value": "hammer_price",
        "won_value_eur": "hammer_price_eur",
        "buyers_premium": "buyers_premium",
        "commission": "commission",
        "total_commission": "buyers_premium + commission",
        "total_commission_eur": "total_commission_eur",
    }
    user_key = ["user_id", *_group_key_columns("bidder_source")]
    activity = union_by_name(
        bids.select(*user_key, "lot_id"),
        wins.filter(IS_WIN).select(
            *user_key, *aliased_columns(won="true", **money_columns)
        ),
    )
    user_totals = activity.groupBy("user_id", *GROUP_KEY).agg(
        *aliased_columns(
            bids="count_if(won IS NULL)",
            won_lots="count(won)",
            on_several_lots="min(lot_id) < max(lot_id)",
        ),
        *(money_sum(name).alias(name) for name in money_columns),
    )
    flag_conditions = {
        "bidders": "bids > 0",
        # Each window partition holds only one user's sources at one house.
        "underbidders": "sum(won_lots) OVER (PARTITION BY user_id, house_id) = 0",
        "multi_lot_bidders": "on_several_lots",
        "winners": "won_lots > 0",
    }
    flag_exprs = (
        f"int(user_id IS NOT NULL AND {condition}) AS {name}"
        for name, condition in flag_conditions.items()
    )
    return user_totals.selectExpr(
        *GROUP_KEY, "bids", "won_lots", *money_columns, *flag_exprs
    )


def _lot_contributions(bids: DataFrame) -> DataFrame:
    return (
        bids.select(*LOT_KEY).distinct().selectExpr("house_id", "1 AS lots_with_bids")
    )


def _increment_contributions(increments: DataFrame) -> DataFrame:
    return increments.select(
        *_group_key_columns("winner_source"), "price_increment", "price_increment_eur"
    )


def _aggregate_contributions(*contributions: DataFrame) -> DataFrame:
    """Aggregate metrics per house and source in one shuffle. House-level values apply to each source with bids."""
    combined = union_by_name(*contributions)
    metric_dtypes = {
        name: dtype for name, dtype in combined.dtypes if name not in GROUP_KEY
    }
    sum_exprs = {
        name: money_sum(name) if "decimal" in dtype else f"coalesce(sum({name}), 0)"
        for name, dtype in metric_dtypes.items()
    }
    house_level_metrics = sum_exprs.keys() & _HOUSE_LEVEL_METRICS
    house_level_exprs = {
        name: f"IF(bids > 0, sum({name}) OVER (PARTITION BY house_id), 0)"
        for name in house_level_metrics
    }
    derived_columns = column_map(
        avg_bids_per_user=zeroifnull(rounded_ratio("bids", "bidders", 2)),
        avg_won_lots_per_user=rounded_ratio("won_lots", "winners", 2),
        **house_level_exprs,
    )
    return (
        combined.groupBy(*GROUP_KEY)
        .agg(*aliased_columns(**sum_exprs))
        .withColumns(derived_columns)
        .filter("user_source IS NOT NULL")
    )


def with_totals(funnel: DataFrame) -> DataFrame:
    """Add 'Total' rows to the funnel: subtotals per house and per source, and a grand total.

    Totals sum the rows, including distinct counts, and recompute averages from those sums. House-level metrics
    are counted once in a house's own subtotal, but once per source row in the other totals.
    """
    # An all-null row gives an empty funnel a grand total without affecting any sum.
    null_row = funnel.sparkSession.range(1, numPartitions=1).selectExpr(
        "CAST(NULL AS BIGINT) AS house_id"
    )
    agg_exprs = {name: f"sum({name})" for name in METRICS}
    agg_exprs |= {
        name: f"IF(grouping(house_id) = 0, max({name}), sum({name}))"
        for name in _HOUSE_LEVEL_METRICS
    }
    grouping_flags = aliased_columns(
        is_total="grouping_id() > 0",
        is_wanted="grouping_id() = 3 OR count(bids) > 0",
    )
    averages = {
        name: when(col("is_total"), rounded_ratio(*operands, 2)).otherwise(col(name))
        for name, operands in _AVERAGES.items()
    }
    return (
        union_by_name(funnel, null_row)
        .cube(*GROUP_KEY)
        .agg(*grouping_flags, *aliased_columns(**agg_exprs))
        .filter("is_wanted")
        .withColumns(
            {
                "house_key": label_total_rows("house_id"),
                "user_source": label_total_rows("user_source"),
                **averages,
            }
        )
        .selectExpr("house_key", "user_source", *METRICS)
    )


def unpivot_metrics(wide_metrics: DataFrame, traffic: TrafficSources) -> DataFrame:
    """Unpivot to one row per metric. All clicks come from the focus source, so they are null for other sources."""
    value_columns = {name: expr(f"CAST({name} AS DOUBLE)") for name in METRICS}
    value_columns["clicks"] = when(
        col("user_source").isin(traffic.focus, TOTAL_LABEL), value_columns["clicks"]
    )
    return wide_metrics.withColumns(value_columns).unpivot(
        ["house_key", "user_source"], None, "metric", "metric_value"
    )


def report(
    long_metrics: DataFrame, houses: DataFrame, traffic: TrafficSources
) -> DataFrame:
    """Return each metric with its total and, for the focus source, its share of the total and of clicks."""
    house_names = houses.selectExpr(
        "CAST(house_id AS STRING) AS house_key", "house_name"
    )
    metric = col("metric")
    from_focus = col("from_focus")
    # These window partitions are small: they hold one house's aggregated report rows, not its bids.
    denominators = column_map(
        clicks="max(IF(metric = 'clicks' AND from_focus, metric_value, NULL)) OVER (PARTITION BY house_key)",
        total=f"max(IF(user_source = '{TOTAL_LABEL}', metric_value, NULL)) OVER (PARTITION BY house_key, metric)",
    )
    return (
        long_metrics.withColumn("from_focus", is_focus("user_source", traffic))
        .withColumns(denominators)
        .join(house_names, "house_key", "left")
        .select(
            "house_key",
            label_total_rows("house_name").alias("house_name"),
            "metric",
            "user_source",
            *aliased_columns(
                metric_order=array_position(lit(REPORT_ORDER), metric).cast("int"),
                metric_value="metric_value",
                total_value="IF(metric = 'clicks', clicks, total)",
                share_of_total=when(
                    from_focus & metric.isin(_SHARE_OF_TOTAL_METRICS),
                    rounded_ratio("metric_value", "total", 4),
                ),
                share_of_clicks=when(
                    from_focus & metric.isin(_SHARE_OF_CLICKS_METRICS),
                    rounded_ratio("metric_value", "clicks", 4),
                ),
            ),
        )
    )


def sort_report(funnel_report: DataFrame, traffic: TrafficSources) -> DataFrame:
    """Sort the report by house, metric and source (focus, other, uncertain, Total, then any remaining sources)."""
    source_order = array_position(
        lit([traffic.focus, traffic.other, "uncertain", TOTAL_LABEL]),
        col("user_source"),
    )
    return funnel_report.orderBy(
        "house_key", "metric_order", source_order == 0, source_order, "user_source"
    )
