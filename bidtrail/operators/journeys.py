"""Buyer journey analysis: cohort retention and multi-touch attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from bidtrail.functions.expressions import aliased_columns
from bidtrail.functions.numbers import money_sum, ratio
from bidtrail.functions.times import month_of
from bidtrail.functions.traffic import source_label
from bidtrail.operators.columns import LOT_KEY
from bidtrail.operators.relational import lookup, union_by_name
from bidtrail.operators.running import with_preceding_sums
from bidtrail.operators.wins import IS_WIN

_COHORT_KEY = ["cohort_month", "user_source"]
_USER_SOURCE_KEY = ["user_id", "traffic_source"]


def cohort_retention(
    entered_bids: DataFrame,
    wins: DataFrame,
    user_sources: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Compute monthly retention and purchases per cohort, defined by first active month and inferred source."""
    user_key = [
        name for name in ("user_id", "house_id") if name in user_sources.columns
    ]
    activity = union_by_name(
        entered_bids.select(*user_key, month_of("end_ts").alias("report_month")),
        wins.filter(IS_WIN).selectExpr(
            *user_key, "sale_month AS report_month", "true AS won", "hammer_price_eur"
        ),
    )
    # These window partitions are small: one row per month for a user and for a cohort, respectively.
    first_month = f"min(report_month) OVER (PARTITION BY {', '.join(user_key)})"
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(_COHORT_KEY)} ORDER BY report_month)"
    )
    cohort_activity = (
        activity.filter("user_id IS NOT NULL")
        .groupBy(*user_key, "report_month")
        .agg(
            *aliased_columns(won_lots="count(won)", euros=money_sum("hammer_price_eur"))
        )
        .join(user_sources, user_key, "left")
        .select(
            *aliased_columns(
                cohort_month=first_month, user_source=source_label("inferred_source")
            ),
            "*",
        )
        .groupBy(*_COHORT_KEY, "report_month")
        .agg(
            *aliased_columns(
                active_users="count(*)",
                won_lots="sum(won_lots)",
                euros=money_sum("euros"),
            )
        )
    )
    in_month = "report_month = month"
    return (
        cohort_activity.withColumn("month", explode(lit(list(months))))
        .filter("month >= cohort_month")
        .groupBy(*_COHORT_KEY, "month")
        .agg(
            *aliased_columns(
                active_users=f"sum(IF({in_month}, active_users, 0))",
                won_lots=f"sum(IF({in_month}, won_lots, 0))",
                won_value_eur=money_sum("euros", where=in_month),
            )
        )
        .withColumnRenamed("month", "report_month")
        .withColumn("cohort_users", expr(f"first(active_users) {cumulative_window}"))
        .select(
            *_COHORT_KEY,
            "report_month",
            "cohort_users",
            "active_users",
            ratio("active_users", "cohort_users").alias("retention"),
            "won_lots",
            "won_value_eur",
            ratio(f"sum(won_value_eur) {cumulative_window}", "cohort_users").alias(
                "value_per_user_eur"
            ),
        )
    )


def touches(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Deduplicate events with a known source and join them to each user of their session in `visits`."""
    distinct_events = (
        events.select("session_id", "event_ts", "traffic_source").dropna().distinct()
    )
    return distinct_events.join(visits, "session_id").select(
        *_USER_SOURCE_KEY, "event_ts"
    )


def compute_touch_attribution(
    wins: DataFrame, user_touches: DataFrame, lookback_days: int
) -> DataFrame:
    """Attribute each house's wins to traffic sources using first-touch, last-touch and linear models.

    Credit is based on the winner's touches in the lookback window before the sale ended.
    """
    sales = (
        wins.filter(IS_WIN)
        .select(*LOT_KEY, "user_id", "end_ts", "hammer_price_eur")
        .checkpoint()
    )
    # Each window partition holds only the sources of one sale.
    sale_partition = f"PARTITION BY {', '.join(LOT_KEY)}"
    credit_weights = aliased_columns(
        first=f"double(row_number() OVER ({sale_partition} ORDER BY first_ts, traffic_source) = 1)",
        last=f"double(row_number() OVER ({sale_partition} ORDER BY last_ts DESC, traffic_source DESC) = 1)",
        linear=f"coalesce(touches / sum(touches) OVER ({sale_partition}), 1D)",
    )
    attribution_columns = aliased_columns(
        user_source=source_label("traffic_source"), euros="hammer_price_eur"
    )
    sale_sources = sales.join(
        _touches_per_sale(sales, user_touches.checkpoint(), lookback_days),
        LOT_KEY,
        "left",
    )
    return (
        sale_sources.select("house_id", *attribution_columns, *credit_weights)
        .unpivot(["house_id", "user_source", "euros"], None, "credit_model", "credit")
        .groupBy("house_id", "credit_model", "user_source")
        .agg(
            *aliased_columns(
                won_lots="sum(credit)", won_value_eur="sum(credit * coalesce(euros, 0))"
            )
        )
        .filter("won_lots > 0")
    )


def _touches_per_sale(
    sales: DataFrame, user_touches: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the `touches` count, `first_ts` and `last_ts` per sale and source with touches in the lookback window.

    To avoid joining a high-volume buyer's sales to all their touches, touches are numbered chronologically per user
    and source. The lookback bounds are sorted into the same timeline, so each window becomes an index range.
    """
    bounds_expr = f"stack(2, 'begin', end_ts - INTERVAL {24 * lookback_days:d} HOURS, 'until', end_ts) AS (kind, event_ts)"
    user_source_pairs = user_touches.select(*_USER_SOURCE_KEY).distinct()
    bounds = lookup(sales, user_source_pairs, ["user_id"], "inner").selectExpr(
        *LOT_KEY, *_USER_SOURCE_KEY, bounds_expr
    )
    timeline = union_by_name(
        bounds, user_touches.selectExpr("*", "'touch' AS kind", "1 AS touches")
    )
    # Timestamp ties sort by `kind` ('begin' < 'touch' < 'until'), which makes both bounds inclusive.
    indexed_timeline = with_preceding_sums(
        timeline, _USER_SOURCE_KEY, ["event_ts", "kind"], number="touches"
    ).checkpoint()
    range_aggs = aliased_columns(
        first="min(number)", last="max(number) - 1", touches="max(number) - min(number)"
    )
    touch_ranges = (
        indexed_timeline.filter("kind <> 'touch'")
        .groupBy(*LOT_KEY, *_USER_SOURCE_KEY)
        .agg(*range_aggs)
        .filter("touches > 0")
    )
    for endpoint in ("first", "last"):
        touch_times = indexed_timeline.filter("kind = 'touch'").selectExpr(
            *_USER_SOURCE_KEY, f"number AS {endpoint}", f"event_ts AS {endpoint}_ts"
        )
        touch_ranges = touch_ranges.join(touch_times, [*_USER_SOURCE_KEY, endpoint])
    return touch_ranges.select(
        *LOT_KEY, "traffic_source", "touches", "first_ts", "last_ts"
    )
