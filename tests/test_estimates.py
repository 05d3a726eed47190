"""Test sketches against exact results, models against held-out rows, and effect estimates against simulated effects."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from bidtrail.jobs import dashboards, estimates
from bidtrail.jobs.sql import sql_for
from bidtrail.models import categories, effects, prices, sessions
from bidtrail.operators import sketches
from bidtrail.operators.listings import get_latest_versions
from bidtrail.settings import TrafficSources
from bidtrail.sources.files import FileSources
from bidtrail.sources.schemas import SCHEMAS
from tests.support import (
    create_df,
    collect_sorted_rows,
    run_sql,
    sql_options,
    write_tables,
)

LOTS = "house_id BIGINT, has_focus BOOLEAN, initial_price DECIMAL(14, 2), hammer_price DECIMAL(14, 2)"


@pytest.fixture
def realistic_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["realistic_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_approx_quantile(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_distinct_bidders_within_tolerance_at_every_cube_level(spark, data_dir):
    exact_sql = """
        SELECT coalesce(house_id::VARCHAR, 'Total'), coalesce(month, 'Total'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(bid_ts, '%Y-%m') AS month FROM entered_bids)
        WHERE user_id IS NOT NULL AND bid_ts IS NOT NULL GROUP BY CUBE (house_id, month)"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in collect_sorted_rows(run_sql(data_dir, exact_sql))
    ]
    assert (
        collect_sorted_rows(estimates.approx_distinct_bidders(spark, data_dir))
        == expected
    )


def test_approx_hammer_quantiles_within_rank_tolerance(spark, data_dir):
    exact_sql = """SELECT house_id, category_id, list(amount ORDER BY amount) FROM lot_wins
               JOIN inventory USING (house_id, lot_id) WHERE amount IS NOT NULL GROUP BY ALL"""
    result = collect_sorted_rows(estimates.approx_hammer_quantiles(spark, data_dir))
    groups = collect_sorted_rows(run_sql(data_dir, exact_sql))
    for (*key, count, minimum, p50, p80, maximum), (*expected_key, amounts) in zip(
        result, groups, strict=True
    ):
        assert (key, count, minimum, maximum) == (
            expected_key,
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert_approx_quantile(amounts, p50, 0.5)
        assert_approx_quantile(amounts, p80, 0.8)


def test_approx_price_tiers_use_thresholds_within_rank_tolerance(spark, realistic_dir):
    tiers_df = dashboards.lot_price_tiers_approx(spark, realistic_dir)
    lot_columns = ("house_id", "lot_id", "max_bid_price")
    assert collect_sorted_rows(tiers_df, *lot_columns) == collect_sorted_rows(
        run_sql(realistic_dir, sql_for("lot_price_tiers")), *lot_columns
    )
    [(p50, p80)] = set(collect_sorted_rows(tiers_df, "p50_threshold", "p80_threshold"))
    priced_lots = collect_sorted_rows(
        tiers_df.dropna(subset="max_bid_price"), "max_bid_price", "tier_order"
    )
    assert_approx_quantile([price for price, _ in priced_lots], p50, 0.5)
    assert_approx_quantile([price for price, _ in priced_lots], p80, 0.8)
    assert all(
        tier_order == 1 + (price >= p50) + (price >= p80)
        for price, tier_order in priced_lots
    )


def assert_frequent_pages(result_df, counts):
    total = counts.total()
    reported = collect_sorted_rows(result_df)
    assert {page for page, _, _ in reported} >= {
        page for page in counts if counts[page] >= 0.001 * total
    }
    for page, clicks, total_clicks in reported:
        assert counts[page] >= 0.0005 * total >= abs(clicks - counts[page])
        assert total_clicks == total


def test_finds_all_frequent_pages(spark, data_dir):
    urls = run_sql(data_dir, "SELECT url FROM tracking_clicks WHERE url IS NOT NULL")[
        "url"
    ].to_pylist()
    assert_frequent_pages(
        estimates.approx_top_clicked_pages(spark, data_dir),
        Counter(u.split("?")[0] for u in urls),
    )


def test_finds_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "IF(id % 4 = 0, floor(sqrt(id / 4)), -id)"
    clicks_df = spark.range(400_000, numPartitions=8).selectExpr(
        f"concat({page_expr}, '?', id) AS url"
    )
    counts = Counter(
        str(math.isqrt(i // 4) if i % 4 == 0 else -i) for i in range(400_000)
    )
    assert_frequent_pages(sketches.find_frequent_pages(clicks_df, 0.001), counts)


def test_session_model_meets_held_out_auc_threshold(spark, realistic_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored_df = estimates.session_source_model(spark, realistic_dir)
    labels_sql = """
        SELECT session_id,
               ['other', NULL, 'focus'][2 + sign(
                   count(*) FILTER (traffic_source = 'focus') - count(*) FILTER (traffic_source = 'other'))] AS known,
               CASE WHEN known IS NULL THEN 'unlabelled' WHEN session_id % 5 = 0 THEN 'test' ELSE 'train' END
        FROM tracking_events WHERE session_id IS NOT NULL GROUP BY session_id
        HAVING bool_or(event_category = 'bid' AND event_action = 'placed')"""
    assert collect_sorted_rows(
        scored_df.drop("focus_probability")
    ) == collect_sorted_rows(run_sql(realistic_dir, labels_sql))
    assert held_out_auc(scored_df) >= 0.8


def held_out_auc(scored_df) -> float:
    held_out = collect_sorted_rows(
        scored_df.filter("data_split = 'test'"), "known_source", "focus_probability"
    )
    focus_scores, other_scores = (
        [score for source, score in held_out if source == label]
        for label in ("focus", "other")
    )
    return (np.sign(np.subtract.outer(focus_scores, other_scores)).mean() + 1) / 2


def test_session_model_is_robust_to_constant_url_parameters(spark, realistic_dir):
    constant_params = "&".join(f"option{i}=on" for i in range(100))
    events_df = FileSources(spark, realistic_dir).read("tracking_events")
    events_df = events_df.withColumn(
        "url",
        expr(f"concat(url, IF(contains(url, '?'), '&', '?'), '{constant_params}')"),
    )
    assert held_out_auc(sessions.score_sessions(events_df, TrafficSources())) >= 0.8


def test_held_out_labels_do_not_leak_into_session_model(spark, awkward_dir):
    events_df = FileSources(spark, awkward_dir).read("tracking_events")
    relabelled_df = events_df.withColumn(
        "traffic_source", expr("IF(session_id % 5 = 0, 'focus', traffic_source)")
    )
    original_scores, relabelled_scores = (
        dict(
            collect_sorted_rows(
                sessions.score_sessions(df, TrafficSources()),
                "session_id",
                "focus_probability",
            )
        )
        for df in (events_df, relabelled_df)
    )
    assert original_scores == pytest.approx(relabelled_scores)
    assert all(0 <= score <= 1 for score in original_scores.values())


def test_category_model_meets_held_out_accuracy_threshold(spark, realistic_dir):
    predictions_df = estimates.listing_category_model(spark, realistic_dir)
    labels_sql = f"""SELECT listing_id, categories.category_id FROM ({sql_for("merge_listing_stores")})
                 LEFT JOIN categories USING (category_id) WHERE title IS NOT NULL"""
    assert collect_sorted_rows(
        predictions_df, "listing_id", "known_category_id"
    ) == collect_sorted_rows(run_sql(realistic_dir, labels_sql))
    held_out = collect_sorted_rows(
        predictions_df.filter("data_split = 'test'"),
        "known_category_id",
        "predicted_category_id",
    )
    assert np.mean([label == prediction for label, prediction in held_out]) >= 0.5


def test_category_model_is_robust_to_token_position(spark, realistic_dir):
    read = FileSources(spark, realistic_dir).read
    title_expr = expr("IF(listing_id % 5 = 0, 'Fine ' || title, title)")
    prefixed_df = get_latest_versions(read("listings")).withColumn("title", title_expr)
    held_out_df = categories.predict_categories(prefixed_df, read("categories")).filter(
        "data_split = 'test'"
    )
    assert (
        held_out_df.selectExpr(
            "avg(int(known_category_id = predicted_category_id))"
        ).first()[0]
        >= 0.5
    )


def test_category_model_predicts_only_training_labels(spark):
    rows = [(1, "Glass vase", 7), (2, "Oak chair", 8), (5, " GLASS VASE ", 9)]
    rows += [(6, "oak", 99), (7, "", None), (8, None, 7)]
    listings_df = create_df(
        spark, "listing_id BIGINT, title STRING, category_id BIGINT", rows
    )
    categories_df = create_df(
        spark, SCHEMAS["categories"], [(7, "Glass"), (8, "Furniture"), (9, None)]
    )
    predictions = dict(
        collect_sorted_rows(
            categories.predict_categories(listings_df, categories_df),
            "listing_id",
            "predicted_category_id",
        )
    )
    assert predictions.pop(7) in (7, 8)
    assert predictions == {1: 7, 2: 8, 5: 7, 6: 8}
    single_category_df = categories.predict_categories(
        listings_df.filter("listing_id <> 2"), categories_df
    )
    assert set(collect_sorted_rows(single_category_df, "predicted_category_id")) == {
        (7,)
    }


def test_partition_count_scales_with_vote_count(spark, monkeypatch):
    monkeypatch.setattr(categories, "VOTES_PER_TASK", 200, raising=False)
    listings_df = spark.range(2000).selectExpr(
        "id AS listing_id", "'old k' || id % 4 AS title", "id % 4 AS category_id"
    )
    with sql_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions_df = categories.predict_categories(
            listings_df, spark.range(4).toDF("category_id")
        )
        rows = collect_sorted_rows(
            predictions_df.select(
                "known_category_id", "predicted_category_id", spark_partition_id()
            )
        )
    labels, predictions, partition_ids = zip(*rows)
    assert predictions == labels
    assert np.bincount(partition_ids).max() < 100


def test_price_model_beats_constant_ratio_baseline_on_held_out_lots(
    spark, realistic_dir
):
    lots_df = estimates.hammer_price_model(spark, realistic_dir).selectExpr(
        "data_split",
        "ln(hammer_price / opening_price)",
        "ln(predicted_price / hammer_price)",
    )
    split, log_ratios, model_errors = map(np.array, zip(*collect_sorted_rows(lots_df)))
    baseline_errors = log_ratios[split == "test"] - log_ratios[split == "train"].mean()
    assert np.linalg.norm(model_errors[split == "test"]) <= 0.85 * np.linalg.norm(
        baseline_errors
    )


def test_price_model_fits_separate_effect_per_house(spark):
    lots = [
        {"lot_id": lot_id, "house_id": house_id, "high_bid": 10, "amount": price}
        for lot_id in range(500)
        for house_id, price in [(101, 15), (228, 60)]
    ]
    inventory_df, sales_df, audit_df = (
        create_df(spark, SCHEMAS[name], lots)
        for name in ("inventory", "lot_wins", "bid_audit")
    )
    predictions_df = prices.predict_prices(
        inventory_df, sales_df, audit_df, create_df(spark, SCHEMAS["entered_bids"], [])
    )
    assert dict(
        collect_sorted_rows(predictions_df, "house_id", "predicted_price")
    ) == pytest.approx({101: 15, 228: 60}, rel=0.05)


def test_held_out_prices_do_not_leak_into_price_model(spark, awkward_dir):
    read = FileSources(spark, awkward_dir).read
    inventory_df, sales_df, audit_df, bids_df = map(
        read, ["inventory", "lot_wins", "bid_audit", "entered_bids"]
    )
    repriced_df = sales_df.withColumn(
        "amount", expr("IF(lot_id % 5 = 0 AND amount > 0, 1, amount)")
    )
    original_predictions, repriced_predictions = (
        [
            row[-1]
            for row in collect_sorted_rows(
                prices.predict_prices(inventory_df, df, audit_df, bids_df)
            )
        ]
        for df in (sales_df, repriced_df)
    )
    assert original_predictions == pytest.approx(repriced_predictions)
    assert all(0 < price < math.inf for price in original_predictions)


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_estimates_handle_empty_and_minimal_inputs(spark, tmp_path, rows):
    bids = [
        {
            "event_category": "bid",
            "event_action": "placed",
            "session_id": session_id,
            "traffic_source": source,
        }
        for session_id, source in [(1, "focus"), (2, "other")]
    ]
    input_dir = write_tables(
        tmp_path,
        tracking_events=bids[:rows],
        tracking_clicks=[{"url": "a"}, {"url": ""}][:rows],
        listings=[
            {"listing_id": listing_id, "store": "live", "title": "Vase"}
            for listing_id in range(rows)
        ],
        inventory=[
            {"lot_id": lot_id, "house_id": 0, "category_id": lot_id}
            for lot_id in (1, 2)
        ],
        lot_wins=[
            {"lot_id": lot_id, "house_id": 0, "amount": 20 * lot_id}
            for lot_id in (1, 2)
        ][:rows],
        bid_audit=[(1, 0, 10), (2, 0, 10)],
    )
    models = [
        estimates.session_source_model,
        estimates.listing_category_model,
        estimates.hammer_price_model,
    ]
    for job in [
        *models,
        estimates.approx_top_clicked_pages,
        estimates.approx_hammer_quantiles,
    ]:
        assert len(collect_sorted_rows(job(spark, input_dir))) == rows
    assert (
        collect_sorted_rows(estimates.approx_distinct_bidders(spark, input_dir)) == []
    )


def test_price_effect_matches_ols_with_house_fixed_effects(spark, awkward_dir):
    lots_sql = f"""SELECT house_id, has_focus, ln(initial_price), ln(hammer_price)
               FROM ({sql_for("reported_increments")}) WHERE hammer_price > 0 AND initial_price > 0"""
    house_ids, has_focus, log_initial, log_hammer = np.array(
        collect_sorted_rows(run_sql(awkward_dir, lots_sql))
    ).T
    design_matrix = np.column_stack(
        [
            has_focus,
            log_initial,
            *(house_ids == house_id for house_id in set(house_ids)),
        ]
    )
    coefficients, [rss], _, _ = np.linalg.lstsq(design_matrix, log_hammer)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
        * rss
        / (len(log_hammer) - design_matrix.shape[1])
    )
    assert collect_sorted_rows(estimates.focus_price_effect(spark, awkward_dir)) == [
        (
            term,
            pytest.approx(coefficients[i], rel=1e-9),
            pytest.approx(std_errors[i], rel=1e-9),
            len(log_hammer),
        )
        for i, term in enumerate(["has_focus", "log_initial_price"])
    ]


@pytest.mark.parametrize(
    "lots",
    [
        [],
        [(1, True, 10, 20), (1, False, 20, 25), (1, False, 30, 70)],
        [(n % 2, n % 2 == 0, 10 + n, 30 + n * n) for n in range(20)],
        [(n % 3, n % 2 == 0, 0.7 + n % 3, 30 + n) for n in range(50)],
        [(1, n % 2 == 0, 10 + n % 2, 30 + n) for n in range(20)],
    ],
    ids=[
        "no lots",
        "no freedom",
        "focus follows house",
        "opening follows house",
        "opening follows focus",
    ],
)
def test_price_effect_is_null_when_not_estimable(spark, lots):
    result_df = effects.estimate_price_effect(create_df(spark, LOTS, lots))
    assert (
        collect_sorted_rows(result_df, "coefficient", "std_error", "lots")
        == [(None, None, len(lots))] * 2
    )


def test_causal_lift_recovers_simulated_effect_despite_confounding(spark):
    rng = random.Random(4)
    lots = []
    true_lift = Counter()
    for house_id, effect, num_lots in [(1, 1.25, 4000), (2, 1.0, 4000), (3, 1.25, 30)]:
        for _ in range(num_lots):
            # Popularity is a confounder: popular lots sell for more and attract more focus bidders.
            rivals = rng.randint(1, 3)
            initial_price = rng.choice([50, 500])
            has_focus = rng.random() < rivals / 4
            untreated_price = round(initial_price * rivals * rng.uniform(0.8, 1.2))
            hammer_price = (
                round(untreated_price * effect) if has_focus else untreated_price
            )
            true_lift[house_id] += hammer_price - untreated_price
            lots.append((house_id, has_focus, initial_price, hammer_price, rivals))
    lots += [(1, True, 10, 70, 0), (4, False, 10, 10, 0)]

    lift_df = effects.estimate_causal_lift(
        create_df(spark, f"{LOTS}, rivals BIGINT", lots).withColumn(
            "category", lit("any")
        )
    )
    houses = {row.house_id: row for row in lift_df.collect()}
    for house_id in (1, 2, 3):
        assert houses[house_id].lost_value == pytest.approx(
            true_lift[house_id], abs=3 * houses[house_id].std_error
        )
    assert (
        0.9 * true_lift[1]
        < houses[1].lost_value_low
        < houses[1].lost_value_high
        < 1.1 * true_lift[1]
    )
    assert houses[1].uncontested_value == 70
    assert 0 < houses[1].lost_value_if_unsold - houses[1].lost_value < 70
    assert houses[4].lost_value == 0


def test_causal_lift_recovers_known_study_effect(spark, realistic_dir):
    true_lift_sql = """SELECT house_id, sum(hammer_price * 0.4 * focus_bidders / greatest(focus_bidders + rival_bidders, 1))
                 FROM study_lots WHERE hammer_price > 0 AND initial_price > 0 GROUP BY ALL"""
    true_lift = dict(collect_sorted_rows(run_sql(realistic_dir, true_lift_sql)))
    houses = estimates.study_causal_lift(spark, realistic_dir).collect()
    assert sum(house.lost_value for house in houses) == pytest.approx(
        sum(true_lift.values()), rel=0.1
    )
    assert (
        np.mean(
            [
                house.lost_value_low
                <= true_lift[house.house_id]
                <= house.lost_value_high
                for house in houses
            ]
        )
        >= 0.85
    )


def test_causal_lift_includes_every_sold_lot(spark, realistic_dir):
    lift = estimates.focus_causal_lift(spark, realistic_dir).toArrow()
    sold_lots_sql = f"""SELECT house_id, count(*), sum(hammer_price) FROM ({sql_for("extract_auction_lots")})
               WHERE hammer_price > 0 AND initial_price > 0 AND month(end_ts) NOT IN (6, 7) GROUP BY ALL"""
    assert collect_sorted_rows(
        lift, "house_id", "sold_lots", "hammer_value"
    ) == collect_sorted_rows(run_sql(realistic_dir, sold_lots_sql))
    for house in lift.to_pylist():
        assert (
            (house["lost_value"] == 0)
            == (house["std_error"] == 0)
            == (house["focus_lots"] == 0)
        )
        assert (house["lost_value_if_unsold"] > house["lost_value"]) == (
            house["uncontested_lots"] > 0
        )
