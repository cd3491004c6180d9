"""Tests for model holdout accuracy, data leakage, and robustness to edge cases and small inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    parse_timestamp,
    index_by_key,
    query_rows,
    collect_sorted_rows,
    run_sql,
    make_scan,
    settings,
    make_store,
)
from tillroll.catalogue import MODELS
from tillroll.definitions import load_definition
from tillroll.models.anomalies import behaviour_anomaly_scores
from tillroll.models.disputes import dispute_outcome_scores
from tillroll.models.outlook import churn_scores, spend_forecast
from tillroll.models.recommendations import brand_recommendations
from tillroll.models.regression import fit_logistic_regression
from tillroll.models.scorecard import prediction_scorecard
from tillroll.models.segments import SEGMENT_FEATURES, customer_segments
from tillroll.models.traffic import mall_traffic_forecast
from tillroll.models.uplift import coupon_uplift
from tillroll.sources.tables import Sources, open_sources

HOLDOUT_START = parse_timestamp("2022-05-20")


@pytest.fixture(params=["sample", "large_sample"])
def realistic(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def on_log_scale(values):
    return np.log1p(np.maximum(np.asarray(values, float), 0))


def test_churn_scores_beat_recency_baseline_and_are_calibrated(spark, realistic):
    _, days_inactive, churned, scores = zip(
        *collect_sorted_rows(churn_scores(spark, realistic))
    )
    assert area_under_roc(scores, churned) > area_under_roc(days_inactive, churned)
    assert abs(np.mean(scores) - np.mean(churned)) < 0.05


def test_spend_forecast_beats_the_last_period_and_any_constant(spark, realistic):
    _, previous, actual, predicted = map(
        on_log_scale, zip(*collect_sorted_rows(spend_forecast(spark, realistic)))
    )
    assert np.mean((predicted - actual) ** 2) < min(
        np.mean((previous - actual) ** 2), np.var(actual)
    )


@pytest.mark.parametrize("first_day", ["2022-02-19", "2022-04-15"])
def test_churn_and_spend_models_stay_accurate_with_short_history(
    spark, large_sample, first_day
):
    full_source = open_sources(spark, large_sample)
    recent_scans_df = full_source["customer_scans"].where(
        F.to_date("created_at") >= date.fromisoformat(first_day)
    )
    source = Sources(
        lambda table: (
            recent_scans_df if table == "customer_scans" else full_source[table]
        )
    )
    _, days_inactive, churned, scores = zip(
        *collect_sorted_rows(churn_scores(spark, source))
    )
    assert (
        area_under_roc(scores, churned) > area_under_roc(days_inactive, churned) - 0.02
    )
    assert abs(np.mean(scores) - np.mean(churned)) < 0.1
    test_spend_forecast_beats_the_last_period_and_any_constant(spark, source)


def test_logistic_regression_moves_gradually_from_prior_as_sample_size_grows(spark):
    parity = F.col("id") % 2

    def predict_odd_probability(sample_size):
        return (
            spark.range(1, 2)
            .select(
                fit_logistic_regression(
                    spark.range(sample_size), [parity] * 5, parity == 1, -1.0
                )
            )
            .first()[0]
        )

    probabilities = [
        predict_odd_probability(sample_size)
        for sample_size in (0, 2, 4, 8, 14, 16, 40, 400)
    ]
    assert (
        probabilities[0] == pytest.approx(1 / (1 + math.e)) and probabilities[-1] > 0.95
    )
    assert all(0 < step < 0.2 for step in np.diff(probabilities))


def test_dispute_scores_are_unchanged_by_salting_skewed_keys(spark, tables):
    rng = random.Random(1)
    skewed_scans = [
        make_scan(10_000 + i, 1, "2022-05-01", rng.choice([0, 3, 4]))
        for i in range(1500)
    ]
    rows = generate_edge_case_rows(seed=3)
    source = tables(**{**rows, "customer_scans": rows["customer_scans"] + skewed_scans})
    with settings(spark, NO_BROADCAST_CONF):
        salted = dispute_outcome_scores(spark, source).toArrow()
    assert_tables_equal(dispute_outcome_scores(spark, source), salted)


def test_churn_and_spend_actuals_match_reference_sql(spark, awkward):
    expected = query_rows(
        """SELECT customerId, min(age) FILTER (age >= 0) AS daysAway, (min(age) >= 0)::INT,
                  coalesce(sum(amount) FILTER (accepted AND age BETWEEN 0 AND 89), 0),
                  coalesce(sum(amount) FILTER (accepted AND age < 0), 0)
           FROM (SELECT *, DATE '2022-05-19' - createdAt::DATE AS age FROM kept_scans)
           GROUP BY customerId HAVING daysAway IS NOT NULL""",
        awkward,
    )
    churn_rows = collect_sorted_rows(churn_scores(spark, awkward))
    spend_rows = collect_sorted_rows(spend_forecast(spark, awkward))
    assert [row[:3] for row in churn_rows] == [row[:3] for row in expected]
    assert [row[0] for row in spend_rows] == [row[0] for row in expected]
    assert np.allclose([row[1:3] for row in spend_rows], [row[3:] for row in expected])
    assert all(0 <= row[3] <= 1 for row in churn_rows) and all(
        0 <= row[3] < math.inf for row in spend_rows
    )


def test_dispute_scores_meet_minimum_auc(spark, large_sample):
    result_rows = collect_sorted_rows(dispute_outcome_scores(spark, large_sample))
    labels, scores = zip(*(row[2:] for row in result_rows if row[2] is not None))
    assert area_under_roc(scores, labels) >= 0.65


def test_every_open_and_recent_dispute_is_scored(spark, awkward):
    expected = query_rows(
        """SELECT id, customerId, CASE response WHEN 4 THEN 1 WHEN 3 THEN 0 END FROM kept_scans
           WHERE response = 0 OR response IN (3, 4) AND createdAt::DATE > DATE '2022-05-19'""",
        awkward,
    )
    result_rows = collect_sorted_rows(dispute_outcome_scores(spark, awkward))
    assert [row[:3] for row in result_rows] == expected
    assert all(0 <= row[3] <= 1 for row in result_rows)


def load_brand_history(source):
    """Return each customer's training and holdout brands, and the training brands sorted by popularity."""
    train_brands = defaultdict(set)
    holdout_brands = defaultdict(set)
    purchases_sql = "SELECT customerId, retailerName, createdAt FROM store_purchases WHERE retailerName IS NOT NULL"
    for customer, brand, created_at in query_rows(purchases_sql, source):
        (train_brands if created_at < HOLDOUT_START else holdout_brands)[customer].add(
            brand
        )
    customer_counts = Counter(
        brand for brands in train_brands.values() for brand in brands
    )
    return (
        train_brands,
        holdout_brands,
        sorted(customer_counts, key=lambda brand: (-customer_counts[brand], brand)),
    )


def collect_recommendations(spark, source):
    recommendations = defaultdict(list)
    for customer, rank, brand in collect_sorted_rows(
        brand_recommendations(spark, source)
    ):
        recommendations[customer].append(brand)
        assert rank == len(recommendations[customer])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, large_sample):
    train_brands, holdout_brands, popular_brands = load_brand_history(large_sample)
    recommendations = collect_recommendations(spark, large_sample)
    hits = sum(
        not holdout_brands[customer].isdisjoint(recommendations[customer])
        for customer in train_brands
    )
    baseline_hits = sum(
        not holdout_brands[customer].isdisjoint(
            [brand for brand in popular_brands if brand not in purchased][:5]
        )
        for customer, purchased in train_brands.items()
    )
    assert hits > 1.15 * baseline_hits


@pytest.mark.parametrize(
    ("folder", "votes_per_tile"), [("awkward", 5), ("small_sample", 20_000)]
)
def test_recommendations_rank_unpurchased_brands_by_cooccurrence(
    spark, request, monkeypatch, folder, votes_per_tile
):
    monkeypatch.setattr(
        "tillroll.models.recommendations.VOTES_PER_TILE", votes_per_tile
    )
    source = request.getfixturevalue(folder)
    train_brands, _, popular_brands = load_brand_history(source)
    cooccurrence = Counter(
        (brand, other)
        for purchased in train_brands.values()
        for brand in purchased
        for other in purchased
    )
    recommendations = collect_recommendations(spark, source)
    assert recommendations.keys() <= train_brands.keys()
    for customer, purchased in train_brands.items():
        candidates = [brand for brand in popular_brands if brand not in purchased]
        scores = {
            candidate: sum(
                round(cooccurrence[brand, candidate] / cooccurrence[brand, brand] * 1e6)
                for brand in purchased
            )
            for candidate in candidates
        }
        assert (
            recommendations[customer]
            == sorted(candidates, key=scores.get, reverse=True)[:5]
        )


def test_traffic_forecast_beats_seasonal_naive_baseline(spark, realistic):
    _, _, actual, naive, predicted = map(
        np.array, zip(*collect_sorted_rows(mall_traffic_forecast(spark, realistic)))
    )
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(naive - actual).sum()


def test_traffic_actuals_and_baseline_match_reference_sql(spark, awkward):
    scan_counts = Counter(
        query_rows(
            "SELECT mallId, createdAt::DATE FROM kept_scans WHERE mallId IS NOT NULL",
            awkward,
        )
    )
    malls = sorted({mall for mall, day in scan_counts if day <= date(2022, 7, 20)})
    date_pairs = [
        (
            date(2022, 7, 21) + timedelta(offset),
            date(2022, 7, 14) + timedelta(offset % 7),
        )
        for offset in range(28)
    ]
    result_rows = collect_sorted_rows(mall_traffic_forecast(spark, awkward))
    assert [row[:4] for row in result_rows] == [
        (m, day, scan_counts[m, day], scan_counts[m, baseline_day])
        for m in malls
        for day, baseline_day in date_pairs
    ]
    assert all(0 <= row[4] < math.inf for row in result_rows)


@pytest.mark.parametrize("folder", ["sample", "large_sample", "awkward"])
def test_segments_are_compact_and_deterministic(spark, request, folder):
    source = request.getfixturevalue(folder)
    features = run_sql(load_definition("scan_features"), source).sort_by("customerId")
    points = on_log_scale([features[name].to_numpy() for name in SEGMENT_FEATURES]).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result_rows = collect_sorted_rows(customer_segments(spark, source))
    customers, segments = map(np.array, zip(*result_rows))
    assert np.array_equal(customers, features["customerId"]) and set(segments) == set(
        range(6)
    )
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(customer_segments(spark, source)) == result_rows


def test_customers_with_identical_features_share_a_segment(spark, tables):
    scans = [make_scan(i, i, "2022-08-01", total=str(10 ** (i % 2))) for i in range(20)]
    result_rows = collect_sorted_rows(
        customer_segments(
            spark, tables(retailers=[make_store(1)], customer_scans=scans)
        )
    )
    assert result_rows == [(i, i % 2) for i in range(20)]


def test_scorecard_matches_locally_computed_metrics(spark, awkward):
    def collect_columns(model):
        return map(
            np.array,
            zip(
                *(
                    row
                    for row in collect_sorted_rows(model(spark, awkward))
                    if None not in row
                )
            ),
        )

    _, days_inactive, churned, churn_probabilities = collect_columns(churn_scores)
    _, _, lost, loss_probabilities = collect_columns(dispute_outcome_scores)
    _, previous_spend, actual_spend, predicted_spend = map(
        on_log_scale, collect_columns(spend_forecast)
    )
    _, _, actual_scans, naive_scans, predicted_scans = collect_columns(
        mall_traffic_forecast
    )
    assert dict(
        collect_sorted_rows(
            prediction_scorecard(spark, awkward).select("predictor", "score")
        )
    ) == pytest.approx(
        {
            "churnScore": area_under_roc(churn_probabilities, churned),
            "daysAway": area_under_roc(days_inactive, churned),
            "lossScore": area_under_roc(loss_probabilities, lost),
            "predictedAmount": np.sqrt(np.mean((predicted_spend - actual_spend) ** 2)),
            "previousAmount": np.sqrt(np.mean((previous_spend - actual_spend) ** 2)),
            "predictedScans": np.abs(predicted_scans - actual_scans).mean(),
            "naiveScans": np.abs(naive_scans - actual_scans).mean(),
        }
    )


def scramble(row):
    return {
        **row,
        "bill_total": "777",
        "retailer_id": "1",
        "mall_id": 2,
        "response": 1,
        "customer_id": 2,
    }


def swap_outcome(row):
    return {**row, "response": {3: 4, 4: 3}.get(row["response"], row["response"])}


@pytest.mark.parametrize(
    ("model", "columns", "since", "change"),
    [
        (churn_scores, ["customerId", "churnScore"], HOLDOUT_START, scramble),
        (spend_forecast, ["customerId", "predictedAmount"], HOLDOUT_START, scramble),
        (
            brand_recommendations,
            ["customerId", "recRank", "brand"],
            HOLDOUT_START,
            scramble,
        ),
        (dispute_outcome_scores, ["id", "lossScore"], HOLDOUT_START, swap_outcome),
        (
            mall_traffic_forecast,
            ["mallId", "forecastDate", "predictedScans"],
            parse_timestamp("2022-07-21"),
            scramble,
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, tables, model, columns, since, change
):
    rows = generate_edge_case_rows(seed=11)
    scans = [
        change(row) if row["created_at"] and row["created_at"] >= since else row
        for row in rows["customer_scans"]
    ]
    original = tables(**rows)
    altered = tables(**{**rows, "customer_scans": scans})
    assert_tables_equal(
        model(spark, altered).select(columns), model(spark, original).select(columns)
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_outputs_are_finite_for_single_customer(spark, tables, model):
    scans = [
        make_scan(1, 1, "2022-01-01"),
        make_scan(2, 1, "2022-05-01", response=0),
        make_scan(3, 1, "2022-08-01", total="1e300"),
    ]
    customer = {"id": 1, "created_at": parse_timestamp("2021-01-01")}
    source = tables(
        retailers=[make_store(1)], customer_scans=scans, customer_users=[customer]
    )
    for row in collect_sorted_rows(model(spark, source)):
        assert all(math.isfinite(value) for value in row if isinstance(value, float))


def test_uplift_recovers_known_effect_despite_selection_bias_and_outlier(spark, tables):
    rng, scans, unlocks = random.Random(5), [], []
    for customer in range(2000):
        baseline_spend = rng.choice([100, 1000])
        uses_coupon = rng.random() < (0.7 if baseline_spend == 1000 else 0.2)
        for day, extra_spend in (
            ("2022-04-01", 0),
            ("2022-07-01", 50 * uses_coupon + 0.2 * baseline_spend),
        ):
            scans.append(
                make_scan(
                    len(scans),
                    customer,
                    day,
                    total=f"{baseline_spend + extra_spend + rng.gauss(0, 10):.2f}",
                )
            )
        redeemed_at = parse_timestamp("2022-07-01") if uses_coupon else None
        unlock = {
            "id": customer,
            "customer_id": customer,
            "coupon_id": 1,
            "created_at": parse_timestamp("2022-06-01"),
        }
        unlocks.append({**unlock, "coupon_redeem_date_time": redeemed_at})
    scans += [
        make_scan(len(scans) + i, 0, "2022-07-02", total="1e6") for i in range(2000)
    ]
    source = tables(
        customer_users=[
            {"id": customer, "created_at": parse_timestamp("2021-01-01")}
            for customer in range(2000)
        ],
        retailers=[make_store(1)],
        customer_scans=scans,
        coupons=[{"id": 1, "categorization": 1}],
        coupon_transactions=unlocks,
    )
    overall = index_by_key(coupon_uplift(spark, source), "band")["all"]
    assert overall.couponUsers + overall.controls == 2000 and overall.unmatched < 50
    assert 1 <= overall.capped <= 20 and overall.imbalance < 0.1
    assert overall.standardError < 2
    assert abs(overall.uplift - 50) < 4 * overall.standardError


def test_uplift_bands_reconcile_with_overall_on_edge_cases(spark, awkward):
    bands = index_by_key(coupon_uplift(spark, awkward), "band")
    overall = bands.pop("all")
    for name in ("couponUsers", "controls", "unmatched"):
        assert overall[name] == sum(band[name] for band in bands.values())
    matched_bands = [band for band in bands.values() if not band.unmatched]
    overlap_weights = [
        band.couponUsers * band.controls / (band.couponUsers + band.controls)
        for band in matched_bands
    ]
    assert overall.uplift == pytest.approx(
        np.average([band.uplift for band in matched_bands], weights=overlap_weights)
    )


def test_multivariate_outlier_has_highest_anomaly_score(spark, tables):
    activity_counts = {
        customer: (customer % 30 + 1,) * 2 for customer in range(300)
    } | {999: (30, 1)}
    events = [
        {"user_id": customer, "kind": kind, "id": 1}
        for customer, counts in activity_counts.items()
        for kind, count in zip(("notification_click", "news_feed"), counts)
        for _ in range(count)
    ]
    source = tables(
        customer_users=[{"id": customer} for customer in activity_counts],
        app_activity=events,
    )
    scores = index_by_key(behaviour_anomaly_scores(spark, source))
    outlier = scores.pop(999)
    assert outlier.anomalyScore > 2 * max(row.anomalyScore for row in scores.values())
    assert outlier.mainFeature == "newsFeedInteraction"


def test_every_customer_in_activity_features_has_an_anomaly_score(spark, awkward):
    scores = index_by_key(behaviour_anomaly_scores(spark, awkward))
    assert scores.keys() == set(
        run_sql(load_definition("activity_features"), awkward)["customerId"].to_pylist()
    )
    assert all(0 <= row.anomalyScore < math.inf for row in scores.values())
