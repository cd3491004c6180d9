"""Test feature groups on small tables with hand-computed expected values."""

from datetime import date

import pytest

from tests.support import (
    parse_timestamp,
    index_by_key,
    collect_sorted_rows,
    make_scan,
    make_store,
)
from tillroll.features.activity import activity_features, point_in_time_features
from tillroll.features.engagement import contest_features, game_features, gem_features
from tillroll.features.offers import coupon_features
from tillroll.features.retailers import retailer_dimension
from tillroll.features.scan_activity import SCAN_FEATURES, scan_features
from tillroll.features.scans import kept_scans

CATEGORIES = [
    {"id": category_id, "category_name": name}
    for category_id, name in enumerate(["Apparel", "Books", "Cafe"], 1)
]
STORES = [
    make_store(10, "Alder", "[1]"),
    make_store(11, "Birch", "[1,2]"),
    make_store(12, "Cedar", "[2, 1]"),
    make_store(13, "Dune", "[]"),
    make_store(14, "Alder", "3"),
]
SCANS = [
    make_scan(1, 1, "2022-08-01 09:00", 1, "100", "10", 1),
    make_scan(2, 1, "2022-08-01 18:00", 3, "", "11", 1),
    make_scan(3, 1, "2022-08-03 10:00", 5, "50.5", "12", 2),
    make_scan(4, 1, "2022-08-06 10:00", 1, "49.5", "14", 2),
    make_scan(5, 1, "2022-08-06 11:00", 1, None, "", None),
    make_scan(6, 1, "2022-08-07 10:00", 6, "999", "10", 1),
    make_scan(7, 1, "2022-08-08 10:00", 1, "999", "555", 1),
    make_scan(8, 1, "2022-08-09 10:00", None, "999", "10", 1),
    make_scan(9, 1, "2022-08-18 00:00", 1, "999", "10", 1),
    make_scan(10, 2, "2022-08-17 08:00", 4, "10", "10", 1),
    make_scan(11, 2, "2022-08-17 09:00", 2, "10", None, 1),
    make_scan(12, 2, "2022-08-17 10:00", 0, "10", "10", 1),
    make_scan(13, 2, "2022-08-17 23:59:59", 2, "10", "10", 1),
    make_scan(14, 3, "2022-08-01 12:00", 4, "5", "10", 1),
    make_scan(15, 3, "2022-08-02 12:00", 1, "20", "13", 2),
    make_scan(16, 3, "2022-08-06 12:00", 1, "30", "99999998", 2),
    make_scan(17, 3, "2022-08-11 12:00", 7, "5", "10", 1),
]


def test_scan_features(spark, tables):
    features = index_by_key(
        scan_features(
            spark, tables(categories=CATEGORIES, retailers=STORES, customer_scans=SCANS)
        )
    )
    assert {
        name: [features[customer_id][name] for customer_id in sorted(features)]
        for name in SCAN_FEATURES
    } == {
        "refute": [0, 1, 0],
        "directSuccess": [3, 0, 2],
        "directReject": [0, 2, 0],
        "refuteSuccess": [1, 0, 0],
        "refuteReject": [0, 1, 1],
        "manualSuccess": [1, 0, 0],
        "userVisitCount": [3, 1, 4],
        "scanCount": [5, 4, 4],
        "shoppingInterval": [2, 0, 4],
        "firstScan": [
            parse_timestamp("2022-08-01 09:00"),
            parse_timestamp("2022-08-17 08:00"),
            parse_timestamp("2022-08-01 12:00"),
        ],
        "lastScan": [
            parse_timestamp("2022-08-06 11:00"),
            parse_timestamp("2022-08-17 23:59:59"),
            parse_timestamp("2022-08-11 12:00"),
        ],
        "numberMalls": [2, 0, 1],
        "totalCategories": [4, 0, 1],
        "totalRetailers": [5, 0, 2],
        "totalScanAmount": [200, 0, 50],
        "averageScanAmount": [40, 0, 25],
        "isRisky": [0, 1, 0],
        "refuteSuccessRate": [0.2, 0, 0],
        "refuteRejectPercent": [0, 0.25, 0.25],
        "preferredCategory1": ["Apparel", None, "No_Category"],
        "preferredCategory2": ["Books", None, "Promotional"],
        "preferredCategory3": ["Cafe", None, None],
        "preferredretailer1": ["Alder", None, "Dune"],
        "preferredretailer2": ["Birch", None, "Promotional"],
        "preferredretailer3": ["Cedar", None, None],
    }


def test_risk_flag_uses_rounded_reject_rate(spark, tables):
    responses = [(1, 4)] * 13 + [(1, 1)] * 40 + [(2, 4)] * 49 + [(2, 1)] * 151
    scans = [
        make_scan(scan_id, customer_id, "2022-08-01", response)
        for scan_id, (customer_id, response) in enumerate(responses)
    ]
    features_df = scan_features(
        spark, tables(retailers=[make_store(1)], customer_scans=scans)
    )
    assert collect_sorted_rows(
        features_df.select("customerId", "refuteRejectPercent", "isRisky")
    ) == [(1, 0.25, 1), (2, 0.24, 0)]


def test_cutoff_date_is_configurable(spark, tables):
    source = tables(retailers=STORES, customer_scans=SCANS)
    assert sorted(index_by_key(kept_scans(spark, source, date(2022, 8, 1)), "id")) == [
        1,
        2,
        14,
    ]


def make_unlock(unlock_id, customer_id, coupon_id, created_at, redeemed=None):
    return {
        "id": unlock_id,
        "customer_id": customer_id,
        "coupon_id": coupon_id,
        "created_at": parse_timestamp(created_at),
        "coupon_redeem_date_time": redeemed and parse_timestamp(redeemed),
    }


COUPONS = [
    {"id": 1, "categorization": 1, "end_date": date(2022, 9, 1)},
    {"id": 2, "categorization": 1, "end_date": date(2022, 9, 2)},
    {"id": 3, "categorization": 2, "end_date": date(2022, 1, 1)},
    {"id": 4, "categorization": 1},
]
UNLOCKS = [
    make_unlock(1, 1, 1, "2022-08-01"),
    make_unlock(2, 1, 1, "2022-08-02", redeemed="2022-08-25"),
    make_unlock(3, 1, 2, "2022-08-03"),
    make_unlock(4, 2, 4, "2022-08-04"),
    make_unlock(5, 3, 3, "2022-08-05"),
    make_unlock(6, 3, 1, "2022-08-18"),
    make_unlock(7, 3, 9, "2022-08-06"),
]


def test_coupon_funnel(spark, tables):
    source = tables(coupons=COUPONS, coupon_transactions=UNLOCKS)
    assert collect_sorted_rows(coupon_features(spark, source)) == [
        (1, 3, 1, 1),
        (2, 1, None, None),
    ]
    assert collect_sorted_rows(
        coupon_features(spark, source, today=date(2022, 9, 2))
    ) == [(1, 3, 1, 2), (2, 1, None, None)]


def test_point_in_time_features_exclude_redemptions_and_clicks_after_cutoff(
    spark, tables
):
    source = tables(
        customer_users=[
            {"id": 1, "created_at": parse_timestamp("2022-08-07 12:00")},
            {"id": 2, "created_at": parse_timestamp("2022-08-18")},
        ],
        coupons=COUPONS,
        coupon_transactions=UNLOCKS,
        app_activity=[
            {
                "user_id": 1,
                "kind": "notification_click",
                "created_at": parse_timestamp("2022-08-20"),
            }
        ],
    )
    columns = [
        "customerId",
        "customerLifetime",
        "couponUsedCount",
        "couponExpired",
        "notificationClicked",
    ]
    assert collect_sorted_rows(
        point_in_time_features(spark, source).select(columns)
    ) == [(1, 10, None, None, None)]


def test_activity_features_require_profile_and_activity_and_replace_infinity_with_null(
    spark, tables
):
    source = tables(
        customer_users=[{"id": 1}, {"id": 3, "is_active": 0}, {"id": 4}, {"id": 5}],
        app_activity=[
            {"user_id": customer_id, "kind": "notification_click"}
            for customer_id in (2, 3)
        ],
        ledger_entries=[
            {"customer_id": 4, "ledger": "gems", "entry_type": 2, "debit_type": 2}
        ],
        retailers=[make_store(1)],
        customer_scans=[
            make_scan(scan_id, 5, "2022-08-01", total="1.5e308") for scan_id in (1, 2)
        ],
    )
    features_df = activity_features(spark, source)
    rows = index_by_key(features_df)
    assert len(features_df.columns) == 56
    assert sorted(rows) == [3, 4, 5]
    assert rows[3].notificationClicked == 1 and all(
        rows[3][name] is None for name in SCAN_FEATURES
    )
    assert set(rows[4]) == {4, None}
    assert (rows[5].scanCount, rows[5].totalScanAmount) == (2, None)


def test_strict_mode_accepts_valid_sources(spark, tables):
    source = tables(categories=CATEGORIES, retailers=STORES, customer_scans=SCANS)
    assert retailer_dimension(spark, source, strict=True).count() == 7
    assert kept_scans(spark, source, strict=True).count() == 13
