"""Edge-case tests for the business rules, with expected results computed by hand, independently of the SQL definitions."""

from datetime import date

import pytest

from tests.support import parse_timestamp, collect_sorted_rows, make_scan, make_store
from tillroll.catalogue import REPORTS
from tillroll.plans.timeline import publish_customer_timeline


@pytest.fixture
def report(spark, tables):
    """Return a function that runs a report on the given rows. Retailers default to stores 1 to 3."""
    default_stores = [
        make_store(1, "Alder"),
        make_store(2, "Birch"),
        make_store(3, "Cedar"),
    ]
    return lambda name, **rows_by_table: collect_sorted_rows(
        REPORTS[name](spark, tables(**{"retailers": default_stores, **rows_by_table}))
    )


def scans(*rows):
    """Build scans with IDs from 1 from (customer, time, response, total, retailer, mall) tuples.

    Only the first two fields are required.
    """
    return [make_scan(scan_id, *row) for scan_id, row in enumerate(rows, start=1)]


def make_offers(*end_dates):
    return [
        {"id": offer_id, "categorization": 1, "end_date": end_date}
        for offer_id, end_date in enumerate(end_dates, start=1)
    ]


def make_unlocks(offer_type, *rows):
    """Build unlocks with IDs from 1 from (customer, offer, unlock time, redemption time) tuples."""
    columns = [
        "id",
        "customer_id",
        f"{offer_type}_id",
        "created_at",
        f"{offer_type}_redeem_date_time",
    ]
    rows_with_ids = (
        (
            unlock_id,
            *row[:2],
            parse_timestamp(row[2]),
            row[3] and parse_timestamp(row[3]),
        )
        for unlock_id, row in enumerate(rows, start=1)
    )
    return [dict(zip(columns, row)) for row in rows_with_ids]


def make_referral(customer_id, referred_id, created_at="2022-01-01", **overrides):
    credit = {
        "ledger": "points",
        "credit_type": 12,
        "id": 1,
        "entry_value": 10,
        "created_at": parse_timestamp(created_at),
    }
    return {
        **credit,
        "customer_id": customer_id,
        "referred_id": referred_id,
        **overrides,
    }


def test_store_is_counted_once_across_mall_ids(spark, tables):
    rows = [(1, "2022-01-01", 1, "5", "2", mall_id) for mall_id in [None, *range(300)]]
    rows += [(1, "2022-01-02", 1, "5", "1", 7)] * 300 + [
        (2, "2022-01-02", 1, "5", "1", None)
    ]
    source = tables(
        retailers=[make_store(1, "Alder"), make_store(2, "Birch")],
        customer_scans=scans(*rows),
    )
    features_df = REPORTS["scan_features"](spark, source)
    actual_df = features_df.select(
        "customerId",
        "numberMalls",
        "totalRetailers",
        "preferredretailer1",
        "preferredretailer2",
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 300, 2, "Birch", "Alder"),
        (2, 0, 1, "Alder", None),
    ]


def test_reward_ending_today_is_expired_and_late_redemption_counts(report):
    rows = [
        (1, 1, "2022-08-17 23:59:59", None),
        (1, 2, "2022-08-01", None),
        (1, 3, "2022-08-01", None),
    ]
    rows += [
        (2, 1, "2022-08-01", "2022-12-24"),
        (3, 1, "2022-08-18", None),
        (4, 9, "2022-08-01", None),
    ]
    rewards = make_offers(date(2022, 9, 1), date(2022, 9, 2), None)
    actual = report(
        "reward_features",
        rewards=rewards,
        reward_transactions=make_unlocks("reward", *rows),
    )
    assert actual == [(1, 3, None, 1), (2, 1, 1, None)]


def test_reminders_cover_offers_expiring_in_1_to_14_days(report):
    rows = [
        (customer_id, offer_id, "2022-08-01", None)
        for customer_id in (1, 2)
        for offer_id in range(5)
    ]
    actual = report(
        "expiring_offer_audience",
        customer_users=[{"id": 1, "is_active": 1}, {"id": 2, "is_active": 0}],
        coupons=make_offers(*(date(2022, 9, day) for day in (1, 2, 15, 16))),
        coupon_transactions=make_unlocks("coupon", *rows),
    )
    assert actual == [
        (1, "coupon", 2, 1, date(2022, 9, 2), 1, None),
        (1, "coupon", 3, 1, date(2022, 9, 15), 14, None),
    ]


def test_transfers_and_news_feed_count_non_null_ids_and_clicks_count_rows(report):
    rows = [
        (1, "transfer", 7),
        (1, "transfer", 7),
        (1, "news_feed", None),
        (2, "notification_click", None),
    ]
    rows += [(2, "news_feed", 1), (3, "Transfer", 1), (None, "transfer", 1)]
    actual = report(
        "engagement_features",
        app_activity=[dict(zip(["user_id", "kind", "id"], row)) for row in rows],
    )
    assert actual == [(1, None, 2, 0), (2, 1, None, 1)]


def test_referrals_count_credits_not_distinct_customers(report):
    rows = [
        make_referral(1, 5),
        make_referral(1, 5, "2023-01-01"),
        make_referral(2, 6, id=None),
        make_referral(3, 7, ledger="gems"),
    ]
    assert report("referral_features", ledger_entries=rows) == [(1, 2), (2, 0)]


def test_each_referral_credit_has_exactly_one_classification(report):
    rows = [
        make_referral(1, 5),
        make_referral(1, 5),
        make_referral(2, 5, entry_value=7),
        make_referral(5, 5, "2020-01-01"),
    ]
    rows += [
        make_referral(2, 6),
        make_referral(2, None),
        make_referral(2, 7, "2022-08-18"),
    ]
    purchases = scans((5, "2022-02-01"), (5, "2022-02-02"), (6, "2022-02-01", 2))
    assert report(
        "referral_credit_audit", ledger_entries=rows, customer_scans=purchases
    ) == [
        (1, 2, 0, 0, 1, 0, 0, 1, 10, 20),
        (2, 3, 1, 0, 0, 1, 1, 0, 7, 0),
        (5, 1, 0, 1, 0, 0, 0, 0, 10, 0),
    ]


def test_mean_intervals_round_half_to_even_and_require_three_visits(report):
    days_by_customer = {1: (1, 3, 6), 2: (1, 4, 8), 3: (1, 2)}
    rows = [
        (customer_id, f"2022-08-0{day}")
        for customer_id, visit_days in days_by_customer.items()
        for day in visit_days
    ]
    rows += [(4, "2022-08-01"), (4, "2022-08-02", 2), (4, "2022-08-03", 4)]
    actual = report("repeat_visitor_intervals", customer_scans=scans(*rows))
    assert actual == [(1, 3, 3, 2), (2, 3, 3, 4), (4, 3, 1, None)]


def test_gaps_are_calendar_days_between_accepted_scans(report):
    timestamps = ["2022-08-01 23:59", "2022-08-02 00:01", "2022-08-02 00:01"]
    rows = scans(
        *((1, timestamp) for timestamp in timestamps),
        (1, "2022-08-05", 2),
        (1, "2022-08-09"),
    )
    gaps = [
        (row[0], row[3]) for row in report("accepted_scan_gaps", customer_scans=rows)
    ]
    assert gaps == [(1, 0), (2, 1), (3, 0), (5, 7)]


def test_regularity_requires_half_a_month_and_can_exceed_100(report):
    rows = scans(
        (1, "2022-01-31"), (1, "2022-02-15"), (2, "2022-01-31"), (2, "2022-02-16", 2)
    )
    assert report("shopping_regularity", customer_scans=rows) == [
        (1, 2, 0, None),
        (2, 2, 1, 200),
    ]


def test_peak_window_excludes_scan_exactly_one_hour_earlier(report):
    rows = scans(
        (1, "2022-08-01 23:30"),
        (1, "2022-08-02 00:30"),
        (2, "2022-08-01 23:30:01"),
        (2, "2022-08-02 00:30"),
    )
    actual = report("scan_velocity", customer_scans=rows)
    assert actual == [
        (1, 1, parse_timestamp("2022-08-01 23:30"), 1),
        (2, 2, parse_timestamp("2022-08-02 00:30"), 1),
    ]


def test_attribution_window_includes_purchase_exactly_one_day_after_redemption(report):
    redemptions = make_unlocks(
        "coupon",
        *(
            (customer_id, 1, "2022-07-01", "2022-08-01 12:00")
            for customer_id in (1, 2, 3)
        ),
    )
    rows = [
        (1, "2022-08-02 12:00"),
        (2, "2022-08-02 12:00:00.000001"),
        *[(3, "2022-08-01 12:00")] * 2,
    ]
    rows_by_table = {
        "coupons": make_offers(None),
        "coupon_transactions": redemptions,
        "customer_scans": scans(*rows),
    }
    assert [
        row[4] for row in report("redemption_scan_attribution", **rows_by_table)
    ] == [1, None, 3]


def test_leaderboard_breaks_ties_by_id_and_takes_previous_rank_from_prior_month_only(
    report,
):
    rows = [
        (1, "2022-06-01", 1, "5", "2"),
        (1, "2022-06-02", 1, "5", "1"),
        (1, "2022-07-01", 1, "8", "2"),
    ]
    actual = report(
        "retailer_leaderboard",
        customer_scans=scans(*rows, (1, "2022-08-01", 1, "0", "1")),
    )
    assert [row[2:] for row in actual] == [
        (1, 1, "Alder", 5, 0.5, None),
        (2, 2, "Birch", 5, 0.5, None),
        (1, 2, "Birch", 8, 1, 2),
        (1, 1, "Alder", 0, None, None),
    ]


def test_tied_customers_get_equal_rfm_scores(report):
    rows = scans(
        (1, "2022-08-17"),
        (2, "2022-08-17"),
        (3, "2022-08-07", 1, "5"),
        (4, "2022-08-16", 1, "50"),
    )
    scores = [row[4:] for row in report("rfm_scores", customer_scans=rows)]
    assert scores == [(3, 1, 2), (3, 1, 2), (1, 1, 1), (2, 1, 4)]


def test_mall_ties_break_lexicographically_without_extra_rows(report):
    rows = scans(
        *(
            (1, "2022-08-01", 1, "10", "1", mall_id)
            for mall_id in (9, 9, 2, 10, 3, None)
        )
    )
    mall_ranks = [
        row[2:]
        for row in report("ranked_preferences", customer_scans=rows)
        if row[1] == "mall"
    ]
    assert mall_ranks == [(1, "9", 2), (2, "10", 1), (3, "2", 1)]


def test_fourth_visit_clears_risk_flag(report):
    rows = scans((1, "2022-08-01"), *((1, f"2022-08-0{day}", 4) for day in (2, 3, 4)))
    first_day, second_day, _, fourth_day = (date(2022, 8, day) for day in range(1, 5))
    expected_periods = [
        (1, first_day, second_day, 0),
        (1, second_day, fourth_day, 1),
        (1, fourth_day, None, 0),
    ]
    assert report("risk_flag_history", customer_scans=rows) == expected_periods


def test_timeline_orders_simultaneous_and_duplicate_events(spark, tables):
    noon = parse_timestamp("2022-08-01 12:00")
    redeemed_at = parse_timestamp("2022-06-30")
    source = tables(
        coupons=make_offers(None),
        coupon_transactions=make_unlocks(
            "coupon", (1, 1, "2022-08-01 12:00", "2022-06-30")
        ),
        app_activity=[
            {"user_id": 1, "kind": "transfer", "id": event_id, "created_at": noon}
            for event_id in (4, None, 4)
        ],
    )
    assert [
        row[1:] for row in collect_sorted_rows(publish_customer_timeline(spark, source))
    ] == [
        (1, redeemed_at, "coupon_redeem", 1, None, None),
        (2, noon, "coupon_unlock", 1, None, redeemed_at),
        (3, noon, "transfer", None, None, noon),
        (4, noon, "transfer", 4, None, noon),
        (5, noon, "transfer", 4, None, noon),
    ]
