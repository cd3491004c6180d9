"""Tests for the pseudonymised partner extract and the closed-account purge. All secrets are dummy values."""

import hmac
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    parse_timestamp,
    index_by_key,
    get_parquet_mtimes,
    collect_sorted_rows,
    run_sql,
    make_scan,
    settings,
)
from tillroll.cli import main
from tillroll.definitions import load_definition
from tillroll.plans.privacy import pseudonymised_partner_extract, purge_closed_accounts

TEST_SECRET = "made-up secret"


def pseudonym(customer):
    return hmac.new(TEST_SECRET.encode(), str(customer).encode(), "sha256").hexdigest()


def test_extract_matches_stepwise_k_anonymity_suppression(spark, any_source, tmp_path):
    extract_df = pseudonymised_partner_extract(
        spark, any_source, tmp_path, secret=TEST_SECRET
    )
    remaining, expected = (
        run_sql(load_definition("activity_features"), any_source).to_pylist(),
        {},
    )

    def suppress_identifiers(row, num_suppressed):
        quasi_identifiers = (
            row["preferredMallId"],
            row["dob"] and row["dob"].year // 10 * 10,
            row["gender"],
        )
        return (None,) * num_suppressed + quasi_identifiers[num_suppressed:]

    for num_suppressed in range(4):
        group_sizes = Counter(
            suppress_identifiers(row, num_suppressed) for row in remaining
        )
        for row in (
            row
            for row in remaining
            if group_sizes[suppress_identifiers(row, num_suppressed)] >= 10
        ):
            expected[pseudonym(row["customerId"])] = (
                num_suppressed,
                *suppress_identifiers(row, num_suppressed),
                *map(row.get, extract_df.columns[5:]),
            )
        remaining = [
            row
            for row in remaining
            if group_sizes[suppress_identifiers(row, num_suppressed)] < 10
        ]
    actual = index_by_key(extract_df, "pseudonym")
    assert actual.keys() == expected.keys() and len(extract_df.columns) == 46
    assert all(actual[key][1:] == pytest.approx(row) for key, row in expected.items())
    assert collect_sorted_rows(pq.read_table(tmp_path / "partnerExtractSummary")) == [
        (len(expected), len(remaining))
    ]


def test_publishing_extract_requires_secret(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="needs a secret"):
        pseudonymised_partner_extract(spark, awkward, tmp_path)
    (tmp_path / "secret").write_text(f"{TEST_SECRET}\n")
    path_args = [
        "--source",
        awkward,
        "--target",
        str(tmp_path),
        "--secret-file",
        str(tmp_path / "secret"),
    ]
    assert main(["partner-extract", *path_args, "--cutoff", "2022-08-17"]) == 0
    assert set(
        pq.read_table(tmp_path / "partnerExtract")["pseudonym"].to_pylist()
    ) & set(map(pseudonym, range(40)))


def test_purge_erases_only_closed_accounts_past_retention_and_is_idempotent(
    spark, tables, tmp_path
):
    past_retention = parse_timestamp("2021-08-31 23:59:59.999999")
    within_retention = parse_timestamp("2021-09-01")
    source = tables(
        customer_users=[
            {"id": 1, "is_active": 0, "created_at": past_retention},
            {"id": 2, "is_active": 0, "last_login": within_retention},
            {"id": 3, "is_active": 0},
            {"id": 4, "is_active": None},
        ],
        customer_scans=[
            make_scan(1, 1, "2021-08-31", received_at=within_retention),
            make_scan(2, 5, "2020-01-01"),
        ],
        customer_fcm=[{"customer_id": 1}, {"customer_id": None}],
        coupon_transactions=[
            {
                "id": 1,
                "customer_id": 3,
                "created_at": past_retention,
                "coupon_redeem_date_time": within_retention,
            }
        ],
        ledger_entries=[
            {
                "customer_id": 4,
                "ledger": "points",
                "created_at": within_retention,
                "referred_id": 1,
            }
        ]
        * 2,
    )
    scans = pq.read_table(f"{source}/customer_scans.parquet").append_column(
        "note", pa.array(["a", "b"])
    )
    pq.write_table(scans, f"{source}/customer_scans.parquet")
    source_mtimes = get_parquet_mtimes(source)

    def read_output(table, *columns):
        return collect_sorted_rows(
            pq.read_table(tmp_path / f"{table}.parquet", columns=list(columns))
        )

    with settings(spark, NO_BROADCAST_CONF):
        report_df = purge_closed_accounts(spark, source, tmp_path)
    assert ("ledger_entries", "referred_id", 2, 1, 2, 2, 0) in collect_sorted_rows(
        report_df
    )
    assert read_output("customer_users", "id") == [(2,), (3,), (4,)] and read_output(
        "customer_fcm", "customer_id"
    ) == [(None,)]
    assert read_output("customer_scans", "id", "customer_id", "note") == [
        (1, None, "a"),
        (2, 5, "b"),
    ]
    assert pq.read_table(tmp_path / "customer_scans.parquet").schema.equals(
        scans.schema
    )
    assert purge_closed_accounts(spark, tmp_path).where("erasedRows > 0").count() == 0
    with pytest.raises(ValueError, match="must not replace the sources"):
        purge_closed_accounts(spark, source, f"file://{source}/")
    assert get_parquet_mtimes(source) == source_mtimes
