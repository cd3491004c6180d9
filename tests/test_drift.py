"""Test feature drift metrics against a pure-Python reference implementation."""

import math
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    assert_scalable_plan,
    index_by_key,
    every_step_distributed,
    create_df,
)
from tillroll.features.activity import point_in_time_features
from tillroll.quality.drift import feature_drift, measure_drift


def reference_drift(baseline, current):
    sorted_baseline = sorted(value for value in baseline if value is not None)
    bin_edges = [
        sorted_baseline[math.ceil(decile * len(sorted_baseline) / 10) - 1]
        for decile in range(1, 10)
        if sorted_baseline
    ]

    def get_bin_proportions(values):
        bin_counts = Counter(
            None if value is None else sum(value - edge > 1e-6 for edge in bin_edges)
            for value in values
        )
        return [
            max(bin_counts[bin_index] / len(values), 1e-4)
            for bin_index in (None, *range(10))
        ]

    def mean(values):
        return sum(values) / len(values) if values else None

    psi = (
        sum(
            (q - p) * math.log(q / p)
            for p, q in zip(get_bin_proportions(baseline), get_bin_proportions(current))
        )
        if baseline and current
        else None
    )
    null_rates = [
        mean([value is None for value in snapshot]) for snapshot in (baseline, current)
    ]
    means = [
        mean([value for value in snapshot if value is not None])
        for snapshot in (baseline, current)
    ]
    return (*null_rates, *means, psi, None if psi is None else psi > 0.1)


def test_drift_matches_reference_for_all_numeric_features(spark, any_source):
    with every_step_distributed():
        drift_df = feature_drift(spark, any_source)
    assert_scalable_plan(drift_df)
    snapshots = [
        point_in_time_features(spark, any_source, date(year, 8, 17)).toArrow()
        for year in (2021, 2022)
    ]
    drift_by_feature = index_by_key(drift_df, "feature")
    assert len(drift_by_feature) == 36
    for feature, row in drift_by_feature.items():
        assert row[1:] == pytest.approx(
            reference_drift(*(snapshot[feature].to_pylist() for snapshot in snapshots))
        )


def test_detects_null_rate_shift_and_ignores_floating_point_noise(spark):
    baseline_df = create_df(
        spark, [(1.0, 1.0, None)] * 4, "steady double, lost double, unknown double"
    )
    current_df = create_df(
        spark,
        [(1 + 1e-9, 1.0, None), (1.0, None, None)],
        "steady double, lost double, unknown double",
    )
    drift_by_feature = index_by_key(
        measure_drift(baseline_df, current_df, baseline_df.columns), "feature"
    )
    assert drift_by_feature["steady"].psi == drift_by_feature["unknown"].psi == 0
    assert (
        drift_by_feature["lost"].psi
        == pytest.approx(0.5 * math.log(2) + 0.4999 * math.log(5000))
        and drift_by_feature["lost"].drifted
    )
