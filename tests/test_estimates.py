"""Test estimates and approximate searches against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import exact_page_rank, query_rows, collect_sorted_rows, make_store
from tillroll.analytics.brands import lookalike_customers
from tillroll.analytics.malls import retailer_flow_rank


@pytest.fixture(params=["large_sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def is_within_margin(estimate, exact, margin):
    return abs(estimate - exact) <= max(2, margin)


def test_lookalikes_have_exact_jaccard_similarity_and_are_near_optimal(spark, source):
    query = """SELECT customerId, list(DISTINCT retailerId) AS stores FROM store_purchases
                   GROUP BY ALL HAVING len(stores) >= 3"""
    stores_by_customer = {
        customer: set(store_ids) for customer, store_ids in query_rows(query, source)
    }
    inverted_index = defaultdict(list)
    set_sizes = np.array([len(stores) for stores in stores_by_customer.values()])
    for customer_index, stores in enumerate(stores_by_customer.values()):
        for store in stores:
            inverted_index[store].append(customer_index)
    optimal_total = 0
    for customer_index, stores in enumerate(stores_by_customer.values()):
        intersection_sizes = np.bincount(
            np.concatenate([inverted_index[store] for store in stores]),
            minlength=len(stores_by_customer),
        )
        similarity = np.delete(
            intersection_sizes / (set_sizes + len(stores) - intersection_sizes),
            customer_index,
        )
        optimal_total += np.sort(similarity[similarity >= 0.25])[-5:].sum()

    actual = collect_sorted_rows(lookalike_customers(spark, source))
    assert max(Counter(customer for customer, _, _ in actual).values()) <= 5
    assert len({row[:2] for row in actual}) == len(actual)
    for customer, lookalike, similarity in actual:
        assert customer != lookalike
        assert (
            0.25
            <= similarity
            == len(stores_by_customer[customer] & stores_by_customer[lookalike])
            / len(stores_by_customer[customer] | stores_by_customer[lookalike])
        )
    assert sum(similarity for _, _, similarity in actual) >= 0.95 * optimal_total


def test_retailer_flow_rank(spark, source):
    edges = query_rows(
        """SELECT origin, retailerId, count(*) FROM (
               SELECT retailerId,
                      lag(retailerId) OVER (PARTITION BY customerId, createdAt::DATE ORDER BY createdAt, id)
                          AS origin
               FROM store_purchases
           ) WHERE origin <> retailerId GROUP BY ALL""",
        source,
    )
    inbound_counts = Counter()
    outbound_counts = Counter()
    for origin, destination, count in edges:
        outbound_counts[origin] += count
        inbound_counts[destination] += count
    actual = collect_sorted_rows(retailer_flow_rank(spark, source))
    assert all(
        (inbound, outbound) == (inbound_counts[store], outbound_counts[store])
        for store, inbound, outbound, _ in actual
    )
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        exact_page_rank(edges), rel=1e-7, abs=0
    )
