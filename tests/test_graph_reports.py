"""Compare graph reports with brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from shoptally.plans.graphs.flows import category_purchase_chance, product_browse_rank
from shoptally.plans.graphs.identity import shopper_identity_groups
from tests import brute_force
from tests.comparing import assert_same_rows, sort_rows, read_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["awkward_shop", "small_sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_browse_rank(spark, data_dir):
    edge_weights = Counter()
    for session in brute_force.group_by_session(
        read_rows(data_dir, "shop_events")
    ).values():
        path = [
            row["product_id"]
            for row in session
            if row["event_type"] == "view" and row["product_id"] is not None
        ]
        edge_weights.update(edge for edge in zip(path, path[1:]) if edge[0] != edge[1])
    assert_same_rows(
        to_sorted_tuples(product_browse_rank(spark, data_dir)),
        sort_rows(brute_force.page_rank(edge_weights, 20).items()),
    )


def test_purchase_probability(spark, data_dir):
    purchase_state, exit_state = object(), object()
    transitions = Counter()
    for session in brute_force.group_by_session(
        read_rows(data_dir, "shop_events")
    ).values():
        path = [
            purchase_state if row["event_type"] == "purchase" else row["category_id"]
            for row in session
            if row["event_type"] == "purchase"
            or (row["event_type"] == "view" and row["category_id"] is not None)
        ]
        path = (
            path[: path.index(purchase_state) + 1]
            if purchase_state in path
            else [*path, exit_state]
        )
        transitions.update(zip(path, path[1:]))

    categories = sorted({source for source, _ in transitions})
    counts = np.array(
        [
            [
                transitions[source, target]
                for target in (*categories, purchase_state, exit_state)
            ]
            for source in categories
        ]
    )
    totals = counts.sum(axis=1)
    probabilities = np.linalg.solve(np.diag(totals) - counts[:, :-2], counts[:, -2])
    result = to_sorted_tuples(category_purchase_chance(spark, data_dir))
    assert [row[:2] for row in result] == list(zip(categories, totals))
    assert np.allclose([row[2] for row in result], probabilities, rtol=1e-9, atol=1e-12)


def test_identity_groups(spark, data_dir):
    def make_edge(row: dict) -> tuple:
        device = ("device", row["device_id"])
        return device, device if row["user_id"] is None else ("user", row["user_id"])

    edges = [
        make_edge(row)
        for row in read_rows(data_dir, "shop_events")
        if row["device_id"] is not None
    ]
    expected = []
    for component in brute_force.components(edges):
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        expected += [
            (device, min(devices), len(devices), len(component) - len(devices))
            for device in devices
        ]
    assert to_sorted_tuples(shopper_identity_groups(spark, data_dir)) == sort_rows(
        expected
    )
