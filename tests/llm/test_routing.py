"""Tests that two-hop routing bounds fan-out and balances load across relays."""

import math

import numpy as np
import pytest

from lapsewatch.llm.routing import Routing


def test_routes_directly_up_to_max_direct_buckets():
    buckets = np.arange(50)
    assert np.array_equal(
        Routing(50, max_direct=50).first_stops(buckets, sender=7), buckets
    )


@pytest.mark.parametrize("n_buckets", [2, 7, 100, 211, 1000])
def test_two_hop_routing_bounds_fan_out_and_balances_load(n_buckets):
    routing = Routing(n_buckets, max_direct=1)
    buckets = np.arange(n_buckets, dtype=np.uint64)
    first_hops = np.array(
        [routing.first_stops(buckets, sender) for sender in range(n_buckets)]
    )
    max_fan_out = math.ceil(math.sqrt(n_buckets))
    assert (np.diff(first_hops) >= 0).all()
    assert (
        max(len(set(sender_hops)) for sender_hops in first_hops.tolist()) <= max_fan_out
    )
    assert (
        max((first_hops == relay).any(axis=0).sum() for relay in range(n_buckets))
        <= max_fan_out
    )
    relay_loads = np.bincount(first_hops.ravel())
    assert (
        len(relay_loads) == n_buckets and relay_loads.max() <= n_buckets + max_fan_out
    )
