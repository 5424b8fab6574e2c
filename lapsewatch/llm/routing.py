"""Two-hop shuffle routing that keeps payloads large when there are many buckets.

Each sender has a bounded number of records. Sent directly to a million buckets, each record would
be its own payload, and the shuffle would have one block per sender and bucket. Instead, buckets are
split into groups of about ``sqrt(n_buckets)``. A sender builds one payload per group and sends it
to a *relay* bucket in that group, which merges records from many senders and forwards them within
the group. Both hops therefore have a low fan-out. Routing never affects results.
"""

import math
from dataclasses import dataclass

import numpy as np

# Up to this many buckets, a second shuffle costs more than the overhead of small payloads.
MAX_DIRECT_BUCKETS = 4096


@dataclass(frozen=True)
class Routing:
    """Routing for ``n_buckets`` buckets: direct up to ``max_direct``, otherwise two-hop."""

    n_buckets: int
    max_direct: int = MAX_DIRECT_BUCKETS

    @property
    def is_direct(self) -> bool:
        return self.n_buckets <= self.max_direct

    def first_stops(self, buckets: np.ndarray, sender: int) -> np.ndarray:
        """Return the sender's first-hop bucket for each of ``buckets``, preserving sort order."""
        if self.is_direct:
            return buckets
        group_size = math.isqrt(self.n_buckets - 1) + 1
        group_starts = buckets.astype(np.int64) // group_size * group_size
        return group_starts + sender % np.minimum(
            group_size, self.n_buckets - group_starts
        )
