"""Table count sampling for the Pitman-Yor Chinese restaurant process.

Customers are exchangeable, so only the number of tables serving each dish matters. Conditional on
the rest of the model, ``c`` customers occupy ``t`` tables with probability proportional to
``S(c, t) * rate ** t``. ``S`` is the generalised Stirling number, the total weight of all such
seating arrangements, and ``rate`` is the dish's probability under the parent distribution times a
per-restaurant auxiliary variable. Given that variable, a restaurant's dishes are conditionally
independent and can be resampled in separate tasks.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lapsewatch.llm.parcels import bucket_slices

# Sampling is exact up to this many customers; larger counts use an asymptotic approximation.
MAX_EXACT_CUSTOMERS = 256

_WEIGHTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def new_table_weight(self, tables: np.ndarray) -> np.ndarray:
        """Return the weight of backing off to the parent, given each restaurant's table count."""
        return self.strength + self.discount * tables

    def draw_appetite(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, whose mean is ``new_table_weight``."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and rate."""
        tables = np.minimum(customers, 1)
        rates = np.maximum(rates, 1e-100, dtype=float)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        exact_idx = exact_idx[np.argsort(customers[exact_idx], kind="stable")]
        for count, group_slice in bucket_slices(customers[exact_idx]):
            n_batches = (
                1 + (group_slice.stop - group_slice.start) * count // _WEIGHTS_PER_BATCH
            )
            for batch_idx in np.array_split(exact_idx[group_slice], n_batches):
                tables[batch_idx] = self._draw_exactly(count, rates[batch_idx], rng)
        is_large = customers > MAX_EXACT_CUSTOMERS
        tables[is_large] += self._draw_in_the_limit(
            customers[is_large] - 1, rates[is_large], rng
        )
        return tables

    def _draw_exactly(
        self, customers: int, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        table_counts = np.arange(1, customers + 1)
        log_weights = log_stirling(self.discount)[customers, table_counts, None]
        log_weights = log_weights + table_counts[:, None] * np.log(rates)
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        return 1 + (cum_weights < rng.random(len(rates)) * cum_weights[-1]).sum(axis=0)

    def _draw_in_the_limit(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample tables beyond the first from a binomial with the saddle-point mean and variance.

        The generating function of the weights is ``exp(rate * (1 - (1 - z) ** d) / d)``, and its
        saddle point solves ``customers = rate * z * (1 - z) ** (d - 1)``. Newton's method solves
        for the log-odds of ``z``, in which that equation is concave.
        """
        d = self.discount
        target = np.log(customers / rates)
        log_odds = target
        for _ in range(20):
            log1m_z = -np.logaddexp(0, log_odds)
            log_odds = log_odds - (log_odds + d * log1m_z - target) / (
                1 - d * np.exp(log_odds + log1m_z)
            )
        one_minus_z = np.exp(log1m_z)
        mean = -rates * np.expm1(d * log1m_z) / d
        success_prob = (
            customers * one_minus_z / (1 - d + d * one_minus_z) / mean
        ).clip(1e-6, 1)
        n_trials = np.maximum(np.round(mean / success_prob), np.ceil(mean)).astype(
            np.int64
        )
        return np.minimum(rng.binomial(n_trials, mean / n_trials), customers)


@lru_cache
def log_stirling(discount: float, most: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Tabulate the log generalised Stirling numbers ``log S(c, t)`` for up to ``most`` customers.

    Each new customer either opens a table or joins one with weight ``c - discount * t``.
    """
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0
    for customers in range(1, most):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, tables] = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, 1:] = np.logaddexp(
            log_s[customers + 1, 1:], log_s[customers, :-1]
        )
    return log_s
