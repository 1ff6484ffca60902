"""Gibbs step that resamples the table count of each dish in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through these counts. Conditional on all other variables,
the probability that ``c`` customers occupy ``t`` tables is proportional to ``S(c, t) * weight ** t``, where the
generalised Stirling number ``S`` sums over all arrangements with that many tables (Teh 2006).
"""

import numpy as np

MAX_EXACT_CUSTOMERS = 1024

_BISECTION_STEPS = 60


def _log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at ``[c - 1, t - 1]`` by recurrence: each customer starts a new table or joins one."""
    log_s = np.full((max_customers, max_customers), -np.inf)
    log_s[0, 0], table_counts = 0, np.arange(1, max_customers + 1)
    for c in range(1, max_customers):
        previous_row, row = log_s[c - 1, :c], log_s[c]
        row[:c] = previous_row + np.log(c - discount * table_counts[:c])
        row[1 : c + 1] = np.logaddexp(row[1 : c + 1], previous_row)
    return log_s


class TableSampler:
    """Samples table counts exactly up to ``MAX_EXACT_CUSTOMERS`` customers, and by asymptotic approximation above."""

    def __init__(self, discount: float):
        self._discount = discount
        self._stirling = _log_stirling(MAX_EXACT_CUSTOMERS, discount).astype(np.float32)

    def draw(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        table_counts = np.ones(len(customer_counts), np.int64)
        weights = np.maximum(weights, 1e-100, dtype=np.float64)
        for width in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
            bucket_idx = np.flatnonzero(
                (customer_counts > width // 2) & (customer_counts <= width)
            )
            logits = self._stirling[customer_counts[bucket_idx] - 1, :width] + np.outer(
                np.log(weights[bucket_idx]), np.arange(width)
            )
            cumulative_mass = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            table_counts[bucket_idx] += (
                cumulative_mass
                < cumulative_mass[:, -1:] * rng.random((len(bucket_idx), 1))
            ).sum(axis=1)
        approx_idx = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
        table_counts[approx_idx] = self.draw_crowded(
            customer_counts[approx_idx], weights[approx_idx], rng
        )
        return table_counts

    def draw_crowded(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample from a binomial matching the mean and variance at the saddle point of the generating function of ``S``."""
        discount = self._discount
        low = np.full(len(customer_counts), -60.0)
        high = np.zeros(len(customer_counts))
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            gap, saddle_point = np.exp(mid), -np.expm1(mid)
            first_table_mean = (1 - discount) * saddle_point / gap
            other_tables_mean = weights * saddle_point * gap ** (discount - 1)
            exceeds_target = first_table_mean + other_tables_mean > customer_counts - 1
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        expected_extra_tables = np.minimum(
            -weights / discount * np.expm1(discount * mid), customer_counts - 1
        )
        customer_variance = (
            other_tables_mean * (1 + first_table_mean) + first_table_mean / gap
        )
        trials = np.clip(
            np.ceil(
                (expected_extra_tables / other_tables_mean) ** 2 * customer_variance
            ),
            np.ceil(expected_extra_tables),
            customer_counts - 1,
        )
        return 1 + rng.binomial(trials.astype(np.int64), expected_extra_tables / trials)
