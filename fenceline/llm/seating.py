"""Vectorized Gibbs sampling steps for the Pitman-Yor Chinese restaurant process (Teh, 2006).

In the standard terminology, a restaurant is a context, a dish is a word in that context, and a
customer is one occurrence of that word.

Predictions depend on a seating arrangement only through each dish's table count. With discount d
and strength s, the arrangements of a dish's c customers at t tables have total weight S(c, t) p^t,
where S is a generalized Stirling number and p is the dish's probability in the parent distribution.
A restaurant with T tables in total contributes the factor d^T Gamma(s/d + T). This is the T-th
moment of an auxiliary gamma variable, the *rate*. Given the rate, all dishes are conditionally
independent and can be resampled in parallel on any worker.
"""

from functools import lru_cache
from math import lgamma

import numpy as np

MAX_EXACT_CUSTOMERS = 256
STRENGTH_GRID = np.geomspace(0.1, 10_000, 51)

_BISECTION_STEPS = 50


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return the leave-one-out discount estimate (Ney, Essen and Kneser, 1994), clipped away from 0 and 1."""
    return float(
        np.clip(
            (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2), 0.1, 0.9
        )
    )


def sample_rates(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary rate given its total table count."""
    return discount * rng.gamma(strength / discount + table_counts)


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count t for each dish with c customers, with probability proportional to S(c, t) rate^t.

    Sampling is exact up to `MAX_EXACT_CUSTOMERS`. Above that, it matches the mean and variance of
    the distribution's saddle-point limit, so the cost per dish does not grow with its customer count.
    """
    log_rates = np.log(np.maximum(rates, 1e-300))
    table_counts = np.ones(len(customer_counts), np.int64)
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices], kind="stable")
    ]
    unique_counts, group_starts = np.unique(
        customer_counts[exact_indices], return_index=True
    )
    for count, indices in zip(
        unique_counts, np.split(exact_indices, group_starts[1:]), strict=False
    ):
        log_weights = (
            _log_stirling(discount)[count, 1 : count + 1]
            + np.arange(count) * log_rates[indices, None]
        )
        table_counts[indices] = 1 + sample_categorical(log_weights, rng)
    use_approx = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = _sample_approx_table_counts(
        customer_counts[use_approx], log_rates[use_approx], discount, rng
    )
    return table_counts


def sample_categorical(log_weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample one column index per row, with probability proportional to `exp(log_weights)`."""
    cumulative = np.exp(log_weights - log_weights.max(axis=1, keepdims=True)).cumsum(
        axis=1
    )
    return (cumulative < rng.random((len(cumulative), 1)) * cumulative[:, -1:]).sum(
        axis=1
    )


def compute_strength_log_likelihoods(
    customer_counts: np.ndarray, table_counts: np.ndarray, discount: float
) -> list[float]:
    """Return the log likelihood of the per-restaurant totals for each value in `STRENGTH_GRID`, up to a constant."""
    return (
        _sum_log_rising_factorials(STRENGTH_GRID / discount, table_counts)
        - _sum_log_rising_factorials(STRENGTH_GRID, customer_counts)
    ).tolist()


def _sum_log_rising_factorials(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each x in `starts`, sum log((x + 1)(x + 2)...(x + n - 1)) over all n in `counts`."""
    unique_counts, frequencies = np.unique(counts, return_counts=True)
    log_gamma = np.vectorize(lgamma, otypes=[float])
    return (
        log_gamma(starts[:, None] + unique_counts) - log_gamma(starts[:, None] + 1)
    ) @ frequencies


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - discount * t) S(c, t)."""
    log_s = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for c in range(1, MAX_EXACT_CUSTOMERS):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], existing_table_term)
    return log_s


def _sample_approx_table_counts(
    customer_counts: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    # Solve rate * z * (1 - z)^(discount - 1) = customer_counts for the saddle point z by bisection on its log odds.
    low = np.full(len(customer_counts), -100.0)
    high = np.full(len(customer_counts), 300.0)
    for _ in range(_BISECTION_STEPS):
        log_odds = (low + high) / 2
        is_too_high = log_rates + log_odds - discount * np.logaddexp(
            0, log_odds
        ) > np.log(customer_counts)
        low = np.where(is_too_high, low, log_odds)
        high = np.where(is_too_high, log_odds, high)
    mean = -np.exp(log_rates) * np.expm1(-discount * np.logaddexp(0, low)) / discount
    # At low rates the count is 1 + Poisson. The offset and variance both vanish as it approaches the customer count.
    dispersion = np.maximum(
        0, 1 - customer_counts / (mean * (1 + (1 - discount) * np.exp(low)))
    )
    table_counts = mean + dispersion + np.sqrt(dispersion) * (rng.poisson(mean) - mean)
    return np.clip(
        np.floor(table_counts + rng.random(len(mean))), 1, customer_counts
    ).astype(np.int64)
