"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Conditional on all other variables, the ``c`` customers of a dish occupy ``t`` tables with probability
proportional to ``S(c, t) * weight ** t``. ``S`` is the generalised Stirling number, which sums over all
seating arrangements with ``t`` tables (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
A single draw therefore resamples the seating of all the dish's customers.
"""

from functools import cache

import numpy as np

MAX_EXACT_CUSTOMERS = 512
_CELLS_PER_BATCH = 2**17
_BISECTION_STEPS = 40


@cache
def log_stirling(discount: float, most: int = MAX_EXACT_CUSTOMERS) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)``, indexed by ``[c, t]``, for up to ``most`` customers."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(most):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1:] = log_s[c, :-1]
        log_s[c + 1, 1 : c + 1] = np.logaddexp(
            log_s[c + 1, 1 : c + 1], existing_table_term
        )
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish.

    Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Above that, the mean and variance come from a
    saddle-point approximation. The mean is always accurate to a fraction of a standard deviation. The variance
    is underestimated in the narrow range of weights where one table begins to hold most customers.
    """
    weights = np.maximum(weights, np.finfo(float).tiny)
    table_counts = np.minimum(customer_counts, 1)
    for exponent in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        max_customers = 2**exponent
        dishes = np.flatnonzero(
            (customer_counts > max_customers // 2) & (customer_counts <= max_customers)
        )
        for start in range(0, len(dishes), _CELLS_PER_BATCH // max_customers):
            batch = dishes[start : start + _CELLS_PER_BATCH // max_customers]
            logits = log_stirling(discount)[
                customer_counts[batch], 1 : max_customers + 1
            ].T.copy()
            logits += np.outer(np.arange(max_customers), np.log(weights[batch]))
            cumulative = np.exp(np.maximum(logits - logits.max(axis=0), -100)).cumsum(
                axis=0
            )
            table_counts[batch] += (
                cumulative < rng.random(len(batch)) * cumulative[-1]
            ).sum(axis=0)
    approx_dishes = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    if len(approx_dishes):
        mean, variance = _estimate_extra_table_moments(
            customer_counts[approx_dishes], weights[approx_dishes], discount
        )
        trials = np.clip(
            np.ceil(mean / np.maximum(1 - variance / mean, 1e-9)),
            1,
            customer_counts[approx_dishes] - 1,
        )
        table_counts[approx_dishes] += rng.binomial(
            trials.astype(np.int64), np.minimum(mean / trials, 1)
        )
    return table_counts


def _estimate_extra_table_moments(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table count, excluding the first customer's table.

    The extra tables form a Poisson process over table sizes. The process is tilted until its expected
    customer count matches the observed count, and then conditioned on that count.
    """
    low = np.full(len(customer_counts), -50.0)
    high = np.full(len(customer_counts), 50.0)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        tilt = np.exp(mid)
        extra_table_customers = weights * tilt * (1 + tilt) ** -discount
        exceeds_target = (
            1 - discount
        ) * tilt + extra_table_customers > customer_counts - 1
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = weights / discount * -np.expm1(-discount * np.log1p(tilt))
    customer_variance = extra_table_customers * (1 + (1 - discount) * tilt) + (
        1 - discount
    ) * tilt * (1 + tilt)
    return mean, np.maximum(mean - extra_table_customers**2 / customer_variance, 0)
