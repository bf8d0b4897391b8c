"""Blocked Gibbs step for a Pitman-Yor Chinese restaurant process, reseating all customers of a dish at once.

The seatings of ``c`` customers at ``t`` tables have total weight ``S(c, t)``, a generalized Stirling number
parameterized by the discount. Conditional on the rest of the model, each table multiplies this by a per-dish factor,
``table_weight``. Predictions depend on a seating only through ``t``, so only ``t`` is sampled and stored (Teh 2006,
appendix C; Gasthaus and Teh 2010). A dish with a billion customers then costs no more than one with a thousand.
"""

import numpy as np

MAX_EXACT_CUSTOMERS = 512
_CHUNK_WEIGHTS = 1 << 17
_BISECTION_STEPS = 60
# At this many trials per success a binomial is effectively Poisson; more would lose its probability to rounding.
_POISSON_APPROX_THRESHOLD = 1e4


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` at ``[c, t]``, where ``S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t)``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0.0)
    for c in range(1, max_customers):
        log_join_weight = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], log_join_weight)
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    log_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count ``t`` with probability proportional to ``S(customers, t) * table_weight ** t``.

    Sampling is exact up to :data:`MAX_EXACT_CUSTOMERS`. Above that, it matches the mean and variance of the
    saddle-point approximation, whose error does not grow with the customer count.
    """
    tables = np.minimum(customers, 1)
    log_s = log_stirling(
        min(MAX_EXACT_CUSTOMERS, int(customers.max(initial=1))), discount
    )
    for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        bucket_max = min(1 << power, len(log_s) - 1)
        dish_idx = np.flatnonzero(
            (1 << (power - 1) < customers) & (customers <= bucket_max)
        )
        for chunk in np.array_split(
            dish_idx, len(dish_idx) * bucket_max // _CHUNK_WEIGHTS + 1
        ):
            log_weights = (
                log_s[customers[chunk], 1 : bucket_max + 1].T
                + np.arange(1, bucket_max + 1)[:, None] * log_table_weight[chunk]
            )
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            tables[chunk] += (
                cum_weights < cum_weights[-1] * rng.random(len(chunk))
            ).sum(axis=0)
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] = _sample_table_counts_approx(
        customers[approx_idx], log_table_weight[approx_idx], discount, rng
    )
    return tables


def _sample_table_counts_approx(
    customers: np.ndarray,
    log_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    The weights have the generating function ``exp(table_weight * (1 - (1 - z) ** discount) / discount)``. Its saddle
    point is the ``z`` at which ``table_weight * z * (1 - z) ** (discount - 1)`` equals the customer count.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 600.0)
    for _ in range(_BISECTION_STEPS):
        log_odds = (low + high) / 2
        is_below_target = log_table_weight + log_odds - discount * np.logaddexp(
            0, log_odds
        ) < np.log(customers)
        low = np.where(is_below_target, log_odds, low)
        high = np.where(is_below_target, high, log_odds)
    mean = (
        np.exp(log_table_weight)
        * -np.expm1(-discount * np.logaddexp(0, low))
        / discount
    )
    variance_reduction = customers / (1 + (1 - discount) * np.exp(low))
    # Model the number of additional tables as a binomial with this mean and variance ``mean - variance_reduction``.
    num_trials = np.maximum(
        np.ceil(
            mean * np.minimum(mean / variance_reduction, _POISSON_APPROX_THRESHOLD)
        ),
        1,
    )
    return np.minimum(
        1 + rng.binomial(num_trials.astype(np.int64), np.minimum(mean / num_trials, 1)),
        customers,
    )
