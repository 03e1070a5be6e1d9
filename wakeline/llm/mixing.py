"""Compute sampling rates that match a corpus to target domain weights under soft membership.

Document i has n_i tokens, posteriors p_i and a rate r_i. Projected gradient descent minimises the
squared error between the expected totals, sum(r_i * n_i * p_i), and their targets. Each iteration
is one Spark aggregation and updates every rate by the dot product of p_i and a small vector, so
intermediate rates are never stored: a column expression recomputes them from the posteriors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import temp_column_name, deterministic_uniform
from wakeline.session import materialize

# The default size uses at most this fraction of what the scarcest domain can supply. Using all of
# it would require every document with a nonzero posterior for that domain.
_HEADROOM = 0.95
_RIDGE = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Documents with sampling rates, plus the target and expected token counts per domain."""

    rows: DataFrame
    targets: np.ndarray
    expected: np.ndarray

    def sample(self) -> DataFrame:
        """Return each row repeated ``copies`` times."""
        copy_col = temp_column_name()
        return self.rows.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
        ).drop(copy_col)


def mix_to_weights(
    scored_df: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
    seed: int = 0,
) -> Mixture:
    """Add a sampling ``rate`` from 0 to ``max_rate`` to rows ``(doc_id, n_tokens, posteriors)``.

    ``weights`` has one entry per posterior. ``total_tokens`` defaults to the corpus size, or less
    if a domain has too few tokens. Infeasible targets get a least-squares approximation.
    ``copies`` is the rate after seeded stochastic rounding.

    Rows with equal posteriors get equal rates. Duplicate rows are all counted and also get equal
    ``copies``. The id is only used for the random draw and may be null. A null count or posterior
    is treated as 0. If no weighted domain has tokens, as in an empty DataFrame, all rates are
    ``min(1, max_rate)``. Existing output columns are overwritten; other columns are preserved.
    """
    if min(weights, default=0) < 0 or max_rate <= 0:
        raise ValueError("weights must not be negative, and max_rate must be positive")
    df = materialize(scored_df)
    posteriors = [
        F.coalesce(F.get("posteriors", i), F.lit(0.0)) for i in range(len(weights))
    ]
    overlap = _sum_weighted_tokens(df, [a * b for a in posteriors for b in posteriors])
    overlap = overlap.reshape(len(posteriors), len(posteriors))
    domain_tokens = overlap.sum(axis=1)
    target_weights = np.where(domain_tokens > 0, weights, 0.0)
    if not target_weights.any():
        rate = min(1.0, max_rate)
        return Mixture(
            _with_sampling_rate(df, F.lit(rate), seed),
            target_weights,
            rate * domain_tokens,
        )
    target_weights /= target_weights.sum()
    if total_tokens is None:
        max_tokens = (
            max_rate
            * (
                domain_tokens[target_weights > 0] / target_weights[target_weights > 0]
            ).min()
        )
        total_tokens = min(domain_tokens.sum(), _HEADROOM * max_tokens)
    targets = target_weights * total_tokens

    # Preconditioning with the inverse domain overlap makes a step size of 1 both stable and fast.
    preconditioner = np.linalg.pinv(overlap + _RIDGE * np.diag(domain_tokens))
    initial_rate = min(max_rate, float(total_tokens / domain_tokens.sum()))
    rate = F.lit(initial_rate)
    expected = initial_rate * domain_tokens
    for _ in range(max_steps):
        if np.abs(targets - expected).sum() <= tolerance * total_tokens:
            break
        step = (preconditioner @ (targets - expected)).tolist()
        unclipped_rate = rate + sum(
            p * delta for p, delta in zip(posteriors, step, strict=True)
        )
        rate = F.least(F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(max_rate)))
        weighted_df = df.select(
            (rate * F.col("n_tokens")).alias("n_tokens"), "posteriors"
        )
        previous = expected
        expected = _sum_weighted_tokens(weighted_df, posteriors)
        if np.abs(expected - previous).sum() <= tolerance * total_tokens / max_steps:
            break
    return Mixture(_with_sampling_rate(df, rate, seed), targets, expected)


def _sum_weighted_tokens(df: DataFrame, factors: Sequence[Column]) -> np.ndarray:
    sums = [
        F.coalesce(F.sum(F.col("n_tokens") * factor), F.lit(0.0)) for factor in factors
    ]
    return np.array(df.agg(*sums).first() if sums else [], float)


def _with_sampling_rate(df: DataFrame, rate: Column, seed: int) -> DataFrame:
    """Add ``rate`` and ``copies``, rounding the rate to mask noise from float summation order."""
    draw = deterministic_uniform(F.lit(seed), "doc_id", "n_tokens")
    rates_df = df.withColumn("rate", F.round(rate, 9))
    return rates_df.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
