"""Brute-force reference implementations for validating the distributed ones."""

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly; ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def activity_baseline_auc(df: pd.DataFrame) -> float:
    """Return the ROC-AUC of a baseline that ranks by fewest recent transactions and logins."""
    return roc_auc(df.target_churn_60d, -(df.txn_count_90d + df.app_login_count_90d))


def logistic_gradient(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the summed log loss plus ``||w||^2 / 2``; zero at the optimum."""
    probabilities = np.exp(-np.logaddexp(0, -features @ weights))
    return features.T @ (probabilities - labels) + weights


def is_near_quantile(values, estimate: float, quantile: float) -> bool:
    """Check that ``estimate`` occurs in ``values`` with a rank within 0.1% of ``quantile``."""
    values = np.asarray(values, dtype=float)
    rank = quantile * len(values)
    tolerance = 0.001 * len(values) + 1
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below < n_at_or_below
        and n_below <= rank + tolerance
        and n_at_or_below >= rank - tolerance
    )
