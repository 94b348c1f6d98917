"""Calibration of raw classifier margins to log-odds."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 60
_RIDGE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_log_odds(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with balanced class weights and return the slope and intercept.

    Targets are smoothed away from 0 and 1 to keep the slope finite for separable classes.
    If either class has no examples, both coefficients are zero (even odds).
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    if not num_positive or not num_negative:
        return 0.0, 0.0
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    weights = len(margins) / np.where(is_positive, 2 * num_positive, 2 * num_negative)
    scale = margins.std() if np.ptp(margins) > 1e-9 else 1.0
    inputs = np.stack(
        [(margins - margins.mean()) / scale, np.ones(len(margins))], axis=1
    )

    def loss(coef: np.ndarray) -> float:
        log_odds = inputs @ coef
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE * coef @ coef
        )

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ coef)
        gradient = inputs.T @ (weights * (predicted - targets)) + 2 * _RIDGE * coef
        hessian = (inputs.T * weights * predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(hessian + 2 * _RIDGE * np.eye(2), gradient)
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
        if np.abs(step).max() < 1e-8:
            break
    slope = coef[0] / scale
    return float(slope), float(coef[1] - slope * margins.mean())
