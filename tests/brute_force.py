"""Brute-force reference implementations used to verify the optimized models."""

import statistics
from datetime import date

import numpy as np


def predict_forest(trees: list[list[dict]], features: dict) -> float:
    def predict_tree(nodes):
        node = nodes[0]
        while node["feature"] is not None:
            value = features[node["feature"]]
            goes_left = value is None or value <= node["threshold"]
            node = nodes[node["left_node" if goes_left else "right_node"]]
        return node["leaf_value"]

    return statistics.fmean(map(predict_tree, trees))


def fit_tree(x, y, weight, depth, min_leaf) -> np.ndarray:
    """Fit a greedy regression tree by exhaustive split search and return its fitted values."""

    def squared_error(mask):
        return (
            weight[mask] * (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2
        ).sum()

    splits = [column <= value for column in x.T for value in np.unique(column)]
    splits = [
        left_mask
        for left_mask in splits
        if min(weight[left_mask].sum(), weight[~left_mask].sum()) >= min_leaf
    ]
    fitted = np.full(len(y), np.average(y, weights=weight))
    if depth and splits:
        left_mask = min(
            splits, key=lambda split: squared_error(split) + squared_error(~split)
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_tree(x[mask], y[mask], weight[mask], depth - 1, min_leaf)
    return fitted


def compute_next_month_features(targets: list[float], day: date) -> dict:
    """Compute the nine features for the month following a series."""
    return {
        "day_of_week": day.weekday(),
        "week_of_year": day.isocalendar().week,
        "month": day.month,
        "avg_target": statistics.fmean(targets),
        "max_target": max(targets),
        "min_target": min(targets),
        "count_records": len(targets),
        "lag_1": targets[-1],
        "rolling_3_mean": statistics.fmean(targets[-3:]) if len(targets) >= 3 else 0,
    }
