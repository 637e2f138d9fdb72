"""Brute-force reference implementations used to verify the library's results."""

import numpy as np
import pandas as pd


def forest_score(trees: list[list[dict]], record) -> float:
    total = 0.0
    for nodes in trees:
        node = nodes[0]
        while node.get("feature"):
            goes_left = record[node["feature"]] <= node["threshold"]
            node = nodes[node["left_child"] if goes_left else node["right_child"]]
        total += node["sick"] / (node["sick"] + node["healthy"])
    return total / len(trees)


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def logistic_coefficients(
    features: np.ndarray, labels: np.ndarray, counts=1.0
) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T @ (design * (counts * probs * (1 - probs))[:, None])
        weights += np.linalg.solve(hessian, design.T @ (counts * (labels - probs))) / 2
    return weights[:-1]
