"""Single-machine reference implementations, written for clarity, for validating the distributed models."""

import hashlib
import math
from fractions import Fraction

import numpy as np


def fit_least_squares(predictors, response, intercept=True):
    """Return the coefficients, intercept first, and the residuals."""
    design = np.asarray(predictors, float)
    design = np.column_stack([np.ones(len(design)), design]) if intercept else design
    coefficients = np.linalg.lstsq(design, np.asarray(response, float))[0]
    return coefficients, np.asarray(response, float) - design @ coefficients


def r_squared(response, residuals):
    return 1 - np.mean(residuals**2) / np.var(np.asarray(response, float))


def variance_inflation_factor(pdf, name, centered=False):
    target = pdf[name].to_numpy(float)
    if pdf.shape[1] == 1:
        return 1.0
    residuals = fit_least_squares(pdf.drop(columns=name), target, centered)[1]
    return ((target - centered * target.mean()) ** 2).sum() / (residuals**2).sum()


def prune_by_vif(pdf, threshold):
    """Return the remaining columns and the dropped columns' VIFs, recomputing the VIFs after every drop."""
    dropped = {}
    while collinear_col := next(
        (name for name in pdf if variance_inflation_factor(pdf, name) > threshold), None
    ):
        dropped[collinear_col] = variance_inflation_factor(pdf, collinear_col)
        pdf = pdf.drop(columns=collinear_col)
    return pdf, dropped


def gaussian_scores(kind, train, labels, rows, shrinkage=0.0):
    """Return the classes and each row's unnormalized log posterior per class."""
    classes = np.unique(labels)
    groups = [train[labels == label] for label in classes]
    if kind == "lda":
        covariances = [
            sum(np.cov(g.T) * (len(g) - 1) for g in groups)
            / (len(train) - len(classes))
        ] * len(classes)
    elif kind == "qda":
        covariances = [
            (1 - shrinkage) * np.cov(g.T) + shrinkage * np.eye(train.shape[1])
            for g in groups
        ]
    else:
        covariances = [
            np.diag(g.var(axis=0) + 1e-9 * train.var(axis=0).max()) for g in groups
        ]
    scores = []
    for group, covariance in zip(groups, covariances):
        offset = rows - group.mean(axis=0)
        distance = (offset * np.linalg.solve(covariance, offset.T).T).sum(axis=1)
        scores.append(
            np.log(len(group) / len(train))
            - (distance + np.linalg.slogdet(covariance)[1]) / 2
        )
    return classes, np.column_stack(scores)


def gaussian(kind, train, labels, rows, shrinkage=0.0):
    """Return each row's predicted class and posterior probabilities."""
    classes, scores = gaussian_scores(kind, train, labels, rows, shrinkage)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return classes[scores.argmax(axis=1)], odds / odds.sum(axis=1, keepdims=True)


def neighbours(train, rows, k, own=None):
    """Return the indices and distances of the k nearest neighbours, breaking ties by lowest index.

    ``own`` gives each row's index in ``train``, which is excluded from its neighbours.
    """
    indices, distances = [], []
    for i, row in enumerate(rows):
        distance = np.sqrt(((train - row) ** 2).sum(axis=1))
        if own is not None and own[i] >= 0:
            distance[own[i]] = np.inf
        candidates = np.flatnonzero(distance <= np.sort(distance)[:k][-1])
        indices.append(candidates[np.argsort(distance[candidates], kind="stable")][:k])
        distances.append(distance[indices[-1]])
    return np.array(indices), np.array(distances)


def majority_vote(labels, distances=None):
    """Return the majority label and its vote total per row of neighbour labels, breaking ties by smallest label."""
    weights = np.ones(labels.shape)
    if distances is not None:
        is_exact = distances == 0
        weights = np.where(
            is_exact.any(axis=1, keepdims=True),
            is_exact,
            1 / np.where(is_exact, 1, distances),
        )
    classes = np.unique(labels)
    totals = np.column_stack(
        [(weights * (labels == label)).cumsum(axis=1)[:, -1] for label in classes]
    )
    return classes[totals.argmax(axis=1)], totals.max(axis=1)


def leave_one_out_accuracy(features, labels):
    indices, _ = neighbours(features, features, 5, own=np.arange(len(labels)))
    return np.mean(majority_vote(labels[indices])[0] == labels)


def tree(train, labels, rows, criterion="gini", max_depth=6, min_split=2):
    """Fit an exact greedy decision tree and return its predictions for ``rows``."""
    classes, counts = np.unique(labels, return_counts=True)

    def weighted_impurity(class_counts):
        probs = class_counts / class_counts.sum(axis=1, keepdims=True)
        terms = (
            probs * (1 - probs)
            if criterion == "gini"
            else -probs * np.log(np.maximum(probs, 1e-300))
        )
        return terms.sum(axis=1) * class_counts.sum(axis=1)

    splits = []
    for axis in range(
        train.shape[1]
        if max_depth and len(labels) >= min_split and len(classes) > 1
        else 0
    ):
        order = np.argsort(train[:, axis])
        values = train[order, axis]
        left = (labels[order, None] == classes).cumsum(axis=0)[:-1]
        costs = np.where(
            values[:-1] < values[1:],
            weighted_impurity(left) + weighted_impurity(counts - left),
            np.inf,
        )
        splits.append(
            (costs.min(), axis, values[costs.argmin() : costs.argmin() + 2].mean())
        )
    predictions = np.full(len(rows), classes[counts.argmax()])
    cost, axis, threshold = min(splits, default=(np.inf, 0, 0))
    for is_left in (True, False) if cost < np.inf else ():
        train_mask = (train[:, axis] <= threshold) == is_left
        mask = (rows[:, axis] <= threshold) == is_left
        predictions[mask] = tree(
            train[train_mask],
            labels[train_mask],
            rows[mask],
            criterion,
            max_depth - 1,
            min_split,
        )
    return predictions


def predict(kind, train, labels, rows):
    if kind == "knn":
        return majority_vote(labels[neighbours(train, rows, 5)[0]])[0]
    return (
        tree(train, labels, rows)
        if kind == "tree"
        else gaussian(kind, train, labels, rows)[0]
    )


def stratified_folds(labels, n_folds=3):
    folds = np.zeros(len(labels), int)
    for label in np.unique(labels):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), n_folds)
        ):
            folds[indices] = fold
    return folds


def cross_validate(predictor, features, labels):
    """Return the mean accuracy of ``predictor(train, labels, rows)`` over three stratified folds."""
    test_masks = [stratified_folds(labels) == fold for fold in range(3)]
    return np.mean(
        [
            np.mean(predictor(features[~m], labels[~m], features[m]) == labels[m])
            for m in test_masks
        ]
    )


def hinge_loss(features, signed_labels, weights, bias, c=1.0):
    return (
        weights @ weights / 2
        + c * np.maximum(0, 1 - signed_labels * (features @ weights + bias)).sum()
    )


def min_hinge_loss(features, signed_labels, c=1.0):
    """Return the minimum soft-margin loss, found by iteratively reweighted least squares."""
    terms = (
        np.column_stack([features, np.ones(len(signed_labels))])
        * signed_labels[:, None]
    )
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(terms.shape[1])
    for _ in range(2000):
        gap = np.maximum(np.abs(1 - terms @ weights), 1e-8)
        weights = np.linalg.solve(
            penalty + c * (terms.T / gap) @ terms / 2, c * terms.T @ (1 + 1 / gap) / 2
        )
    return hinge_loss(features, signed_labels, weights[:-1], weights[-1], c)


def md5_holdout_mask(ids):
    digests = [hashlib.md5(f"42:{key}".encode()).hexdigest() for key in ids]
    return np.argsort(np.argsort(digests)) < math.ceil(Fraction(3, 10) * len(digests))


def assign_deciles(values):
    """Return the number of decile boundaries strictly below each value, or NaN for non-finite values."""
    ordered = np.sort(values[np.isfinite(values)])
    edges = np.interp(
        [(len(ordered) - 1) * step / 10 for step in range(1, 10)],
        np.arange(len(ordered)),
        ordered,
    )
    return np.where(np.isfinite(values), np.searchsorted(edges, values), np.nan)


def mesh(scaled):
    """Return the points of a mesh grid covering the rows, sorted by the first and then the second axis."""
    axes = [column.min() - 0.5 + 0.02 * np.arange(100_000) for column in scaled.T]
    axes = [axis[axis < column.max() + 0.5] for axis, column in zip(axes, scaled.T)]
    return np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 2)


def standardize(features):
    return (features - features.mean(axis=0)) / features.std(axis=0)
