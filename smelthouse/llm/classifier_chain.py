"""A chain of sparse logistic regressions, each using earlier stages' probabilities as features.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Later stages are
trained on out-of-fold probabilities from earlier stages. Each example is scored by models that were
not trained on it, so the probabilities are as uncertain as those seen at inference time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Terms are hashed to this many features.
NUM_FEATURES = 1 << 22

# Maximum features per model, and the minimum G statistic a feature needs for the model's category.
_KEPT_FEATURES, _LEAST_EVIDENCE = 4096, 12.0

_RIDGE, _STEPS, _REMEMBERED_STEPS = 0.3, 80, 8


@dataclass(frozen=True)
class Examples:
    """A COO sparse matrix with ``values[i]`` at ``(rows[i], features[i])`` and no duplicates."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def only(self, features: np.ndarray) -> "Examples":
        """Select the given features, reindexed by their position in ``features``."""
        positions = np.zeros(NUM_FEATURES, np.int16)
        positions[features] = np.arange(1, len(features) + 1)
        positions = positions[self.features]
        selected = np.flatnonzero(positions)
        return Examples(
            self.size,
            self.rows[selected],
            positions[selected] - 1,
            self.values[selected],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.features], self.size)


@dataclass(frozen=True)
class ChainStage:
    """One model in the chain. Weights are ordered as ``features``, bias, earlier probabilities."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, examples: Examples, earlier: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the probability of this stage's category for each example."""
        dense = np.array([np.ones(examples.size), *earlier])
        return _sigmoid(_logits(examples.only(self.features), dense, self.weights))


def predict(chain: Sequence[ChainStage], examples: Examples) -> list[np.ndarray]:
    """Predict the probabilities of each category, in chain order."""
    probabilities: list[np.ndarray] = []
    for stage in chain:
        probabilities.append(stage.predict(examples, probabilities))
    return probabilities


def fit(examples: Examples, labels: np.ndarray, folds: np.ndarray) -> list[ChainStage]:
    """Fit one stage per row of ``labels``, which holds 0, 1 or NaN (unknown) for each example."""
    chain, earlier = [], []
    for target in labels:
        has_label = ~np.isnan(target)
        chain.append(_fit_link(examples, earlier, target == 1, has_label))
        if len(chain) == len(labels):
            break
        out_of_fold = np.zeros(examples.size)
        for fold in np.unique(folds):
            stage = _fit_link(
                examples, earlier, target == 1, has_label & (folds != fold)
            )
            out_of_fold[folds == fold] = stage.predict(examples, earlier)[folds == fold]
        earlier.append(out_of_fold)
    return chain


def _fit_link(
    examples: Examples,
    earlier: Sequence[np.ndarray],
    is_positive: np.ndarray,
    used: np.ndarray,
) -> ChainStage:
    """Fit one stage on the examples selected by the ``used`` mask.

    Features are scaled by their log-count ratio, so the L2 penalty shrinks informative ones less.
    """
    features, ratios = _select_features(
        examples, is_positive & used, ~is_positive & used
    )
    sparse = examples.only(features)
    dense = np.array([np.ones(examples.size), *earlier])
    scale = np.concatenate([ratios, np.ones(len(dense))])

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _logits(sparse, dense, coefs * scale)
        loss = np.logaddexp(0, np.where(is_positive, -logits, logits)) @ used
        errors = (_sigmoid(logits) - is_positive) * used
        gradient_terms = sparse.values * errors[sparse.rows]
        feature_gradient = np.bincount(sparse.features, gradient_terms, len(features))
        gradient = np.concatenate([feature_gradient, dense @ errors]) * scale
        return loss + _RIDGE / 2 * coefs @ coefs, gradient + _RIDGE * coefs

    return ChainStage(
        features, _minimize(loss_and_gradient, np.zeros(len(scale))) * scale
    )


def _select_features(
    examples: Examples, positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features that are much more frequent among positives, and their log-count ratios."""
    n_pos, n_neg = np.zeros((2, NUM_FEATURES), np.int32)
    for counts, class_mask in ((n_pos, positives), (n_neg, negatives)):
        np.add.at(counts, examples.features[class_mask[examples.rows]], np.int32(1))
    pos_rate = (n_pos.sum() + 1) / (n_pos.sum() + n_neg.sum() + 2)
    features = np.flatnonzero(n_pos > 1)
    n_pos, n_neg = n_pos[features], n_neg[features]
    n_total = n_pos + n_neg
    g_statistic = 2 * n_pos * np.log(n_pos / (n_total * pos_rate))
    g_statistic += 2 * n_neg * np.log(np.maximum(n_neg, 1) / (n_total * (1 - pos_rate)))
    ratios = np.log((n_pos / pos_rate + 2) / (n_neg / (1 - pos_rate) + 2))
    candidates = np.flatnonzero((g_statistic >= _LEAST_EVIDENCE) & (ratios > 1))
    selected = candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[:_KEPT_FEATURES]
    ]
    return features[selected], ratios[selected]


def _logits(sparse: Examples, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sparse.dot(weights) + weights[-len(dense) :] @ dense


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a backtracking line search.

    ``objective`` must return both its value and its gradient.
    """
    value, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_STEPS):
        if np.linalg.norm(gradient) < 1e-3:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= value:
            break
        history = [*history, (step, trial[1] - gradient)][-_REMEMBERED_STEPS:]
        x, (value, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: list, scale: float = 0.0
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past steps and their gradient differences."""
    if not history:
        return vector * (scale or 1 / np.linalg.norm(vector))
    step, gradient_diff = history[-1]
    alpha = step @ vector / (step @ gradient_diff)
    scale = scale or step @ gradient_diff / (gradient_diff @ gradient_diff)
    direction = _apply_inverse_hessian(
        vector - alpha * gradient_diff, history[:-1], scale
    )
    return direction + step * (
        alpha - gradient_diff @ direction / (step @ gradient_diff)
    )
