"""Multiple-instance classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

Bags are stored contiguously: ``features`` has one row per instance, and ``bag_sizes`` gives the
number of rows in each bag, which must be at least one.
"""

import numpy as np

from freshet.llm.arrays import bounds_of, run_indices, concat_ranges

Weights = dict[str, np.ndarray]

_HIDDEN, _ATTENTION = 32, 16
_BATCH_SIZE = 64
_LEARNING_RATE, _DECAY = 0.01, 0.1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The output layer starts at zero, so every bag scores 0.5."""
    return {
        "encoder": rng.normal(0, num_features**-0.5, (num_features, _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        "gate": rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        "attention": rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }


class ForwardPass:
    """Per-bag ``scores``, per-instance ``attention`` and the activations for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, bag_sizes: np.ndarray):
        starts = bounds_of(bag_sizes)[:-1]
        self.weights = weights
        self.features = features
        self.bag = run_indices(bag_sizes)
        self.encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = _sigmoid(self.encoded @ weights["gate"])
        logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, starts)
        self.scores = _sigmoid(self.pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        encoded = self.encoded
        content = self.content
        gate = self.gate
        error = (self.scores - labels) / len(labels)
        d_pooled = np.outer(error, weights["output"])[self.bag]
        d_logits = self.attention * (d_pooled * (encoded - self.pooled[self.bag])).sum(
            axis=1
        )
        d_product = np.outer(d_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (1 - encoded**2) * (
            self.attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        return {
            "encoder": self.features.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_logits,
            "output": self.pooled.T @ error,
            "output_bias": error.sum(keepdims=True),
        }


def fit_weights(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    seed: int,
) -> Weights:
    """Jointly train the encoder, attention and output layers on bag-level labels with AdamW."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    feature_mean = features.mean(axis=0, dtype=np.float64)
    starts = bounds_of(bag_sizes)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    for step in range(1, num_steps + 1):
        bags = rng.choice(len(labels), min(len(labels), _BATCH_SIZE), replace=False)
        batch = features[concat_ranges(starts[bags], bag_sizes[bags])] - feature_mean
        lr = _LEARNING_RATE * (1 - (step - 1) / num_steps)
        for name, grad in (
            ForwardPass(weights, batch, bag_sizes[bags]).gradients(labels[bags]).items()
        ):
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grad**2
            denom = (1 - 0.9**step) * (
                np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
            )
            weights[name] -= lr * (exp_avg[name] / denom + _DECAY * weights[name])
    weights["encoder_bias"] -= feature_mean @ weights["encoder"]
    return weights
