"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_EPOCHS = 10
_MIN_STEPS = 2000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_L2_PENALTY = 1e-3
_FEATURE_LIMIT = 8
_CALIBRATION_STRIDE = 8
_TEMPERATURES = np.geomspace(1 / 4, 4, 81)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    emphasis: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def from_lists(cls, state: Mapping[str, Sequence[float]]) -> "Network":
        flat_network = cls(**{name: np.array(values) for name, values in state.items()})
        weights = flat_network.hidden_weights.reshape(-1, HIDDEN_UNITS)
        return replace(
            flat_network, hidden_weights=weights, temperature=state["temperature"][0]
        )

    def to_lists(self) -> dict[str, list[float]]:
        return {
            name: np.ravel(values).tolist() for name, values in asdict(self).items()
        }

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return (
            np.clip(
                (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
            )
            * self.emphasis
        )

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_biases, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            self.hidden(self.inputs(features)) @ self.output_weights + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit(features: np.ndarray, labels: np.ndarray, parts: Sequence[int] = ()) -> Network:
    """Hold out every eighth example, `train` on the rest, and `calibrate` on the holdout set."""
    is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    network = train(features[~is_holdout], labels[~is_holdout], parts)
    return calibrate(network, features[is_holdout], labels[is_holdout])


def train(
    features: np.ndarray, labels: np.ndarray, parts: Sequence[int] = (), seed: int = 0
) -> Network:
    """Minimise the L2-regularised log loss with Adam for ten epochs, or more on small datasets.

    With no examples, the network always predicts 0.5. If ``parts`` gives the sizes of feature groups, the inputs are
    scaled so that each group initially contributes equally, regardless of its size.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    std = (
        features.std(axis=0, dtype=np.float64) if len(labels) else np.zeros(n_features)
    )
    network = Network(
        centre=features.sum(axis=0, dtype=np.float64) / max(len(labels), 1),
        scale=np.where(std > 1e-6, std, 1),
        emphasis=(
            np.repeat(np.power(parts, -0.5), parts) if parts else np.ones(n_features)
        ),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        hidden_biases=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.zeros(1),
    )
    parameters = (
        network.hidden_weights,
        network.hidden_biases,
        network.output_weights,
        network.output_bias,
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    n_steps = max(_EPOCHS * -(-len(labels) // _BATCH_ROWS), _MIN_STEPS)
    for step, batch_indices in zip(
        range(1, n_steps + 1), _iter_minibatches(len(labels), rng)
    ):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(
            network, network.inputs(features[batch_indices]), labels[batch_indices]
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def calibrate(network: Network, features: np.ndarray, labels: np.ndarray) -> Network:
    """Choose the temperature that minimises log loss on held-out examples.

    Platt's label smoothing prevents overconfidence when a small holdout set is classified without errors.
    """
    if not len(labels):
        return network
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = network.logits(features) / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).mean(axis=1)
    return replace(network, temperature=float(_TEMPERATURES[losses.argmin()]))


def _iter_minibatches(count: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield minibatch indices indefinitely, reshuffling every epoch. Yields nothing if ``count`` is zero."""
    while count:
        yield from np.array_split(rng.permutation(count), -(-count // _BATCH_ROWS))


def _gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden = network.hidden(inputs)
    errors = (
        _sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_errors + _L2_PENALTY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        errors @ hidden + _L2_PENALTY * network.output_weights,
        errors.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
