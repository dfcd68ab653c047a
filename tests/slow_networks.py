"""Unbatched NumPy reference implementations of the classifiers and the Adam optimiser."""

import numpy as np

from tests.support import read_table_rows


def load_layers(data_dir, net):
    """Load a network's weights and biases from a data directory, keyed by layer."""
    units = [
        row for row in read_table_rows(data_dir, "net_weights") if row["net"] == net
    ]
    units.sort(key=lambda row: row["unit"])

    def stack_units(layer, column):
        return np.array([unit[column] for unit in units if unit["layer"] == layer])

    layers = {unit["layer"] for unit in units}
    return {
        layer: (stack_units(layer, "weights"), stack_units(layer, "bias"))
        for layer in layers
    }


def load_valid_images(data_dir):
    """Load images with exactly 784 pixels and no nulls, adding standardised ``inputs``."""
    return [
        {**image, "inputs": (np.array(image["pixels"]) / 255 - 0.1307) / 0.3081}
        for image in read_table_rows(data_dir, "digit_images")
        if len(image["pixels"] or []) == 784 and None not in image["pixels"]
    ]


def load_labeled_examples(data_dir, split):
    images = load_valid_images(data_dir)
    return [i for i in images if i["split_name"] == split and i["label"] in range(10)]


def convolve(feature_maps, weights, bias):
    output_size = feature_maps.shape[1] - 2
    outputs = np.empty((len(bias), output_size, output_size))
    for row, column in np.ndindex(output_size, output_size):
        patch = feature_maps[:, row : row + 3, column : column + 3]
        outputs[:, row, column] = weights @ patch.ravel() + bias
    return np.maximum(outputs, 0)


def scores(layers, inputs):
    if "conv1" in layers:
        features = convolve(
            convolve(inputs.reshape(1, 28, 28), *layers["conv1"]), *layers["conv2"]
        )
        inputs = features.reshape(64, 12, 2, 12, 2).max(axis=(2, 4)).ravel()
    hidden = np.maximum(layers["fc1"][0] @ inputs + layers["fc1"][1], 0)
    return layers["fc2"][0] @ hidden + layers["fc2"][1]


def probabilities(layers, inputs):
    exp_logits = np.exp(scores(layers, inputs))
    return exp_logits / exp_logits.sum()


def compute_dense_gradient(layers, images):
    """Return the flattened mean loss gradient: ``fc1`` weights and biases, then ``fc2``."""
    total = 0
    for image in images:
        hidden = np.maximum(layers["fc1"][0] @ image["inputs"] + layers["fc1"][1], 0)
        delta2 = probabilities(layers, image["inputs"]) - np.eye(10)[image["label"]]
        delta1 = (delta2 @ layers["fc2"][0]) * (hidden > 0)
        grads = (
            np.outer(delta1, image["inputs"]),
            delta1,
            np.outer(delta2, hidden),
            delta2,
        )
        total = total + np.concatenate([grad.ravel() for grad in grads])
    return total / len(images)


def compute_adam_trajectory(initial_params, gradient_fn, learning_rate, steps):
    """Return the initial parameters followed by the parameters after each Adam step."""
    trajectory, m, v = [initial_params], 0, 0
    for step in range(1, steps + 1):
        gradient = gradient_fn(trajectory[-1])
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        update = (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        trajectory.append(trajectory[-1] - learning_rate * update)
    return trajectory
