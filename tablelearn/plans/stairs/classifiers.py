"""Predefined classifiers for 2x2 images. All expect their inputs in ``PIXELS`` order."""

from tablelearn.models.network import Network, Perceptron

PIXELS = ("r1c1", "r1c2", "r2c1", "r2c2")
BLACK = 255

# The class names, in the order of the softmax network's outputs.
STAIRS, NOT_STAIRS = CLASSES = ("Stairs", "Not Stairs")

LINEAR_PERCEPTRON = Perceptron(weights=(-19, -16, 20, 23), bias=3, scale=10_000)
SIGMOID_PERCEPTRON = Perceptron(weights=(-196, -189, 136, 109), bias=-6, scale=1_000)

# Networks with hand-tuned weights, keyed by number of hidden units. Each unit lists its bias first.
NETWORKS = {
    "two": Network(
        [
            [(-0.05, 0.002, -0.05, 0.012, 0.012), (-0.05, -0.05, 0.002, 0.012, 0.012)],
            [(-1, 3, 3)],
        ]
    ),
    "three": Network(
        [
            [
                (-0.5, 0, 0, 0.2, 0.2),
                (-0.05, 0.1, -0.1, 0, 0),
                (-0.05, -0.1, 0.01, 0, 0),
            ],
            [(-4, 3, 3, 3)],
        ]
    ),
    "six": Network(
        [
            [
                (-3, 0, 0, 0.06, 0.06),
                (-1.5, 0.06, -0.4, 0, 0),
                (-1.5, -0.4, 0.06, 0, 0),
                (-10, 0, 0, 0.06, 0.06),
                (-3.5, 0.06, -0.4, 0, 0),
                (-3.5, -0.4, 0.06, 0, 0),
            ],
            [(-2, 8, 1, 1, -8, -1, -1)],
        ]
    ),
}

# Initial weights for training the softmax network.
INITIAL_NETWORK = Network(
    [
        [
            (-0.004689827, -0.002557522, 0.001457067, 0.008164156, -0.005966362),
            (0.007967793, 0.008893506, 0.003215956, 0.002582281, -0.008764274),
        ],
        [
            (-0.005880509, -0.006468865, 0.003740457),
            (-0.002317926, 0.00539682852, -0.00004601516),
        ],
    ]
)
