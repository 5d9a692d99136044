"""A strided convolutional network matching the stored pretrained image networks. Every layer can be fine-tuned."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row, SparkSession

from modelyard.functions.columns import DEFAULT_SEED
from modelyard.models.base import softmax
from modelyard.models.network import layer_views, output_error, random_parameters
from modelyard.sources.catalog import SCHEMAS
from modelyard.sources.small import create_local_dataframe

# A convolution's kernel height, kernel width and stride.
Window = tuple[int, int, int]


def _extract_patches(images: np.ndarray, window: Window) -> np.ndarray:
    """Extract the flattened patch at each kernel position (im2col) from NHWC images."""
    *kernel_size, stride = window
    patches = sliding_window_view(images, kernel_size, axis=(1, 2))[
        :, ::stride, ::stride
    ]
    if images.flags.c_contiguous:
        return patches.transpose(0, 1, 2, 4, 5, 3).reshape(*patches.shape[:3], -1)
    # Images with a channels-first memory layout are copied along their rows.
    return (
        patches.transpose(4, 5, 3, 0, 1, 2)
        .reshape(-1, *patches.shape[:3])
        .transpose(1, 2, 3, 0)
    )


def _bias_relu(conv_output: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Add each channel's bias and apply ReLU. NumPy is much faster on whole image rows than on one pixel's channels."""
    image_rows = conv_output.reshape(-1, conv_output.shape[2] * len(bias))
    image_rows += np.tile(bias, conv_output.shape[2])
    return np.maximum(image_rows, np.zeros_like(image_rows[0]), out=image_rows).reshape(
        conv_output.shape
    )


def _col2im(
    patch_grads: np.ndarray, window: Window, input_shape: tuple[int, ...]
) -> np.ndarray:
    """Backpropagate through ``_extract_patches``: sum each input value's gradients over all patches that contain it.

    Patches do not overlap within a stride-by-stride tile of the kernel, so each tile is added in one operation.
    """
    (kernel_h, kernel_w, stride), (n, height, width, channels), (_, out_h, out_w, _) = (
        window,
        input_shape,
        patch_grads.shape,
    )
    patch_grads = patch_grads.reshape(n, out_h, out_w, kernel_h, -1).swapaxes(2, 3)
    tile_width = stride * channels
    input_grads = np.zeros(
        (n, math.ceil(height / stride), stride, math.ceil(width / stride), tile_width),
        patch_grads.dtype,
    )
    for row, column in np.ndindex(
        math.ceil(kernel_h / stride), math.ceil(kernel_w / stride)
    ):
        tiles = patch_grads[
            :,
            :,
            row * stride : (row + 1) * stride,
            :,
            column * tile_width : (column + 1) * tile_width,
        ]
        input_grads[
            :,
            row : row + out_h,
            : tiles.shape[2],
            column : column + out_w,
            : tiles.shape[4],
        ] += tiles
    return input_grads.reshape(n, input_grads.shape[1] * stride, -1, channels)[
        :, :height, :width
    ]


@dataclass(frozen=True)
class ConvolutionStack:
    """Unpadded convolutions with ReLU activations, followed by global average pooling and a linear layer.

    Input rows are flattened, square, channels-first RGB images of any size large enough for the ``windows``. All
    weights and biases are stored in one flat vector.
    """

    shapes: tuple[tuple[int, int], ...]
    parameters: np.ndarray
    windows: tuple[Window, ...]

    @classmethod
    def from_layers(cls, layers: Sequence[Row]) -> "ConvolutionStack":
        """Build the network from the ``layers`` field of an ``image_networks`` row."""
        if len(layers) < 2 or [len(layer.shape) for layer in layers] != [4] * (
            len(layers) - 1
        ) + [2]:
            raise ValueError(
                "the network must be one or more convolutions and then a linear layer"
            )
        weights = [
            np.moveaxis(np.reshape(layer.weights, layer.shape), 1, -1)
            for layer in layers
        ]
        matrices = [
            np.vstack([kernel.reshape(len(kernel), -1).T, layer.bias])
            for kernel, layer in zip(weights, layers)
        ]
        return cls(
            tuple((len(matrix) - 1, matrix.shape[1]) for matrix in matrices),
            np.concatenate([matrix.ravel() for matrix in matrices], dtype=np.float32),
            tuple((*layer.shape[2:], layer.stride) for layer in layers[:-1]),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the network as a single release in a DataFrame with the ``image_networks`` schema."""
        layers = []
        for matrix, (*kernel_size, stride) in zip(
            layer_views(self.shapes, self.parameters), [*self.windows, (None,)]
        ):
            weights = np.moveaxis(
                matrix[:-1].T.reshape(matrix.shape[1], *kernel_size, -1), -1, 1
            )
            layers.append((stride, weights.shape, weights.ravel(), matrix[-1]))
        return create_local_dataframe(spark, [(0, layers)], SCHEMAS["image_networks"])

    def with_new_output(
        self, n_classes: int, seed: int = DEFAULT_SEED
    ) -> "ConvolutionStack":
        """Return a copy with a randomly initialized classification head of ``n_classes`` outputs."""
        n_in, n_out = self.shapes[-1]
        head_shapes = ((n_in, n_classes),)
        parameters = np.concatenate(
            [
                self.parameters[: -(n_in + 1) * n_out],
                random_parameters(head_shapes, seed),
            ]
        )
        return replace(
            self, shapes=self.shapes[:-1] + head_shapes, parameters=parameters
        )

    def _forward(
        self, images: np.ndarray, dropout_mask: np.ndarray | float = 1.0
    ) -> tuple[list, list, np.ndarray]:
        """Run the forward pass and return each layer's input matrix, each convolution's activations, and the logits."""
        image_size, (*conv_layers, head) = math.isqrt(
            images.shape[1] // 3
        ), layer_views(self.shapes, self.parameters)
        feature_map = (
            images.astype(self.parameters.dtype, copy=False)
            .reshape(-1, 3, image_size, image_size)
            .transpose(0, 2, 3, 1)
        )
        inputs, activations = [], []
        for layer, window in zip(conv_layers, self.windows):
            patches = _extract_patches(feature_map, window)
            inputs.append(patches.reshape(-1, patches.shape[-1]))
            feature_map = _bias_relu(
                (inputs[-1] @ layer[:-1]).reshape(*patches.shape[:3], -1), layer[-1]
            )
            activations.append(feature_map)
        inputs.append(feature_map.mean(axis=(1, 2)) * dropout_mask)
        return inputs, activations, inputs[-1] @ head[:-1] + head[-1]

    def logits(self, images: np.ndarray) -> np.ndarray:
        """Return the class logits. Images are scored one at a time so identical inputs give bit-identical results."""
        return np.concatenate(
            [self._forward(images[i : i + 1])[2] for i in range(len(images))],
            dtype=float,
        )

    def probabilities(self, images: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each image."""
        return softmax(self.logits(images))

    def gradient(
        self,
        images: np.ndarray,
        labels: np.ndarray,
        l2: float,
        sample_weights: np.ndarray,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient and the logits. See ``Trainable``."""
        inputs, activations, logits = self._forward(images, dropout_mask)
        delta = output_error(logits, labels, sample_weights)
        gradient = np.empty_like(self.parameters)
        layers = layer_views(self.shapes, self.parameters)
        layer_grads = layer_views(self.shapes, gradient)
        for depth in reversed(range(len(layers))):
            weights = layers[depth][:-1]
            layer_grads[depth][:-1], layer_grads[depth][-1] = inputs[
                depth
            ].T @ delta + l2 * weights, np.einsum("ij->j", delta)
            if depth:
                delta = delta @ weights.T
                prev_output = activations[depth - 1]
                if depth == len(self.windows):
                    delta = (
                        delta
                        * dropout_mask
                        / (prev_output.shape[1] * prev_output.shape[2])
                    )[:, None, None]
                else:
                    delta = _col2im(
                        delta.reshape(*activations[depth].shape[:3], -1),
                        self.windows[depth],
                        prev_output.shape,
                    )
                delta = (delta * (prev_output > 0)).reshape(-1, prev_output.shape[-1])
        return gradient / float(sample_weights.sum()), logits
