"""Filters for a single image, represented as a uint8 array of shape (height, width, channels)."""

import math

import numpy as np

# RGB luma coefficients (ITU-R BT.601).
LUMA = (0.299, 0.587, 0.114)

_LANCZOS_LOBES = 3


def to_uint8(values: np.ndarray) -> np.ndarray:
    """Round and clip to 0-255."""
    return (values + 0.5).clip(0, 255).astype(np.uint8)


def luma(picture: np.ndarray) -> np.ndarray:
    """Return the unrounded greyscale value of each pixel."""
    return picture @ np.array(LUMA if picture.shape[2] == 3 else (1.0,))


def resize(picture: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize with Lanczos resampling, first horizontally and then vertically."""
    planes = picture.transpose(2, 0, 1).astype(float, order="C")
    planes = to_uint8(planes @ _lanczos_weights(picture.shape[1], width).T).astype(
        float
    )
    return to_uint8(_lanczos_weights(picture.shape[0], height) @ planes).transpose(
        1, 2, 0
    )


def _lanczos_weights(source_size: int, target_size: int) -> np.ndarray:
    scale = source_size / target_size
    distances = np.subtract.outer(
        (np.arange(target_size) + 0.5) * scale, np.arange(source_size) + 0.5
    ) / max(scale, 1)
    weights = np.zeros_like(distances)
    in_support = np.abs(distances) < _LANCZOS_LOBES
    weights[in_support] = np.sinc(distances[in_support]) * np.sinc(
        distances[in_support] / _LANCZOS_LOBES
    )
    return weights / weights.sum(axis=1, keepdims=True)


def find_edges(picture: np.ndarray) -> np.ndarray:
    """Detect edges with a 3x3 eight-neighbour Laplacian kernel. Border pixels are copied unchanged."""
    pixels = picture.astype(np.int16)
    edges = picture.copy()
    sums = pixels[:-2] + pixels[1:-1] + pixels[2:]
    edges[1:-1, 1:-1] = (
        9 * pixels[1:-1, 1:-1] - sums[:, :-2] - sums[:, 1:-1] - sums[:, 2:]
    ).clip(0, 255)
    return edges


def blur(picture: np.ndarray, sigma: float) -> np.ndarray:
    """Apply a Gaussian blur, padding the image by replicating its border pixels."""
    radius = math.ceil(4 * sigma)
    kernel = np.exp(
        -0.5 * (np.arange(-radius, radius + 1, dtype=np.float32) / sigma) ** 2
    )
    pixels = picture.astype(np.float32)
    for _ in range(2):
        padded = pixels[
            np.arange(-radius, len(pixels) + radius).clip(0, len(pixels) - 1)
        ]
        windows = np.lib.stride_tricks.sliding_window_view(
            np.ascontiguousarray(padded), len(kernel), axis=0
        )
        pixels = np.einsum("rcpk,k->rcp", windows, kernel / kernel.sum()).swapaxes(0, 1)
    return to_uint8(pixels)


def mirror(picture: np.ndarray) -> np.ndarray:
    """Flip the image horizontally."""
    return picture[:, ::-1]


def rotate(picture: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre, using nearest-neighbour interpolation and black fill."""
    height, width, channels = picture.shape
    sine = math.sin(math.radians(degrees))
    cosine = math.cos(math.radians(degrees))
    y = np.arange(height)[:, None] + (1 - height) / 2
    x = np.arange(width) + (1 - width) / 2
    src_x = np.floor(x * cosine - y * sine + width / 2).astype(int)
    src_y = np.floor(x * sine + y * cosine + height / 2).astype(int)
    in_bounds = (src_y >= 0) & (src_y < height) & (src_x >= 0) & (src_x < width)
    return (
        picture.reshape(-1, channels).take(src_y * width + src_x, axis=0, mode="clip")
        * in_bounds[:, :, None]
    )


def scale_brightness(picture: np.ndarray, factor: float) -> np.ndarray:
    """Multiply every pixel value by ``factor``."""
    return to_uint8(np.arange(256) * factor).take(picture)


def scale_contrast(picture: np.ndarray, factor: float) -> np.ndarray:
    """Scale each pixel value's distance from the image's mean luma by ``factor``."""
    mean_luma = math.floor(luma(picture).mean() + 0.5)
    return to_uint8(mean_luma + factor * (np.arange(256) - mean_luma)).take(picture)
