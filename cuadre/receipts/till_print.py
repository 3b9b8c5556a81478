"""Template-matching OCR for photos of receipts printed in a monospaced font."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GLYPH_SHAPE = (20, 14)

# Candidate text line slopes for deskewing, in vertical pixels per horizontal pixel.
_DESKEW_SLOPES = np.linspace(-0.025, 0.025, 21)

# Minimum contrast between text and background. Fainter images are treated as blank.
_MIN_CONTRAST = 0.12

# Penalty for missing ink. Fading is far more common than speckle noise, so the penalty is smaller
# than the reward for matching ink.
_MISSING_INK = 0.35

# Maximum (vertical, horizontal) pixel offset from the initial grid estimate, in either direction.
_ALIGNMENT_TOLERANCE = (1, 2)


def decode_greyscale_png(png: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit greyscale, non-interlaced PNG. Return None for any other input."""
    try:
        signature, width, height, format_fields = struct.unpack_from(
            ">8s8xII5s", png or b""
        )
        if signature != b"\x89PNG\r\n\x1a\n" or format_fields != b"\x08\0\0\0\0":
            return None
        data, offset = b"", len(signature)
        while offset < len(png):
            length, chunk_type = struct.unpack_from(">I4s", png, offset)
            data += (
                png[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
            )
            offset += length + 12
        scanlines = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
            height, width + 1
        )
    except (struct.error, zlib.error, ValueError):
        return None
    return _unfilter_scanlines(scanlines) if (scanlines[:, 0] <= 4).all() else None


class TillPrintRecogniser:
    """Recognise text using glyph templates, each a symbol and its ``GLYPH_SHAPE`` bitmap."""

    def __init__(self, symbols: Sequence[str], pixels: Sequence[Sequence[int]]):
        self.symbols = np.array([" ", *symbols])
        self.glyphs = np.array([np.zeros(GLYPH_SHAPE).ravel(), *pixels], np.float32)
        self._spectrum = np.fft.fft2(
            self.glyphs.mean(axis=0).reshape(GLYPH_SHAPE)
        ).conj()
        # For grid scoring: distinct non-blank glyphs, masked to the pixels that any glyph uses.
        ink_mask = self.glyphs.any(axis=0)
        self._shapes = np.unique(self.glyphs[self.glyphs.any(axis=1)], axis=0)[
            :, ink_mask
        ]
        self._least_ink = _MISSING_INK * self._shapes.sum(axis=1).min(initial=np.inf)
        # For each candidate grid: those pixels' indices in a cell padded by the tolerance.
        padded_shape = np.add(GLYPH_SHAPE, np.multiply(2, _ALIGNMENT_TOLERANCE))
        indices = sliding_window_view(
            np.arange(padded_shape.prod()).reshape(padded_shape), GLYPH_SHAPE
        )
        self._places = indices.reshape(-1, ink_mask.size)[:, ink_mask]

    def __call__(self, png: bytes | None) -> str | None:
        """Return the text of an upright or upside-down photo, or None if it is illegible."""
        image = decode_greyscale_png(png)
        if image is None or min(image.shape) < max(GLYPH_SHAPE):
            return None
        darkness = _normalise_illumination(image)
        contrast = _quantile(darkness.ravel(), 0.99)
        if contrast < _MIN_CONTRAST:
            return None
        ink = _deskew((darkness / contrast).clip(0, 1))
        grids = (
            (*self._best_grid(oriented), oriented)
            for oriented in (ink, ink[::-1, ::-1])
        )
        _, top, left, upright = max(grids, key=lambda grid: grid[0])
        scores = (_cells(upright, top, left) - _MISSING_INK) @ self.glyphs.T
        characters = self.symbols[scores.argmax(axis=2)].tolist()
        return "\n".join(filter(None, ("".join(line).strip() for line in characters)))

    def _best_grid(self, ink: np.ndarray) -> tuple[float, int, int]:
        """Return ``(score, top, left)`` for the best-aligned character grid.

        Estimates the origin by cross-correlation with the mean glyph, then scores nearby offsets.
        """
        cell_sum = _cells(ink, 0, 0).sum(axis=(0, 1)).reshape(GLYPH_SHAPE)
        correlation = np.fft.ifft2(np.fft.fft2(cell_sum) * self._spectrum).real
        top, left = np.unravel_index(correlation.argmax(), GLYPH_SHAPE)
        cells = _cells(ink, top, left, _ALIGNMENT_TOLERANCE)
        # Skip cells with too little ink to match the lightest glyph: they score 0 on every grid.
        nonblank = (
            np.ascontiguousarray(cells[cells.sum(axis=2) >= self._least_ink].T)
            - _MISSING_INK
        )
        scores = [
            (self._shapes @ nonblank[idx]).max(axis=0, initial=0).sum()
            for idx in self._places
        ]
        dy, dx = divmod(np.argmax(scores), 2 * _ALIGNMENT_TOLERANCE[1] + 1)
        return (
            max(scores),
            top + dy - _ALIGNMENT_TOLERANCE[0],
            left + dx - _ALIGNMENT_TOLERANCE[1],
        )


def _unfilter_scanlines(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the PNG filter specified by the first byte of each scanline.

    Pixels depend only on neighbours to the left and above, so each anti-diagonal is vectorised.
    """
    filter_types = scanlines[:, 0]
    filtered = scanlines[:, 1:]
    if not (filter_types.any() and filtered.size):
        return filtered.astype(np.float32)
    height, width = filtered.shape
    pixels = np.pad(filtered.astype(np.int16), ((1, 0), (1, 0))).ravel()
    for diagonal in range(height + width - 1):
        start, end = max(0, diagonal - width + 1), min(height, diagonal + 1)
        upper_left, above, left, current = (
            pixels[diagonal + offset :: width][start:end]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(above - upper_left)
        dist_above = abs(left - upper_left)
        paeth = np.where(dist_left <= dist_above, left, above)
        dist_upper_left = abs(left + above - 2 * upper_left)
        paeth = np.where(
            np.minimum(dist_left, dist_above) <= dist_upper_left, paeth, upper_left
        )
        current += filter_types[start:end].choose(
            (0, left, above, (left + above) >> 1, paeth)
        )
        current &= 255
    return pixels.reshape(height + 1, width + 1)[1:, 1:].astype(np.float32)


def _quantile(values: np.ndarray, q: float) -> np.ndarray:
    """Compute a quantile on the last axis. At these sizes, sorting is faster than ``np.quantile``."""
    sorted_values = values.copy()
    sorted_values.sort()
    index, weight = divmod(q * (sorted_values.shape[-1] - 1), 1)
    low = sorted_values[..., int(index)]
    high = sorted_values[..., int(index) + (weight > 0)]
    return (
        low + (high - low) * weight
        if weight < 0.5
        else high - (high - low) * (1 - weight)
    )


def _normalise_illumination(image: np.ndarray) -> np.ndarray:
    """Correct uneven lighting and return darkness relative to the row and column background."""
    image = image / _quantile(image, 0.85).clip(1e-3)[:, None]
    image /= _quantile(image.T, 0.85).clip(1e-3)
    return (1 - image).clip(0, 1)


def _deskew(ink: np.ndarray) -> np.ndarray:
    """Shift columns vertically by the slope that gives the sharpest horizontal projection profile.

    Adjacent columns with the same shift form a strip, so slopes are scored from per-strip row sums.
    """
    col_indices = np.arange(ink.shape[1])
    shifts = np.rint(
        _DESKEW_SLOPES[:, None] * (col_indices - col_indices.mean())
    ).astype(int)
    height = len(ink) + 2 * GLYPH_SHAPE[0]
    row_indices = np.arange(len(ink)) + GLYPH_SHAPE[0]

    slope_indices, starts = np.nonzero(np.diff(shifts, prepend=shifts[:, :1] - 1))
    ends = np.where(np.roll(starts, -1), np.roll(starts, -1), len(col_indices))
    prefix_sums = np.zeros((len(col_indices) + 1, len(ink)))
    np.cumsum(ink.T, axis=0, dtype=float, out=prefix_sums[1:])
    target_rows = (row_indices - shifts[slope_indices, starts][:, None]) % height
    bins = (slope_indices[:, None] * height + target_rows).ravel()
    profiles = np.bincount(
        bins,
        (prefix_sums[ends] - prefix_sums[starts]).ravel(),
        len(_DESKEW_SLOPES) * height,
    )
    best_slope_index = (profiles.reshape(-1, height) ** 2).sum(axis=1).argmax()

    deskewed = np.zeros((height, len(col_indices)), ink.dtype)
    for strip in np.flatnonzero(slope_indices == best_slope_index):
        columns = slice(starts[strip], ends[strip])
        deskewed[target_rows[strip], columns] = ink[:, columns]
    return deskewed


def _cells(
    ink: np.ndarray, top: int, left: int, slack: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Split an image into character cells on a grid with its origin at ``(top, left)``.

    The result has shape ``(lines, columns, pixels)``. Each cell extends ``slack`` pixels into its
    neighbours.
    """
    origin = np.array([top, left])
    slack = np.array(slack)
    y, x = -origin % GLYPH_SHAPE + slack
    padded = np.zeros(
        (origin - ink.shape) % GLYPH_SHAPE + slack + ink.shape + (y, x), ink.dtype
    )
    padded[y : y + ink.shape[0], x : x + ink.shape[1]] = ink
    cells = sliding_window_view(padded, GLYPH_SHAPE + 2 * slack)[
        :: GLYPH_SHAPE[0], :: GLYPH_SHAPE[1]
    ]
    return cells.reshape(*cells.shape[:2], -1)
