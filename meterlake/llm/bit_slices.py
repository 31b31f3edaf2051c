"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

A column of numbers is an array of bitmaps. Its first axis goes through the binary digits in two's
complement, least significant first, and its last axis holds 64 rows to a word. Axes in between are
independent columns, so one logical operation works on many rows and many queries at once.
"""

from __future__ import annotations

import numpy as np

DIMENSIONS_PER_TABLE = 8


def signed_width(values: np.ndarray) -> int:
    """How many digits hold every value, with its sign."""
    return max(int(values.max(initial=0)), ~int(values.min(initial=0))).bit_length() + 1


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def slices_of(vectors: np.ndarray) -> np.ndarray:
    """Integer vectors, one per row, as bitmaps by digit and dimension."""
    columns = np.ascontiguousarray(vectors.T)
    return np.stack(
        [bitmaps(columns >> digit & 1 == 1) for digit in range(signed_width(vectors))]
    )


def inner_products(slices: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Each query's inner product with every sliced vector, as bitmaps by digit and query.

    For each digit of the weights, the dimensions whose weight has that digit are summed. These sums
    are put together from tables of all subset sums of a few dimensions, which all queries share.
    Shifting and adding them gives the product; the sign digit counts negatively.
    """
    dimensions, words = slices.shape[1:]
    slices = _widened(slices, len(slices) + max(dimensions - 1, 0).bit_length())
    digits = queries >> np.arange(signed_width(queries))[:, None, None] & 1
    sums = np.zeros((len(slices), *digits.shape[:2], words), np.uint64)
    for first in range(0, dimensions, DIMENSIONS_PER_TABLE):
        part = slice(first, first + DIMENSIONS_PER_TABLE)
        subsets = np.packbits(digits[..., part], axis=-1, bitorder="little")[..., 0]
        _add_into(sums, (table[subsets] for table in _subset_sums(slices[:, part])))

    width = len(sums) + len(digits)
    total = np.zeros((width, len(queries), words), np.uint64)
    for shift in range(len(digits) - 1):
        _add_into(total[shift:], _widened(sums[:, shift], width - shift))
    sign = len(digits) - 1
    _add_into(total[sign:], ~_widened(sums[:, sign], width - sign), carry=~np.uint64(0))
    return total


def largest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The query, row and score of each query's ``k`` best allowed rows. Earlier rows win ties.

    From the most significant digit down, the rows still tied are split by that digit. If those with
    a 1 all fit, they are in for certain; if not, only they stay tied. The rows tied at the end have
    exactly the boundary score. A score beyond 64 bits is given as the nearest that fits.
    """
    certain, tied = np.zeros_like(allowed), allowed
    for digit in [~scores[-1], *scores[-2::-1]]:
        ahead = certain | (tied & digit)
        fits = _count(ahead) <= k
        certain = np.where(fits, ahead, certain)
        tied = tied & np.where(fits, ~digit, digit)
    boundary = _flags(tied)
    boundary &= np.cumsum(boundary, axis=1, dtype=np.int32) <= k - _count(certain)
    query, row = np.nonzero(_flags(certain) | boundary)

    digits = scores.view(np.uint8)[:, query, row // 8] >> row % 8 & 1
    places = np.array([1 << digit for digit in range(len(scores))], object)
    places[-1] *= -1
    limits = np.iinfo(np.int64)
    return query, row, (places @ digits).clip(limits.min, limits.max).astype(np.int64)


def _add_into(total: np.ndarray, addend, carry=np.uint64(0)) -> None:
    """Add digit by digit with a ripple carry. What is carried out of the last digit is dropped."""
    for digit, other in zip(total, addend):
        both = digit & other
        digit ^= other
        both |= digit & carry
        digit ^= carry
        carry = both


def _widened(slices: np.ndarray, width: int) -> np.ndarray:
    """The same numbers with their sign digit repeated up to ``width``."""
    return slices[np.minimum(np.arange(width), len(slices) - 1)]


def _subset_sums(slices: np.ndarray) -> np.ndarray:
    """Column i is the sum of those dimensions whose bits are set in i."""
    width, dimensions, words = slices.shape
    table = np.zeros((width, 1 << dimensions, words), np.uint64)
    for dimension in range(dimensions):
        size = 1 << dimension
        table[:, size : 2 * size] = table[:, :size]
        _add_into(table[:, size : 2 * size], slices[:, dimension])
    return table


def _count(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, keepdims=True, dtype=np.int64)


def _flags(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)
