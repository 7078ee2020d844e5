"""Exact integer matrix multiplication using float32 arithmetic in a residue number system.

Both matrices are reduced modulo several small primes. The residues are small enough for float32 to
represent every sum of their products exactly, so each prime needs one ordinary matrix multiplication.
The signed result is then reconstructed with the Chinese remainder theorem (Garner, 1959).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

INT64_INFO = np.iinfo(np.int64)

# Balanced residues have magnitude at most 254, and 256 * 254 * 254 < 2^24, so 256-term sums are exact in float32.
_PRIMES = [
    n
    for n in range(509, 2, -2)
    if all(n % divisor for divisor in range(3, math.isqrt(n) + 1))
]
_MAX_EXACT_TERMS = 256
_PRODUCTS_PER_BATCH = 1 << 19


def select_primes(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Enough primes to tell apart all inner products that rows of these two matrices can have."""
    max_magnitude = (
        left.shape[1]
        * int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
    )
    for num_primes in range(2, len(_PRIMES) + 1):
        if math.prod(_PRIMES[:num_primes]) > 2 * max_magnitude:
            return _PRIMES[:num_primes]
    raise OverflowError("the components are too large for exact inner products")


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> list[np.ndarray]:
    """Reduce the matrix modulo each prime p into the range [-p/2, p/2]. The input holds integers stored as doubles."""
    return [
        _balanced_mod(np.fmod(matrix, prime).astype(np.int32), prime).astype(np.float32)
        for prime in primes
    ]


def inner_products(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], primes: Sequence[int]
) -> np.ndarray:
    """Compute the inner product of each left row with each right row, given the outputs of `to_residues`.

    Results that overflow int64 are clamped to its range.
    """
    digits: list[np.ndarray] = []
    for rows, columns, prime in zip(left, right, primes, strict=True):
        digit = np.zeros((len(rows), len(columns)), np.int32)
        for start in range(0, rows.shape[1], _MAX_EXACT_TERMS):
            terms = slice(start, start + _MAX_EXACT_TERMS)
            digit = _balanced_mod(
                digit + (rows[:, terms] @ columns[:, terms].T).astype(np.int32), prime
            )
        for lower_digit, base in zip(digits, primes):
            digit = _balanced_mod((digit - lower_digit) * pow(base, -1, prime), prime)
        digits.append(digit)

    products = _from_mixed_radix(digits, primes, np.int64)
    if math.prod(primes) // 2 <= INT64_INFO.max:
        return products
    approx_products = _from_mixed_radix(digits, primes, np.float64)
    overflowed = np.abs(approx_products - products) > 2.0**62
    return np.where(
        overflowed,
        np.where(approx_products > 0, INT64_INFO.max, INT64_INFO.min),
        products,
    )


def iter_inner_products(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the `inner_products` of each left row, computing them in batches to bound memory use."""
    primes = select_primes(left, right)
    right_residues = to_residues(right, primes)
    batch_size = 1 + _PRODUCTS_PER_BATCH // (1 + len(right))
    for start in range(0, len(left), batch_size):
        yield from inner_products(
            to_residues(left[start : start + batch_size], primes),
            right_residues,
            primes,
        )


def _balanced_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - (values + prime // 2) // prime * prime


def _from_mixed_radix(
    digits: Sequence[np.ndarray], primes: Sequence[int], dtype: type
) -> np.ndarray:
    """Reconstruct values from mixed-radix digits, least significant first. Balanced digits encode the sign."""
    value = digits[-1].astype(dtype)
    for digit, prime in zip(digits[-2::-1], primes[-2::-1]):
        value *= prime
        value += digit
    return value
