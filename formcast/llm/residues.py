"""Exact integer matrix multiplication using float32 and a residue number system.

Matrix multiplication is fastest in float32, but that has only 24 bits of precision. Modulo a
small prime, all operands and sums fit within that limit. The exact products are reconstructed
from several primes with the Chinese remainder theorem, using Garner's mixed-radix method (1959).
"""

from collections.abc import Iterator, Sequence
from itertools import chain, count
from math import isqrt, log2, prod

import numpy as np

from formcast.llm.vectors import log2_norms

# One bit below float32's exact integer range, leaving headroom for the modular reduction.
_EXACT_SUM_LIMIT = 2**23


def _iter_odd_primes() -> Iterator[int]:
    """Yield odd primes from 251 down, which suffice for any float32 input, then from 257 up."""
    for candidate in chain(range(251, 2, -2), count(257, 2)):
        if all(candidate % divisor for divisor in range(3, isqrt(candidate) + 1, 2)):
            yield candidate


def select_primes(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Select primes whose product exceeds four times any inner product of a left and right row."""
    required_bits = (
        log2_norms(left).max(initial=0) + log2_norms(right).max(initial=0) + 2
    )
    primes, prime_iter = [], _iter_odd_primes()
    while sum(map(log2, primes)) <= required_bits:
        primes.append(next(prime_iter))
    return primes


def _centre_residues(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values in place to the residue nearest zero, so that the final result is signed."""
    multiples = np.rint(values / np.float32(prime))
    multiples *= prime
    values -= multiples
    return values


def to_residues(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """Reduce an integer matrix modulo each prime. The result has shape (prime, row, column)."""
    return np.stack(
        [_centre_residues(np.fmod(matrix, p).astype(np.float32), p) for p in primes]
    )


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``left @ right.T`` modulo ``prime``, in column blocks to keep the sums exact."""
    block_size = (_EXACT_SUM_LIMIT - prime) // (prime // 2) ** 2
    total = 0
    for start in range(0, left.shape[1], block_size):
        product = (
            left[:, start : start + block_size] @ right[:, start : start + block_size].T
        )
        product += total
        total = _centre_residues(product, prime)
    return total


def compute_inner_products(
    left: np.ndarray, right: np.ndarray, primes: Sequence[int]
) -> np.ndarray:
    """Compute the inner products of all left and right rows, given their ``to_residues`` output.

    The result is int64, or holds Python integers if the product of the primes overflows int64.
    """
    digits = []
    for prime, *operands in zip(primes, left, right):
        digit = _matmul_mod(*operands, prime)
        for prev_digit, prev_prime in zip(digits, primes):
            digit -= prev_digit
            digit *= pow(prev_prime, -1, prime)
            _centre_residues(digit, prime)
        digits.append(digit)
    total = np.zeros(digits[0].shape, np.int64 if prod(primes) < 2**63 else object)
    for digit, prime in zip(reversed(digits), reversed(primes)):
        total *= prime
        total += digit.astype(np.int16)
    return total
