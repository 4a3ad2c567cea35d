"""Eigendecomposition of a positive semi-definite integer matrix via its exact characteristic polynomial.

Matrices hold Python integers, and polynomials are lists of coefficients in order of descending degree.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Precision of each root, in significant bits.
ROOT_BITS = 160

# Small enough that the product of two residues fits in 64 bits.
_LARGEST_MODULUS = (1 << 31) - 1
_GUARD_DIGITS = 80
_ITERATIONS = 2


class Root(NamedTuple):
    value: Fraction
    multiplicity: int


def choose_moduli(matrix: np.ndarray) -> list[int]:
    """Return primes whose product exceeds twice the magnitude of every characteristic polynomial coefficient."""
    # Each coefficient is a sum of principal minors, each bounded by its diagonal product (Hadamard's inequality).
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes = _generate_primes()
    moduli = []
    product = 1
    while product <= bound:
        moduli.append(next(primes))
        product *= moduli[-1]
    return moduli


def _generate_primes() -> Iterator[int]:
    divisors = np.arange(3, math.isqrt(_LARGEST_MODULUS) + 1, 2)
    return (
        candidate
        for candidate in range(_LARGEST_MODULUS, divisors[-1], -2)
        if (candidate % divisors).all()
    )


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> list[int]:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row n holds the characteristic polynomial of the leading n x n block, in order of ascending degree.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    # For each earlier row, the product of the subdiagonal entries between it and the current row.
    subdiagonal_products = np.zeros(0, np.int64)
    for k in range(size):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: k + 1, k] % prime
        expansion = (weights[:, None] * polynomials[: k + 1] % prime).sum(axis=0)
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - expansion) % prime
    return polynomials[size, ::-1].tolist()


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the subdiagonal in place. Each row operation is paired with its inverse on the columns."""
    for row in range(1, len(matrix) - 1):
        pivot_candidates = np.flatnonzero(matrix[row:, row - 1])
        if len(pivot_candidates):
            swap = [row, row + pivot_candidates[0]]
            matrix[swap] = matrix[swap[::-1]]
            matrix[:, swap] = matrix[:, swap[::-1]]
            multipliers = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - multipliers[:, None] * matrix[row]
            ) % prime
            matrix[:, row] = (
                matrix[:, row]
                + (matrix[:, row + 1 :] * multipliers % prime).sum(axis=1)
            ) % prime
    return matrix


def chinese_remainder(
    moduli: Sequence[int], residues: Sequence[Sequence[int]]
) -> list[int]:
    """Reconstruct the integers of smallest magnitude with the given residues, supplied as one list per modulus."""
    values, product = [0] * len(residues[0]), 1
    for modulus, target_residues in zip(moduli, residues, strict=True):
        inverse = pow(product, -1, modulus)
        values = [
            value + product * ((residue - value) * inverse % modulus)
            for value, residue in zip(values, target_residues)
        ]
        product *= modulus
    return [value - product if 2 * value > product else value for value in values]


def largest_roots(polynomial: Sequence[int], count: int) -> list[Root]:
    """Return the ``count`` largest positive roots of a monic polynomial, counting multiplicity.

    All roots must be real and non-negative, so Descartes' rule of signs gives the exact number in an interval.
    Intervals are bisected to ``ROOT_BITS`` of precision; once a root is isolated, only the polynomial's sign is needed.
    """
    if len(polynomial) < 2:
        return []
    upper_bound = Fraction(1 << abs(polynomial[1]).bit_length())
    # Each interval is (low, high], stored with the number of roots above each endpoint.
    roots = []
    intervals = [
        (Fraction(0), upper_bound, _count_roots_above(polynomial, Fraction(0)), 0)
    ]
    while intervals:
        low, high, above_low, above_high = intervals.pop()
        if above_high >= min(above_low, count):
            continue
        mid = (low + high) / 2
        if (high - low) * (1 << ROOT_BITS) <= low:
            roots.append(Root(mid, min(above_low, count) - above_high))
            continue
        if above_low - above_high > 1:
            above_mid = _count_roots_above(polynomial, mid)
        else:
            above_mid = above_high + (
                next(_taylor_shift(polynomial, mid)) * (-1) ** above_high < 0
            )
        intervals += [
            (low, mid, above_low, above_mid),
            (mid, high, above_mid, above_high),
        ]
    return roots


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    signs = [
        coefficient > 0
        for coefficient in _taylor_shift(polynomial, point)
        if coefficient
    ]
    return sum(left != right for left, right in pairwise(signs))


def _taylor_shift(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at ``point``, starting with the constant term.

    The denominator of ``point`` must be a power of two.
    """
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    quotient = [
        coefficient << bits * index for index, coefficient in enumerate(polynomial)
    ]
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * numerator + coefficient
        )
        yield remainder


def null_space(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Compute ``root.multiplicity`` orthonormal eigenvectors for ``root``, one per row, by inverse iteration.

    The working precision grows with the ratio of the trace to the root, so small eigenvalues stay accurate alongside
    very large ones. Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    size = len(matrix)
    with localcontext(prec=_GUARD_DIGITS + len(str(matrix.trace() // root.value))):
        # Offset the shift slightly, because the system may have no solution at the exact eigenvalue.
        shift = (
            Decimal(root.value.numerator)
            / root.value.denominator
            * (1 + Decimal(2) ** -ROOT_BITS)
        )
        lu, permutation = _lu_factorise(matrix - shift * np.identity(size, object))
        basis = (
            np.random.default_rng(0)
            .integers(-(1 << 30), 1 << 30, (root.multiplicity, size))
            .astype(object)
        )
        for _ in range(_ITERATIONS):
            for index in range(len(basis)):
                vector = _lu_solve(lu, basis[index, permutation])
                for previous in basis[:index]:
                    vector -= previous * (previous @ vector)
                basis[index] = vector / (vector @ vector).sqrt()
    basis = basis.astype(float)
    return basis * np.sign(
        np.take_along_axis(basis, np.abs(basis).argmax(axis=1, keepdims=True), axis=1)
    )


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise ``matrix`` in place with partial pivoting, returning the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix) - 1):
        swap = [k, k + np.abs(matrix[k:, k]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
