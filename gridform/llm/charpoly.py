"""Exact characteristic polynomials of whole-number matrices, and their roots.

A matrix is reduced to Hessenberg form modulo many primes; the polynomial is read
off each, and the Chinese remainder theorem joins the residues.  A symmetric
matrix has only real roots, for which Descartes' rule of signs is exact: after a
shift by t, the sign changes of the coefficients count the roots above t.
Bisection with that count isolates each root to any precision.

Polynomials are lists of whole numbers, the constant term first.
"""

from __future__ import annotations

import numpy as np

Matrix = list[list[int]]


def primes_below(high: int, bits: int) -> list[int]:
    """The largest primes below ``high`` whose product passes ``bits`` bits."""
    small = np.arange(2, int(high ** .5) + 1)
    found, size = [], 0
    while size <= bits:
        high -= 1
        if (high % small).all():
            found.append(high)
            size += high.bit_length() - 1
    return found


def prime_limit(order: int) -> int:
    """Bound below which a sum of ``order`` products stays under 2 ** 63."""
    return 1 << (62 - order.bit_length()) // 2


def hessenberg(matrix: Matrix, p: int) -> np.ndarray:
    """The matrix modulo a prime, made zero below its first subdiagonal by steps
    that keep the characteristic polynomial."""
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    for k in range(len(h) - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + h[:, k + 2:] @ factor) % p
    return h


def residues(matrix: Matrix, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime."""
    h = hessenberg(matrix, p)
    n = len(h)
    leading = np.zeros((n + 1, n + 1), np.int64)     # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(n):
        weight, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - weight @ leading[:k + 1] % p) % p
    return leading[n].tolist()


def join_residues(primes: list[int], found: list[list[int]]) -> list[int]:
    """The coefficients, between minus and plus half the primes' product, that
    leave the given residues."""
    whole = 1
    for p in primes:
        whole *= p
    parts = [whole // p * pow(whole // p, -1, p) for p in primes]
    joined = [sum(r * part for r, part in zip(column, parts)) % whole for column in zip(*found)]
    return [c - whole if 2 * c > whole else c for c in joined]


def coefficient_bits(matrix: Matrix) -> int:
    """Bits that hold every coefficient and its sign, for a matrix without
    negative eigenvalues: none passes (1 + trace / n) ** n."""
    n = len(matrix)
    return n * (1 + sum(matrix[k][k] for k in range(n)) // n + 1).bit_length() + 2


def roots_above(poly: list[int], t: int) -> int:
    """How many roots of a real-rooted polynomial lie above ``t``."""
    shifted = list(poly)
    for low in range(len(poly) - 1):
        for k in range(len(poly) - 2, low - 1, -1):
            shifted[k] += t * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, high: int, places: int) -> list[int]:
    """The ``count`` largest roots of a real-rooted monic polynomial, times
    2 ** places and rounded up to whole numbers, falling.

    No root may be negative or above ``high``.  Multiple roots are repeated.
    """
    n = len(poly) - 1
    poly = [c << places * (n - k) for k, c in enumerate(poly)]
    above = {-1: n, high << places: 0}               # roots above the points tried
    found = []
    for rank in range(1, count + 1):
        low = max(t for t, r in above.items() if r >= rank)
        top = min(t for t, r in above.items() if r < rank)
        while top - low > 1 and above[low] - above[top] > 1:
            middle = (low + top) // 2
            above[middle] = roots_above(poly, middle)
            low, top = (middle, top) if above[middle] >= rank else (low, middle)
        while top - low > 1:                         # one root left: its sign tells the side
            middle, value = (low + top) // 2, 0
            for c in reversed(poly):
                value = value * middle + c
            beyond = value != 0 and (value < 0) == (rank % 2 == 1)
            low, top = (middle, top) if beyond else (low, middle)
        found.append(top)
    return found
