"""Eigenvalues and eigenvectors of symmetric integer matrices without rounding on the way.

The characteristic polynomial is computed modulo many primes, by reduction to Hessenberg form, and put
together by the Chinese remainder theorem. All its roots are real, so the number of sign changes in the
coefficients of ``p(x + a)`` is exactly the number of roots above ``a``: halving intervals by that count
separates the roots, and the sign of ``p`` narrows them down. Eigenvectors come from inverse iteration in
decimal arithmetic of ``DIGITS`` digits. Matrices must not have negative eigenvalues.
"""

from __future__ import annotations

import decimal
from fractions import Fraction

import numpy as np

# Primes below 2**31, so that products of two remainders fit into 63 bits.
LARGEST = (1 << 31) - 1
DIGITS = 80
# Roots are narrowed down to this share of the trace, and what is closer counts as one multiple root.
ROOT_BITS = 170


def _is_prime(n: int) -> bool:
    """Exact for n below 3,215,031,751 with these four bases."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n % 2 == 1 and all(base == n or pow(base, odd, n) in (1, n - 1) or any(pow(base, odd << k, n) == n - 1 for k in range(1, twos))
                              for base in (2, 3, 5, 7))


def primes_for(matrix: list[list[int]]) -> list[int]:
    """Primes whose product exceeds twice every coefficient of the characteristic polynomial. The
    coefficients' sizes add up to the product of (1 + eigenvalue), at most (1 + mean eigenvalue)**n."""
    size = len(matrix)
    bits = 2 + size * (1 + sum(matrix[i][i] for i in range(size)) // size + 1).bit_length()
    found, candidate = [], LARGEST
    while bits > 0:
        if _is_prime(candidate):
            found.append(candidate)
            bits -= 30
        candidate -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``prime``, constant term first."""
    size = len(matrix)
    a = np.array([[value % prime for value in row] for row in matrix], np.int64)
    for column in range(size - 2):
        pivots = np.flatnonzero(a[column + 1:, column])
        if not len(pivots):
            continue
        pivot, target = column + 1 + pivots[0], column + 1
        a[[pivot, target]] = a[[target, pivot]]
        a[:, [pivot, target]] = a[:, [target, pivot]]
        factors = a[target + 1:, column] * pow(int(a[target, column]), -1, prime) % prime
        a[target + 1:] = (a[target + 1:] - factors[:, None] * a[target] % prime) % prime
        # The inverse operation on columns keeps the matrix similar.
        a[:, target] = (a[:, target] + (a[:, target + 1:] * factors % prime).sum(1)) % prime
    # Polynomials of the leading blocks, each from those before it.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - int(a[k - 1, k - 1]) * leading[k - 1]) % prime
        below = 1
        for i in range(1, k):
            below = below * int(a[k - i, k - i - 1]) % prime
            if not below:
                break
            leading[k] = (leading[k] - int(a[k - i - 1, k - 1]) * below % prime * leading[k - i - 1]) % prime
    return leading[size].tolist()


def combine(remainders: dict[int, list[int]]) -> list[int]:
    """The integers whose remainders modulo each prime are given, between plus and minus half the product."""
    product, values = 1, [0] * len(next(iter(remainders.values())))
    for prime, rest in remainders.items():
        inverse = pow(product, -1, prime)
        values = [value + product * ((r - value) * inverse % prime) for value, r in zip(values, rest)]
        product *= prime
    return [value - product if 2 * value > product else value for value in values]


def _roots_above(polynomial: list[int], at: Fraction) -> int:
    """How many roots lie above ``at``, multiple ones counted as often as they occur."""
    top, bottom = at.numerator, at.denominator
    shifted, scale = [], 1
    for value in reversed(polynomial):  # coefficients for x / bottom, times bottom**degree
        shifted.append(value * scale)
        scale *= bottom
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += top * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive(polynomial: list[int], at: Fraction) -> bool:
    top, bottom, value, scale = at.numerator, at.denominator, 0, 1
    for coefficient in reversed(polynomial):
        value = value * top + coefficient * scale
        scale *= bottom
    return value > 0


def largest_roots(polynomial: list[int], most: int) -> list[tuple[Fraction, int]]:
    """The largest positive roots, falling, each with its multiplicity, until they are ``most`` or all."""
    zeros = next(i for i, value in enumerate(polynomial) if value)
    polynomial = polynomial[zeros:]
    if len(polynomial) == 1:
        return []
    high = Fraction(1 << (-polynomial[-2]).bit_length())  # above the sum of all roots
    narrow = high / (1 << ROOT_BITS)
    found, left = [], [(Fraction(0), high, len(polynomial) - 1, 0)]  # intervals: low, high, roots above each
    while left and sum(times for _, times in found) < most:
        low, high, above_low, above_high = left.pop()
        times = above_low - above_high
        if not times:
            continue
        if times == 1:
            below = _positive(polynomial, low)
            while high - low > narrow:
                middle = (low + high) / 2
                low, high = (middle, high) if _positive(polynomial, middle) == below else (low, middle)
        if high - low <= narrow:
            found.append(((low + high) / 2, times))
            continue
        middle = (low + high) / 2
        above = _roots_above(polynomial, middle)
        left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def eigenvectors(matrix: list[list[int]], root: Fraction, times: int) -> np.ndarray:
    """``times`` orthogonal unit vectors for an eigenvalue of that multiplicity."""
    size = len(matrix)
    with decimal.localcontext(decimal.Context(prec=DIGITS)):
        value = decimal.Decimal(root.numerator) / root.denominator
        a = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
        a[np.diag_indices(size)] -= value
        # Any full-rank start will do; it is the same in every run.
        start = np.random.default_rng(size).integers(1, 1000, (size, times))
        b = np.array([[decimal.Decimal(int(x)) for x in row] for row in start], object)
        tiny = sum(decimal.Decimal(matrix[i][i]) for i in range(size)) * decimal.Decimal(10) ** -(DIGITS - 10)
        order, factors = np.arange(size), []
        for k in range(size):
            pivot = k + int(np.argmax(abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.multiply.outer(a[k + 1:, k], a[k, k + 1:])
        for _ in range(3):
            b = b[order]
            for k in range(size):
                b[k + 1:] -= np.multiply.outer(a[k + 1:, k], b[k])
            for k in reversed(range(size)):
                b[k] /= a[k, k]
                b[:k] -= np.multiply.outer(a[:k, k], b[k])
            for j in range(times):
                for _ in range(2):
                    for i in range(j):
                        b[:, j] -= b[:, i] * (b[:, i] * b[:, j]).sum()
                b[:, j] /= (b[:, j] * b[:, j]).sum().sqrt()
        return b.astype(float)
