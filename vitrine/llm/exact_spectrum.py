"""Eigenvalues and eigenvectors of symmetric integer matrices, by exact arithmetic.

The characteristic polynomial is found modulo many primes and put together by
Chinese remaindering. Its roots are isolated by counting sign changes, which
is exact for polynomials with real roots only. Eigenvectors come from inverse
iteration in fixed point, wide enough that doubles are right to the last bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

ROOT_BITS = 192


def primes_below(limit: int, product_bits: int) -> list[int]:
    """The largest primes under `limit` whose product has more than `product_bits` bits."""
    found, product, n = [], 1, limit - 1
    while product.bit_length() <= product_bits:
        if all(_strong(n, base) for base in (2, 3, 5, 7)):
            found.append(n)
            product *= n
        n -= 1
    return found


def _strong(n: int, base: int) -> bool:
    """The strong pseudoprime test, which with bases 2, 3, 5 and 7 is exact under 3.2e9."""
    if n % 2 == 0:
        return False
    odd, halvings = n - 1, 0
    while odd % 2 == 0:
        odd, halvings = odd // 2, halvings + 1
    x = pow(base, odd, n)
    return x == 1 or any(pow(x, 1 << i, n) == n - 1 for i in range(halvings))


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that hold any coefficient of a positive semidefinite matrix's polynomial, with its sign.

    The k-th coefficient is a sum over products of k eigenvalues, which is
    largest, for a given trace, when all are equal.
    """
    d, trace = len(matrix), max(1, int(np.trace(matrix)))
    return 2 + max(math.comb(d, k).bit_length() + math.ceil(k * max(0.0, math.log2(trace) - math.log2(d))) for k in range(d + 1))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """det(x - matrix) modulo a prime under 2^31, lowest power first, by a Hessenberg form."""
    d = len(matrix)
    h = (matrix % prime).astype(np.int64)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        if below[0]:
            i = m + below[0]
            h[[m, i]] = h[[i, m]]
            h[:, [m, i]] = h[:, [i, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % prime).sum(1)) % prime
    polynomials = [np.zeros(d + 1, np.int64)]
    polynomials[0][0] = 1
    for m in range(d):
        grown = (np.roll(polynomials[m], 1) - h[m, m] * polynomials[m]) % prime
        step = 1
        for i in range(m - 1, -1, -1):
            step = step * int(h[i + 1, i]) % prime
            grown = (grown - int(h[i, m]) * step % prime * polynomials[i]) % prime
        polynomials.append(grown)
    return polynomials[d].tolist()


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The coefficients, of either sign, that leave the given residues for each prime."""
    modulus = math.prod(residues)
    shares = [(modulus // p) * pow(modulus // p, -1, p) for p in residues]
    sums = [sum(a * b for a, b in zip(shares, column)) % modulus for column in zip(*residues.values())]
    return [x - modulus if 2 * x > modulus else x for x in sums]


@dataclass
class Root:
    """A root near middle / 2^shift, and how many roots lie there."""
    middle: int
    shift: int
    count: int


def above(polynomial: list[int], at: int, shift: int) -> int:
    """How many roots exceed at / 2^shift, each as often as it occurs.

    The polynomial moved there has as many positive roots as its coefficients
    change sign (Descartes' rule, exact as all roots are real).
    """
    while shift and at % 2 == 0:
        at, shift = at // 2, shift - 1
    d = len(polynomial) - 1
    moved = [c << (shift * (d - k)) for k, c in enumerate(polynomial)]
    for i in range(d):
        for k in range(d - 1, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def exceeds(polynomial: list[int], at: int, shift: int, count_above: int) -> bool:
    """Whether the single root of an interval lies above at / 2^shift; `count_above` roots lie above the interval."""
    while shift and at % 2 == 0:
        at, shift = at // 2, shift - 1
    value, d = 0, len(polynomial) - 1
    for k in range(d, -1, -1):
        value = value * at + (polynomial[k] << (shift * (d - k)))
    return value != 0 and (value < 0) != (count_above % 2 == 1)


def largest_roots(polynomial: list[int], wanted: int, size_bits: int) -> list[Root]:
    """The largest positive roots, falling, of a polynomial whose roots are real and under 2^size_bits.

    Each is known to 2^-192 of the largest possible one. Roots that stay
    together at that width count as one root that occurs several times.
    """
    shift = max(0, ROOT_BITS - size_bits)
    found, missing = [], min(wanted, above(polynomial, 0, 0))
    intervals = [(0, 1 << (size_bits + shift), 0, above(polynomial, 0, 0))]
    while intervals and missing > 0:
        low, high, over, until = intervals.pop()
        if until - over == 1:
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if exceeds(polynomial, middle, shift, over) else (low, middle)
        if high - low == 1:
            found.append(Root(2 * high - 1, shift + 1, until - over))
            missing -= until - over
            continue
        middle = (low + high) // 2
        between = above(polynomial, middle, shift)
        intervals += [part for part in ((low, middle, between, until), (middle, high, over, between)) if part[3] > part[2]]
    return found


def eigenvectors(matrix: np.ndarray, root: Root) -> list[np.ndarray]:
    """Orthonormal vectors of the space that `matrix` minus a root maps to almost nothing.

    The matrix is factored once with row exchanges, in fixed point; two rounds
    of inverse iteration from fixed starts then find the space.
    """
    d, bits = len(matrix), ROOT_BITS + 96
    a = np.array([[int(x) << bits for x in row] for row in matrix], dtype=object)
    value = root.middle << bits >> root.shift
    for i in range(d):
        a[i, i] -= value
    order = list(range(d))
    for k in range(d):
        best = max(range(k, d), key=lambda i: abs(a[i, k]))
        a[[k, best]] = a[[best, k]]
        order[k], order[best] = order[best], order[k]
        a[k, k] = a[k, k] or 1
        if k + 1 < d:
            a[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:]) >> bits
    found: list[np.ndarray] = []
    for start in range(root.count):
        x = np.array([pow(3, (start + 1) * (i + 1), 10_007) - 5_003 << bits for i in range(d)], dtype=object)
        for _ in range(3):
            x = x[order]
            for k in range(1, d):
                x[k] -= (a[k, :k] * x[:k]).sum() >> bits
            for k in range(d - 1, -1, -1):
                rest = (a[k, k + 1:] * x[k + 1:]).sum() >> bits if k + 1 < d else 0
                x[k] = ((x[k] - rest) << bits) // a[k, k]
            x = _unit(x, bits)
            for _ in range(2):
                for other in found:
                    x = _unit(x - ((x * other).sum() * other >> 2 * bits), bits)
        found.append(x)
    return [np.array([v / (1 << bits) for v in x]) for x in found]


def _unit(x: np.ndarray, bits: int) -> np.ndarray:
    """A vector scaled to length 1 in fixed point."""
    extra = max(0, bits + 64 - int(max(abs(v) for v in x)).bit_length())
    x = x << extra
    return (x << bits) // (math.isqrt(int((x * x).sum())) or 1)
