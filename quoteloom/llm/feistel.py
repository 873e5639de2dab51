"""Keyed, format-preserving permutations of bounded integers and strings."""

import hmac
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import shake_256
from math import isqrt, prod

_PASSES = 10


@dataclass(frozen=True)
class Permutation:
    """A family of permutations with no fixed points, derived from a secret key.

    A Feistel network with cycle walking (Black and Rogaway, "Ciphers with arbitrary finite
    domains", 2002) defines a secret ordering of the domain. Each value maps to its successor in
    that ordering, or to its predecessor if `inverse` is set. Each tweak has a separate ordering.
    """

    key: bytes
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Permutation(inverse={self.inverse})"

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute `value` within the range 0 to `size` - 1."""
        subkey = hmac.digest(self.key, f"{size:x}:{tweak}".encode(), "sha256")
        rank = _cycle_walk(value, size, subkey, forward=True)
        return _cycle_walk(
            (rank + (-1 if self.inverse else 1)) % size, size, subkey, forward=False
        )

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute `values` as one mixed-radix integer, keeping each value within its domain."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(encoded, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, digit = divmod(encoded, len(domain))
            permuted.append(domain[digit])
        return permuted[::-1]


def _cycle_walk(value: int, size: int, subkey: bytes, forward: bool) -> int:
    """Apply the Feistel network repeatedly until the result is less than `size`.

    The network's domain is `size` rounded up to a perfect square.
    """
    modulus = isqrt(size - 1) + 1
    num_bytes = modulus.bit_length() // 8 + 16

    def round_function(round_idx: int, half: int) -> int:
        message = subkey + bytes([round_idx]) + half.to_bytes(num_bytes, "big")
        return int.from_bytes(shake_256(message).digest(num_bytes), "big")

    while True:
        left, right = divmod(value, modulus)
        for round_idx in range(_PASSES):
            if forward:
                left, right = right, (left + round_function(round_idx, right)) % modulus
            else:
                left, right = (
                    right - round_function(_PASSES - 1 - round_idx, left)
                ) % modulus, left
        value = left * modulus + right
        if value < size:
            return value
