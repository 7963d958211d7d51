"""Keyed permutations of ``range(size)`` for any size, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from typing import TypeVar

Symbol = TypeVar("Symbol")

ROUNDS = 10


class Permutation:
    """Maps each value to another in the same domain; ``inverse`` reverses the mapping.

    A value is encrypted, incremented by one and decrypted. The domain therefore forms a single
    secret cycle, so no value is ever its own pseudonym.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty.")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if inverse else 1

    def of_number(self, value: int, size: int, tweak: str) -> int:
        """Permute a value within ``range(size)``. Each tweak selects an independent permutation."""
        encrypted = self._walk(value, size, tweak, forwards=True)
        return self._walk((encrypted + self._step) % size, size, tweak, forwards=False)

    def of_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Permute a sequence as a mixed-radix number, keeping each position within its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.of_number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, forwards: bool) -> int:
        """Cycle-walk over a square domain of at least ``size`` until the value is in range."""
        modulus = math.isqrt(size - 1) + 1
        seed = self._key + f"{tweak}/{size:x}/".encode()
        n_bytes = modulus.bit_length() // 8 + 16
        rounds, sign = (range(ROUNDS), 1) if forwards else (range(ROUNDS)[::-1], -1)
        while True:
            halves = list(divmod(value, modulus))
            for round_num in rounds:
                target = round_num % 2
                other = halves[1 - round_num % 2]
                digest = hashlib.shake_256(
                    seed + f"{round_num}/{other:x}".encode()
                ).digest(n_bytes)
                halves[target] = (
                    halves[target] + sign * int.from_bytes(digest)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value
