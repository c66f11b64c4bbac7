"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

The construction follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002), with
keyed SHAKE-256 as the round function. It is not a certified FF1 implementation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class Permutation:
    """A permutation of ``range(size)`` determined by ``key`` and ``tweak``."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._width = self._side.bit_length() // 8 + 1
        self._seed = hashlib.sha256(key).digest() + f"{size:x}:{tweak}:".encode()

    def forward(self, value: int) -> int:
        """Permute ``value``, cycle walking until the result is in range."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(_NUM_ROUNDS):
                left, right = right, (left + self._mix(round_index, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def backward(self, value: int) -> int:
        """Apply the inverse of :meth:`forward`."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (right - self._mix(round_index, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _mix(self, round_index: int, half: int) -> int:
        message = self._seed + bytes([round_index]) + half.to_bytes(self._width)
        return int.from_bytes(hashlib.shake_256(message).digest(self._width + 8))


class Cipher:
    """Maps each value to its successor in a keyed ordering, so that no value maps to itself.

    With ``reverse``, maps to the predecessor instead, which restores the original value.
    """

    def __init__(self, key: bytes, reverse: bool = False):
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key, self._step = key, -1 if reverse else 1

    def number(self, tweak: str, value: int, size: int) -> int:
        """Map ``value`` to its replacement in ``range(size)``."""
        permutation = Permutation(self._key, tweak, size)
        return permutation.backward((permutation.forward(value) + self._step) % size)

    def symbols[T](
        self, tweak: str, sequence: Sequence[T], alphabets: Sequence[Sequence[T]]
    ) -> list[T]:
        """Map ``sequence`` as one mixed-radix number, keeping each symbol within its alphabet."""
        value = 0
        for symbol, alphabet in zip(sequence, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(tweak, value, math.prod(map(len, alphabets)))
        replaced = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            replaced.append(alphabet[digit])
        return replaced[::-1]
