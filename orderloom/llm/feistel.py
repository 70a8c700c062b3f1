"""A keyed permutation of any finite range of integers (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Item = TypeVar("Item")

_ROUNDS = range(10)
_SPARE_BYTES = 16


@dataclass(frozen=True)
class Permutation:
    """Maps a value to its successor or predecessor in a secret order derived from the key.

    The order comes from a Feistel network over the smallest square that covers the range, with
    cycle walking until the result is in range. Stepping through this order avoids the fixed points
    that the Feistel network alone would occasionally produce.
    """

    key: bytes = field(repr=False)
    backward: bool = False

    def number(self, value: int, size: int, domain: str) -> int:
        """Permute a value within ``range(size)``. Each domain and size has its own permutation."""
        base_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{domain}:{size}:".encode()
        )
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            round_hash = base_hash.copy()
            round_hash.update(f"{round_index}:{half}".encode())
            return int.from_bytes(
                round_hash.digest(modulus.bit_length() // 8 + _SPARE_BYTES)
            )

        def cycle_walk(number: int, inverse: bool) -> int:
            while True:
                left, right = divmod(number, modulus)
                for round_index in reversed(_ROUNDS) if inverse else _ROUNDS:
                    if inverse:
                        left, right = (
                            right - round_function(round_index, left)
                        ) % modulus, left
                    else:
                        left, right = (
                            right,
                            (left + round_function(round_index, right)) % modulus,
                        )
                if (number := left * modulus + right) < size:
                    return number

        position = cycle_walk(value, inverse=False) + (-1 if self.backward else 1)
        return cycle_walk(position % size, inverse=True)

    def items(
        self, values: Sequence[Item], alphabets: Sequence[Sequence[Item]], domain: str
    ) -> list[Item]:
        """Permute the values as one mixed-radix number, keeping each within its own alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
