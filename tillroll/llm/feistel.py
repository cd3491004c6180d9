"""Keyed permutation of an arbitrary range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence

_FEISTEL_PASSES = 10


class KeyedPermutation:
    """Maps each value to the one `step` positions ahead in a key-dependent cyclic ordering of its domain.

    With the default step there are no fixed points unless the domain has a single value, and a step of -1 inverts a
    step of 1. The `tweak` provides domain separation, so that a phone number and an account number with the same
    digits are mapped independently.
    """

    def __init__(self, key: bytes, step: int = 1):
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute `value` within the range 0 to `domain_size` - 1."""
        position = self._encipher(value, domain_size, tweak, forward=True)
        return self._encipher(
            (position + self._step) % domain_size, domain_size, tweak, forward=False
        )

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol within the alphabet for its position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _encipher(self, value: int, domain_size: int, tweak: str, forward: bool) -> int:
        """Apply the Feistel network over the smallest square covering the domain, cycle walking until back in range."""
        modulus = math.isqrt(domain_size - 1) + 1
        prefix = self._key + f"{tweak}:{domain_size}:".encode()
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(prefix + b"%d:%d" % (round_index, half)).digest(
                    digest_size
                )
            )

        while True:
            left, right = divmod(value, modulus)
            if forward:
                for round_index in range(_FEISTEL_PASSES):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            else:
                for round_index in reversed(range(_FEISTEL_PASSES)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < domain_size:
                return value
