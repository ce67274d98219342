"""A keyed permutation of the integers below any bound: a Feistel network with cycle walking."""

from collections.abc import Callable, Sequence
from hashlib import sha256, shake_256
from math import isqrt

_ROUNDS = 10


class Feistel:
    """A family of permutations keyed by ``secret``, one for each domain size and ``tweak``."""

    def __init__(self, secret: bytes):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = sha256(secret).digest()

    def shift(self, value: int, size: int, tweak: str, steps: int) -> int:
        """Return the value ``steps`` positions after ``value`` in a keyed order of ``range(size)``.

        Unlike plain encryption, a single step has no fixed points. Negative steps invert the shift.
        """
        modulus = isqrt(size - 1) + 1
        round_func = self._round_function(size, modulus, tweak)

        def encrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in range(_ROUNDS):
                left, right = right, (left + round_func(round_index, right)) % modulus
            return left * modulus + right

        def decrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in reversed(range(_ROUNDS)):
                left, right = (right - round_func(round_index, left)) % modulus, left
            return left * modulus + right

        return _walk(decrypt, (_walk(encrypt, value, size) + steps) % size, size)

    def shift_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str, steps: int
    ) -> list:
        """Apply ``shift`` to a record, keeping each field within its own domain."""
        number, size = 0, 1
        for value, domain in zip(values, domains):
            number = number * len(domain) + domain.index(value)
            size = size * len(domain)
        number = self.shift(number, size, tweak, steps)
        fields = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def _round_function(
        self, size: int, modulus: int, tweak: str
    ) -> Callable[[int, int], int]:
        prefix = self._key + sha256(f"{size}:{tweak}".encode()).digest()
        # Sixteen extra bytes make the modulo bias negligible when reducing by ``modulus``.
        digest_size = modulus.bit_length() // 8 + 17

        def round_func(round_index: int, half: int) -> int:
            return int.from_bytes(
                shake_256(b"%b%d:%d" % (prefix, round_index, half)).digest(digest_size),
                "big",
            )

        return round_func


def _walk(permutation: Callable[[int], int], number: int, size: int) -> int:
    """Cycle-walk a permutation of a slightly larger range until the result is below ``size``."""
    number = permutation(number)
    while number >= size:
        number = permutation(number)
    return number
