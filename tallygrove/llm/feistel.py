"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

A number is an array of digits, each with its own radix. The digits at even and odd positions form
the two halves of a Feistel network. Each round adds a pad to every digit of one half, modulo its
radix. The pad is derived from the SHA-256 of the key and the other half. The design is modeled on
NIST FF1, but it is not FF1 and has not undergone cryptanalysis.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    get,
    left,
    lit,
    pmod,
    sha2,
    transform,
    when,
)

from tallygrove.llm.columns import bind_once

# Maps (digits, radices) to permuted digits.
Permute = Callable[[Column, Column], Column]

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations derived from `key`. Set `is_inverse` to invert them."""

    key: str = field(repr=False)
    is_inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a permutation needs a key")

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Permute a number within its radices. Each `domain` has an independent permutation."""
        subkey = hashlib.sha256(f"{domain}\0{self.key}".encode()).hexdigest()
        direction = -1 if self.is_inverse else 1
        rounds = lit(list(range(_NUM_ROUNDS))[::direction])

        def run_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, position: (position + round_index) % 2 == 1
                )
                seed_parts = [
                    part.cast("string") for part in (round_index, bases, fixed_half)
                ]
                seed = sha2(concat_ws("|", lit(subkey), *seed_parts), 256)

                def shift_digit(
                    digest: Column, digit: Column, position: Column
                ) -> Column:
                    pad = conv(
                        left(sha2(concat(digest, position), 256), lit(15)), 16, 10
                    )
                    shifted = pmod(
                        digit + direction * pad.cast("bigint"), get(bases, position)
                    )
                    return when((position + round_index) % 2 == 0, shifted).otherwise(
                        digit
                    )

                return bind_once(
                    seed, lambda s: transform(state, lambda d, i: shift_digit(s, d, i))
                )

            # The accumulator type must allow nulls, even if the input digits are non-nullable.
            return aggregate(rounds, digits.cast("array<bigint>"), apply_round)

        return bind_once(radices, run_rounds)
