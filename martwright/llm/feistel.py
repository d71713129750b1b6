"""Format-preserving encryption of mixed-radix digit strings, as a Spark expression (Bellare et al., SAC 2009)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.corpus import let

PASSES = 10


@dataclass(frozen=True)
class FeistelNetwork:
    """A Feistel network whose halves are the even and odd positions. Each ``tweak`` gives a different permutation.

    A round adds a keyed SHA-256 hash of one half to the other, digit by digit modulo each digit's base. This is
    invertible for any hash function, so the network is a bijection on the digit strings of a given format.
    """

    key: str = field(repr=False)
    tweak: str
    backwards: bool = False

    def __call__(self, digits: Column, bases: Column) -> Column:
        """Encrypt an array of digits, or decrypt it if ``backwards`` is set. Each digit must be in ``[0, base)``."""
        rounds = list(range(PASSES))[:: -1 if self.backwards else 1]

        def apply_rounds(bases: Column) -> Column:
            initial = digits.cast("array<bigint>")
            return F.aggregate(
                F.lit(rounds),
                initial,
                lambda state, round_index: self._pass(state, bases, round_index),
            )

        return let(bases, apply_rounds)

    def _pass(self, digits: Column, bases: Column, round_index: Column) -> Column:
        def is_fixed(position: Column) -> Column:
            return (position + round_index) % 2 == 1

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", seed, position), 256), 1, 15),
                16,
                10,
            ).cast("bigint")
            shifted = digit - shift if self.backwards else digit + shift
            return F.when(is_fixed(position), digit).otherwise(
                F.pmod(shifted, bases[position])
            )

        fixed_half = F.filter(digits, lambda _, position: is_fixed(position)).cast(
            "string"
        )
        seed = F.concat_ws(
            ":",
            F.lit(self.key),
            F.lit(self.tweak),
            round_index,
            bases.cast("string"),
            fixed_half,
        )
        return let(
            seed,
            lambda seed: F.transform(
                digits, lambda digit, position: shift_digit(seed, digit, position)
            ),
        )
