"""A keyed permutation of mixed-radix digit arrays, implemented as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytraits.functions.once import bind_once

_ROUNDS = 10


def permute(
    digits: Column, bases: Column, key: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of at least two digits, each less than its base, to another such array.

    This is a Feistel network whose halves are the even and odd positions. Each round shifts one half by offsets
    derived from the SHA-256 of the key and the other half, so the inverse can recompute them.
    """

    def apply_round(state: Column, round_num: Column, bases: Column) -> Column:
        def is_active(pos: Column) -> Column:
            return (pos + round_num) % 2 == 0

        def shift_digit(digit: Column, pos: Column, digest: Column) -> Column:
            offset = F.pmod(F.xxhash64(digest, pos), F.get(bases, pos))
            shifted = F.pmod(
                digit - offset if inverse else digit + offset, F.get(bases, pos)
            )
            return F.when(is_active(pos), shifted).otherwise(digit)

        inactive_half = F.filter(state, lambda _, pos: ~is_active(pos))
        digest = F.sha2(
            F.concat_ws(
                "|", key, round_num, bases.cast("string"), inactive_half.cast("string")
            ),
            256,
        )
        return bind_once(
            digest,
            lambda bound_digest: F.transform(
                state, lambda digit, pos: shift_digit(digit, pos, bound_digest)
            ),
        )

    first_round, last_round = (_ROUNDS, 1) if inverse else (1, _ROUNDS)
    rounds = F.sequence(F.lit(first_round), F.lit(last_round))
    initial_state = digits.cast("array<bigint>")
    return bind_once(
        bases,
        lambda bound_bases: F.aggregate(
            rounds,
            initial_state,
            lambda state, round_num: apply_round(state, round_num, bound_bases),
        ),
    )
