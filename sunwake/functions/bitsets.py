"""Sets of signals packed into arrays of 63-bit words.

Many questions need one bit per signal: is it supplied, raised, out of range? Packing these bits right after
the scan lets a few words cross the shuffle in place of the whole wide row.
"""

import math
from collections.abc import Iterable, Sequence

from sunwake.functions.sql import array

WORD_BITS = 63


def word_count(size: int) -> int:
    return max(1, math.ceil(size / WORD_BITS))


def words(conditions: Sequence[str]) -> list[str]:
    """One bigint per 63 conditions, with a bit set for each that is true."""
    bits = [
        f"if({condition}, {1 << index % WORD_BITS}L, 0L)"
        for index, condition in enumerate(conditions)
    ]
    return [
        _bitwise_or(bits[word * WORD_BITS : (word + 1) * WORD_BITS])
        for word in range(word_count(len(bits)))
    ]


def _bitwise_or(bits: Sequence[str]) -> str:
    """A balanced tree, because analysing a chain takes time quadratic in its length."""
    if len(bits) <= 1:
        return bits[0] if bits else "0L"
    middle = len(bits) // 2
    return f"({_bitwise_or(bits[:middle])} | {_bitwise_or(bits[middle:])})"


def pack(conditions: Sequence[str]) -> str:
    """The set of the positions whose condition is true."""
    return array(words(conditions))


def contains(bitset: str, index: str) -> str:
    return (
        f"(getbit({bitset}[int({index} div {WORD_BITS})], {index} % {WORD_BITS}) = 1)"
    )


def count_among(bitset: str, indexes: Iterable[int]) -> str:
    """How many of the given positions are in the set."""
    masks: dict[int, int] = {}
    for index in indexes:
        word, bit = divmod(index, WORD_BITS)
        masks[word] = masks.get(word, 0) | 1 << bit
    return (
        "("
        + " + ".join(
            f"bit_count({bitset}[{word}] & {mask}L)" for word, mask in masks.items()
        )
        + ")"
    )


def positions(bitset: str, size: int) -> str:
    """The members of a set over ``size`` positions, in ascending order."""
    return f"filter(sequence(0, {max(size - 1, 0)}), position -> {contains(bitset, 'position')})"
