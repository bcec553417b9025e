"""Fingerprints that estimate how many word shingles two texts share, with SQL functions alone.

This is one-permutation MinHash (Li, Owen and Zhang 2012) with optimal densification (Shrivastava
2017), of which only the lowest bits are stored (Li and König 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from touchline.llm.expressions import evaluate_once, split_words

_DIRECT_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """A fingerprint format: ``bits`` for each of ``bins``, 128 bytes by default.

    Only fingerprints of one format can be compared. The standard error of a likeness is at most
    about ``0.55 / sqrt(bins)``.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins < 64 or self.bins.bit_count() != 1:
            raise ValueError("bins must be a power of two, at least 64")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")

    def fingerprint(self, text: Column | str) -> Column:
        """The packed bits as an array of longs, never null. Case and spacing do not count.

        A text with too few words for a shingle has them all as one. So all texts without words,
        the null text among them, have the same fingerprint and resemble no other.
        """
        minima = self._bin_minima(
            evaluate_once(split_words(lower(text)), self._shingle_hashes)
        )
        return evaluate_once(evaluate_once(minima, self._densified), self._packed)

    def likeness(self, one: Column, other: Column) -> Column:
        """The estimated Jaccard similarity of two fingerprints' texts, from 0 to 1.

        Different minima agree in their low bits by chance, and that share is taken out.
        """
        lowest_bits = (
            sum(1 << place for place in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def differing(left: Column, right: Column) -> Column:
            changed = left.bitwiseXOR(right)
            shifted = [shiftrightunsigned(changed, by) for by in range(self.bits)]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lowest_bits)
            )

        unequal = aggregate(zip_with(one, other, differing), lit(0), lambda a, b: a + b)
        estimate = 1 - unequal / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, tokens: Column) -> Column:
        last = greatest(size(tokens) - self.shingle_words, lit(0))
        return transform(
            sequence(lit(0), last),
            lambda at: xxhash64(
                *(get(tokens, at + k) for k in range(self.shingle_words))
            ),
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """The least hash of each bin, or null. The leading bits of a hash are its bin.

        Each bin's largest possible value is sorted in, so that every bin has a first entry.
        """
        shift = 65 - self.bins.bit_length()
        top = (1 << shift) - 1
        ceilings = (
            f"{(at << shift) + top}L" for at in range(-self.bins // 2, self.bins // 2)
        )

        def firsts(ordered: Column) -> Column:
            def opens_bin(value: Column, at: Column) -> Column:
                return (at == 0) | (get(ordered, at - 1).bitwiseOR(top) < value)

            return F.filter(ordered, opens_bin)

        ordered = sort_array(concat(hashes, expr(f"array({', '.join(ceilings)})")))
        return transform(
            evaluate_once(ordered, firsts),
            lambda low: when(low.bitwiseOR(top) > low, low),
        )

    def _densified(self, minima: Column) -> Column:
        """An empty bin borrows from the first filled one in its own random order of all bins.

        The order starts with a few direct probes and goes on by a hash of the two bins, so the
        search always ends. A borrowed value is hashed anew, lest one chance agreement of low
        bits be repeated in every bin that borrows it.
        """

        def borrowed(at: Column, filled: Column) -> Column:
            probes = [
                pmod(F.hash(at, lit(k)), self.bins) for k in range(_DIRECT_PROBES)
            ]
            ranked = transform(
                filled, lambda to: xxhash64(at, to).bitwiseAND(-self.bins) + to
            )
            probes.append(pmod(array_min(ranked), self.bins).cast("int"))
            return xxhash64(coalesce(*(get(minima, probe) for probe in probes)), at)

        def densify(filled: Column) -> Column:
            return transform(
                minima, lambda own, at: coalesce(own, borrowed(at, filled))
            )

        numbers = transform(minima, lambda own, at: when(own.isNotNull(), at))
        return evaluate_once(array_compact(numbers), densify)

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits
        low_bits = (1 << self.bits) - 1

        def push(packed: Column, at: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                get(values, at).bitwiseAND(low_bits)
            )

        def pack(first: Column) -> Column:
            return aggregate(
                sequence(first, first + per_long - 1), lit(0).cast("long"), push
            )

        return transform(sequence(lit(0), lit(self.bins - 1), lit(per_long)), pack)


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
