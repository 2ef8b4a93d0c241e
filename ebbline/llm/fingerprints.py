"""Rolling-hash fingerprints as Spark columns, which can be combined without the source sequences.

A fingerprint is a sequence's `length` and, in each of several lanes, the polynomial hash
`h[0] + h[1] * x + h[2] * x**2 + ...` of its items' hashes modulo a prime (Karp and Rabin, 1987).
Fingerprints form a monoid under `joined` with `empty` as the identity, so the result does not
depend on how items are grouped. `x` has a modular inverse, so a known prefix can be removed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from random import Random

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ebbline.functions.grids import array_literal


@dataclass(frozen=True)
class Fingerprints:
    """Fingerprint operations over `lanes` hashes. `prime` is below 2**31 so products fit a long."""

    lanes: int = 3
    prime: int = 2**31 - 1

    def empty(self) -> Column:
        """Return the fingerprint of the empty sequence."""
        return self._of(F.lit(0), [F.lit(0)] * self.lanes)

    def of_item(self, *fields: Column | str) -> Column:
        """Return the fingerprint of a single item. Its fields must not be null."""
        return self._of(
            F.lit(1), (F.xxhash64(F.lit(lane), *fields) for lane in range(self.lanes))
        )

    def joined(self, prefix: Column, suffix: Column) -> Column:
        """Return the fingerprint of the concatenation of two sequences."""
        hashes = (
            prefix[lane] + suffix[lane] * self._power(base, prefix["length"])
            for lane, base in self._bases()
        )
        return self._of(prefix["length"] + suffix["length"], hashes)

    def without_head(self, combined: Column, prefix: Column) -> Column:
        """Return the fingerprint of `combined` with `prefix` removed."""
        hashes = (
            (combined[lane] - prefix[lane])
            * self._power(pow(base, -1, self.prime), prefix["length"])
            for lane, base in self._bases()
        )
        return self._of(combined["length"] - prefix["length"], hashes)

    def without_tail(self, combined: Column, suffix: Column) -> Column:
        """Return the fingerprint of `combined` with `suffix` removed."""
        length = combined["length"] - suffix["length"]
        hashes = (
            combined[lane] - suffix[lane] * self._power(base, length)
            for lane, base in self._bases()
        )
        return self._of(length, hashes)

    def running(self, segment: Column, window: WindowSpec) -> Column:
        """Concatenate the `segment` fingerprints over a window frame ending at the current row."""
        length = F.sum(segment["length"]).over(window)
        terms = (
            segment[lane] * self._power(base, length - segment["length"])
            for lane, base in self._bases()
        )
        return self._of(
            length, (F.sum(term % self.prime).over(window) for term in terms)
        )

    def _bases(self) -> list[tuple[str, int]]:
        """Return the field name and polynomial base `x` of each lane."""
        return [
            (f"lane{n}", Random(n).randrange(2, self.prime - 1))
            for n in range(self.lanes)
        ]

    def _of(self, length: Column, values: Iterable[Column]) -> Column:
        prime = F.lit(self.prime).cast("bigint")
        lanes = (
            F.pmod(value, prime).alias(lane)
            for value, (lane, _) in zip(values, self._bases())
        )
        return F.struct(length.cast("bigint").alias("length"), *lanes)

    def _power(self, base: int, exponent: Column) -> Column:
        """Compute a modular power by multiplying one lookup table entry per exponent byte."""
        exponent = (exponent % (self.prime - 1)).cast("int")

        def lookup_factor(shift: int) -> Column:
            powers = (pow(base, byte << shift, self.prime) for byte in range(256))
            return array_literal(powers, "bigint")[
                F.shiftright(exponent, shift).bitwiseAND(255)
            ]

        factors = map(lookup_factor, range(0, self.prime.bit_length(), 8))
        return reduce(lambda acc, factor: acc * factor % self.prime, factors)
