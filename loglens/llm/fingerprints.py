"""Text fingerprints by Order MinHash, as column expressions without Python.

The k-mers of a text are its runs of three words.  Each is hashed together with the
number of times it occurred before in the text, so that occurrences of one k-mer count
separately.  They are dealt into bins by this hash, and each bin selects its two least.
The selected two are put back in text order and hashed as a tuple.  Two texts agree in a
bin if they share both occurrences in the same order, so likeness falls with edit distance:
moving or repeating passages lowers it as well as replacing them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.llm.personal_data import let

#: Bits of an occurrence's hash that choose its bin: 64 bins.
BIN_BITS = 6
#: Bits that hold a k-mer's position beside its hash.
PLACE_BITS = 24


def order_min_hash(text: Column) -> Column:
    """The fingerprint of ``text``: at most one 64-bit value for each bin, as an array in bin order.

    Equal texts have equal fingerprints.  A null text counts as empty, and an empty text has the fingerprint
    of one empty word.  A text of fewer than three words is represented by the k-mers it has.
    """
    place = (1 << PLACE_BITS) - 1
    bin_of = lambda x: F.shiftrightunsigned(x, 64 - BIN_BITS)
    words = F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", -1)

    def joined(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(hashes, 3, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    def with_place(hashed: Column, i: Column) -> Column:
        return hashed.bitwiseAND(~place).bitwiseOR(i.cast("long").bitwiseAND(place))

    def numbered(ranked: Column) -> Column:
        """Hash each k-mer with its number among equal ones, which are neighbours in ``ranked``, in text order."""
        same = lambda x, i: F.coalesce(F.shiftright(F.get(ranked, i), PLACE_BITS) == F.shiftright(x, PLACE_BITS), F.lit(False))
        steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(PLACE_BITS))))

        def occurrence(x: Column, i: Column) -> Column:
            # The number is the largest distance to an equal k-mer before, found by bisection.
            earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(x, i - n - step), n + step).otherwise(n))
            number = F.when(same(x, i - 1), earlier).otherwise(0)
            return with_place(F.xxhash64(F.shiftright(x, PLACE_BITS), number), x)

        return F.transform(ranked, occurrence)

    def least_two(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, i: (i < 2) | (bin_of(F.get(ranked, F.greatest(i - 2, F.lit(0)))) != bin_of(x)))

    def tuples(chosen: Column) -> Column:
        def tuple_hash(x: Column, i: Column) -> Column:
            after = F.get(chosen, i + 1)
            one, two = F.shiftright(x, PLACE_BITS), F.shiftright(after, PLACE_BITS)
            in_order = x.bitwiseAND(place) < after.bitwiseAND(place)
            return (
                F.when((i > 0) & (bin_of(F.get(chosen, F.greatest(i - 1, F.lit(0)))) == bin_of(x)), F.lit(None))
                .when(after.isNull() | (bin_of(after) != bin_of(x)), F.xxhash64(one))
                .when(in_order, F.xxhash64(one, two))
                .otherwise(F.xxhash64(two, one))
            )

        return F.filter(F.transform(chosen, tuple_hash), lambda x: x.isNotNull())

    kmers = let(F.transform(words, lambda w: F.xxhash64(w)), joined)
    occurrences = let(F.sort_array(F.transform(kmers, with_place)), numbered)
    return let(let(F.sort_array(occurrences), least_two), tuples)


def likeness(one: Column, other: Column) -> Column:
    """The share of bins in which two fingerprints agree, from 0 to 1."""
    return F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of hexadecimal values."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")
