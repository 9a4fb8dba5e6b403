"""Document fingerprints by Order MinHash, in built-in column functions only.

A text is read as tokens.  A word of up to sixteen characters is one token; in
longer runs without white space, such as Chinese text or encoded data, a token
of six characters starts at every character, so an edit only changes the tokens
around it.  Every run of `WORDS` tokens is a k-mer, numbered by how often it
occurred before, so repeats count.  Each numbered k-mer gets one place on a hash
ring.  A component of the fingerprint starts at its own point of the ring and
selects the next `PICKS` k-mers from there: the minimal ones under that
component's order.  The selected k-mers are put back into text order and hashed
together, so a component survives only if the same k-mers are kept in the same
order, which is what makes likeness follow edit distance rather than mere
overlap.

Defined results: a null text counts as empty; all texts without tokens share
one fingerprint; equal texts have equal fingerprints; a text shorter than a
k-mer is one k-mer.  Any length works: cost grows as n log n, and text order is
exact within the first eight million tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tokens in a k-mer, and k-mers selected for each component.
WORDS = 3
PICKS = 2
#: The first group is the token: a whole word, or the next characters of a longer run.
TOKEN = r"(?=((?<!\S)\S{1,16}(?!\S)|\S{1,6}))(?:(?<!\S)\S{1,16}(?!\S)|\S)"
#: Components are 2 ** ORDER_BITS.
ORDER_BITS = 5
#: Low bits of a packed k-mer that hold its position; the others hold its hash.
POSITION_BITS = 23
POSITION = (1 << POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _packed(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed, POSITION_BITS).bitwiseOR(position)


def _kmer(x: Column) -> Column:
    return F.shiftrightunsigned(x, POSITION_BITS)


def _repeated(ordered: Column) -> Callable[[Column, Column], Column]:
    """Whether a sorted k-mer equals the one before it."""
    return lambda x, i: (i > 0) & (_kmer(F.get(ordered, i - 1)) == _kmer(x))


def _numbered(repeats: Column) -> Column:
    """Give sorted repeats the numbers 1, 2, ... and a place on the ring for each number."""
    repeated = _repeated(repeats)
    starts = F.filter(F.sequence(F.lit(0), F.size(repeats) - 1), lambda i: ~repeated(F.get(repeats, i), i))
    numbers = _let(starts, lambda s: F.flatten(F.transform(s, lambda first, r: F.sequence(
        F.lit(1), F.coalesce(F.get(s, r + 1), F.size(repeats)) - first))))
    return F.zip_with(repeats, numbers, lambda x, number: _packed(
        F.xxhash64(_kmer(x), number), x.bitwiseAND(F.lit(POSITION).cast("long"))))


def _ring(ordered: Column) -> Column:
    """Sorted places of all numbered k-mers; a first occurrence keeps its own hash."""
    repeated = _repeated(ordered)
    firsts = F.filter(ordered, lambda x, i: ~repeated(x, i))
    return _let(firsts, lambda f: F.when(F.size(f) == F.size(ordered), f).otherwise(
        F.sort_array(F.concat(f, _let(F.filter(ordered, repeated), _numbered)))))


def _components(ring: Column) -> Column:
    """Hash, for each starting point, the next k-mers on the ring in text order."""
    def sector(x):
        return F.shiftright(x, 64 - ORDER_BITS)

    def in_text_order(picked):
        turned = F.transform(picked, lambda x: F.shiftleft(x, 64 - POSITION_BITS).bitwiseOR(
            F.shiftrightunsigned(x, POSITION_BITS)))
        return F.transform(F.sort_array(turned), lambda x: F.shiftleft(x, POSITION_BITS))

    near_start = F.filter(ring, lambda x, i: (i < PICKS) | (sector(F.get(ring, i - PICKS)) != sector(x)))
    half = 1 << (ORDER_BITS - 1)
    points = F.array(*[F.lit(p).cast("long") for p in range(-half, half)])

    def following(near, point, i):
        full = F.size(near) == 2 * half * PICKS  # every sector holds enough k-mers of its own
        return F.when(full, F.slice(near, i * PICKS + 1, PICKS)).otherwise(
            F.slice(F.concat(F.filter(near, lambda x: sector(x) >= point), near), 1, PICKS))

    return _let(near_start, lambda near: F.transform(points, lambda point, i: F.xxhash64(
        in_text_order(following(near, point, i))).bitwiseAND(F.lit(0xFFFFFFFF))))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column as an array of 2 ** ORDER_BITS unsigned 32-bit numbers."""
    def kmers(tokens):
        return F.transform(tokens, lambda token, i: _packed(
            F.xxhash64(token, *[F.get(tokens, i + k) for k in range(1, WORDS)]), i.cast("long")))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))
    ring = _let(tokens, lambda t: _let(F.sort_array(kmers(t)), _ring))
    return _let(ring, _components)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal components of two fingerprints, 0 to 1."""
    equal = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(equal) / F.lit(float(1 << ORDER_BITS))


def as_text(prints: Column) -> Column:
    """A fingerprint as one string, eight hex digits for each component."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 8, "0")), "")
