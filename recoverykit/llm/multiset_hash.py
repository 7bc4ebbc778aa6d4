"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (line) is hashed to a wide vector, and the fingerprint of a
text is the sum of its paragraphs' vectors, each lane modulo a power of two.
The order of paragraphs does not matter, and a paragraph can be added to or
taken from a fingerprint without the rest of the text.

The first two lanes sum hashes of whole paragraphs and decide equality.  The
third counts neighbouring word pairs.  Each pair adds a pseudo-random bit to
every other lane, two lanes to a long; sums of such bits compare like vectors
of +1 and -1 votes, whose cosine estimates the cosine of two texts' word-pair
counts (Alon, Matias and Szegedy, "The space complexity of approximating the
frequency moments", 1996) with a standard error of about 1 / sqrt(64).

All functions are column expressions made of Spark's own functions.  A
fingerprint is an array of longs; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_BITS = (1 << 62) - 1  # the first three lanes, modulo 2**62
_LANE_BITS = 0x3FFFFFFF3FFFFFFF  # two lanes modulo 2**30, with room for the carry of a sum
_HEAD, _CONTENT = 3, 32
_GROUP = 120  # bits summed in lanes of eight bits before they can overflow
_BYTE_ONES = 0x0101010101010101
_LANE_BYTES = 0x000000FF000000FF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _masks() -> Column:
    return F.lit([_WHOLE_BITS] * _HEAD + [_LANE_BITS] * _CONTENT)


def _add(a: Column, b: Column) -> Column:
    masked = lambda v: F.zip_with(v, _masks(), lambda x, m: x.bitwiseAND(m))
    return masked(F.zip_with(masked(a), masked(b), lambda x, y: x + y))


def _word_pairs(paragraph: Column) -> Column:
    """Hashes of neighbouring words; both ends of the paragraph count as empty words."""
    words = F.concat(F.array(F.lit("")), F.split(paragraph, " "), F.array(F.lit("")))
    return _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _votes(pairs: Column) -> Column:
    """Per lane, how many of the hashes have their bit for that lane set."""
    zeros = lambda n: F.array_repeat(F.lit(0).cast("long"), n)
    packed = _CONTENT // 4  # longs of eight lanes

    def group(start: Column) -> Column:
        return F.aggregate(F.slice(pairs, start, _GROUP), zeros(packed), lambda sums, h: F.array(
            *[sums[i] + F.shiftright(h, i).bitwiseAND(F.lit(_BYTE_ONES)) for i in range(packed)]))

    groups = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(_GROUP)), group)
    return F.aggregate(groups, zeros(_CONTENT), lambda sums, g: F.array(
        *[sums[4 * i + byte].bitwiseAND(F.lit(_LANE_BITS))
          + F.shiftright(g[i], 8 * byte).bitwiseAND(F.lit(_LANE_BYTES)) for i in range(packed) for byte in range(4)]))


def fingerprint(text: Column) -> Column:
    """The sum of the vectors of the text's paragraphs."""
    def whole(paragraphs: Column, seed: int) -> Column:
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda s, p: (
            s + F.xxhash64(p, F.lit(seed)).bitwiseAND(F.lit(_WHOLE_BITS))).bitwiseAND(F.lit(_WHOLE_BITS)))

    def of(paragraphs: Column) -> Column:
        return _let(F.flatten(F.transform(paragraphs, _word_pairs)), lambda pairs: F.concat(
            F.array(whole(paragraphs, 1), whole(paragraphs, 2), F.size(pairs).cast("long")), _votes(pairs)))

    return _let(F.split(F.coalesce(text, F.lit("")), "\n"), of)


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both texts together."""
    return _add(a, b)


def remove(a: Column, b: Column) -> Column:
    """Fingerprint ``a`` without the paragraphs of ``b``, all of which it holds."""
    negated = F.zip_with(b, _masks(), lambda x, m: x.bitwiseAND(m).bitwiseXOR(m))
    one = F.lit([1] * _HEAD + [0x0000000100000001] * _CONTENT)
    return _add(_add(a, negated), one)


def as_text(vector: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, 16 a long."""
    masked = F.zip_with(vector, _masks(), lambda x, m: x.bitwiseAND(m))
    return F.lower(F.array_join(F.transform(masked, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints' texts are, from 0 to 1; 1 for equal multisets of paragraphs.

    Other texts compare by the cosine of their votes, below 0 counted as 0.
    """
    def votes(v: Column) -> Column:
        lanes = F.flatten(F.transform(F.slice(v, _HEAD + 1, _CONTENT), lambda x: F.array(
            *[F.shiftright(x, 32 * i).bitwiseAND(F.lit(0x3FFFFFFF)) for i in range(2)])))
        return F.transform(lanes, lambda s: (2 * s - v[2]).cast("double"))

    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    cosine = _let(F.struct(votes(a).alias("a"), votes(b).alias("b")), lambda v: dot(v["a"], v["b"]) / F.greatest(
        F.sqrt(dot(v["a"], v["a"]) * dot(v["b"], v["b"])), F.lit(1.0)))
    equal = (a[0] == b[0]) & (a[1] == b[1]) & (a[2] == b[2])
    return F.when(equal, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
