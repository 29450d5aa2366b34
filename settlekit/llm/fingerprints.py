"""Document fingerprints by consistent weighted sampling of words, in SQL functions throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places in a fingerprint; a power of two.
PLACES_LOG2 = 7
TOKEN_DIGITS = 6
# With so many samples, all places are filled but for a chance of 1 in 200 million.
SAMPLES = 24 << PLACES_LOG2
# A sample's bits: 7 for the place, 13 for the level, 28 for the order within a level, 16 for the token.
LEVEL_SHIFT = 44
NO_LEVEL = ~(0x1FFF << LEVEL_SHIFT)


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``name``.

    A text is the set of its words (split at white space), each weighted by how often it occurs. The
    occurrences of a word are numbered. Every pair of word and number visits one of 128 places on each
    level, chosen by its hash and so the same in every text, and in time comes to all of them. The pair
    that comes to a place on the lowest level puts the place's number and a hash into the fingerprint, as six
    hexadecimal digits; higher levels are not drawn, as they change nothing. So each place samples the
    words in proportion to their weights, and the share of places on which two texts agree
    estimates their generalised Jaccard similarity: the sum of the lower weights over that of the
    higher ones.

    Equal texts have equal fingerprints. Null, empty and blank texts have an empty one.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    hashed = docs.withColumn("_h", F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
    # Equal words are neighbours now; a word's weight is the distance to the next different one.
    firsts = hashed.withColumn("_first", F.filter(
        F.transform("_h", lambda h, i: F.when((i == 0) | (h != F.get("_h", i - 1)), i)), lambda i: i.isNotNull()))

    def occurrences(at: Column, i: Column) -> Column:
        weight = F.coalesce(F.get("_first", i + 1), F.size("_h")) - at
        return F.transform(F.sequence(F.lit(1), weight), lambda n: F.xxhash64(F.get("_h", at), n))

    def samples(level: Column) -> Column:
        """Place, level, order and token in one number, so that sorting finds each place's lowest."""
        return F.transform("_pairs", lambda p: F.xxhash64(p, level).bitwiseAND(F.lit(NO_LEVEL)) + F.shiftleft(level, LEVEL_SHIFT))

    paired = firsts.withColumn("_pairs", F.flatten(F.transform("_first", occurrences)))
    levels = F.sequence(F.lit(1).cast("long"), F.ceil(F.lit(SAMPLES) / F.greatest(F.size("_pairs"), F.lit(1))))
    sampled = paired.withColumn("_samples", F.sort_array(F.flatten(F.transform(levels, samples))))
    lowest = F.filter("_samples", lambda s, i: (i == 0) | (
        F.shiftright(s, 64 - PLACES_LOG2) != F.shiftright(F.get("_samples", i - 1), 64 - PLACES_LOG2)))
    token = F.transform(lowest, lambda s: F.lpad(F.lower(F.hex(
        F.shiftleft(F.shiftrightunsigned(s, 64 - PLACES_LOG2), 16) + s.bitwiseAND(F.lit(0xFFFF)))), TOKEN_DIGITS, "0"))
    return sampled.withColumn(name, F.array_join(token, "")).drop("_h", "_first", "_pairs", "_samples")


def likeness(left: str, right: str) -> Column:
    """Estimated similarity, 0 to 1, of the texts with these fingerprints; two empty texts are alike."""
    def parts(column: str, digits: int) -> Column:
        return F.regexp_extract_all(F.col(column), F.lit(f"(.{{{digits}}}).{{{TOKEN_DIGITS - digits}}}"), F.lit(1))

    places = F.size(F.array_union(parts(left, 2), parts(right, 2)))
    same = F.size(F.array_intersect(parts(left, TOKEN_DIGITS), parts(right, TOKEN_DIGITS)))
    return F.when(places == 0, F.lit(1.0)).otherwise(same / places)
