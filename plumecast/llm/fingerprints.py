"""Document fingerprints based on scaled MinHash (FracMinHash) sketches, implemented in pure Spark SQL.

A sketch retains every shingle hash in a fixed lowest fraction of the hash space, so it grows with the text and
samples the same shingles in every text. Unlike a fixed-size sketch, it can estimate containment between texts of
very different lengths, and the sketch of several texts is the union of their sketches.

A text too short to have a hash under the threshold keeps its minimum hash instead, so that short texts do not all
get the same empty sketch. Sketches can only be compared or merged if they were built with the same parameters.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm.corpus import sanitized_text
from plumecast.llm.tokens import SHINGLE_WORDS

FRACTION = 1 / 8
LARGEST_HASH = (1 << 63) - 1


def fingerprint_documents(
    docs: DataFrame, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``sketch`` of each row's text and its hex encoding, ``fingerprint``.

    Fingerprints ignore differences in case and spacing. Null, empty and blank texts share the same fingerprint.
    """
    sketched = docs.withColumn(
        "sketch", sketch(sanitized_text(), fraction, shingle_words)
    )
    return sketched.withColumn("fingerprint", sketch_to_hex(F.col("sketch")))


def sketch(
    text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the retained shingle hashes in ascending order. A text shorter than a shingle counts as one shingle."""

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 1
            )

        return F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
            ),
            hash_at,
        )

    words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+"), ""
    )
    return _keep_smallest_hashes(_bind(words, hash_shingles), fraction)


def merge(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return _keep_smallest_hashes(F.concat(left, right), fraction)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference, which may be arbitrarily longer."""
    return F.size(F.array_intersect(query, reference)) / F.size(query)


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their sketches."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _keep_smallest_hashes(hashes: Column, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("The retained fraction must be above 0 and at most 1")
    threshold = F.lit(min(int(fraction * LARGEST_HASH), LARGEST_HASH))

    def sample_hashes(values: Column) -> Column:
        return F.array_union(
            F.filter(values, lambda value: value <= threshold),
            F.array(F.array_min(values)),
        )

    return F.sort_array(_bind(hashes, sample_hashes))


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), func)[0]
