"""Homomorphic multiset fingerprints of paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of those
vectors modulo 2 ** 32. Texts with the same multiset of paragraphs therefore have the same
fingerprint regardless of order, and a fingerprint can be updated incrementally without the rest of
the text. Different multisets collide with probability at most 1 in 2 ** (16 * lanes). The hash is
not designed to resist deliberate collision attacks.

A paragraph is a non-empty line. Null or empty text has no paragraphs and an all-zero fingerprint.
All functions use built-in row-level expressions, with cost linear in the text length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardgrid.llm.columns import let, null_to_empty

LANES = 64

_MODULUS = 2**32
_HEX_DIGITS = 8

# ``estimate_similarity`` relies on vector entries being signed and much smaller than the modulus.
_ENTRY_BITS = 16


def fingerprint(text: Column | str, num_lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text as an array of ``num_lanes`` longs."""
    return insert(F.array_repeat(F.lit(0).cast("long"), num_lanes), text)


def insert(fingerprint_col: Column, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null fingerprint stays null."""
    return _accumulate_paragraphs(fingerprint_col, text, 1)


def delete(fingerprint_col: Column, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. Inverse of ``insert``."""
    return _accumulate_paragraphs(fingerprint_col, text, -1)


def merge_fingerprints(first: Column, second: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return F.zip_with(first, second, lambda x, y: _to_uint32(x + y))


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Equal fingerprints score 1.

    Interpreted as signed integers, the lanes are a random projection of the paragraph counts. The
    result is the Dice coefficient of the two projections, with an error of about 1 / sqrt(lanes).
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: _to_signed(x) * _to_signed(y))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    def compute_dice(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        dice = 2 * dot(left, right) / (dot(left, left) + dot(right, right))
        clamped = F.least(F.greatest(dice, F.lit(0.0)), F.lit(1.0))
        return F.when(left == right, 1.0).when(left != right, clamped)

    return let(F.array(first, second), compute_dice)


def to_hex(fingerprint_col: Column) -> Column:
    """Encode a fingerprint as a hex string, for storage or use as a key."""
    hex_lanes = F.transform(
        fingerprint_col, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_col: Column) -> Column:
    """Decode a fingerprint from a hex string. Inverse of ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_col, F.lit("." * _HEX_DIGITS), 0)
    return F.transform(hex_lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


def _accumulate_paragraphs(
    fingerprint_col: Column, text: Column | str, sign: int
) -> Column:
    def add_paragraph(acc: Column, digest: Column) -> Column:
        def add_entry(lane_sum: Column, lane_idx: Column) -> Column:
            entry = F.shiftright(F.xxhash64(lane_idx, digest), 64 - _ENTRY_BITS)
            return _to_uint32(lane_sum + sign * entry)

        return F.transform(acc, add_entry)

    paragraphs = F.array_remove(F.split(null_to_empty(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))
    return F.aggregate(digests, fingerprint_col, add_paragraph)


def _to_uint32(lane: Column) -> Column:
    return lane.bitwiseAND(_MODULUS - 1)


def _to_signed(lane: Column) -> Column:
    return F.shiftright(F.shiftleft(lane, 32), 32).cast("double")
