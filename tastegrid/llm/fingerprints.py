"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingles.

Each shingle is hashed once, and the hash selects its bin (Li, Owen and Zhang, NIPS 2012). Empty
bins are filled by optimal densification (Shrivastava, ICML 2017), and only a few low-order bits of
each bin are stored (Li and König, WWW 2010). No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import with_document_key
from tastegrid.llm.kernels.minhash import compute_packed_minhashes


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are only comparable under the same configuration."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.bins) < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "shingle_words and bins must be positive, and bits 1, 2, 4, 8 or 16"
            )
        if self.bins * self.bits % 64:
            raise ValueError("bins * bits must be a multiple of 64")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as an array of bigints.

        ASCII case and whitespace differences are ignored. A text shorter than a shingle is treated
        as one shingle. Null texts and texts without words get an all-zero fingerprint.
        """
        params = self.shingle_words, self.bins, self.bits
        return F.arrow_udf(
            lambda texts: compute_packed_minhashes(texts, *params), "array<bigint>"
        )(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, corrected for chance collisions."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            if self.bits == 1:
                return F.bit_count(xor_word)
            shifted = (
                F.shiftrightunsigned(xor_word, offset) for offset in range(self.bits)
            )
            return F.bit_count(
                reduce(Column.bitwiseOR, shifted).bitwiseAND(low_bit_mask)
            )

        xor_words = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        n_mismatches = F.aggregate(
            xor_words, F.lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_documents(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every row, including duplicates."""
    return with_document_key(docs).select(
        "doc_id", minhash.fingerprint("text").alias("fingerprint")
    )


def as_hex(value: Column) -> Column:
    """Format a bigint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
