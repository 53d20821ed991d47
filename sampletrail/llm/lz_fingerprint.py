"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, KDD 2017).

Texts that compress well together have similar Lempel-Ziv dictionaries. A fingerprint is a bottom-k MinHash
sketch of a text's dictionary, and comparing two estimates the Jaccard similarity of the dictionaries. No
tokenization is needed, so this also works for code, logs and languages without spaces. No shuffle is required.
"""

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    sort_array,
    try_divide,
)
from xxhash import xxh32_intdigest

from sampletrail.llm.batches import text_or_empty, with_arrow_columns

# The standard error of the similarity estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 128


def with_fingerprints(
    df: DataFrame, column_mapping: Mapping[str, str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a fingerprint (ascending ``array<int>``) for each ``output column: text column`` in ``column_mapping``.

    Texts are parsed in full, by code point. Null or empty text yields an empty fingerprint. Identical texts have
    identical fingerprints, which are cached per batch across all columns so each text is parsed only once.
    """

    def fingerprint_batch(*text_arrays: pa.Array) -> list[list[np.ndarray]]:
        compute_fingerprint = cache(
            lambda text: bottom_k_hashes(extract_lz78_phrases(text), size)
        )
        return [
            [compute_fingerprint(text) for text in texts.to_pylist()]
            for texts in text_arrays
        ]

    schema = ", ".join(f"`{name}` array<int>" for name in column_mapping)
    return with_arrow_columns(
        df,
        fingerprint_batch,
        [text_or_empty(col) for col in column_mapping.values()],
        schema,
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints; 1 if both are empty.

    The ``size`` smallest hashes of the union are a uniform sample of it, and each sampled hash is in a text's
    dictionary if and only if it is in that text's fingerprint.
    """
    union_sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(union_sample, array_intersect(left, right))
    return coalesce(try_divide(F.size(intersection), F.size(union_sample)), lit(1.0))


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly consuming the shortest unseen prefix of the remaining text."""
    phrases, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def bottom_k_hashes(phrases: set[str], size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct 31-bit hashes of the phrases, in ascending order."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    sorted_hashes = np.sort((hashes >> 1).astype(np.int32))
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) != 0][:size].copy()
