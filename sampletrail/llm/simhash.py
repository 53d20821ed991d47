"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints a few bits apart.

Texts are read once. Only ids and fingerprints are shuffled, and fingerprints are deduplicated before the search.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct
from xxhash import xxh64_intdigest

from sampletrail.llm.batches import text_or_empty, with_arrow_columns
from sampletrail.llm.documents import document_key, join_documents
from sampletrail.llm.gray_index import SEGMENT_SIZE, find_hamming_edges
from sampletrail.operators.components import connected_components
from sampletrail.operators.materialize import materialize_to_parquet

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42

_SHINGLE_BATCH_SIZE = 1 << 15


def with_simhash(
    df: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a long with each bit set if it is set in the XXH64 of more than half the text's shingles.

    Words are split on ASCII whitespace with A-Z lowercased, and duplicate shingles count once per occurrence. A text
    shorter than ``shingle_words`` forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_arrow_columns(
        df, compute_fingerprints, [text_or_empty(text_col)], "fingerprint long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the minimum doc_id in the connected component. Texts with no words are matched like any
    others. Rows with a null doc_id still connect other rows, and a component with only null ids has a null
    ``component_id``. Duplicate rows are preserved.
    """
    fingerprints = with_simhash(
        documents.select("doc_id", "text"), shingle_words=shingle_words
    )
    fingerprints = materialize_to_parquet(fingerprints.drop("text"))
    distinct_fingerprints = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, segment_size)
    )

    # Most documents are singletons, so filter them out until the final join.
    duplicates = materialize_to_parquet(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_ids = materialize_to_parquet(
        duplicates.groupBy("component").agg(F.min("least").alias("leader"))
    )
    canonical_id_lookup = duplicates.join(canonical_ids, "component").select(
        "fingerprint", "leader"
    )
    return fingerprints.join(canonical_id_lookup, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum doc_id is kept. A row with a null doc_id is kept only if all ids in its group are null.
    """
    join_key = struct(
        isnull("doc_id").alias("unnamed"), document_key("text").alias("document")
    )
    groups = find_near_duplicate_groups(
        documents.select(join_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    return join_documents(
        documents, join_key, groups.select("component_id").distinct(), "component_id"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    word_boundaries = np.flatnonzero(
        np.frombuffer(b" %b " % normalized, np.uint8) == 32
    )
    shingle_size = min(shingle_words, len(word_boundaries) - 1)
    starts = word_boundaries[:-shingle_size]
    ends = word_boundaries[shingle_size:] - 1

    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        spans = zip(
            *(
                offsets[batch_start : batch_start + _SHINGLE_BATCH_SIZE].tolist()
                for offsets in (starts, ends)
            ),
            strict=True
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(starts)).view("<i8")[0])
