"""Exact edit-distance similarity join that avoids a cross join.

Each string generates signatures (blocking keys) such that two strings within two edits always share one.
Strings are joined on their signatures, and the distance is computed only for the few resulting pairs.

Short strings, which include nearly all handles, use every variant with up to two characters deleted. This is
highly selective, and the alphabet size bounds how many strings can share a variant. The number of variants is
quadratic in length, so long strings are instead split into six segments, of which two edits leave at least
four intact.
"""

from itertools import combinations

from pyspark.sql import DataFrame

MAX_EDIT_DISTANCE = 2

_MAX_SHORT_TEXT_LENGTH = 32
_NUM_SEGMENTS = 6


def find_fuzzy_matches(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all ``(probe, candidate, distance)`` within Levenshtein distance 2 from two single-column DataFrames."""
    # Repartition explicitly: Spark sizes stages and joins by the input strings, not by their many signatures.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes, candidates = (
        df.toDF("text").repartition(num_partitions, "text")
        for df in (probes, candidates)
    )
    probe_signatures = _generate_deletion_variants(
        probes.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE}")
    ).unionByName(
        _generate_segment_keys(
            probes.filter(
                f"length(text) > {_MAX_SHORT_TEXT_LENGTH - MAX_EDIT_DISTANCE}"
            ),
            MAX_EDIT_DISTANCE,
        )
    )
    candidate_signatures = _generate_deletion_variants(
        candidates.filter(f"length(text) <= {_MAX_SHORT_TEXT_LENGTH}")
    ).unionByName(
        _generate_segment_keys(
            candidates.filter(f"length(text) > {_MAX_SHORT_TEXT_LENGTH}"), 0
        )
    )
    pairs = probe_signatures.toDF("probe", "signature").join(
        candidate_signatures.toDF("candidate", "signature").hint("merge"), "signature"
    )
    distances = pairs.selectExpr(
        "probe",
        "candidate",
        f"levenshtein(probe, candidate, {MAX_EDIT_DISTANCE}) AS distance",
    )
    return distances.filter("distance >= 0").distinct()


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Hash each variant made by deleting the characters at ``high`` and an earlier ``low``. Position 0 is a no-op."""

    def delete_char_expr(column: str, position: str) -> str:
        return f"if({position} = 0, {column}, overlay({column}, '', {position}, 1))"

    return (
        df.selectExpr("text", "explode(sequence(0, length(text))) AS high")
        .selectExpr("text", "high", f"{delete_char_expr('text', 'high')} AS shorter")
        .selectExpr(
            "text", "shorter", "explode(sequence(0, greatest(high - 1, 0))) AS low"
        )
        .selectExpr(
            "text", f"xxhash64({delete_char_expr('shorter', 'low')}) AS signature"
        )
    )


def _generate_segment_keys(df: DataFrame, max_length_delta: int) -> DataFrame:
    """Hash each string without segments ``i`` and ``j``, assuming edits changed their lengths by ``di`` and ``dj``.

    Segment boundaries are based on the unedited length ``n``. Candidates are treated as unedited, so they
    use a ``max_length_delta`` of 0.
    """
    length_deltas = range(-max_length_delta, max_length_delta + 1)
    edit_patterns = ", ".join(
        f"struct({i}, {j}, {di}, {dj})"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for di in length_deltas
        for dj in length_deltas
        if abs(di) + abs(dj) <= max_length_delta
    )

    def offset_expr(segment: str) -> str:
        return f"int(({segment}) * n DIV {_NUM_SEGMENTS})"

    prefix = f"left(text, {offset_expr('i')})"
    middle = f"substr(text, {offset_expr('i + 1')} + di + 1, {offset_expr('j')} - {offset_expr('i + 1')})"
    suffix = f"substr(text, {offset_expr('j + 1')} + di + dj + 1)"
    return (
        df.selectExpr("text", f"inline(array({edit_patterns})) AS (i, j, di, dj)")
        .selectExpr("*", "bigint(length(text) - di - dj) AS n")
        .selectExpr(
            "text", f"xxhash64(n, i, j, {prefix}, {middle}, {suffix}) AS signature"
        )
    )
