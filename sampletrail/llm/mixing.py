"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

1. Each source gets a target word count: its weighted share of the budget, capped to limit repetition.
2. A source's documents are reshuffled for each epoch, concatenated up to the target, and split into
   fixed-size blocks.
3. The mix is a sequence of slots. Slot i maps to the i-th van der Corput point and is assigned to the source
   whose range of the cumulative targets contains that point. Any contiguous part of the mix therefore matches
   the overall weights to within a logarithmic number of blocks.
4. Slots are ranked within their source, and the n-th slot is joined to the source's n-th block.

Running totals are computed in chunks of about the square root of a source's row count, so a dominant source
does not cause partition skew. Only the table with one row per source is processed in a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sampletrail.llm.documents import document_key, join_documents
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import broadcast_if_small, materialize_to_parquet
from sampletrail.session import apply_tuning_config

BLOCK_WORDS = 2048


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``. ``spans`` is the read schedule: each row
    places ``words`` words of a document, starting at its ``first_word``, at word ``offset`` of a ``slot``, for one
    ``epoch``. Slots define the order but are not consecutive. ``key`` and ``copy`` identify the input row.
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
        """
        sampled_words = self.spans.groupBy("key", "copy").agg(
            F.sum("words").alias("taken")
        )
        return (
            _join_sources(self.sizes, self.sources, "source_size", "target")
            .join(sampled_words, ["key", "copy"], "left")
            .select(
                "key.doc_id",
                "source",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
            )
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return full rows of the documents the plan was built from, in mix order, with ``slot`` and ``offset``.

        A document appears once per epoch. One that is truncated by its source's target is included if at least
        half of its words are sampled.
        """
        occurrences = (
            self.spans.groupBy("key", "copy", "epoch", "size")
            .agg(
                F.sum("words").alias("words"),
                F.min("slot").alias("slot"),
                min_by("offset", "slot").alias("offset"),
            )
            .filter("2 * words >= size")
            .select("key", "slot", "offset")
        )
        return join_documents(
            documents, _key(), materialize_to_parquet(occurrences), "key"
        ).orderBy("slot", "offset")


def plan_mix(
    documents: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``documents`` (``doc_id``, ``source``, ``text``).

    ``weight_fn`` maps the source name column to weights and is evaluated on a table with one row per source.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by
    weight. Each source contributes exactly its target, rounded to the nearest word. The result is deterministic
    for the same rows and seed, regardless of partitioning.

    A null source is treated as its own source. Sources with a null or non-positive weight contribute nothing.
    Null or empty texts have size 0 and are never sampled. Duplicate rows and rows with a null doc_id count as
    separate documents.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    apply_tuning_config(documents.sparkSession)
    word_counts = documents.select(
        _key().alias("key"), "source", word_count("text").alias("size")
    )
    distinct_docs = materialize_to_parquet(
        word_counts.groupBy("key", "source", "size").agg(count("*").alias("copies"))
    )
    sizes = _explode_range(distinct_docs, "copy", lit(0), col("copies") - 1).drop(
        "copies"
    )

    sources = broadcast_if_small(
        materialize_to_parquet(
            _compute_source_targets(
                distinct_docs, weight_fn, budget, max_epochs, block_words
            )
        )
    )
    blocks = _assign_blocks(sizes, sources, block_words, seed)
    spans = blocks.join(schedule_blocks(sources), ["source_no", "block"]).select(
        "slot",
        "offset",
        "source",
        "key.doc_id",
        "epoch",
        "first_word",
        "words",
        "size",
        "key",
        "copy",
    )
    return MixPlan(sizes, sources, spans)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def cyclic_weights(pattern: Sequence[float]) -> Callable[[Column], Column]:
    """Return a weight function that cycles through ``pattern`` over sources sorted by code point, nulls last."""

    def weight_fn(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return array(*(lit(float(value)) for value in pattern))[
            source_index % len(pattern)
        ]

    return weight_fn


def van_der_corput(index: Column, num_bits: int) -> Column:
    """Return the base-2 van der Corput point at ``index``, scaled by ``2**num_bits``: the bit-reversed index."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return reduce(add, reversed_bits, lit(0).cast("long"))


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a slot to each source block, returning ``(slot, source_no, block)`` rows.

    Each source covers ``blocks`` points starting at ``first_point``. The first ``2**num_bits`` points are distinct
    integers, so each source gets exactly one slot per block.
    """
    total_blocks = sources.agg(zeroifnull(F.sum("blocks"))).first()[0]
    num_bits = max(total_blocks - 1, 0).bit_length()
    slots = sources.sparkSession.range(1 << num_bits).select(
        col("id").alias("slot"), van_der_corput(col("id"), num_bits).alias("point")
    )
    # Bin points and ranges into equal-sized cells to turn the range join into an equi-join without skew.
    source_ranges = _explode_range(
        sources.filter("blocks > 0").selectExpr(
            "source_no", "first_point", "first_point + blocks - 1 AS last_point"
        ),
        "cell",
        shiftright("first_point", num_bits // 3),
        shiftright("last_point", num_bits // 3),
    )
    assigned_slots = (
        slots.withColumn("cell", shiftright("point", num_bits // 3))
        .join(source_ranges.hint("shuffle_hash"), "cell")
        .filter("point BETWEEN first_point AND last_point")
        .select(
            "slot",
            "source_no",
            shiftright("slot", num_bits // 2).alias("chunk"),
            lit(1).alias("one"),
        )
    )
    return _with_running_total(
        assigned_slots, ["source_no"], ["slot"], "one", "block"
    ).select("slot", "source_no", "block")


def _compute_source_targets(
    distinct_docs: DataFrame,
    weight_fn: Callable[[Column], Column],
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources reach their caps in order of size per unit weight. Treating any prefix of that order as capped leaves
    ``level`` words per unit weight for the rest. The maximum level is where redistribution converges.
    """
    global_window = Window.partitionBy()
    cap_order_window = Window.orderBy(try_divide("source_size", "weight"), "source_no")
    preceding_caps = zeroifnull(
        F.sum("cap").over(cap_order_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_order_window)
        + col("weight")
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - preceding_caps,
        remaining_weight,
    )
    return (
        distinct_docs.groupBy("source")
        .agg(
            F.sum(col("size") * col("copies")).alias("source_size"),
            F.sum("copies").alias("documents"),
        )
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source")))
        )
        .withColumn(
            "weight", greatest(weight_fn(col("source")).cast("double"), lit(0.0))
        )
        .withColumn(
            "cap", when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
        )
        .withColumn("level", level)
        .withColumn(
            "target",
            least(
                col("cap").cast("double"),
                F.max("level").over(global_window) * col("weight"),
            ),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn(
            "first_point",
            F.sum("blocks").over(Window.orderBy("source_no")) - col("blocks"),
        )
        .drop("cap", "level")
    )


def _assign_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and split them into spans at block boundaries."""
    occurrences = (
        _join_sources(
            sizes.filter("size > 0"),
            sources,
            "source_no",
            "source_size",
            "documents",
            "quota",
        )
        .filter("quota > 0")
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("int((quota - 1) div source_size)")))
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key", "copy"))
        .withColumn("chunk", pmod("lot", ceil(sqrt("documents"))))
    )
    word_ranges = (
        _with_running_total(
            occurrences,
            ["source_no", "epoch"],
            ["lot", "key", "copy"],
            "size",
            "before",
        )
        .withColumn("start", expr("epoch * source_size + before"))
        .withColumn("stop", expr("least(start + size, quota)"))
        .filter("start < stop")
    )
    block_spans = _explode_range(
        word_ranges,
        "block",
        expr(f"start div {block_words}"),
        expr(f"(stop - 1) div {block_words}"),
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least("stop", block_start + block_words)
    return block_spans.withColumns(
        {
            "offset": span_start - block_start,
            "first_word": span_start - col("start"),
            "words": span_end - span_start,
        }
    )


def _with_running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group, ordered by ``chunk`` and ``order_cols``."""

    def sum_preceding(
        column: str, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - col(column)

    chunk_keys = [*group_cols, "chunk"]
    chunk_totals = df.groupBy(*chunk_keys).agg(F.sum(value_col).alias("total"))
    chunk_offsets = chunk_totals.select(
        *chunk_keys, sum_preceding("total", group_cols, ["chunk"]).alias("chunk_start")
    )
    partial_sums = df.withColumn(
        output_col, sum_preceding(value_col, chunk_keys, order_cols)
    )
    return join_lookup(partial_sums, chunk_offsets, chunk_keys, "inner").withColumn(
        output_col, col("chunk_start") + col(output_col)
    )


def _explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, exploding in two steps to bound array size."""
    step = 1 << 16
    strides = df.withColumn(
        "stride", explode(sequence(first.cast("long"), last, lit(step)))
    )
    values = sequence("stride", least(col("stride") + (step - 1), last))
    return strides.withColumn(output_col, explode(values)).drop("stride")


def _join_sources(df: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    source_lookup = sources.select(col("source").alias("name"), *columns)
    return df.join(source_lookup, col("source").eqNullSafe(col("name"))).drop("name")


def _key() -> Column:
    return document_key(isnull("source"), "source", "text")
