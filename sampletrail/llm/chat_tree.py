"""Pack conversations with a common prefix into prefix trees, so that shared turns are trained on once.

A tree is one training sequence whose nodes are turns in depth-first order. A token attends to its ancestors'
intervals and to earlier tokens in its own node, and keeps the position id it has in its conversations, so
the model's output for each conversation is the same as if it were processed alone.

Sorting conversations by their turn hashes yields depth-first order. Spark range-partitions them evenly, which
avoids skew even when all share a system prompt, and each task packs its partition in a single pass.
A conversation with a unique first turn forms its own tree, so it skips the sort and is packed without that shuffle.
"""

from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sampletrail.llm import chat_template as template
from sampletrail.llm.batches import (
    arrow_schema,
    cache_per_worker,
    configure_session,
    text_or_empty,
)
from sampletrail.llm.piece_model import PieceType, PieceModel
from sampletrail.llm.tokenization import PieceCodec
from sampletrail.operators.materialize import broadcast_if_small, materialize_to_parquet
from sampletrail.operators.sequences import add_row_number_and_lag

TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, end: int, parent: int, uses: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, part: long, parts: long, last_node: int>>
"""
UNPACKED_SCHEMA = """
    conv_id long, part long, parts long,
    formatted string, turns array<struct<role: string, text: string>>, loss_text string
"""

_TOKENS_PER_BATCH = 500_000


def pack_prefix_trees(
    turns_df: DataFrame,
    model: PieceModel,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows and return one row per tree, with schema ``TREE_SCHEMA``.

    Intervals are half-open. ``loss_mask`` is true only for assistant text. A node's ``uses`` is the number of
    conversations that pass through it, which is also its loss weight. The root's ``parent`` is -1.

    A tree that would exceed ``max_tokens`` or ``max_conversations`` is emitted, and the next one repeats the
    shared turns. Nothing is truncated: an oversized conversation gets its own tree. An unbounded one, such as a
    chat room log, is split into ``parts`` of ``turns_per_part`` turns, each of which starts a new context.
    This bounds task memory and distributes such a conversation across the cluster.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), then by role and text, and
    duplicates are kept. A conversation in which different rows tie for the first turn may get its own tree. Rows
    with a null conv_id form one conversation. Other columns are ignored.
    """
    configure_session(turns_df.sparkSession)
    turns_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    summaries = materialize_to_parquet(
        _summarize_conversations(turns_df, turns_per_part)
    )
    turn_struct = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    conversations_df = (
        _assign_parts(turns_df, summaries, turns_per_part)
        .groupBy(_part_key(col("part")))
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    shared_keys = _find_shared_prefix_parts(summaries)
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    standalone_df = conversations_df.join(shared_keys, "member", "left_anti")
    shared_prefix_df = conversations_df.join(shared_keys, "member", "left_semi")
    sorted_df = (
        shared_prefix_df.withColumn("path", path).orderBy("path", "member").drop("path")
    )

    get_encoder = cache_per_worker(turns_df.sparkSession, _TurnEncoder(model))
    schema = arrow_schema(TREE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree()
        for batch in batches:
            conversations = batch.to_pylist()
            for conversation, turns in zip(
                conversations, get_encoder().encode(conversations), strict=True
            ):
                if tree.members and not tree.has_room(
                    turns, max_tokens, max_conversations
                ):
                    yield tree.row()
                    tree = _PrefixTree()
                tree.add(conversation["member"], turns)
        if tree.members:
            yield tree.row()

    def build_trees(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _to_record_batches(
                pack_partition(batches), schema, "input_ids"
            ),
            TREE_SCHEMA,
        )

    return build_trees(standalone_df).unionByName(build_trees(sorted_df))


def unpack_prefix_trees(trees: DataFrame, model: PieceModel) -> DataFrame:
    """Reconstruct each conversation, or conversation part, from the tokens that its last node attends to.

    The result has schema ``UNPACKED_SCHEMA``: the formatted model input, the turns parsed from it, and the
    unescaped text under the loss mask. Fails if position ids along that path are not consecutive from 0.
    """
    configure_session(trees.sparkSession)
    get_codec = cache_per_worker(trees.sparkSession, PieceCodec(model))
    schema = arrow_schema(UNPACKED_SCHEMA)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            ids, positions, loss_mask = (
                tree[name].values.to_numpy(zero_copy_only=False)
                for name in ("input_ids", "position_ids", "loss_mask")
            )
            nodes = tree["nodes"].as_py()
            for member in tree["conversations"].as_py():
                last_node = nodes[member["last_node"]]
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*last_node["ancestors"], last_node)
                    ]
                )
                if not np.array_equal(positions[indices], np.arange(len(indices))):
                    raise ValueError(
                        f"the positions of conversation {member['conv_id']} do not count up"
                    )
                formatted = get_codec().spell(ids[indices], with_controls=True)
                segments = np.split(
                    ids[indices],
                    np.flatnonzero(np.diff(loss_mask[indices], prepend=False)),
                )
                loss_text = "".join(
                    template.unescape(get_codec().spell(segment))
                    for segment in segments[1::2]
                )
                yield member | {
                    "formatted": formatted,
                    "turns": template.parse_conversation(formatted),
                    "loss_text": loss_text,
                }

    columns = arrow_schema(TREE_SCHEMA).names
    return trees.select(*columns).mapInArrow(
        lambda batches: _to_record_batches(
            unpack_partition(batches), schema, "formatted"
        ),
        UNPACKED_SCHEMA,
    )


def _part_key(part: Column) -> Column:
    """Build the join key of a conversation part. Its type is fixed, since a cast in the join would add a shuffle."""
    return (
        struct("key.conv_id", part, "parts")
        .cast("struct<conv_id: long, part: long, parts: long>")
        .alias("member")
    )


def _summarize_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each conversation's number of ``parts`` and first-turn hash (``opening``) without shuffling text."""
    first_turn = F.min(
        struct(isnull("turn"), "turn", xxhash64("role", "text").alias("digest"))
    )
    num_parts = ceil(count("*") / turns_per_part)
    return turns_df.groupBy("key").agg(
        num_parts.alias("parts"), first_turn["digest"].alias("opening")
    )


def _find_shared_prefix_parts(summaries: DataFrame) -> DataFrame:
    """Return the first part's key (``member``) for each conversation that shares its first turn with another."""
    shared_hashes = materialize_to_parquet(
        summaries.groupBy("opening").count().filter("count > 1").select("opening")
    )
    return summaries.join(
        broadcast_if_small(shared_hashes), "opening", "left_semi"
    ).select(_part_key(lit(0)))


def _assign_parts(
    turns_df: DataFrame, summaries: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add each turn's zero-based ``part`` index and its conversation's number of ``parts``."""
    unsplit_df = turns_df.selectExpr("*", "0L AS part", "1L AS parts")
    multipart = summaries.filter("parts > 1").drop("opening")
    if multipart.isEmpty():
        return unsplit_df
    multipart = broadcast_if_small(materialize_to_parquet(multipart))
    numbered = add_row_number_and_lag(
        turns_df.join(multipart, "key"),
        ["key"],
        ["turn IS NULL", "turn", "role", "text"],
        ["turn"],
    )
    split_df = numbered.selectExpr(
        *turns_df.columns, f"(place - 1) div {int(turns_per_part)} AS part", "parts"
    )
    return unsplit_df.join(multipart, "key", "left_anti").unionByName(split_df)


class _EncodedTurn(NamedTuple):
    said: tuple[str, str]
    ids: np.ndarray
    learned: np.ndarray


class _TurnEncoder:
    """Tokenises delimiters and message text separately, so that no token crosses a loss mask boundary."""

    def __init__(self, model: PieceModel) -> None:
        self._codec = PieceCodec(model)
        self._control_ids = {
            token: model.ids(PieceType.CONTROL)[token]
            for token in (template.BEGIN, template.END)
        }

    def encode(self, conversations: list[dict]) -> Iterator[list[_EncodedTurn]]:
        raw_turns = [
            [(turn["role"], turn["text"]) for turn in conversation["turns"]]
            for conversation in conversations
        ]
        rendered = {
            turn: (template.escape(turn[1]), *template.get_role_delimiters(turn[0]))
            for turns in raw_turns
            for turn in turns
        }
        strings = list(
            {
                "",
                *(
                    string
                    for turn_strings in rendered.values()
                    for string in turn_strings
                ),
            }
        )
        encoded = self._codec.encode_verbatim(pa.array(strings, pa.string()))
        ids = dict(
            zip(
                strings,
                np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]),
                strict=True,
            )
        )
        ids |= {
            token: np.array([token_id], np.int32)
            for token, token_id in self._control_ids.items()
        }

        def encode_turn(turn: tuple[str, str], prefix: str) -> _EncodedTurn:
            text, start_delim, end_delim = rendered[turn]
            segments = [ids[prefix], ids[start_delim], ids[text], ids[end_delim]]
            loss_mask = np.repeat(
                [False, False, turn[0] == template.ASSISTANT_ROLE, False],
                [len(segment) for segment in segments],
            )
            return _EncodedTurn(turn, np.concatenate(segments), loss_mask)

        for turns in raw_turns:
            yield [
                encode_turn(turn, "" if index else template.BEGIN)
                for index, turn in enumerate(turns)
            ]


class _PrefixTree:
    """A prefix tree built in depth-first order: each new conversation branches off the previous one's path."""

    def __init__(self) -> None:
        self.members: list[dict] = []
        self._nodes: list[dict] = []
        self._turns: list[_EncodedTurn] = []
        self._path: list[int] = []

    def has_room(
        self, turns: list[_EncodedTurn], max_tokens: int, max_conversations: int
    ) -> bool:
        prefix_len = len(self._shared_path(turns))
        added_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        fits = not added_tokens or self._nodes[-1]["end"] + added_tokens <= max_tokens
        return prefix_len > 0 and fits and len(self.members) < max_conversations

    def add(self, member: dict, turns: list[_EncodedTurn]) -> None:
        self._path = self._shared_path(turns)
        for turn in turns[len(self._path) :]:
            start, parent = (
                (self._nodes[-1]["end"], self._path[-1]) if self._nodes else (0, -1)
            )
            node = {
                "start": start,
                "end": start + len(turn.ids),
                "parent": parent,
                "uses": 0,
            }
            self._path.append(len(self._nodes))
            self._nodes.append(node | {"ancestors": self._intervals_up_to(parent)})
            self._turns.append(turn)
        for node in self._path:
            self._nodes[node]["uses"] += 1
        self.members.append(member | {"last_node": self._path[-1]})

    def row(self) -> dict:
        offsets = [
            sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self._nodes
        ]
        positions = [
            offset + np.arange(len(turn.ids))
            for offset, turn in zip(offsets, self._turns, strict=True)
        ]
        return {
            "input_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": np.concatenate(positions).astype(np.int32),
            "loss_mask": np.concatenate([turn.learned for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self.members,
        }

    def _shared_path(self, turns: list[_EncodedTurn]) -> list[int]:
        pairs = zip(self._path, turns, strict=False)
        return [
            node
            for node, _ in takewhile(
                lambda pair: self._turns[pair[0]].said == pair[1].said, pairs
            )
        ]

    def _intervals_up_to(self, node_index: int) -> list[dict]:
        """Return the token intervals from the root to the end of a node, merging adjacent intervals."""
        if node_index < 0:
            return []
        node = self._nodes[node_index]
        ancestors = node["ancestors"]
        if ancestors and ancestors[-1]["end"] == node["start"]:
            return [
                *ancestors[:-1],
                {"start": ancestors[-1]["start"], "end": node["end"]},
            ]
        return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, size_field: str
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[size_field])
        if size >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
