"""Build training sequences from conversations, deduplicating shared prefixes.

Sorting conversations by their turns lists the leaves of their prefix tree in depth-first order, so
each task can build the tree with a stack, and a very common prefix is spread over several range
partitions instead of causing skew. Each turn is a node. Its tokens keep their positions within the
conversation and attend causally to the token ranges of the node and its ancestors.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwood.llm import arrays
from ledgerwood.llm.chat_template import (
    TURN_END,
    TURN_START,
    parse_turns,
    render_turn,
    unescape,
)
from ledgerwood.llm.documents import sanitize_text
from ledgerwood.llm.execution import Batches, Columns, map_batches
from ledgerwood.llm.text_encoder import TextEncoder, read_tokenizer, worker_encoder

_TREE_SCHEMA = """
    input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, conversations: int,
        attends: array<struct<start: int, end: int>>>>,
    members array<struct<conv_id: long, node: int>>"""
_CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string"""
_CHUNK_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 18


class _Turn(NamedTuple):
    ids: np.ndarray
    learned: np.ndarray


@dataclass
class _Node:
    start: int
    end: int
    parent: int
    conversations: int
    attends: list[tuple[int, int]]


def build_trees(
    turns_df: DataFrame,
    tokenizer_file: str | os.PathLike | None = None,
    max_tokens: int = 8192,
    max_members: int = 1024,
    learned_role: str = "assistant",
) -> DataFrame:
    """Tokenize rows of (conv_id, turn, role, text) and return one row per prefix tree.

    Each tree has input_ids, position_ids and a loss_mask that covers only the text of
    `learned_role` turns. Each entry in `nodes` has a token range, a parent (-1 for the root), the
    number of `conversations` that include it (its loss weight), and its attention ranges in
    `attends`. `members` maps each conversation to its last node. A new tree starts when the current
    one is full. A conversation longer than `max_tokens` gets its own tree and is never truncated.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows become repeated turns. Rows with a null conv_id form a single
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    turn = F.struct(
        F.col("turn").isNull(),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations_df = (
        turns_df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum(F.octet_length(sanitize_text())).alias("n_bytes"),
        )
        .withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn.role, turn.text))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    definition = _broadcast_tokenizer(turns_df, tokenizer_file)
    return map_batches(
        conversations_df,
        _grow_trees,
        _TREE_SCHEMA,
        definition,
        max_tokens,
        max_members,
        learned_role,
    )


def read_conversations(
    trees_df: DataFrame, tokenizer_file: str | os.PathLike | None = None
) -> DataFrame:
    """Decode trees into one row per conversation: conv_id, `formatted`, `turns` and `loss_text`."""
    return map_batches(
        trees_df,
        _read_trees,
        _CONVERSATION_SCHEMA,
        _broadcast_tokenizer(trees_df, tokenizer_file),
    )


class _PrefixTree:
    """A prefix tree of turns. Conversations must be added in sorted order."""

    def __init__(self):
        self.turns: list[_Turn] = []
        self.nodes: list[_Node] = []
        self.members: list[tuple[int | None, int]] = []
        self.path: list[int] = []
        self.size = 0

    def shared_with(self, turns: Sequence[_Turn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        for depth, (node, turn) in enumerate(zip(self.path, turns, strict=False)):
            if not np.array_equal(self.turns[node].ids, turn.ids):
                return depth
        return min(len(self.path), len(turns))

    def add(self, conv_id: int | None, turns: Sequence[_Turn], prefix_len: int) -> None:
        del self.path[prefix_len:]
        for turn in turns[prefix_len:]:
            parent = self.path[-1] if self.path else -1
            attention_ranges = list(self.nodes[parent].attends) if self.path else []
            start, self.size = self.size, self.size + len(turn.ids)
            is_contiguous = attention_ranges and attention_ranges[-1][1] == start
            attention_ranges.append(
                (attention_ranges.pop()[0] if is_contiguous else start, self.size)
            )
            self.path.append(len(self.nodes))
            self.nodes.append(_Node(start, self.size, parent, 0, attention_ranges))
            self.turns.append(turn)
        for node in self.path:
            self.nodes[node].conversations += 1
        self.members.append((conv_id, self.path[-1]))

    def positions(self) -> np.ndarray:
        lengths = np.array([node.end - node.start for node in self.nodes])
        context_lengths = np.array(
            [sum(end - start for start, end in node.attends) for node in self.nodes]
        )
        return arrays.concat_ranges(context_lengths - lengths, lengths)


def _broadcast_tokenizer(
    df: DataFrame, tokenizer_file: str | os.PathLike | None
) -> Broadcast:
    tokenizer = read_tokenizer(tokenizer_file)
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    return df.sparkSession.sparkContext.broadcast(tokenizer.to_str())


def _grow_trees(
    batches: Batches,
    definition: Broadcast,
    max_tokens: int,
    max_members: int,
    learned_role: str,
) -> Iterator[Columns]:
    with worker_encoder(definition.value) as encoder:
        yield from _merge_conversations(
            _encode_conversations(batches, encoder, learned_role),
            max_tokens,
            max_members,
        )


def _merge_conversations(
    conversations: Iterator[tuple[int | None, list[_Turn]]],
    max_tokens: int,
    max_members: int,
) -> Iterator[Columns]:
    trees, buffered_tokens = [], 0
    for conv_id, turns in conversations:
        prefix_len = trees[-1].shared_with(turns) if trees else 0
        new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
        overflows = (
            prefix_len and new_tokens and trees[-1].size + new_tokens > max_tokens
        )
        if not prefix_len or overflows or len(trees[-1].members) >= max_members:
            if buffered_tokens > _TOKENS_PER_BATCH:
                yield _trees_to_columns(trees)
                trees, buffered_tokens = [], 0
            trees.append(_PrefixTree())
            prefix_len = 0
        trees[-1].add(conv_id, turns, prefix_len)
        buffered_tokens += sum(len(turn.ids) for turn in turns)
    if trees:
        yield _trees_to_columns(trees)


def _encode_conversations(
    batches: Batches, encoder: TextEncoder, learned_role: str
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize header, body and footer separately so no token crosses a loss mask boundary."""
    for batch in batches:
        for chunk in arrays.slice_by_budget(batch["n_bytes"].to_numpy(), _CHUNK_BYTES):
            rows = batch[chunk].to_pylist()
            turns = [turn for row in rows for turn in row["turns"]]
            segments = [
                segment
                for turn in turns
                for segment in render_turn(turn["role"], turn["text"])
            ]
            ids, offsets = encoder.encode(pa.array(segments, pa.large_string()))
            segment_mask = [
                (False, turn["role"] == learned_role, False) for turn in turns
            ]
            loss_mask = np.repeat(np.ravel(segment_mask), np.diff(offsets))
            encoded_turns = map(
                _Turn, np.split(ids, offsets[3::3]), np.split(loss_mask, offsets[3::3])
            )
            for row in rows:
                yield row["conv_id"], [next(encoded_turns) for _ in row["turns"]]


def _trees_to_columns(trees: Sequence[_PrefixTree]) -> Columns:
    offsets = arrays.lengths_to_offsets([tree.size for tree in trees])
    token_columns = {
        "input_ids": [turn.ids for tree in trees for turn in tree.turns],
        "position_ids": [tree.positions() for tree in trees],
        "loss_mask": [turn.learned for tree in trees for turn in tree.turns],
    }
    return {
        name: pa.LargeListArray.from_arrays(offsets, np.concatenate(chunks))
        for name, chunks in token_columns.items()
    } | {
        "nodes": [[vars(node) for node in tree.nodes] for tree in trees],
        "members": [tree.members for tree in trees],
    }


def _read_trees(batches: Batches, definition: Broadcast) -> Iterator[Columns]:
    column_names = ("conv_id", "formatted", "turns", "loss_text")
    with worker_encoder(definition.value) as encoder:
        for batch in batches:
            n_tokens, n_members = (
                np.diff(batch[name].offsets) for name in ("input_ids", "members")
            )
            for chunk in arrays.slice_by_budget(
                n_tokens.astype(np.int64) * n_members, _TOKENS_PER_BATCH
            ):
                trees = batch[chunk].to_struct_array()
                rows = [row for tree in trees for row in _decode_members(tree, encoder)]
                yield dict(zip(column_names, zip(*rows, strict=True), strict=True))


def _decode_members(tree: pa.StructScalar, encoder: TextEncoder) -> Iterator[tuple]:
    ids, loss_mask = (
        np.asarray(tree[name].values) for name in ("input_ids", "loss_mask")
    )
    for member in tree["members"].as_py():
        attention_ranges = tree["nodes"][member["node"]]["attends"].as_py()
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in attention_ranges]
        )
        formatted, loss_text = (
            encoder.tokenizer.decode(ids[indices].tolist(), skip_special_tokens=False)
            for indices in (token_indices, token_indices[loss_mask[token_indices]])
        )
        yield member["conv_id"], formatted, parse_turns(formatted), unescape(loss_text)
