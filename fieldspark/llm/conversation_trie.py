"""Prefix trie of conversations: which openings they share, and what that saves.

A turn (role and text) is a 16-byte id, the MD5 digest of both as a big-endian
number; a conversation is the bytes of its turn ids in order.  Conversations
are sorted by these bytes across all tasks, and each task builds adaptive radix
trees over runs of them.  A tree branches at any byte, but only depths at which
a turn ends are nodes of the trie.

A node's figures are sums over the runs that hold it, so an opening shared by a
third of all conversations is spread over many tasks.  A run counts all its nodes
as new; where its first conversation continues the last one of the run before,
their common nodes were counted twice, and a correction for each such seam is
added to the sums.  A node's digest of conversation ids needs them in order: they
are joined to short texts where they are sorted, and only these texts meet again.

Defined results: null roles and texts count as empty; turns are ordered by
``turn`` (null first), ties by their ids; repeated rows are repeated turns; rows
without ``conv_id`` are left out, as no node can name them; an empty table gives
no rows; other columns are ignored.  One task holds the turn ids, not the texts,
of a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.llm.radix_tree import RadixTree, shared_length
from fieldspark.llm.storage import stored

WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
#: A tree holds so many distinct conversations, or turn ids of about so many bytes, at most.
RUN_KEYS, RUN_BYTES = 20_000, 8_000_000
#: Conversation ids joined to one text.
ENDS = 500

NODE = "node binary, parent binary, depth int, low long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE_ARROW = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("low", pa.int64()),
                        *[(c, pa.int64()) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]])
#: A run has rows for its nodes, for the ids of conversations that end at one, and for its own
#: first and last conversation.
FOUND = f"{NODE}, ends string, run long, first binary, words array<long>, last binary"
FOUND_ARROW = pa.schema([*NODE_ARROW, ("ends", pa.string()), ("run", pa.int64()), ("first", pa.binary()),
                         ("words", pa.list_(pa.int64())), ("last", pa.binary())])


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, words): the joined turn ids and the words of each turn.

    ``conversations`` may name further ``conv_id`` values, which have no turns.
    """
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said")))
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key"), F.col("said.words").alias("words"))


def node_id(key: bytes, depth: int) -> bytes:
    return md5(key[:depth * WIDTH]).digest()


def trie_nodes(run: list[tuple[bytes, int, int, list[int]]]) -> Iterator[tuple]:
    """The trie nodes of distinct conversations (key, number, smallest id, words), in
    the columns of ``NODE``."""
    tree = RadixTree()
    for conversation in run:
        tree.insert(conversation[0], conversation)
    found = {}
    for node, start, below in tree.bottom_up():
        parts = [found.pop(id(child)) for child in below]
        if node.value is not None:
            key, number, low, words = node.value
            parts.append((key, words, number, low, 0, 0, 0))
        key, words = parts[-1][:2]
        number, low = sum(p[2] for p in parts), min(p[3] for p in parts)
        children, leaves, saved = (sum(p[i] for p in parts) for i in (4, 5, 6))
        end = start + len(node.path)
        for depth in range(end // WIDTH, (start - 1) // WIDTH if start else -1, -1):  # where turns end
            leaves = leaves or 1
            saved += (number - 1) * words[depth - 1] if depth else 0
            yield (node_id(key, depth), node_id(key, depth - 1) if depth else None, depth, low, number, children, leaves, saved)
            children = 1
        found[id(node)] = key, words, number, low, children, leaves, saved


def run_rows(batches: Iterator[pa.RecordBatch], run_keys: int) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into runs and describe each."""
    blank = (None,) * 5
    run, ends, size, number = [], [], 0, TaskContext.get().partitionId() << 32

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND_ARROW)], schema=FOUND_ARROW)

    def ended(key: bytes, ids: list[int]) -> tuple:
        return (md5(key).digest(), None, None, ids[0], *blank[:4], ",".join(map(str, ids)), *blank[:4])

    def closed() -> Iterator[pa.RecordBatch]:
        rows = [(*node, *blank) for node in trie_nodes(run)]
        yield table([*rows, *texts, (*blank, *blank[:4], number, run[0][0], run[0][3], run[-1][0])])

    texts = []
    for batch in batches:
        for conv_id, key, words in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "key", "words")]):
            if run and run[-1][0] == key:
                run[-1] = key, run[-1][1] + 1, run[-1][2], words
                if len(ends) == ENDS:
                    texts.append(ended(key, ends))
                    ends = []
            else:
                if run:
                    texts.append(ended(run[-1][0], ends))
                    ends = []
                if len(run) == run_keys or size > RUN_BYTES:
                    yield from closed()
                    run, texts, size, number = [], [], 0, number + 1
                run.append((key, 1, conv_id, words))
                size += len(key)
            ends.append(conv_id)
    if run:
        texts.append(ended(run[-1][0], ends))
        yield from closed()


def seam_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the sums where a run goes on from the one before it: its
    common nodes are not new, and a conversation that it continues is no leaf."""
    for batch in batches:
        for before, first, words in zip(*[batch.column(c).to_pylist() for c in ("before", "first", "words")]):
            same, ended = shared_length(before, first) // WIDTH, len(before) // WIDTH
            rows, saved = [], 0
            for depth in range(ended, -1, -1):
                saved += words[depth - 1] if 0 < depth <= same else 0
                rows.append((node_id(before, depth), None, None, None, 0, -int(depth < same), -int(same == ended), saved))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODE_ARROW)], schema=NODE_ARROW)


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, fed text by text in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["ended", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["ended", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, run_keys: int = RUN_KEYS) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``conv_id`` is the smallest conversation that starts with it and names the node
    together with ``depth``, its number of turns; ``n_convs``, ``n_children`` and
    ``n_leaves`` count conversations, longer openings by one turn, and openings below
    it that none continues; ``saved_tokens`` is how many words a store or cache that
    keeps each opening once saves below it; ``ends_sha256`` digests the ids of the
    conversations that end here.
    """
    keys = conversation_keys(turns, conversations)
    ordered = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    found = stored(ordered.mapInArrow(lambda batches: run_rows(batches, run_keys), FOUND), "runs")
    seams = found.where("run is not null").select("first", "words", F.lag("last").over(Window.orderBy("run")).alias("before"))
    columns = NODE_ARROW.names
    parts = found.where("depth is not null").select(columns).unionByName(
        seams.where("before is not null").mapInArrow(seam_rows, NODE))
    nodes = stored(parts.groupBy("node").agg(*[F.max(c).alias(c) for c in ("parent", "depth")], F.min("low").alias("conv_id"),
                                             *[F.sum(c).alias(c) for c in columns[4:]]), "nodes")
    above = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    ends = found.where("ends is not null").select("node", "low", "ends").repartition("node").sortWithinPartitions("node", "low")
    digests = ends.select("node", "ends").mapInArrow(id_digests, "ended binary, ends_sha256 string")
    return (nodes.join(above, nodes["parent"] == above["above"], "left").join(digests, nodes["node"] == digests["ended"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *columns[4:],
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
