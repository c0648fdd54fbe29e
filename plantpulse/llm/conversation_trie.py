"""Prefix trie of conversations, grouped block by block before single turns are compared.

The turns of a conversation are cut into blocks of ``BLOCK`` turns, and the digest of
its first k blocks names all that was said in them. Conversations are first grouped
by these successive digests, so thousands of copies become one row per block. Only
where blocks with the same past differ are their turns compared one by one; a block
without siblings is a plain chain of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.tables import written

BLOCK = 4         # turns of a block
ID_BITS = 14      # members of a node are joined to text in ranges of so many bits of their ids
KEY = ["key_a", "key_b"]


def _digest(part: int) -> Column:
    """60 bits of the SHA-256 of a turn and its place; a prefix is named by the XOR of its turns' bits."""
    turn = F.concat_ws(":", F.col("depth").cast("string"), F.length("role").cast("string"), F.concat("role", "text"))
    return F.conv(F.substring(F.sha2(turn, 256), 1 + 16 * part, 15), 16, 10).cast("long")


def conversation_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per conversation and block: its turns, and the digests of all up to the block and before it."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    empty = F.lit("")
    numbered = (turns.where("conv_id is not null")
                .select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
                .withColumn("depth", F.row_number().over(order).cast("long"))
                .select("conv_id", "depth", _digest(0).alias("a"), _digest(1).alias("b"), F.length("text").cast("long").alias("n_chars")))
    blocks = (numbered.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"))
              .agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                   F.sort_array(F.collect_list(F.struct("depth", "a", "b", "n_chars"))).alias("turns")))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.withColumn("key_a", F.bit_xor("a").over(so_far)).withColumn("key_b", F.bit_xor("b").over(so_far))
            .select("conv_id", "block", "turns", *KEY, F.col("key_a").bitwiseXOR(F.col("a")).alias("past_a"),
                    F.col("key_b").bitwiseXOR(F.col("b")).alias("past_b")))


def _single_turns(blocks: DataFrame, *kept: str) -> DataFrame:
    """A row for each turn of the blocks: its depth, the digest up to it and the one before it."""
    def up_to(part: str, last: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, last), F.col(f"past_{part}"), lambda x, t: x.bitwiseXOR(t[part]))

    place = blocks.select("*", F.posexplode("turns").alias("at", "here"))
    return place.select(*kept, "here.depth", "here.n_chars", up_to("a", F.col("at") + 1).alias("key_a"),
                        up_to("b", F.col("at") + 1).alias("key_b"), up_to("a", F.col("at")).alias("parent_a"),
                        up_to("b", F.col("at")).alias("parent_b"))


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """All nodes below the root: key, parent's key, depth, members, smallest member and code points of the last text."""
    past = ["past_a", "past_b"]
    groups = (blocks.groupBy(*past, *KEY).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                              F.any_value("turns").alias("turns")))
    siblings = groups.groupBy(*past).agg((F.count("*") > 1).alias("diverge"))
    groups = written(groups.join(siblings, past), "trie_blocks")
    node = ["depth", "n_chars", *KEY, "parent_a", "parent_b"]
    chains = _single_turns(groups.where("not diverge"), "conv_id", "n_convs").select("conv_id", "n_convs", *node)
    refined = (_single_turns(groups.where("diverge"), "conv_id", "n_convs").groupBy(*node)
               .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    return chains.unionByName(refined)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (conv_id) that end at each key, in ascending order and joined by commas.

    Ids are joined in ranges of bounded size, and a node's ranges stream through one hash.
    """
    ranges = (ends.groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, state.hexdigest())])

    def rows(done: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 3, kinds)], [*KEY, "ends_sha256"])

    return (ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").select(*KEY, "ids")
            .mapInArrow(digest, "key_a long, key_b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The trie of all conversations: a node for each distinct sequence of first turns (role, text), and the root.

    ``turns`` holds (conv_id, turn, role, text). Turns are ordered by ``turn``, null
    first, and turns that tie by role and text; a null role or text is empty, and
    repeated rows are turns of their own. Rows without conv_id belong to no conversation.
    ``conversations`` may name further ids (conv_id), which have no turns and end at the root.

    Returns per node: conv_id, its smallest member; depth; parent_conv_id (null for the
    root); n_convs, its members; n_children; n_leaves, nodes without children in its
    subtree; saved_tokens, the code points that a cache of prefixes saves in its
    subtree, where all members but one of each node reuse its last text; and
    ends_sha256 of the ids that end there. Without conversations there is no node.
    """
    blocks = written(conversation_blocks(turns, block), "conversation_blocks")
    last = blocks.groupBy("conv_id").agg(F.max(F.struct("block", *KEY)).alias("end")).select("conv_id", "end.key_a", "end.key_b")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b")))
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    below = trie_nodes(blocks)
    nothing = {c: F.lit(0).cast("long") for c in ("depth", "n_chars", *KEY)}
    top = root.select("conv_id", "n_convs", *[v.alias(c) for c, v in nothing.items()],
                      F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"))
    nodes = written(below.unionByName(top), "trie_nodes")

    children = nodes.groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(children, KEY, "left").join(parents, ["parent_a", "parent_b"], "left")
                    .join(_member_digests(last), KEY, "left")
                    .select("conv_id", "depth", *KEY, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
                            ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved")), "trie_families")

    # The nodes with the same smallest member lie on one path. What a member's own
    # nodes hold counts in the subtrees above them: for each other smallest member on its
    # path, from the deepest node of that one upwards.
    leaf = (F.col("n_children") == 0).cast("long")
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum(leaf).alias("leaves"))
    path = _single_turns(blocks.join(own.select("conv_id"), "conv_id", "left_semi"), "conv_id").select("conv_id", *KEY)
    path = path.unionByName(own.select("conv_id", nothing["key_a"].alias("key_a"), nothing["key_b"].alias("key_b")))
    above = (path.join(nodes.select(*KEY, "depth", F.col("conv_id").alias("owner")), KEY).where("owner != conv_id")
             .groupBy("conv_id", "owner").agg(F.max("depth").alias("depth"))
             .join(own, "conv_id").groupBy(F.col("owner").alias("conv_id"), "depth")
             .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves")))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)

    def subtree(value: Column, more: str) -> Column:
        return F.sum(value + F.coalesce(F.col(more), F.lit(0))).over(deeper)

    return (nodes.join(above, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", subtree(leaf, "more_leaves").alias("n_leaves"),
                    subtree(F.col("saved"), "more_saved").alias("saved_tokens"), "ends_sha256"))
