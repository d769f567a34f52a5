"""Shared beginnings of conversations, as a tree of turns.

A rebuilt conversation begins with the first turns of another one, its base, and
goes on with its own later turns.  Conversations that begin alike share the work
and the tokens of that beginning; this module finds every shared beginning and
what it saves.

Rebuilt texts are never put together.  Each stored turn is read once for its
digest and its number of words.  Digests are multiplied up in a monoid of
(power, value) pairs modulo a prime, whose product stands for concatenation: the
product of a base's head times the product of the conversation's own turns is
the fingerprint of the rebuilt beginning.  Beginnings with equal fingerprints
form a node.  A node counts only if the stored turns that its members end with
are equal and its members share the node above; otherwise all fingerprints are
taken again with other factors.

Sums over subtrees need no walk level by level.  A node belongs to its smallest
member, and a conversation's nodes are the last ones on its own path, so what
lies below a depth of a path is a running sum along it.

Defined cases: turns are ordered by their number (null first), then by role and
text; repeated turns count each; a null role or text is empty; turns without a
conversation belong to none and are left out; a conversation without turns ends
at the root; an empty table has no root.  Texts of any length are digested whole.
"""

from __future__ import annotations

import hashlib
import random
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from resultlake.llm.words import word_count
from resultlake.session import ship_package, stage

PRIME = (1 << 31) - 1
# Pairs kept side by side; each gives 31 bits of a fingerprint.
LANES = 3
# Nodes that hold more than one part in so many of all rows are joined apart; there are no more than this.
HOT_NODES = 2_000
# Conversation numbers that agree above these bits are listed together.
LISTED_BITS = 12


def factors(seed: int) -> list[int]:
    """One random factor per lane."""
    return random.Random(seed).sample(range(1 << 20, PRIME), LANES)


def _ordered(turns: DataFrame) -> DataFrame:
    """Digest and words of each turn, with what orders it in its conversation.  Texts stay where they are read."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"),
        F.substring(text, 1, 64).alias("start"),  # settles the order of all but texts that begin alike
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        word_count(text).alias("words"),
    )


def with_products(turns: DataFrame, plan: DataFrame, seed: int = 0, prime: int = PRIME) -> DataFrame:
    """Every turn with its position ``at``, ``digest``, ``words`` and two products.

    ``upto`` has the values of the product of all turns so far; ``own`` the powers
    and then the values of the product of those from ``head`` on (null before).
    """
    ship_package()
    bases = factors(seed)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, at = None, 0
        for batch in batches:
            places, upto, own = [], [], []
            for conv, head, digest in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv != conversation:
                    conversation, at = conv, 0
                    whole, powers, values = [0] * LANES, [1] * LANES, [0] * LANES
                turn = struct.unpack_from(f">{LANES}I", digest)
                whole = [(v * x + t + 1) % prime for v, x, t in zip(whole, bases, turn)]
                if at >= head:
                    powers = [p * x % prime for p, x in zip(powers, bases)]
                    values = [(v * x + t + 1) % prime for v, x, t in zip(values, bases, turn)]
                places.append(at)
                upto.append(whole)
                own.append(powers + values if at >= head else None)
                at += 1
            columns = [batch.column(0), pa.array(places, pa.int64()), *(batch.column(i) for i in (1, 2, 3)), pa.array(upto, pa.list_(pa.int64())), pa.array(own, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "at", "head", "digest", "words", "upto", "own"])

    placed = _ordered(turns).join(plan.select("conv_id", "head"), "conv_id")
    in_order = placed.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "start", "digest")
    return in_order.select("conv_id", "head", "digest", "words").mapInArrow(
        multiply, "conv_id long, at long, head int, digest binary, words long, upto array<long>, own array<long>"
    )


def _times(head: Column, own: Column, prime: int) -> Column:
    """Values of the product of a head and own turns."""
    return F.array(*((head[i] * own[i] + own[i + LANES]) % prime for i in range(LANES)))


def beginnings(products: DataFrame, plan: DataFrame, prime: int = PRIME) -> DataFrame:
    """A row per beginning of a rebuilt conversation: ``conv_id``, ``depth``, ``fingerprint``, the last turn's ``digest`` and ``words``, and ``goes_on``."""
    unit = F.array(*[F.lit(0).cast("long")] * LANES)
    longest = plan.agg(F.max("head")).first()[0] or 0
    turn = F.struct("at", "upto", "digest", "words")
    heads = products.where(F.col("at") < longest).groupBy(F.col("conv_id").alias("base")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    lengths = products.groupBy("conv_id").agg(F.count("*").alias("length"))
    taken = F.slice(F.coalesce("turns", F.array().cast(heads.schema["turns"].dataType)), F.lit(1), F.col("head"))
    rebuilt = plan.join(heads, "base", "left").join(lengths, "conv_id", "left").withColumn("taken", taken)
    rebuilt = stage(
        rebuilt.select(
            "conv_id", "taken", F.size("taken").alias("borrowed"),
            (F.size("taken") + F.greatest(F.coalesce("length", F.lit(0)) - F.col("head"), F.lit(0))).alias("turns"),
        ),
        "rebuilt-conversations",
    )
    root = F.struct(F.lit(-1).cast("long").alias("at"), unit.alias("upto"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("words"))
    first = rebuilt.select("conv_id", "turns", F.inline(F.concat(F.array(root), "taken"))).select(
        "conv_id", (F.col("at") + 1).alias("depth"), F.col("upto").alias("fingerprint"), "digest", "words", "turns"
    )
    last_head = F.coalesce(F.try_element_at("taken", F.lit(-1))["upto"], unit)
    own = products.where("own IS NOT NULL").join(rebuilt.select("conv_id", "borrowed", "turns", last_head.alias("before")), "conv_id")
    rest = own.select(
        "conv_id", (F.col("at") - F.col("head") + F.col("borrowed") + 1).alias("depth"),
        _times(F.col("before"), F.col("own"), prime).alias("fingerprint"), "digest", "words", "turns",
    )
    return first.unionByName(rest).withColumn("goes_on", F.col("depth") < F.col("turns")).drop("turns")


def _with_nodes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``node`` (the smallest member of their node), its ``n_convs`` and whether any member ``continues``."""
    key = ["depth", "fingerprint"]
    nodes = rows.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("goes_on").alias("continues"))
    shared = stage(nodes.where("n_convs > 1"), "shared-beginnings")
    many = rows.count() // HOT_NODES
    hot = F.broadcast(shared.where(F.col("n_convs") > many))  # at most HOT_NODES rows
    cool = rows.join(hot, key, "left_anti").join(shared.where(F.col("n_convs") <= many), key, "left")
    alone = cool.withColumns({
        "node": F.coalesce("node", "conv_id"), "n_convs": F.coalesce("n_convs", F.lit(1)), "continues": F.coalesce("continues", "goes_on"),
    })
    return rows.join(hot, key).unionByName(alone)


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, in order.  Long lists arrive in parts, one after another."""
    ship_package()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, part in zip(*(c.to_pylist() for c in batch.columns)):
                if at != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(part.encode())
            yield _rows(done)
        yield _rows([(*node, state.hexdigest())] if node else [])

    def _rows(done: list) -> pa.RecordBatch:
        ids, depths, digests = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())], names=["node", "depth", "ends_sha256"])

    shelf = F.shiftright("conv_id", LISTED_BITS).alias("shelf")
    parts = rows.where("NOT goes_on").groupBy("node", "depth", shelf).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("part"))
    in_order = parts.repartition("node", "depth").sortWithinPartitions("node", "depth", "shelf")
    return in_order.select("node", "depth", "part").mapInArrow(digest, "node long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, plan: DataFrame, seed: int = 0, prime: int = PRIME) -> DataFrame:
    """One row per node of the tree of rebuilt conversations.

    ``turns`` has conv_id, turn, role and text.  ``plan`` has a row per
    conversation: ``conv_id``, its ``base``, and ``head``, the number of turns
    taken from there in place of its own first ones.

    The result has ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens``
    (words that need no second reading) of the subtree, and ``ends_sha256`` (of
    the members that end here).
    """
    while True:
        products = stage(with_products(turns, plan, seed, prime), "turn-products")
        rows = stage(_with_nodes(stage(beginnings(products, plan, prime), "beginnings")), "trie-paths")
        path = Window.partitionBy("conv_id").orderBy("depth")
        below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        owner = F.col("node") == F.col("conv_id")
        placed = rows.select(
            "node", "depth", "n_convs", "digest",
            F.lag("node").over(path).alias("parent"),
            F.coalesce(F.lead(owner.cast("long")).over(path), F.lit(0)).alias("children"),
            F.sum(F.when(owner & ~F.col("continues"), 1).otherwise(0)).over(below).alias("leaves"),
            F.sum(F.when(owner, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(below).alias("saved"),
        )
        nodes = stage(
            placed.groupBy("node", "depth").agg(
                F.min("parent").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
                F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
                # Members of one node end with equal turns under one parent.
                ((F.min("digest") == F.max("digest")) & F.min("parent").eqNullSafe(F.max("parent"))).alias("equal"),
            ),
            "trie-nodes",
        )
        if nodes.where("NOT equal").isEmpty():
            break
        seed += 1
    nothing = hashlib.sha256().hexdigest()
    return nodes.drop("equal").join(_ends(rows), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def shared_head_plan(turns: DataFrame, together: int = 20, heads: int = 4) -> DataFrame:
    """Conversations in blocks of ``together`` numbers begin with up to ``heads - 1`` turns of the block's first one."""
    conv = F.col("conv_id")
    return turns.where("conv_id IS NOT NULL").select("conv_id").distinct().select(
        "conv_id", (conv - conv % together).alias("base"), (F.crc32(conv.cast("string").cast("binary")) % heads).cast("int").alias("head")
    )


def conversation_tree(spark: SparkSession, input_dir: str) -> DataFrame:
    """The tree of all conversations, rebuilt with shared heads."""
    turns = spark.read.parquet(f"{input_dir}/conversations.parquet")
    return prefix_tree(turns, stage(shared_head_plan(turns), "conversation-plan"))
