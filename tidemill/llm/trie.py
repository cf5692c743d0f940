"""The prefix trie of conversations: which openings they share, and what training on each only once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.common import stored
from tidemill.operators.ordered import number_rows

BAND_HEIGHT = 8
TURNS_PER_RUN = 1000
IDS_PER_PIECE = 4096


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts made empty and ``depth``, the turn's place in its conversation from 1.

    Rows go by ``turn`` (null first), then role and text. Rows without a ``conv_id``
    are left out. One sort over all rows gives the places, so a conversation may
    lie in many tasks.
    """
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    numbered = number_rows(filled, [(name, False) for name in filled.columns], "row")
    firsts = numbered.groupBy("conv_id").agg(F.min("row").alias("first"))
    return numbered.join(firsts, "conv_id").select(*filled.columns, (F.col("row") - F.col("first") + 1).alias("depth"))


def _prefixes(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``n_bytes`` of the turn's text and two hashes, ``a`` and ``b``, of all turns up to it.

    A turn's hashes depend on its place, role and text. Long conversations are
    hashed in runs of ``TURNS_PER_RUN`` turns, each of which then adds the runs before it.
    """
    turn = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"))
    runs = numbered.select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"), F.floor((F.col("depth") - 1) / TURNS_PER_RUN).alias("run"),
        F.xxhash64("depth", turn).alias("a"), F.xxhash64(turn, "depth", F.lit("b")).alias("b"),
    )
    up_to = Window.partitionBy("conv_id", "run").orderBy("depth")
    hashed = runs.withColumns({"a": F.bit_xor("a").over(up_to), "b": F.bit_xor("b").over(up_to)})
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = runs.groupBy("conv_id", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = totals.select("conv_id", "run", F.bit_xor("a").over(before).alias("a0"), F.bit_xor("b").over(before).alias("b0")).where("run > 0")
    joined = hashed.join(earlier, ["conv_id", "run"], "left")
    whole = [F.col(x).bitwiseXOR(F.coalesce(f"{x}0", F.lit(0))).alias(x) for x in "ab"]
    return joined.select("conv_id", "depth", "n_bytes", *whole)


def _above(paths: DataFrame, shift: int) -> DataFrame:
    """Nodes (``top``, ``depth``) with ``above``: the nodes over them down to themselves, from where their band begins.

    Only a conversation that is a node's smallest member stands for the node. A
    band begins where ``depth - shift`` is a multiple of ``BAND_HEIGHT``, so no array is longer than that.
    """
    band = F.floor((F.col("depth") - shift) / BAND_HEIGHT)
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    listed = F.collect_list(F.struct("top", "depth")).over(so_far)
    return paths.withColumn("band", band).withColumn("above", listed).where("conv_id = top").select("top", "depth", "above")


def _handed_up(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """The sums of ``values`` over the rows that have a node in ``above``."""
    spread = rows.select(F.explode("above").alias("node"), *values)
    return spread.groupBy("node.top", "node.depth").agg(*(F.sum(v).alias(v) for v in values))


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: Sequence[str]) -> DataFrame:
    """Every node (``top``, ``depth``) with each of ``values`` summed over its subtree.

    The depths are cut into bands of ``BAND_HEIGHT``. First each node hands its values to
    the nodes above it in its own band, so no row is repeated more than
    ``BAND_HEIGHT`` times. The first nodes of the bands then form a trie of their own, a
    ``BAND_HEIGHT``-th as deep, which is summed in the same way, and the finished sums of these
    nodes go to the rest of the band above. Rounds grow with the logarithm of the depth.

    ``paths`` has the nodes of every conversation: ``conv_id``, ``depth`` from 0 and ``top``.
    """
    inside = stored(_handed_up(nodes.join(_above(paths, 0), ["top", "depth"]), values), "trie_bands")
    if paths.where(F.col("depth") >= BAND_HEIGHT).isEmpty():
        return inside
    first_of_band, up = F.col("depth") % BAND_HEIGHT == 0, (F.col("depth") / BAND_HEIGHT).cast("long")
    outline = paths.where(first_of_band).withColumn("depth", up)
    finished = subtree_sums(inside.where(first_of_band).withColumn("depth", up), outline, values)
    finished = finished.withColumn("depth", F.col("depth") * BAND_HEIGHT)
    # Shifted by one, a band ends with the first node of the next, below all others of its own.
    below = finished.where("depth > 0").join(_above(paths, 1), ["top", "depth"])
    below = below.withColumn("above", F.filter("above", lambda node: node.depth < F.col("depth")))
    rest = inside.where(~first_of_band).unionByName(_handed_up(below, values))
    return stored(finished.unionByName(rest.groupBy("top", "depth").agg(*(F.sum(v).alias(v) for v in values))), "trie_sums")


def prefix_trie(numbered: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node at which each conversation ends.

    ``numbered`` comes from ``number_turns``. A node is a distinct sequence of first turns (role and
    text), from the empty one at depth 0, which all conversations share;
    its members are the conversations that begin with it. ``conversations`` names
    further ids (``conv_id``) that may have no turns; repeats are harmless.

    Nodes: ``conv_id`` (the smallest member) and ``depth``, which together name the node; ``parent_conv_id``; ``n_convs`` members;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree; and
    ``saved_tokens``, the text bytes that need not be read again in its subtree if every
    node is read once instead of once a member. Ends: ``conv_id``, ``top`` (the smallest member of its last node) and ``depth``.
    No conversations give no nodes. Other columns are ignored.
    """
    turns = stored(_prefixes(numbered), "prefixes")
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    zero = F.lit(0).cast("long")
    rows = turns.unionByName(ids.select("conv_id", *(zero.alias(name) for name in ("depth", "n_bytes", "a", "b"))))
    same = ["depth", "a", "b"]
    nodes = stored(rows.groupBy(*same).agg(F.min("conv_id").alias("top"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes")), "nodes")
    paths = stored(rows.join(nodes.select(*same, "top"), same).select("conv_id", "depth", "top"), "paths")

    parents = paths.select(F.col("conv_id").alias("top"), (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent"))
    named = stored(nodes.join(parents, ["top", "depth"], "left").select("top", "depth", "parent", "n_convs", "n_bytes"), "nodes")
    children = named.where("depth > 0").groupBy(F.col("parent").alias("top"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    counted = named.join(children, ["top", "depth"], "left").withColumn("n_children", F.coalesce("n_children", zero))
    own = counted.select("top", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    sums = subtree_sums(own, paths, ["n_leaves", "saved_tokens"])
    whole = counted.join(sums, ["top", "depth"]).select(
        F.col("top").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "top")).alias("last"))
    return whole, last.select("conv_id", "last.top", "last.depth")


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node.

    The ids are joined in pieces by value first, and a task reads the sorted pieces one by one.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("top", "depth", piece).agg(listed.alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for top, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("top", "depth", "ids"))):
                if node == (top, depth):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (top, depth), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    return pieces.repartition("top", "depth").sortWithinPartitions("top", "depth", "piece").mapInArrow(run, "top long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    top, depth, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(top, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], names=["top", "depth", "ends_sha256"])


def describe_trie(numbered: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each (integer ids)."""
    nodes, ends = prefix_trie(numbered, conversations)
    digests = _id_digests(ends).select(F.col("top").alias("conv_id"), "depth", "ends_sha256")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
