"""Near-duplicate documents by SimHash: fingerprints, a binary-trie self-join, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import map_rows, stored
from tidemill.llm.components import connected_components
from tidemill.sources import read_table

SEED = 42
HASHES_AT_ONCE = 1 << 14
NODE_PAIRS_AT_ONCE = 1 << 18
FINGERPRINTS_PER_TASK_ROW = 20_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are runs of non-white bytes with A-Z lower-cased. Every shingle of
    ``shingle_words`` consecutive words counts, repeats included; a shorter text
    is one shingle. A bit is set if over half of the shingle hashes set it. A
    null or blank text gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total = len(words) - n + 1
    hashed = map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashed, np.uint64, min(HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def link_in_trie(values: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of values of one group that differ in at most ``max_bits`` bits.

    ``values`` holds the groups one after the other, each sorted and free of
    repeats; ``ends`` says where each ends. A trie node is a slice of the sorted
    values. Node pairs go down the trie together, starting with each root beside
    itself: children that take different branches use up one bit, and a pair over
    budget is dropped with all below it. Pairs of single values end the descent.
    """
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    zeros = [np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)]) for bit in range(64)]
    found = [np.empty((2, 0), np.int64)]
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > NODE_PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, used = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = (left < right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        found.append(np.stack([left[near], right[near]]))
        a, a_end, b, b_end, used = pairs[:, ~single]
        if not a.size:
            continue
        a_mid, b_mid = (x + zeros[bit][end] - zeros[bit][x] for x, end in ((a, a_end), (b, b_end)))
        apart = a != b
        below = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, used]),
                np.stack([a_mid, a_end, b_mid, b_end, used]),
                np.stack([a, a_mid, b_mid, b_end, used + 1]),
                np.stack([a_mid, a_end, b, b_mid, used + 1])[:, apart],
            ],
            axis=1,
        )
        live = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        stack.append((bit - 1, below[:, live]))
    return tuple(np.concatenate(found, axis=1))


def _spanning_links(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link a value, to the first value of its component: they connect the same values."""
    root = np.arange(len(values))
    while left.size:
        a, b = root[left], root[right]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    moved = np.flatnonzero(root != np.arange(len(values)))
    return values[moved], values[root[moved]]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    The bits form ``max_bits + 1`` blocks, and two near fingerprints agree in at
    least one. For each block there is a trie with that block on top, cut
    there into subtries that tasks join with themselves; a pair that differs in
    one block's tries meets in another's. A subtrie with more than
    ``FINGERPRINTS_PER_TASK_ROW`` fingerprints is dealt into parts, and every two
    parts are joined, so no task holds a whole hot subtrie.
    """
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    value = F.col(fingerprints.columns[0])
    tries = []
    for top, below in zip(cuts, cuts[1:]):
        turned = F.shiftleft(value, top).bitwiseOR(F.shiftrightunsigned(value, 64 - top)) if top else value
        tries.append(F.struct(F.lit(top).alias("turn"), turned.alias("v"), F.shiftrightunsigned(turned, 64 - below + top).alias("top")))
    members = fingerprints.select(F.inline(F.array(*tries)))
    sizes = members.groupBy("turn", "top").count().where("count > 1")
    parts = F.ceil(F.col("count") / F.lit(FINGERPRINTS_PER_TASK_ROW)).cast("int")
    own = F.pmod(F.xxhash64("v"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    units = (
        members.join(sizes, ["turn", "top"])
        .withColumn("parts", parts)
        .select("turn", "top", "v", "parts", own.alias("own"), other.alias("other"))
        .where("parts = 1 OR own != other")
        .groupBy("turn", "top", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("v").alias("v"))
        .select("turn", "v")
    )

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            begin = 0
            while begin < len(turns):  # as many subtries at once as one task row may hold
                until = max(begin + 1, begin + int(np.searchsorted(np.cumsum(sizes[begin:]), 4 * FINGERPRINTS_PER_TASK_ROW)))
                groups = [np.sort(lists[i].values.to_numpy().view(np.uint64)) for i in range(begin, until)]
                values, ends = np.concatenate(groups), np.cumsum([len(g) for g in groups])
                a, b = _spanning_links(np.arange(len(values)), *link_in_trie(values, ends, max_bits))
                turn = np.repeat(turns[begin:until], sizes[begin:until]).astype(np.uint64)[a]
                back = [(values[x] >> turn) | (values[x] << (np.uint64(64) - turn) % np.uint64(64)) for x in (a, b)]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in back], names=["a", "b"])
                begin = until

    return units.mapInArrow(join, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest id that links lead to. Null and blank
    texts have fingerprint 0 and are linked like any other; rows that repeat an id
    each get a row; a null id never names a component unless all its members'
    ids are null. Equal fingerprints are merged first, so copies cost nothing in
    the join. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    prints = stored(
        map_rows(source, ["id", "text"], [("fingerprint", T.LongType())], lambda: lambda text: (fingerprint(text, shingle_words),)),
        "simhash",
    )
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash")
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the near duplicates: of each component, the document with the smallest id stays.

    Rows that share an id stay or go together; rows with a null id stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits, id_col)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped.dropped, "left_anti")


def hex_digits(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
