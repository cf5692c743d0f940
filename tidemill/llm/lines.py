"""Repeated passages: delete from later documents the runs of words they share with earlier ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import map_rows, stored
from tidemill.sources import read_table

MIN_WORDS = 30
WORDS_AT_ONCE = 100_000
_LETTER, _WORD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95  # odd, so that they have inverses modulo 2**64
_POWERS: dict[int, np.ndarray] = {}
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64; the longest row made so far is kept."""
    if len(_POWERS.get(base, ())) <= n:
        made = np.full(max(2 * n, 10_000), base, np.uint64)
        made[0] = 1
        _POWERS[base] = np.cumprod(made, dtype=np.uint64)
    return _POWERS[base][:n]


def _slices(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of ``values``, from one running sum: equal slices have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(pow(base, -1, 2**64), len(values) + 1)[starts])


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, in bytes. Words are what ASCII white space separates."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_BLANK[np.frombuffer(text, np.uint8)]
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    starts, ends = word_spans(text)
    letters, out = np.frombuffer(text, np.uint8), np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        begin, end = starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE]
        out[i : i + WORDS_AT_ONCE] = _slices(letters[begin[0] : end[-1]] + np.uint64(1), _LETTER, begin - begin[0], end - begin[0])
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, by its first word."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _slices(words, _WORD, starts, starts + length)


def whole_hash(words: np.ndarray) -> int:
    """A hash of all words of a text together; it differs from the hash of any run of them."""
    return int(_mixed(_slices(words, _WORD, np.array([0]), np.array([len(words)])) + np.uint64(1)).view(np.int64)[0])


def window_marks(words: np.ndarray, min_words: int) -> np.ndarray:
    """The mark of every run of ``min_words`` words: the least hash of the runs of a third of that length in it.

    Equal runs have equal marks, and neighbouring runs mostly share theirs, so a
    text has few distinct marks.
    """
    if len(words) < min_words:
        return np.empty(0, np.uint64)
    part = (min_words + 2) // 3
    least, width, wanted = run_hashes(words, part), 1, min_words - part + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def cut(text: bytes, repeated: np.ndarray, min_words: int) -> bytes:
    """``text`` without the runs of ``min_words`` words that begin at the words ``repeated``.

    Of the white space before and after a deleted passage, the one with more line
    breaks stays; at either end of the text, the outer one.
    """
    starts, ends = word_spans(text)
    change = np.zeros(len(starts) + 1, np.int64)
    change[repeated] += 1
    change[repeated + min_words] -= 1
    edges = np.diff(np.cumsum(change) > 0, prepend=False)
    kept, at = [], 0
    for first, end in np.flatnonzero(edges).reshape(-1, 2).tolist():
        left = int(ends[first - 1]) if first else 0
        right = int(starts[end]) if end < len(starts) else len(text)
        before, after = text[left : starts[first]], text[ends[end - 1] : right]
        outer = first > 0 and (end == len(starts) or after.count(b"\n") > before.count(b"\n"))
        kept += [text[at:left], after if outer else before]
        at = right
    return b"".join([*kept, text[at:]])


def _by_value(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` shuffled by ``key`` once, for both the search for first holders and the join with them."""
    return rows.where(F.col(key).isNotNull() & F.col("doc_id").isNotNull()).repartition(key)


def _first_holders(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that several documents have, each with the ``first`` of them."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the repeated passages deleted from ``text``; every row and column stays.

    A run of ``min_words`` consecutive words is repeated if any document with a
    smaller id has it, whatever lines or sentences it lies in. All such runs are
    found: equal runs have equal marks, so first the marks that several documents
    have are looked up, and then only the runs with such a mark are compared. Of
    documents with the same words, only the first takes part in that; the others
    repeat it whole.
    A document that only repeats earlier ones is left with an empty text;
    documents without an id stay as they are.
    """
    longs = T.ArrayType(T.LongType())

    def marker():
        def row(text: bytes) -> tuple[int, np.ndarray]:
            words = word_hashes(text)
            return whole_hash(words), np.unique(window_marks(words, min_words)).view(np.int64)

        return row

    def runner():
        def row(text: bytes | None, marks: list[int] | None) -> tuple:
            if not text or not marks:
                return (None,)
            words = word_hashes(text)
            shared = np.isin(window_marks(words, min_words).view(np.int64), np.array(marks, np.int64))
            return (np.unique(run_hashes(words, min_words)[shared]).view(np.int64),)

        return row

    def cutter():
        def row(text: bytes | None, runs: list[int] | None) -> tuple:
            if not text or not runs:
                return (text,)
            words = word_hashes(text)
            found = np.isin(run_hashes(words, min_words).view(np.int64), np.array(runs, np.int64))
            found |= whole_hash(words) in runs
            return (cut(text, np.flatnonzero(found), min_words),)

        return row

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    marked = stored(map_rows(texts, ["doc_id", "text"], [("whole", T.LongType()), ("marks", longs)], marker).where("size(marks) > 0"), "marks")
    copies = marked.select("doc_id", "whole").join(_first_holders(marked, "whole"), "whole").where("first < doc_id")
    distinct = marked.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), F.first("marks").alias("marks"))
    marks = _by_value(distinct.select(F.explode("marks").alias("mark"), "doc_id"), "mark")
    wanted = marks.join(_first_holders(marks, "mark"), "mark").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("mark").alias("hashes"))

    # Both joins below take the same rows in the same way, so Spark shuffles the texts once.
    rows = docs.select("doc_id", F.struct(*(name for name in docs.columns if name != "text")).alias("others"), F.col("text").cast("binary").alias("text"))

    def with_hashes(hashes: DataFrame) -> DataFrame:
        return rows.join(hashes, rows.doc_id == hashes.id, "left").select("others", "text", "hashes")

    candidates = with_hashes(wanted).withColumn("text", F.when(F.col("hashes").isNotNull(), F.col("text")))
    compared = map_rows(candidates, ["others", "text", "hashes"], [("runs", longs)], runner)
    runs = _by_value(compared.select(F.explode("runs").alias("run"), "others.doc_id"), "run")
    later = runs.join(_first_holders(runs, "run"), "run").where("first < doc_id")
    later = later.select("run", "doc_id").union(copies.select("whole", "doc_id"))
    repeated = later.repartition("doc_id").groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("run").alias("hashes"))
    left = map_rows(with_hashes(repeated), ["others", "text", "hashes"], [("left", T.BinaryType())], cutter)
    return left.select(*(F.col("left").cast("string").alias("text") if name == "text" else F.col("others")[name].alias(name) for name in docs.columns))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the passages that repeat an earlier one."""
    return drop_repeated_lines(read_table(spark, root, "documents"))
