"""Benchmark passages in training text: find them by word windows, remove spans or documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.common import lower_ascii
from tidemill.sources import read_table

WINDOW_WORDS = 13
BROADCAST_WINDOWS = 500_000
BLOCK_WORDS = 64
PLACES = "array<struct<at:int,span:int,found:bigint>>"
# Letters, digits and all characters beyond ASCII.
WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters, digits and any non-ASCII characters. A null text has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[^{WORD}]+"), "")


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item``, ``window`` (words), ``length`` and ``mark`` (hash) of every window of the items.

    An item shorter than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    cut = items.select("item", "words", "length", starts.alias("at")).select("item", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return cut.withColumn("mark", _mark(F.transform("window", lambda word: F.xxhash64(word)))).distinct()


def _mark(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def find_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the positions (from 0) of words ``hit`` and the ``items`` found.

    Every window of every text is hashed and looked up among the benchmark's
    windows; a match counts only if the words themselves are equal. Up to
    ``BROADCAST_WINDOWS`` benchmark windows are sent to all tasks; more are joined
    by a shuffle. Each row gets a result, repeated ids and null texts too. The words of
    an item without an id are hit like any other, but it is not listed among the items.
    """
    windows = benchmark_windows(benchmark, window_words)
    lengths = [row.length for row in windows.groupBy("length").count().orderBy("length").collect()]
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("all"))

    # Rows of BLOCK_WORDS window starts, so that no row of the scan below carries a whole text.
    begins = F.sequence(F.lit(0), F.greatest(F.size("all") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    cut = F.transform(begins, lambda at: F.struct(at.alias("begin"), F.slice("all", at + 1, BLOCK_WORDS + window_words - 1).alias("words")))
    blocks = words.select("row", "doc_id", F.size("all").alias("n_words"), F.inline_outer(cut))
    hashed = blocks.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))

    def marks(length: int) -> Column:
        starts = F.when(F.size("hashes") >= length, F.sequence(F.lit(1), F.least(F.size("hashes") - length + 1, F.lit(BLOCK_WORDS))))
        made = F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(length).alias("span"), _mark(F.slice("hashes", at, length)).alias("found")))
        return F.coalesce(made, F.array().cast(PLACES))

    # The place 0 of the first block stands for the document itself and matches nothing.
    itself = F.when(F.col("begin") == 0, F.array(F.struct(F.lit(0), F.lit(0), F.lit(None))).cast(PLACES)).otherwise(F.array().cast(PLACES))
    places = hashed.select("row", "doc_id", "n_words", "begin", "words", F.inline_outer(F.concat(itself, *map(marks, lengths))))
    found = places.join(windows, (F.col("found") == F.col("mark")) & (F.col("span") == F.col("length")), "left")
    same = F.slice("words", F.greatest("at", F.lit(1)), F.col("span")) == F.col("window")
    hits = found.where((F.col("at") == 0) | (F.col("mark").isNotNull() & same))
    start = F.col("begin") + F.col("at") - 1
    covered = F.when(F.col("at") > 0, F.sequence(start, start + F.col("span") - 1))
    return (
        hits.select("row", "doc_id", "n_words", covered.alias("covered"), "item")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").cast("long").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_set("covered"))).alias("hit"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
        .drop("row")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: word counts, the benchmark items found and whether it is ``contaminated``.

    That is: at least one word in twenty lies in a benchmark window.
    """
    found = find_windows(docs, benchmark, window_words).withColumn("n_hit", F.size("hit").cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the contaminated documents. Rows that share an id go together; rows without an id stay."""
    bad = contamination(docs, benchmark, window_words).where("contaminated").select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(bad, docs.doc_id == bad.dropped, "left_anti")


def cut_spans(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every word inside a benchmark window removed, together with what follows it up to the next word.

    The rest of the text keeps its case and punctuation. Ids must be unique.
    """
    found = find_windows(docs, benchmark, window_words).where("size(hit) > 0").select(F.col("doc_id").alias("cut_id"), "hit")
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"(?:^[^{WORD}]+)?[{WORD}]+[^{WORD}]*"), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda piece, at: ~F.array_contains(found["hit"], at)), "")
    joined = docs.join(found, docs["doc_id"] == found["cut_id"], "left")
    text = F.when(found["hit"].isNull(), docs["text"]).otherwise(left).alias("text")
    return joined.select(*(text if name == "text" else docs[name] for name in docs.columns))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How far each of ``documents`` repeats the texts of ``benchmark``."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
