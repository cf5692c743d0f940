"""Repeated text of any length over some bytes, found with suffix arrays wherever it begins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import map_rows, stored
from tidemill.sources import read_table

LENGTH = 100
GRAM = 32
BYTES_PER_ARRAY = 1 << 20
PIECES_PER_TASK = 50_000
TEXTS_PER_MARK = 100_000
END = b"\xff"  # never part of UTF-8


# ---------------------------------------------------------------- suffix arrays


def words_at(text: np.ndarray, beyond: int) -> np.ndarray:
    """The 8 bytes from every place on as one number that sorts like them; zeros follow the end, ``beyond`` places of them."""
    places = len(text) + beyond
    padded = np.zeros(places + 16, np.uint8)
    padded[: len(text)] = text
    out = np.empty(-(-places // 8) * 8, np.uint64)
    for shift in range(8):
        out[shift::8] = padded[shift : shift + len(out)][: len(out) // 8 * 8].view(">u8")[: len(out) // 8]
    return out


def sort_directly(which: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes, 8 at a time; only ties are looked at again."""
    key = words[which]
    by = np.argsort(key, kind="stable")
    order, key = which[by], key[by]
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[1:] != key[:-1]
    for at in range(8, depth, 8):
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots = np.flatnonzero(tied)
        if not slots.size:
            break
        key = words[order[slots] + at]
        by = np.lexsort((key, np.cumsum(fresh)[slots]))
        order[slots], key = order[slots][by], key[by]
        fresh[slots[1:]] |= key[1:] != key[:-1]
    return order


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` (bytes) in the order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted directly. The others
    follow from them: a scan over the buckets of first bytes, in order, puts the
    suffix before each one it meets at the next free place of its own bucket.
    """
    n = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # of runs of one byte
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    direct = sort_directly(np.flatnonzero(np.repeat(rising, np.diff(ends, prepend=-1))), words, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket = waiting[byte]
        newest = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        bucket = [newest]
        while newest.size:  # runs of this byte, each one longer than the last
            newest = newest[newest > 0] - 1
            newest = newest[text[newest] == byte]
            bucket.append(newest)
        done = np.concatenate([*bucket, direct[cuts[byte] : cuts[byte + 1]]])
        out.append(done)
        before = done[done > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        by = np.argsort(first, kind="stable")
        found, starts = np.unique(first[by], return_index=True)
        for value, part in zip(found, np.split(before[by], starts[1:])):
            waiting[value].append(part)
    return np.concatenate(out)


def repeated_spans(pieces: list[bytes], places: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """The parts of ``pieces`` that are covered by strings of ``length`` bytes with an earlier place.

    ``places`` has the place of each piece: two numbers that name its text and the offset
    there. The spans are (piece, begin, end), with offsets in the text.
    """
    text = np.frombuffer(END.join(pieces) + END, np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    words = words_at(text, length + 8)
    order = suffix_order(text, words, length)
    order = order[order + length < begins[piece[order] + 1]]  # whole strings only
    left, right = order[:-1], order[1:]
    common = np.arange(len(left))
    for at in range(0, length, 8):  # the common prefix of neighbours
        unused = np.uint64(8 * max(0, at + 8 - length))
        common = common[(words[left[common] + at] ^ words[right[common] + at]) >> unused == 0]
    equal = np.zeros(len(order) + 1, bool)
    equal[common + 1] = True
    several = np.flatnonzero(equal[:-1] | equal[1:])
    if not several.size:
        return []
    group, at = np.cumsum(~equal[:-1])[several], order[several]
    name = places[piece[at]]
    spot = name[:, 2] + at - begins[piece[at]]
    by = np.lexsort((spot, name[:, 1], name[:, 0], group))
    group, at, name, spot = group[by], at[by], name[by], spot[by]
    first = np.searchsorted(group, group)
    later = (name[:, 0] != name[first, 0]) | (name[:, 1] != name[first, 1]) | (spot != spot[first])
    at = np.sort(at[later])
    edge = np.flatnonzero(np.diff(at) > 1)
    runs = zip(at[np.append(0, edge + 1)], at[np.append(edge, len(at) - 1)]) if at.size else ()
    return [(int(p := piece[a]), int(places[p, 2] + a - begins[p]), int(places[p, 2] + b - begins[p]) + length) for a, b in runs]


# ---------------------------------------------------------------- which texts meet in one array


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x


def mark_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the mark changes from one string of ``length`` bytes to the next, the marks, and which runs may repeat a string.

    The mark of a string is the least hash of ``GRAM`` bytes in it: equal strings have
    equal marks, and neighbours mostly share theirs. A run has no more than
    ``length - GRAM + 1`` strings; it can repeat one only if its mark stays when the
    bytes it comes from are passed.
    """
    strings = len(text) - length + 1
    if strings < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    hashes = words_at(np.frombuffer(text, np.uint8), 0)
    for step in (8, 16):
        hashes = _mixed(hashes[:-step]) + (hashes[step:] ^ np.uint64(0xD6E8FEB86659FD93)) * np.uint64(step + 3)
    hashes = least = _mixed(hashes[: len(text) - GRAM + 1])
    width, grams = 1, length - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    change = np.flatnonzero(np.diff(least, prepend=~least[0]))
    sizes = np.diff(change, append=strings)
    if sizes.max() > grams:
        parts = -(-sizes // grams)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        change = np.repeat(change, parts) + inner * grams
    stays = np.flatnonzero((hashes[: strings - 1] == least[:-1]) & (least[:-1] == least[1:])) + 1
    again = np.zeros(len(change), bool)
    again[np.searchsorted(change, stays, side="right") - 1] = True
    return change, least[change].view(np.int64), again


def _single_strings(text: bytes, _: int, begin: int, end: int, length: int) -> Iterator[tuple[int, int, int]]:
    """Every string of a piece as a piece of its own, with its hash as key."""
    for at in range(begin, end - length + 1):
        yield xxhash.xxh64_intdigest(text[at : at + length]) - (1 << 63), at, at + length


def _pieces(rows: DataFrame, length: int) -> DataFrame:
    """The strings with a wanted mark, cut out of ``rows`` run by run, and where they lie.

    Columns ``key`` (pieces that may have strings in common share it), ``piece``, ``id``, ``print``, ``begin``, ``end``.
    A task hands on equal pieces once, from the earliest place; a repeat is a row without a piece.
    """
    schema = "key long, piece binary, id long, print long, begin long, end long"

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 6
        kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "piece", "id", "print", "begin", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        for batch in batches:
            repeats: list[tuple] = []
            for name, mark, text, wanted, busy in zip(*(c.to_pylist() for c in batch.columns)):
                if not text or not wanted:
                    continue
                starts, marks, _ = mark_runs(text, length)
                stops = np.append(starts[1:], len(text) - length + 1) + length - 1
                chosen = np.isin(marks, np.array(wanted, np.int64))
                spans = zip(marks[chosen].tolist(), starts[chosen].tolist(), stops[chosen].tolist())
                if busy:  # one string a piece, under a key of its own
                    spans = [part for span in spans for part in (_single_strings(text, *span, length) if span[0] in busy else [span])]
                at = None
                for key, begin, end in spans:
                    piece, place = text[begin:end], (name, mark, begin, end)
                    old = seen.setdefault(piece, (key, *place))
                    if old[1:] == place:
                        continue
                    if place < old[1:]:
                        seen[piece] = (key, *place)
                        repeats.append((old[1], None, *old[1:]))
                    elif at and begin <= at[1]:
                        at[1] = end
                    else:
                        if at:
                            repeats.append((name, None, name, mark, *at))
                        at = [begin, end]
                if at:
                    repeats.append((name, None, name, mark, *at))
                if len(seen) > PIECES_PER_TASK:
                    yield rows_of([(key, piece, *place) for piece, (key, *place) in seen.items()])
                    seen.clear()
            yield rows_of(repeats)
        yield rows_of([(key, piece, *place) for piece, (key, *place) in seen.items()])

    return rows.mapInArrow(run, schema)


def _sorted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated spans (``id``, ``print``, ``begin``, ``end``) of all pieces, from suffix arrays over those that share keys."""

    def spans(held: list[tuple]) -> Iterator[tuple]:
        first: dict[bytes, tuple] = {}
        for piece, *place in held:
            old = first.setdefault(piece, place)
            if place < old:
                first[piece], place, old = place, old, place
            if place != old:
                yield tuple(place)
        places = np.array([place[:3] for place in first.values()], np.int64)
        for i, begin, end in repeated_spans(list(first), places, length):
            yield int(places[i, 0]), int(places[i, 1]), begin, end

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [()] * 4], names=["id", "print", "begin", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            ready: list[tuple] = []
            for key, piece, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if piece is None:
                    ready.append(tuple(place))
                    continue
                if size > BYTES_PER_ARRAY and key != last:
                    ready += spans(held)
                    held, size = [], 0
                held.append((piece, *place))
                size, last = size + len(piece), key
            yield rows_of(ready)
        yield rows_of(list(spans(held)) if held else [])

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, "id long, print long, begin long, end long")


def cut_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_bytes``, the ``spans`` (begin, end) that repeat earlier text, and ``kept``, the other bytes.

    A byte of a text's UTF-8 form is repeated if a string of ``length`` bytes over it also
    begins earlier: in a text with a smaller id, or sooner in the same text. Strings are judged on
    the input, not on what is left. ``kept`` is binary, as a span may begin or end inside a character.

    Strings with the same mark meet in one task, which sorts them in a suffix array;
    marks that only one text has are never sent. Of texts that are equal as a whole, only
    the first takes part; the others repeat it. A mark that more than ``TEXTS_PER_MARK``
    texts have is dealt out string by string.

    Null texts are empty. Ids are integers; rows without one stay whole and repeat nothing. Rows that
    share an id go by a hash of their text, and equal rows are treated alike. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    source = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    rows = source.select("id", F.xxhash64("text").alias("print"), "text")
    longs = T.ArrayType(T.LongType())

    def marker():
        def row(text: bytes) -> tuple[np.ndarray]:
            _, marks, again = mark_runs(text, length)
            return (np.concatenate([marks, marks[again]]),)

        return row

    names = F.struct("id", "print", F.xxhash64(F.lit(1), "text").alias("second")).alias("name")
    long_texts = rows.where((F.length("text") >= length) & F.col("id").isNotNull()).select(names, "text")
    marked = map_rows(long_texts, ["name", "text"], [("marks", longs)], marker).select("name.*", "marks")
    same_text = ["print", "second"]
    distinct = stored(marked.groupBy(*same_text).agg(F.min("id").alias("id"), F.max("id").alias("last"), F.first("marks").alias("marks")), "marks")
    copied = distinct.where("id < last").select(*same_text, F.col("id").alias("first"))
    copies = long_texts.select("name.*", F.length("text").cast("long").alias("end")).join(copied, same_text).where("id > first")

    marks = distinct.select(F.explode("marks").alias("mark"), "id", "print")
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    busy = F.when(F.col("n") > TEXTS_PER_MARK, F.col("mark"))
    wanted = marks.join(shared, "mark").groupBy(F.col("id").alias("to"), F.col("print").alias("to_print")).agg(
        F.collect_set("mark").alias("wanted"), F.collect_set(busy).alias("busy")
    )
    wanted = stored(wanted, "wanted_marks")

    # Both joins below take the same rows in the same way, so Spark shuffles the texts once.
    def beside(found: DataFrame) -> DataFrame:
        return rows.join(found, (rows["id"] == found["to"]) & (rows["print"] == found["to_print"]), "left")

    pieces = _pieces(beside(wanted).select("id", "print", "text", "wanted", "busy"), length)
    spans = _sorted_spans(pieces, length).union(copies.select("id", "print", F.lit(0).cast("long"), "end"))
    by_text = spans.groupBy(F.col("id").alias("to"), F.col("print").alias("to_print")).agg(F.collect_list(F.struct("begin", "end")).alias("found"))

    def cutter():
        def row(text: bytes, found: list[dict] | None) -> tuple:
            merged: list[list[int]] = []
            for begin, end in sorted((x["begin"], x["end"]) for x in found or ()):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([begin, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            return merged, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

        return row

    outputs = [("spans", T.ArrayType(longs)), ("kept", T.BinaryType())]
    cut = map_rows(beside(by_text).select("id", "text", "found"), ["id", "text", "found"], outputs, cutter)
    span = F.transform("spans", lambda s: F.struct(s[0].alias("begin"), s[1].alias("end")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return cut.select(F.col("id").alias(id_col), (F.length("kept") + removed).alias("n_bytes"), span.alias("spans"), "kept")


def run_cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated 100-byte strings cut from all ``documents``: sizes and a digest of what is left of each."""
    cut = cut_repeats(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
