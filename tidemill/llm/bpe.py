"""Byte-level BPE: texts to token ids and back, with the merges folded in Spark expressions."""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.common import commonest_rows, keep_batches_small, stored
from tidemill.sources import read_table

# The split pattern published with the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EDGE = "\U0010ffff"  # stands for no token
PAIR_BUCKETS = 16_384
FIRST_MERGES = 64
FREQUENT_WORDS = 200_000
WORDS_REMEMBERED = 200_000
PAIRS, PIECES = "array<map<string,string>>", "array<string>"


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def with_constant(df: DataFrame, name: str, value: str, schema: str) -> DataFrame:
    """``df`` with a large constant, given as JSON, as the column ``name``.

    It is the value of a one-row table. As a literal it would be part of the text of every
    plan that uses it, and Spark's driver keeps those texts for as long as the session lasts.
    """
    constant = df.sparkSession.createDataFrame([(value,)], "value string").select(F.from_json("value", schema))
    return df.withColumn(name, constant.scalar())


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _sign(piece: bytes, ranks: dict[bytes, int]) -> str:
    """The one character that stands for a token: a byte's own, else one that sorts by rank."""
    code = piece[0] if len(piece) == 1 else 256 + ranks[piece]
    return chr(code if code < 0xD800 else code + 0x800)  # no surrogates


def _ids_of_signs(ranks: dict[bytes, int]) -> np.ndarray:
    signs = [ord(_sign(piece, ranks)) for piece in ranks]
    ids = np.zeros(max(signs) + 1, np.int32)
    ids[signs] = list(ranks.values())
    return ids


def merges(ranks: dict[bytes, int]) -> Iterator[tuple[bytes, bytes]]:
    """The two pieces that each longer token is joined from, by rank.

    Whatever stands around a token's bytes, they are joined in the same order as
    on their own. So there are no other two; a token that is never reached has none.
    """
    for token in sorted((piece for piece in ranks if len(piece) > 1), key=ranks.__getitem__):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, len(ranks) * 2) for a, b in zip(parts, parts[1:])]
            at = joined.index(lowest := min(joined))
            if lowest == len(ranks) * 2:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        else:
            yield parts[0], parts[1]


def _pair_table(ranks: dict[bytes, int]) -> str:
    """As JSON, small maps from two signs to the sign they make; a checksum tells which map has a pair."""
    buckets: list[list[str]] = [[] for _ in range(PAIR_BUCKETS)]
    for a, b in merges(ranks):
        pair = _sign(a, ranks) + _sign(b, ranks)
        buckets[zlib.crc32(pair.encode()) % PAIR_BUCKETS].append(pair + _sign(a + b, ranks))
    return f"[{','.join(json.dumps({made[:2]: made[2] for made in bucket}) for bucket in buckets)}]"


class Merger:
    """Byte-level BPE of words as Spark expressions.

    A word is a string with one character, a sign, for each of its tokens; at
    first these are its bytes. A merge puts one sign in the place of two.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = _ids_of_signs(ranks)
        in_order = takewhile(lambda pair: all(len(half) == 1 or ranks[half] < ranks[pair[0] + pair[1]] for half in pair), merges(ranks))
        first = [{"pair": _sign(a, ranks) + _sign(b, ranks), "sign": _sign(a + b, ranks)} for a, b in islice(in_order, FIRST_MERGES)]
        self.first = F.from_json(F.lit(json.dumps(first)), "array<struct<pair:string,sign:string>>")
        self.pairs = _pair_table(ranks)

    def merge(self, words: Column, pairs: Column | None = None) -> Column:
        """The signs of every word in an array of words, given as strings whose characters stand for bytes.

        The merges of the lowest ranks, which are about half of all, are made in
        all words at once, one rank after the other. Then each word is folded by itself.
        ``pairs`` is a column with the table of pairs (see ``with_constant``); without it the table is a literal.
        """
        table = F.from_json(F.lit(self.pairs), PAIRS) if pairs is None else pairs
        text = F.aggregate(self.first, F.array_join(words, EDGE), lambda text, merge: F.replace(text, merge.pair, merge.sign))
        return _bind(table, lambda table: F.transform(F.array_remove(F.split(text, EDGE), ""), lambda word: _fold(word, table)))

    def ids_of(self, word: str) -> bytes:
        """The token ids of a merged word, as int32 bytes."""
        return self.ids[np.frombuffer(word.encode("utf-32-le"), np.int32)].tobytes()


def _fold(word: Column, table: Column) -> Column:
    """Each step joins the leftmost two neighbours whose token has the lowest rank, until no two make a token.

    The state holds the signs, with an edge at both ends, and for every two
    neighbours the sign they make, or a space. Spark scans a map from its start,
    so the table of pairs is kept as small maps found by a checksum.
    """
    def made(signs: Column, at: Column) -> Column:
        pair = F.substring(signs, at, F.lit(2))
        return F.coalesce(F.try_element_at(F.get(table, F.crc32(pair.cast("binary")) % PAIR_BUCKETS), pair), F.lit(" "))

    def join_at(state: Column, sign: Column, at: Column) -> Column:
        return _bind(F.overlay(state.signs, sign, at, F.lit(2)), lambda signs: F.struct(
            signs.alias("signs"), F.overlay(state.made, F.concat(made(signs, at - 1), made(signs, at)), at - 1, F.lit(3)).alias("made")))

    def step(state: Column, _: Column) -> Column:
        signs = F.replace(state.made, F.lit(" "), F.lit(""))
        lowest = lambda sign: _bind(F.instr(state.made, sign), lambda at: join_at(state, sign, at))
        return F.when(signs == "", state).otherwise(_bind(F.array_min(F.split(signs, "")), lowest))

    start = _bind(F.concat(F.lit(EDGE), word, F.lit(EDGE)), lambda signs: F.struct(
        signs.alias("signs"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(signs) - 1), lambda at: made(signs, at)), "").alias("made"),
    ))
    rounds = F.sequence(F.lit(1), F.length(word))
    return F.aggregate(rounds, start, step, lambda state: F.replace(state.signs, F.lit(EDGE), F.lit("")))


def frequent_words(docs: DataFrame, text_col: str, ranks: dict[bytes, int] | Merger, most: int = FREQUENT_WORDS) -> dict[str, bytes]:
    """The ``most`` commonest words of all texts with their ids as int32 bytes, merged once for the whole job.

    The driver receives them as Arrow columns, since a Python object per row and id takes many times their memory.
    Saves time alone: a word that is not among them is merged in the task that meets it.
    """
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(" ?\\p{L}+| ?[^\\s\\p{L}]+"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "words")
    top = commonest_rows(counts, most).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    letters = F.decode(F.col("word").cast("binary"), "ISO-8859-1")
    merger = ranks if isinstance(ranks, Merger) else Merger(ranks)
    merged = with_constant(top, "pairs", merger.pairs, PAIRS).select("word", merger.merge(F.array(letters), F.col("pairs"))[0].alias("signs"))
    known: dict[str, bytes] = {}
    for batch in merged.toArrow().to_batches():
        known.update((word.as_py(), merger.ids_of(signs.as_py())) for word, signs in zip(*batch.columns))
    return known


class _Codes(dict):
    """Word to code; a new word gets the next code and is noted."""

    def __init__(self, words: Iterable[str]):
        super().__init__((word, code) for code, word in enumerate(words))
        self.known = len(self)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``token_ids`` (array of int) of every row; null and empty texts have none.

    Each match of the split pattern is encoded on its own. A task first turns its
    texts into word codes, passing each distinct word on once; Spark expressions
    merge those words; then the codes become ids. Nothing is shuffled by word, and
    a task forgets its words when it has ``WORDS_REMEMBERED``. Rows that repeat an
    id each get a row; other columns are ignored.
    """
    keep_batches_small(docs)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    merger = Merger(ranks)
    known, ids_of = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, "text", merger)), merger.ids
    kind = docs.schema["id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches, codes = regex.compile(PATTERN).findall, _Codes(known.value)
        for batch in batches:
            coded, new, restarts = [], [], []
            for text in batch.column(1).to_pylist():
                restarts.append(len(codes) - codes.known > WORDS_REMEMBERED)
                if restarts[-1]:
                    codes = _Codes(known.value)
                coded.append(np.fromiter(map(codes.__getitem__, matches(text or "")), np.int32).tobytes())
                new.append([word.encode().decode("latin-1") for word in codes.new])
                codes.new.clear()
            arrays = [batch.column(0), pa.array(coded, pa.binary()), pa.array(new, pa.list_(pa.string())), pa.array(restarts)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "codes", "new", "restart"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = list(known.value.values())
        for batch in batches:
            texts = []
            for codes, new, restart in zip(*(column.to_pylist() for column in batch.columns[1:])):
                if restart:
                    del table[len(known.value):]
                table += [ids_of[np.frombuffer(word.encode("utf-32-le"), np.int32)].tobytes() for word in new]
                texts.append(b"".join(map(table.__getitem__, np.frombuffer(codes, np.int32).tolist())))
            ends = np.cumsum([0, *(len(text) // 4 for text in texts)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["id", "token_ids"])

    words = docs.mapInArrow(split, f"id {kind}, codes binary, new array<string>, restart boolean")
    merged = with_constant(words, "pairs", merger.pairs, PAIRS).select("id", "codes", merger.merge(F.col("new"), F.col("pairs")).alias("new"), "restart")
    ids = merged.mapInArrow(join, f"id {kind}, token_ids array<int>")
    return ids.withColumnRenamed("id", id_col)


def _piece_table(ranks: dict[bytes, int]) -> str:
    """As JSON, the pieces by rank, as strings whose characters stand for bytes."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    return json.dumps(pieces)


def decoded(token_ids: Column, ranks: dict[bytes, int], pieces: Column | None = None) -> Column:
    """The bytes that token ids stand for: the vocabulary's pieces, one after the other.

    ``pieces`` is a column with the pieces (see ``with_constant``); without it they are a literal.
    """
    table = F.from_json(F.lit(_piece_table(ranks)), PIECES) if pieces is None else pieces
    text = _bind(table, lambda p: F.array_join(F.transform(token_ids, lambda i: F.get(p, i)), ""))
    return F.encode(text, "ISO-8859-1")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, and digests of the ids (decimal, joined by a space) and of the decoded bytes."""
    tokens = with_constant(encode(docs, ranks), "pieces", _piece_table(ranks), PIECES)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("token_ids"), ranks, F.col("pieces")), 256).alias("decoded_sha256"),
    )


def run_byte_bpe(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all ``documents`` with the 50k vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(read_table(spark, root, "documents"), ranks)
