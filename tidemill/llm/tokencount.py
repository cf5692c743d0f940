"""Token counts of whole texts under a SentencePiece model, without shuffling a word."""

from __future__ import annotations

import os
import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import map_rows
from tidemill.sources import read_table

FREQUENT, TRACKED = 20_000, 65_536
WORDS_REMEMBERED = 500_000
TOKEN_LIMIT = 4096
SPACE_MARK = "▁"
_AFTER_SPACE = re.compile(" ( *[^ ]*)").findall


class Lengths(dict):
    """Tokens of a word: from the table of frequent words, else from this worker's cache, else from the model.

    A word stands for a space and what follows it. The model never joins
    characters across the space before a word, and puts one before each text.
    """

    def __init__(self, frequent: dict[str, int], model: sentencepiece.SentencePieceProcessor):
        super().__init__(frequent)
        self.model, self.cache = model, {}

    def __missing__(self, word: str) -> int:
        length = self.cache.get(word)
        if length is None:
            if len(self.cache) >= WORDS_REMEMBERED:
                self.cache.clear()
            length = self.cache[word] = len(self.model.encode(word)) if word else len(self.model.encode(" ")) - 1 or 1
        return length

    def of_text(self, text: str) -> int:
        """Tokens of a whole text; the model writes a space as U+2581 and so takes that character for one."""
        if not text:
            return 0
        text = " " + text.replace(SPACE_MARK, " ")
        return sum(map(self.__getitem__, _AFTER_SPACE(text) if "  " in text else text[1:].split(" ")))


def frequent_words(texts: DataFrame, model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Tokens of about the ``FREQUENT`` commonest words of all texts.

    The words are found with mergeable sketches of ``TRACKED`` words, so what tasks
    send does not grow with the text. The table saves time alone; it never
    changes a count.
    """
    words = texts.select(F.explode(F.split(F.col(texts.columns[0]), " ")).alias("word")).where("word != ''")
    top = words.agg(F.expr(f"approx_top_k(word, {FREQUENT}, {TRACKED})").alias("top")).first().top or []
    return {row.item: len(model.encode(row.item)) for row in top if SPACE_MARK not in row.item}


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row; a null text counts as empty.

    The counts are those of the model's own encoding without begin or end tokens.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    frequent = frequent_words(docs.select(text_col), sentencepiece.SentencePieceProcessor(model_proto=proto))

    def make():
        lengths = Lengths(frequent, sentencepiece.SentencePieceProcessor(model_proto=proto))
        return lambda text: (len((text or "").encode()), lengths.of_text(text or ""))

    counted = map_rows(docs, [id_col, text_col], [("n_bytes", T.LongType()), ("n_tokens", T.LongType())], make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents`` under the 32k model in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, root, "documents"), model)
