"""A hidden Markov language model: counts over all text, Baum-Welch, exact sequence likelihoods."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.llm.common import commonest, fold_of, lower_ascii, map_rows, stored
from tidemill.sources import read_table

FOLDS, HELD_OUT = 7, 2
STATES = 6
OWN_SYMBOL = 16_000
ENDINGS, ENDING_LETTERS = 4096, 3
LOOKUP_WORDS = 200_000
PARTS, MOST_PASSES, SETTLED = 12, 10, 0.01
STRETCH = 128
END = ""
WHITE = r"[\x20\x09-\x0D]+"


def tokens_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, and the end token. A null text has the end token alone."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WHITE), "")
    return F.concat(words, F.array(F.lit(END)))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all texts."""
    return docs.select(F.explode(tokens_of(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _ending(word: str) -> int:
    return OWN_SYMBOL + zlib.crc32(word[-ENDING_LETTERS:].encode()) % ENDINGS


def expected_counts(symbols: np.ndarray, starts: np.ndarray, model: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions of sequences that lie one after the other in ``symbols``.

    All sequences take each step together; they are padded to one length, with a
    symbol that every state emits surely, and the padding is left out of the counts.
    """
    first, move, emit = model
    lengths = np.diff(np.append(starts, len(symbols)))
    steps, states = int(lengths.max()), len(first)
    inside = np.arange(steps)[:, None] < lengths
    at = np.where(inside, starts + np.arange(steps)[:, None], 0)
    seen = np.where(inside[:, :, None], emit.T[symbols[at]], 1.0)
    forward, scale = np.empty_like(seen), np.empty(inside.shape)
    for t in range(steps):
        forward[t] = (forward[t - 1] @ move if t else first) * seen[t]
        scale[t] = forward[t].sum(1)
        forward[t] /= scale[t][:, None]
    back = np.ones((len(starts), states))
    moves, emissions = np.zeros_like(move), np.zeros_like(emit)
    for t in range(steps - 1, -1, -1):
        share = forward[t] * back * inside[t][:, None]
        for k in range(states):
            emissions[k] += np.bincount(symbols[at[t]], share[:, k], emit.shape[1])
        if t:
            ahead = seen[t] * back / scale[t][:, None]
            moves += (forward[t - 1] * inside[t][:, None]).T @ ahead * move
            back = ahead @ move.T
    return (forward[0] * back if steps == 1 else share).sum(0), moves, emissions


def log10_likelihoods(symbols: np.ndarray, starts: np.ndarray, model: tuple) -> np.ndarray:
    """The log10 probability of each whole sequence, by the scaled forward recursion."""
    first, move, emit = model
    lengths = np.diff(np.append(starts, len(symbols)))
    order = np.argsort(-lengths, kind="stable")
    begins, left = starts[order], lengths[order]
    total, now, emitted = np.zeros(len(starts)), None, np.ascontiguousarray(emit.T)
    for t in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -t, side="left"))  # sequences longer than t
        now = (now[:n] @ move if t else np.tile(first, (n, 1))) * emitted[symbols[begins[:n] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty_like(total)
    out[order] = total
    return out


def _updated(counts: tuple, base: np.ndarray) -> tuple:
    """Probabilities from expected counts; every state keeps a little of the overall word distribution."""
    first, moves, emissions = counts
    emit = emissions + 10.0 * base
    return (first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(1)[:, None], emit / emit.sum(1)[:, None]


def _stretches(coded: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of texts and the starts of their stretches of at most ``STRETCH`` tokens."""
    texts = [np.frombuffer(text, np.uint16) for text in coded]
    begins = np.cumsum([0, *(len(text) for text in texts)])
    return np.concatenate(texts).astype(np.int64), np.concatenate([np.arange(a, b, STRETCH) for a, b in zip(begins, begins[1:])])


def fit(coded: DataFrame, base: np.ndarray) -> tuple:
    """First-state, move and emission probabilities, learnt from the column ``codes`` of all rows.

    The first ``PARTS`` passes find the states: each takes another part of the texts and
    updates the model from a running average of the expected counts, so together they learn from every text once.
    Then passes over all texts follow until no move between states changes by ``SETTLED`` or more, ``MOST_PASSES``
    at most. In every pass each task adds up the expected counts of its texts, and the driver gets
    the sum of all tasks, whose size is that of the model. For learning alone, texts are taken in
    stretches of ``STRETCH`` tokens, which covers every token and keeps memory bounded.
    """
    random = np.random.default_rng(7)
    emit = base * random.uniform(0.5, 1.5, (STATES, len(base)))
    move = np.full((STATES, STATES), 0.1 / max(1, STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / max(1, STATES - 1))
    model = (np.full(STATES, 1 / STATES), move, emit / emit.sum(1)[:, None])
    average = np.zeros(STATES + STATES * STATES + STATES * len(base))
    for part in range(PARTS):
        found = _summed_counts(coded.where(F.pmod(F.xxhash64("row"), F.lit(PARTS)) == part), model, len(base))
        if found.any():
            weight = (part + 1) ** -0.6
            average = (1 - weight) * average + weight * PARTS * found
            model = _updated(_unpacked(average, len(base)), base)
    for _ in range(MOST_PASSES):
        before, model = model, _updated(_unpacked(_summed_counts(coded, model, len(base)), len(base)), base)
        if np.abs(model[1] - before[1]).max() < SETTLED:
            break
    return model


def _summed_counts(coded: DataFrame, model: tuple, symbols: int) -> np.ndarray:
    """The expected counts of all rows under ``model``, in one array."""
    sent = coded.sparkSession.sparkContext.broadcast(model)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = np.concatenate([x.ravel() for x in _in_batches(*_stretches(batch.column(0).to_pylist()), sent.value)])
                total = found if total is None else total + found
        if total is not None:
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    sums = coded.select("codes").mapInArrow(add_up, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(STATES + STATES * STATES + STATES * symbols)
    counts[sums["at"].to_numpy(int)] = sums.n
    return counts


def _in_batches(symbols: np.ndarray, starts: np.ndarray, model: tuple, at_once: int = 2048) -> tuple:
    total = None
    for i in range(0, len(starts), at_once):
        begin, end = starts[i], starts[i + at_once] if i + at_once < len(starts) else len(symbols)
        found = expected_counts(symbols[begin:end], starts[i : i + at_once] - begin, model)
        total = found if total is None else tuple(a + b for a, b in zip(total, found))
    return total


def _unpacked(numbers: np.ndarray, symbols: int) -> tuple:
    a, b = STATES, STATES + STATES * STATES
    return numbers[:a], numbers[a:b].reshape(STATES, STATES), numbers[b:].reshape(STATES, symbols)


def score_texts(docs: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> DataFrame:
    """How likely each whole text is under a hidden Markov model and under single-word counts.

    Both learn from the documents outside fold ``held_out``. Returned per row:
    ``doc_id``, ``held_out``, ``n_tokens`` (with the end token), ``n_known`` (seen in
    learning), ``train_tokens``, ``base_score`` (log10, add-one word counts) and
    ``score`` (log10 probability of the sequence under the model). A null text is empty.

    States emit symbols: each of the ``OWN_SYMBOL`` commonest words has its own, other
    words share one with the words of the same last letters, within which a word
    has its share of their counts plus one, and all unseen words together have one
    count. Counts of common words travel with the tasks; those of all others are
    joined, so nothing grows with the vocabulary but shuffled tables.
    """
    marked = docs.select("doc_id", "text", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"))
    counts = stored(word_counts(marked.where("NOT held_out")), "words")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = dict(commonest(counts, LOOKUP_WORDS))
    own = {word: i for i, word in enumerate(list(common)[:OWN_SYMBOL])}
    last = F.crc32(F.expr(f"right(word, {ENDING_LETTERS})").cast("binary")) % ENDINGS
    masses = np.ones(OWN_SYMBOL + ENDINGS)
    masses[: len(own)] = [common[word] + 1 for word in own]
    for row in counts.groupBy(last.alias("ending")).agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        masses[OWN_SYMBOL + row.ending] += row.mass
    for word in own:
        masses[_ending(word)] -= common[word] + 1
    lookup = docs.sparkSession.sparkContext.broadcast((common, own, np.log10(masses)))

    def make():
        common, own, log_mass = lookup.value
        known = {word: (own[word] if word in own else _ending(word), float(np.log10(c + 1))) for word, c in common.items()}

        def row(text: str | None) -> tuple:
            words = [*map(bytes.decode, (text or "").encode().lower().split()), END]  # bytes: ASCII case and white space alone
            rare = [word for word in words if word not in known]
            found = [known.get(word) or (_ending(word), 0.0) for word in words]
            codes = np.fromiter((code for code, _ in found), np.uint16, len(words))
            logs = np.fromiter((log for _, log in found), float, len(words))
            shared = codes >= OWN_SYMBOL
            return codes.tobytes(), len(words), float(logs.sum()), float(logs[shared].sum() - log_mass[codes[shared]].sum()), rare

        return row

    outputs = [("codes", T.BinaryType()), ("n_tokens", T.LongType()), ("logs", T.DoubleType()), ("within", T.DoubleType()), ("rare", T.ArrayType(T.StringType()))]
    keyed = marked.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out").alias("doc"), "text")
    coded = stored(map_rows(keyed, ["doc", "text"], outputs, make).select("doc.*", *(name for name, _ in outputs)), "coded")
    model = fit(coded.where("NOT held_out").select("row", "codes"), masses / masses.sum())
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def likelihoods(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(text, np.uint16) for text in batch.column(1).to_pylist()]
            if texts:
                starts = np.cumsum([0, *(len(text) for text in texts)])[:-1]
                found = log10_likelihoods(np.concatenate(texts), starts, sent.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc", "likelihood"])

    fields = ["row", "doc_id", "held_out", "n_tokens", "logs", "within", F.size("rare").alias("n_rare")]
    kind = coded.select(F.struct(*fields).alias("doc")).schema["doc"].dataType.simpleString()
    scored = coded.select(F.struct(*fields).alias("doc"), "codes").mapInArrow(likelihoods, f"doc {kind}, likelihood double").select("doc.*", "likelihood")
    rare = coded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
    looked_up = rare.join(counts, "word").groupBy("row").agg(
        F.sum("count").alias("seen"), F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    seen, rare_logs = F.coalesce("seen", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + seen).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * F.lit(float(np.log10(float(n + v + 1))))).alias("base_score"),
        (F.col("likelihood") + F.col("within") + rare_logs).alias("score"),
    )


def run_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Likelihoods of all ``documents``, learnt from those outside fold 2 of 7."""
    return score_texts(read_table(spark, root, "documents"))
