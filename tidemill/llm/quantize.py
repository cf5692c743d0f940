"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.common import stored
from tidemill.operators.chunked import join_equal
from tidemill.sources import read_table

VECTORS_PER_GROUP = 4096
POINTS_PER_BLOCK = 32
LARGEST = 1 << 26  # components are held within this bound, so that squared distances fit in 64 bits


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points (one a row) along a Hilbert curve through their bounding box."""
    dims = points.shape[1]
    bits = max(1, min(16, 63 // dims))
    x = (points - points.min(0)).T.astype(np.int64)
    x >>= max(0, int(x.max()).bit_length() - bits)
    for bit in reversed(range(1, bits)):  # turn each sub-cube so that the curve enters it where it left the last
        below = (1 << bit) - 1
        for i in range(dims):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            if i:
                x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(dims):
            place = (place << 1) | ((x[i] >> bit) & 1)
    return np.argsort(place, kind="stable")


def cut_blocks(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``points`` in Hilbert order as blocks of ``POINTS_PER_BLOCK``, and the row of each.

    The last block repeats its last point; the rows of those repeats are -1.
    """
    order = hilbert_order(points)
    filler = -len(order) % POINTS_PER_BLOCK
    rows = np.concatenate([order, np.full(filler, -1)]).reshape(-1, POINTS_PER_BLOCK)
    return points[np.concatenate([order, np.repeat(order[-1:], filler)])].reshape(*rows.shape, -1), rows


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (block, entry) pairs worth a look, by block and entry.

    An entry is out if even the nearest corner of the block's box is farther from
    it than the whole box is from another entry.
    """
    under, over = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(0, np.maximum(under, over)) ** 2).sum(2)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(2)
    return np.nonzero(nearest <= farthest.min(1, keepdims=True))


def nearest_entries(blocks: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point of every block, its nearest entry and the squared distance; ties go to the lower entry."""
    block, entry = shortlists(low, high, book)
    apart = np.zeros((len(block), blocks.shape[1]), np.int64)
    for i in range(book.shape[1]):
        apart += (blocks[block, :, i] - book[entry, i, None]) ** 2
    starts = np.searchsorted(block, np.arange(len(blocks)))
    least = np.minimum.reduceat(apart, starts, axis=0)
    chosen = np.where(apart == least[block], entry[:, None], len(book))
    return np.minimum.reduceat(chosen, starts, axis=0), least


def part_totals(blocks: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points are nearest to each entry, and their sums.

    A block whose shortlist has one entry gives it its stored sum, without a look at its points.
    """
    block, entry = shortlists(low, high, book)
    whole = np.bincount(block, minlength=len(blocks)) == 1
    alone = whole[block]
    counts, totals = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
    np.add.at(counts, entry[alone], (rows[whole] >= 0).sum(1))
    np.add.at(totals, entry[alone], sums[whole])
    if not whole.all():
        split = ~whole
        chosen = nearest_entries(blocks[split], low[split], high[split], book)[0]
        real = rows[split] >= 0
        chosen, points = chosen[real], blocks[split][real]
        counts += np.bincount(chosen, minlength=len(book))
        for i in range(book.shape[1]):  # exact: the sums of one group stay far below 2**53
            totals[:, i] += np.bincount(chosen, points[:, i], len(book)).astype(np.int64)
    return counts, totals


def _grouped(vectors: DataFrame, dims: int, parts: int, scale: int) -> DataFrame:
    """Groups of up to ``VECTORS_PER_GROUP`` vectors, each with the blocks of every part position.

    Columns: ``ids`` and, as the bytes of integer arrays by part position,
    ``points``, ``rows``, and per block ``low``, ``high`` and ``sums``.
    """
    schema = f"ids array<{vectors.schema[0].dataType.simpleString()}>, points binary, rows binary, low binary, high binary, sums binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_GROUP):
                group = batch.slice(start, VECTORS_PER_GROUP)
                flat = group.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(-1, parts, dims // parts)
                made = [cut_blocks(whole[:, i]) for i in range(parts)]
                points, rows = np.stack([m[0] for m in made]), np.stack([m[1] for m in made])
                sums = (points * (rows >= 0)[..., None]).sum(2)
                arrays = [points.astype(np.int32), rows.astype(np.int16), points.min(2).astype(np.int32), points.max(2).astype(np.int32), sums]
                ids = pa.ListArray.from_arrays(pa.array([0, group.num_rows], pa.int32()), group.column(0))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=["ids", "points", "rows", "low", "high", "sums"])

    return vectors.mapInArrow(run, schema)


def _unpacked(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple]:
    """Each group of a batch: its ids, then per part position blocks, rows, low, high and sums."""
    for i in range(batch.num_rows):
        kinds = {"points": np.int32, "rows": np.int16, "low": np.int32, "high": np.int32, "sums": np.int64}
        points, rows, low, high, sums = (np.frombuffer(batch.column(name)[i].as_buffer(), kind).astype(np.int64) for name, kind in kinds.items())
        boxes = (x.reshape(parts, -1, width) for x in (low, high, sums))
        yield batch.column("ids")[i].values, list(zip(points.reshape(parts, -1, POINTS_PER_BLOCK, width), rows.reshape(parts, -1, POINTS_PER_BLOCK), *boxes))


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """A code of ``parts`` bytes for each vector, and the codebooks (part, entry, component).

    Components become the integers ``floor(scale * x)``, and a vector is cut into
    ``parts`` equal parts with a codebook each. The codebooks start as the parts of
    the ``entries`` vectors with the smallest ids and move ``rounds`` times to the
    mean of the parts nearest to them, rounded down; an entry that is nearest to
    none stays. The DataFrame has the id, ``code`` (binary: the entry of each part) and
    ``error``, the squared distances summed over the parts.

    Vectors stay in the task that read them. There, the parts of a group of vectors
    are sorted along a Hilbert curve into flat blocks, which are stored with their
    bounding boxes and sums; a round compares boxes with entries first and points
    only with the few entries left. The driver gets sums per entry.

    Vectors that are null, or hold a null or a number that is not finite, or
    have another length than the one with the smallest id, have no code and no row.
    Rows that share an id or a vector each get a row; of rows that share an id the
    smaller vector comes first. Scaled components beyond ``LARGEST`` count as that.
    With fewer vectors than ``entries`` the codebooks are shorter. Other columns are ignored.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")
    sound = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    order = F.col("id").asc_nulls_last(), F.col("v")
    first = sound.where("size(v) > 0").orderBy(*order).first()
    dims = len(first.v) if first else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components can't be cut into {parts} equal parts")
    sound = sound.where(F.size("v") == dims)
    start = np.array([r.v for r in sound.orderBy(*order).limit(entries).collect()], np.float64).reshape(-1, parts, dims // parts)
    books = np.clip(np.floor(start * scale), -LARGEST, LARGEST).astype(np.int64).swapaxes(0, 1)
    width = dims // parts
    groups = stored(_grouped(sound, dims, parts, scale), "vector_blocks")

    def totals(books: np.ndarray) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for _, positions in _unpacked(batch, parts, width):
                    for i, blocks in enumerate(positions):
                        n, total = part_totals(*blocks, books[i])
                        counts[i] += n
                        sums[i] += total
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"]
            )

        found = groups.mapInArrow(run, "part long, entry long, n long, sums array<long>")
        return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)))

    for _ in range(rounds):
        moved = books.copy()
        for part, entry, n, *sums in totals(books).collect():
            moved[part, entry] = [total // n for total in sums]
        books = moved

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, positions in _unpacked(batch, parts, width):
                codes, error = np.empty((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for i, (blocks, rows, low, high, _) in enumerate(positions):
                    chosen, apart = nearest_entries(blocks, low, high, books[i])
                    real = rows >= 0
                    codes[rows[real], i] = chosen[real]
                    error[rows[real]] += apart[real]
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(ids), [None, pa.py_buffer(codes.tobytes())])
                yield pa.RecordBatch.from_arrays([ids, packed.cast(pa.binary()), pa.array(error)], names=[id_col, "code", "error"])

    coded = groups.mapInArrow(assign, f"`{id_col}` {sound.schema[0].dataType.simpleString()}, code binary, error long")
    return coded, books


def run_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all ``embeddings``, with the error of each vector and of all vectors with its label."""
    vectors = read_table(spark, root, "embeddings").select(F.struct("vec_id", "label").alias("key"), "embedding")
    codes, books = compress(vectors, id_col="key")
    coded = stored(codes.select("key.*", "code", "error"), "vector_codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_equal(coded, by_label, ["label"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
