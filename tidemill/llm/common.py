"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.session import run_dir

BYTES_AT_ONCE = 4 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks that read the table,
    never the jobs that made it.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def commonest_rows(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` (``word``, ``n``) with the largest counts, at most ``most``.

    Words are taken down to a count at which they still fit, so of words that tie
    there all or none are taken.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(most).collect()
    least, total = None, 0
    for row in sizes:
        total += row.words
        if total > most:
            break
        least = row.n
    return counts.where(F.col("n") >= F.lit(least)) if least is not None else counts.limit(0)


def commonest(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """``commonest_rows`` as a list, most frequent first; the driver gets no more than it keeps."""
    return sorted(((row.word, row.n) for row in commonest_rows(counts, most).collect()), key=lambda x: (-x[1], x[0]))


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def keep_batches_small(df: DataFrame) -> None:
    """Let the session hand rows to Python ``BYTES_AT_ONCE`` at a time, so that long texts don't add up in a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))


def map_rows(
    df: DataFrame, inputs: list[str], outputs: list[tuple[str, T.DataType]], make: Callable[[], Callable[..., tuple]]
) -> DataFrame:
    """Keep the first of ``inputs`` and add ``outputs``, computed row by row in Arrow batches.

    ``make`` runs once in each task and returns the function of the other
    inputs' values; what it loads (a tokenizer, a table) is then shared by the
    task's rows. No more than one batch of a few megabytes is in memory.
    """
    keep_batches_small(df)
    df = df.select(*inputs)
    schema = T.StructType([df.schema[0], *(T.StructField(name, kind) for name, kind in outputs)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, kinds = make(), None
        for batch in batches:
            if kinds is None:
                kinds = [T_ARROW[kind] for _, kind in outputs]
            rows = [row(*values) for values in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            made = list(zip(*rows)) or [()] * len(outputs)
            arrays = [pa.array(values, kind) for values, kind in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return df.mapInArrow(run, schema)


T_ARROW = {
    T.LongType(): pa.int64(),
    T.IntegerType(): pa.int32(),
    T.DoubleType(): pa.float64(),
    T.StringType(): pa.string(),
    T.BinaryType(): pa.binary(),
    T.BooleanType(): pa.bool_(),
    T.ArrayType(T.StringType()): pa.list_(pa.string()),
    T.ArrayType(T.IntegerType()): pa.list_(pa.int32()),
    T.ArrayType(T.LongType()): pa.list_(pa.int64()),
    T.ArrayType(T.ArrayType(T.IntegerType())): pa.list_(pa.list_(pa.int32())),
    T.ArrayType(T.ArrayType(T.LongType())): pa.list_(pa.list_(pa.int64())),
}
