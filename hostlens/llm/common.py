"""Helpers shared by the corpus operators: tables, saved stages, stable samples."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.config import session_checkpoint_dir

#: A word is a maximal run of characters other than space and the five ASCII controls from tab to carriage return.
WORD_GAP = r"[ \x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str | None:
    """A new folder name below the shared folder of the session, or None when the session names no such folder."""
    base = session_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/corpus/{uuid.uuid4().hex}" if base else None


def saved(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """The same rows, computed once.

    They are written as Parquet to the shared folder of the session and read from
    there, so a lost executor loses none of them. Without a shared folder they are
    persisted, and Spark recomputes what an executor loses.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    if path is None:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        return kept
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id", present: bool = True) -> DataFrame:
    """The rows whose id is (or is not) in the ``doc_id`` column of ``ids``, whatever else either table has."""
    chosen = ids.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs[id_col] == chosen["_chosen"], "left_semi" if present else "left_anti")


def with_row_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """The documents with one more column, and its name: their id, or a number above usual ids from the text where it is null.

    So rows without an id are told apart by their text.
    """
    name = next(n for n in (f"_row{'_' * k}" for k in range(len(docs.columns) + 1)) if n not in docs.columns)
    stand_in = F.xxhash64(F.col(text_col)).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn(name, F.coalesce(F.col(id_col).cast("long"), stand_in)), name


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a split that never changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % F.lit(divisor)


def chosen_by_class(rows: DataFrame, label: str, key: str, per_class: int, most: float = 1.0) -> Column:
    """Holds for about ``per_class`` rows of each label, but at most the share ``most`` of them; the same ones on every run.

    The share of each label follows from one count per label, so labels must be few.
    Rows are chosen by a hash of ``key``.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, n in sorted(counts.items()):
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < F.lit(int(1_000_000 * min(most, per_class / n)) or 1)))
    return chosen


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label (all, where there are fewer), the same ones on every run."""
    return rows.where(chosen_by_class(rows, label, key, per_class))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or of a single row where one text is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if total and total + n > most_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)
