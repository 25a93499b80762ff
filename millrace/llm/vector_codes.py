"""Compress vectors: one byte per part, the number of the nearest entry in that part's codebook.

Components become integers, so a column of them holds few different values.
For each dimension a dictionary lists those of a batch, and a table holds the
squared difference of each to every codebook entry.  A part's distances are
then rows gathered from these tables by dictionary code and added up; no
difference is computed twice.  All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.checked_joins import if_few
from millrace.llm.staging import written_out

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Integers beyond this count as it, which keeps all sums exact.
LARGEST = 1 << 24
#: Vectors whose distances are in memory at once.
AT_ONCE = 4096


def whole_numbers(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are vectors of ``dims`` finite numbers, and their components as integers."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dims) if dims else np.zeros(0, np.int64)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, max(dims, 1))
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64)


def bounds_of(dims: int, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal parts begins, and the end."""
    return np.arange(parts + 1) * dims // parts


def nearest(vectors: np.ndarray, codebooks: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties: the first), and the squared distances to it, per vector.

    ``codebooks`` has one row per entry, all parts side by side.
    """
    bounds = bounds_of(codebooks.shape[1], parts)
    codes, errors = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
    for part in range(parts):
        apart = np.zeros((len(vectors), len(codebooks)), np.int64)
        for d in range(bounds[part], bounds[part + 1]):
            values, code = np.unique(vectors[:, d], return_inverse=True)
            apart += ((values[:, None] - codebooks[:, d]) ** 2)[code]
        codes[:, part] = apart.argmin(axis=1)
        errors += apart.min(axis=1)
    return codes, errors


def _blocks(batches: Iterator[pa.RecordBatch], column: str, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches without the rows that are no vectors, and their vectors."""
    for batch in batches:
        for begin in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(begin, AT_ONCE)
            rows, vectors = whole_numbers(part.column(column), dims)
            if len(rows):
                yield part.take(pa.array(rows)), vectors


def first_entries(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", entries: int = ENTRIES) -> np.ndarray:
    """The vectors with the lowest ids as integers, one row each; of equal ids the lower vector comes first."""
    number = F.col(vector_col)
    finite = (F.size(number) > 0) & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    lowest = vectors.where(finite).select(id_col, number.alias("_vector")).orderBy(id_col, "_vector").limit(entries).toArrow()
    column = lowest.column("_vector").combine_chunks()
    return whole_numbers(column, len(column[0]) if len(column) else 0)[1]


def refine(vectors: DataFrame, codebooks: np.ndarray, parts: int = PARTS, vector_col: str = "embedding") -> np.ndarray:
    """Move every entry to the mean of the parts nearest to it, rounded down; entries without any stay.

    Tasks add up their own vectors, so what they hand on has the codebooks' size.
    """
    entries, dims = codebooks.shape
    widths = np.diff(bounds_of(dims, parts))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((entries, dims), np.int64), np.zeros((entries, dims), np.int64)
        for _, rows in _blocks(batches, "_vector", dims):
            codes = np.repeat(nearest(rows, codebooks, parts)[0], widths, axis=1)
            for d in range(dims):
                np.add.at(sums[:, d], codes[:, d], rows[:, d])
                counts[:, d] += np.bincount(codes[:, d], minlength=entries)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(places), "total": pa.array(sums.ravel()[places]), "n": pa.array(counts.ravel()[places])
        })

    parts_of_sums = vectors.select(F.col(vector_col).alias("_vector")).mapInArrow(add_up, "place long, total long, n long")
    moved = parts_of_sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    place, total, n = (moved.column(name).to_numpy() for name in ("place", "total", "n"))
    refined = codebooks.copy()
    refined.ravel()[place] = total // n
    return refined


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks fitted to all vectors, one row per entry with the parts side by side; without vectors they are empty."""
    codebooks = first_entries(vectors, id_col, vector_col, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refine(vectors, codebooks, parts, vector_col)
    return codebooks


def with_codes(vectors: DataFrame, codebooks: np.ndarray, parts: int = PARTS, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (one byte per part) and ``error`` in place of the vector.

    ``error`` is the squared distance, in integers of 1/256, to what the code
    stands for.  Left out are null vectors, those with a null or non-finite
    component and those of another length than the codebooks'.  Repeated rows
    are coded each; other columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = vectors.select(*[F.col(f"`{c}`") for c in kept], F.col(vector_col).alias("_vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _blocks(batches, "_vector", codebooks.shape[1]):
            codes, errors = nearest(found, codebooks, parts)
            columns = {name: batch.column(name) for name in kept}
            yield pa.RecordBatch.from_pydict(columns | {"code": pa.array([code.tobytes() for code in codes], pa.binary()), "error": pa.array(errors)})

    return rows.mapInArrow(encode, rows.drop("_vector").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema)


def codebooks_digest(codebooks: np.ndarray, parts: int = PARTS) -> str:
    """SHA-256 of all components as text, by part, entry and place, joined by commas."""
    bounds = bounds_of(codebooks.shape[1], parts)
    numbers = np.concatenate([codebooks[:, a:b].ravel() for a, b in zip(bounds, bounds[1:])])
    return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def vector_code_report(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code`` in hexadecimal, ``error``, ``label_error`` (of all vectors with that label) and the codebooks' digest."""
    codebooks = learn_codebooks(vectors)
    coded = written_out(with_codes(vectors.select("vec_id", "label", "embedding"), codebooks))
    labels = written_out(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(if_few(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
