"""Whitening of embeddings: leading principal components scaled to unit variance.

Entries are taken in steps of 1/256, as whole numbers, so sums are exact and copies are
found by value.  The statistics are over the different vectors, each counted once:

1. sums per dimension give the mean; sums of products of centred entries the covariance.
   Tasks send one matrix each, and every row of the matrices is added up on its own;
2. the covariance, as wide as the embeddings and no larger with more rows, is decomposed
   in single precision, and the eigenvectors are corrected in extended precision by matrix
   products (Ogita and Aishima's iteration).  Eigenvalues too close to tell apart that way
   form a cluster, whose vectors are turned by a small decomposition of their own;
3. every row is projected on the components.

A row whose vector is null, is empty, or holds a null, a non-finite entry or one beyond the range
of whole numbers is left out.  Where vectors differ in width, those of the commonest
width count (ties: the smaller).  Extra columns are ignored and repeated rows kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

STEPS_PER_UNIT = 256
COMPONENTS = 4
#: Corrections after which the iteration has long converged; each one squares the error.
MOST_CORRECTIONS = 12

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whole_steps(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors of a column, one matrix per width."""
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        chosen = column if len(rows) == len(widths) else column.take(pa.array(rows))
        entries = chosen.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
        steps = np.floor(entries * STEPS_PER_UNIT)
        usable = (np.abs(steps) < 2.0**63).all(axis=1)  # false for what is not a number, too
        yield rows[usable], steps[usable].astype(np.int64)


def different_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``width, steps``: every different usable vector once, its whole-number entries as bytes."""

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, steps in whole_steps(batch.column(0)):
                rows = [row.tobytes() for row in steps.astype("<i8")]
                yield pa.RecordBatch.from_pydict({"width": pa.array([steps.shape[1]] * len(rows), pa.int32()), "steps": pa.array(rows, pa.binary())})

    return vectors.select(vector).mapInArrow(to_bytes, "width int, steps binary").distinct()


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.frombuffer(b"".join(batch.column("steps").to_pylist()), "<i8").reshape(batch.num_rows, -1)


def _added_up(partial: DataFrame) -> np.ndarray:
    """The sum of the tasks' matrices, given as their numbered rows."""

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [rows["row"].iloc[0]], "sums": [np.sum(np.stack([np.frombuffer(s) for s in rows["sums"]]), axis=0).tobytes()]})

    found = partial.groupBy("row").applyInPandas(total, "row int, sums binary").orderBy("row").collect()
    return np.array([np.frombuffer(r.sums) for r in found])


def products(fit: DataFrame, place: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over the vectors of the products of every two entries of ``place(vector)``."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for steps in _matrices(batches):
            placed = place(steps)
            total = placed.T @ placed + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array([r.tobytes() for r in total], pa.binary())})

    return _added_up(fit.mapInArrow(part, "row int, sums binary"))


def sums(fit: DataFrame) -> tuple[int, int, list[int]]:
    """The commonest width, the number of vectors that have it, and their exact sum per dimension."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                for steps in _matrices([batch.filter(pa.array(widths == width))]):
                    # Halves of 32 bits can't overflow within a batch.
                    high, low = (steps >> 32).sum(axis=0), (steps & 0xFFFFFFFF).sum(axis=0)
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()), "n": pa.array([len(steps)], pa.int64()),
                        "high": pa.array([high]), "low": pa.array([low]),
                    })

    parts = fit.mapInArrow(part, "width int, n long, high array<long>, low array<long>")
    widths = parts.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return 0, 0, []
    exact = lambda c: F.sum(F.col(f"entry.{c}").cast("decimal(38,0)")).alias(c)
    entries = parts.where(F.col("width") == widths.width).select(F.posexplode(F.arrays_zip("high", "low")).alias("at", "entry"))
    found = entries.groupBy("at").agg(exact("high"), exact("low")).orderBy("at").collect()
    return widths.width, widths.n, [(int(r.high) << 32) + int(r.low) for r in found]


def clusters(values: np.ndarray, closeness: float) -> list[np.ndarray]:
    """Indices of eigenvalues that are linked by gaps of at most ``closeness``, groups of two or more."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > closeness) + 1)
    return [g for g in groups if len(g) > 1]


def straightened(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthonormal vectors, with the square of their error."""
    return vectors + vectors @ (np.eye(vectors.shape[1], dtype=vectors.dtype) - vectors.T @ vectors) / 2


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One correction of approximate eigenvectors, and the error they had before it.

    The change is half the residue, which restores unit lengths and right angles, and a turn
    for each two eigenvalues that are far enough apart.  Turns of close ones magnify
    rounding errors, so they are kept exactly opposite and can't disturb the angles.
    """
    symmetric = lambda m: (m + m.T) / 2
    residue = np.eye(len(matrix), dtype=matrix.dtype) - symmetric(vectors.T @ vectors)
    image = symmetric(vectors.T @ (matrix @ vectors))
    values = np.diag(image) / (1 - np.diag(residue))
    norm = lambda m: np.sqrt((m * m).sum())
    closeness = 2 * (norm(image - np.diag(values)) + norm(matrix) * norm(residue))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > closeness
    middle = (values[None, :] + values[:, None]) / 2
    change = residue / 2 + np.where(apart, (image + middle * residue) / np.where(apart, gaps, 1), 0)
    better = vectors + vectors @ change
    for group in clusters(values, float(closeness)):
        # Less their mean, the close eigenvalues differ by enough for a decomposition in double precision.
        part = straightened(better[:, group])
        inner = part.T @ (matrix @ part) - values[group].mean() * np.eye(len(group), dtype=matrix.dtype)
        scale = np.abs(inner).max() or 1
        turn = np.linalg.eigh((inner / scale).astype(np.float64))[1]
        better[:, group] = part @ straightened(turn.astype(matrix.dtype))
    return better, float(closeness / (norm(matrix) or 1))


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, exact to double precision."""
    matrix = covariance.astype(np.longdouble)
    matrix = (matrix + matrix.T) / 2
    scale = np.abs(matrix).max() or np.longdouble(1)
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MOST_CORRECTIONS):
        better, error = corrected(matrix / scale, vectors)
        if error < 1e-18 * len(matrix):
            break
        vectors = better
    vectors = straightened(vectors)
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    falling = np.argsort(-values, kind="stable")
    return values[falling].astype(np.float64), vectors[:, falling].astype(np.float64)


def squared_deviations(steps: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """Exact sum over dimensions of ``(n * x - total) ** 2`` per row; null where it exceeds 64 bits."""
    largest = n * int(np.abs(steps).max(initial=0)) + max(map(abs, total))
    if steps.shape[1] * largest**2 < 2**63:
        away = n * steps - np.array(total, np.int64)
        return (away * away).sum(axis=1).tolist()
    exact = [sum((n * x - t) ** 2 for x, t in zip(row, total)) for row in steps.tolist()]
    return [e if e < 2**63 else None for e in exact]


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Usable rows projected on the leading components, one row each; see WHITENED for the columns.

    ``explained`` is a component's share of the total variance and ``identity_error`` the
    largest entry of the whitened vectors' covariance less the identity, measured over
    them.  Components without variance have a null ``whitened`` and are left out of that error.
    """
    spark = vectors.sparkSession
    fit = stored(different_vectors(vectors, vector), "different-vectors")
    width, n, total = sums(fit)
    if not n:
        return spark.createDataFrame([], WHITENED)
    fit = fit.where(F.col("width") == width)
    mean = np.array([t / n for t in total])
    values, directions = eigenvectors(products(fit, lambda steps: steps - mean) / n)
    trace = values.sum()
    shown = min(components, width)
    varied = int((values[:shown] > 1e-12 * trace).sum())
    scaled = directions[:, :varied] / np.sqrt(values[:varied])
    error = None
    if varied:
        # A column of ones adds the sums to the products, so the mean is taken out here as well.
        with_one = lambda steps: np.column_stack([(steps - mean) @ scaled, np.ones(len(steps))])
        moments = products(fit, with_one) / n
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        error = float(np.abs(covariance - np.eye(varied)).max())
    shares = [float(v / trace) if trace > 0 else None for v in values[:shown]]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in whole_steps(batch.column(1)):
                if steps.shape[1] != width:
                    continue
                ids = batch.column(0).take(pa.array(rows))
                away = pa.array(squared_deviations(steps, n, total), pa.int64())
                placed = (steps - mean) @ scaled
                for c in range(shown):
                    constant = lambda value, kind: pa.array([value] * len(rows), kind)
                    yield pa.RecordBatch.from_arrays([
                        ids, constant(c + 1, pa.int32()), constant(n, pa.int64()), away,
                        pa.array(placed[:, c]) if c < varied else pa.nulls(len(rows), pa.float64()),
                        constant(shares[c], pa.float64()), constant(error, pa.float64()),
                    ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col(key).cast("long"), vector).mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings on their four leading whitened components."""
    return whitened(read(spark, tables_dir, "embeddings"))
