"""Randomised singular value decomposition of a tall sparse matrix (Halko, Martinsson and Tropp, 2011)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbstar.llm.sums import sum_partition_arrays

OVERSAMPLING = 16
POWER_ITERATIONS = 1


def right_singular_vectors(
    rows: DataFrame,
    num_cols: int,
    rank: int,
    power_iterations: int = POWER_ITERATIONS,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` leading singular values and a matrix with their right singular vectors as columns.

    Each sparse row has the arrays ``columns`` (distinct indices below ``num_cols``) and ``values``. The rows stay
    distributed: only matrices of roughly ``num_cols`` by ``rank`` are broadcast and collected.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (num_cols, min(num_cols, rank + OVERSAMPLING))
    )
    product = _multiply_by_gram(rows, sketch)
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram(rows, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    top_indices = np.flatnonzero(eigenvalues > 1e-9 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _multiply_by_gram(rows: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ matrix``, where ``A`` is the sparse matrix stored in ``rows``."""
    broadcast_matrix = rows.sparkSession.sparkContext.broadcast(matrix)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros_like(broadcast_matrix.value)
        for batch in batches:
            for columns, values in zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("columns", "values")
                )
            ):
                total[columns] += np.outer(
                    values, values @ broadcast_matrix.value[columns]
                )
        return total

    try:
        return sum_partition_arrays(rows, multiply_partition, *matrix.shape)
    finally:
        broadcast_matrix.destroy()
