"""Non-negative matrix factorisation (NMF) of tall sparse matrices, which MLlib lacks.

V (rows x columns) is approximated by W (rows x rank) times H (rank x columns) with alternating
least squares. H is small and is serialized in the task closure. In one pass over the data, each
task solves for its own rows of W and accumulates W'V and W'W, which are sufficient to update H.
Neither V nor W is ever collected to the driver.

Each DataFrame row holds one matrix row: `matrix` identifies the matrix, so that several can be
processed in the same pass, and `columns` and `values` hold the row's non-zero entries.
"""

import logging
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

Factors = Mapping[str, np.ndarray]

_PROBE_COLUMNS = 24
_NNLS_SWEEPS = 30


def factorize(
    df: DataFrame,
    column_counts: Mapping[str, int],
    rank: int,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> dict[str, np.ndarray]:
    """Fit H, with unit-norm rows, for each matrix in `column_counts`.

    Stops once the relative improvement in the explained sum of squares is within `tolerance`,
    or with a warning after `max_passes`. `df` is read once per pass, so it should be
    materialized. Indexing the columns by descending density improves the initialisation.
    """
    if not column_counts:
        return {}
    factors = _init_factors(df, column_counts, rank)
    explained = dict.fromkeys(column_counts, 0.0)
    for _ in range(max_passes):
        previous = dict(explained)
        for name, (cross, gram) in _compute_matrix_products(
            df, factors, _solve_loadings
        ).items():
            explained[name] = float((cross * factors[name]).sum())
            updated = nonnegative_least_squares(gram, cross, start=factors[name])
            factors[name] = _normalise_rows(updated, fallback=factors[name])
        if all(
            explained[name] - previous[name] <= tolerance * explained[name]
            for name in column_counts
        ):
            break
    else:
        log.warning("the factors did not converge in %d passes", max_passes)
    return factors


def with_loadings(
    df: DataFrame, factors: Factors, rank: int, output_col: str
) -> DataFrame:
    """Replace each row's entries with its row of W, or zeros if its matrix has no factors."""
    passthrough_schema = df.drop("columns", "values").schema

    def append_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = np.zeros((batch.num_rows, rank))
            for matrix, factor in factors.items():
                block = _SparseBlock(batch, matrix)
                loadings[block.selected] = _solve_loadings(
                    factor, block.project(factor)
                ).T
            list_array = pa.FixedSizeListArray.from_arrays(loadings.ravel(), rank)
            yield batch.select(passthrough_schema.names).append_column(
                output_col, list_array.cast(pa.list_(pa.float64()))
            )

    return df.mapInArrow(
        append_loadings,
        StructType(
            [*passthrough_schema, StructField(output_col, ArrayType(DoubleType()))]
        ),
    )


def nonnegative_least_squares(
    gram: np.ndarray,
    cross: np.ndarray,
    start: np.ndarray | None = None,
    sweeps: int = _NNLS_SWEEPS,
) -> np.ndarray:
    """Solve for the X >= 0 that minimises |B - AX| by coordinate descent, given A'A and A'B.

    The number of sweeps is fixed, so each column's result is independent of the other columns.
    """
    solution = np.zeros_like(cross) if start is None else start.copy()
    for _ in range(sweeps):
        for row in np.flatnonzero(gram.diagonal() > 0):
            step = (cross[row] - gram[row] @ solution) / gram[row, row]
            solution[row] = np.maximum(solution[row] + step, 0)
    return solution


class _SparseBlock:
    """The rows of one matrix within an Arrow batch, in coordinate (COO) format."""

    def __init__(self, batch: pa.RecordBatch, matrix: str) -> None:
        mask = pc.equal(batch["matrix"], matrix)
        columns = batch["columns"].filter(mask)
        self.selected = mask.to_numpy(zero_copy_only=False)
        self.height = len(columns)
        self.row = np.repeat(np.arange(self.height), columns.value_lengths().to_numpy())
        self.column = columns.flatten().to_numpy()
        self.value = batch["values"].filter(mask).flatten().to_numpy()

    def project(self, factor: np.ndarray) -> np.ndarray:
        """Compute HV'."""
        return self._sums(self.row, factor[:, self.column], self.height)

    def weigh(self, loadings: np.ndarray, num_columns: int) -> np.ndarray:
        """Compute W'V."""
        return self._sums(self.column, loadings[:, self.row], num_columns)

    def _sums(self, index: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        return np.array(
            [np.bincount(index, row * self.value, size) for row in weights], float
        )


def _solve_loadings(factor: np.ndarray, projected: np.ndarray) -> np.ndarray:
    return nonnegative_least_squares(factor @ factor.T, projected)


def _compute_matrix_products(
    df: DataFrame,
    factors: Factors,
    loadings_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, list[np.ndarray]]:
    """Compute W'V and W'W for each matrix in a single pass, where W' is `loadings_fn(H, HV')`."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = {}
        for batch in batches:
            for matrix, factor in factors.items():
                block = _SparseBlock(batch, matrix)
                loadings = loadings_fn(factor, block.project(factor))
                stacked = np.hstack(
                    [block.weigh(loadings, factor.shape[1]), loadings @ loadings.T]
                )
                partial_sums[matrix] = partial_sums.get(matrix, 0) + stacked.ravel()
        for matrix, cells in partial_sums.items():
            yield pa.record_batch(
                {
                    "matrix": [matrix] * cells.size,
                    "cell": np.arange(cells.size),
                    "value": cells,
                }
            )

    cells = (
        df.select("matrix", "columns", "values")
        .mapInArrow(aggregate_partition, "matrix string, cell long, value double")
        .groupBy("matrix", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    products = {}
    for matrix, factor in factors.items():
        stacked = cells.filter(pc.field("matrix") == matrix)["value"].to_numpy()
        products[matrix] = np.hsplit(
            stacked.reshape(len(factor), -1), [factor.shape[1]]
        )
    return products


def _init_factors(df: DataFrame, column_counts: Mapping[str, int], rank: int) -> dict:
    """Initialise H from the larger same-signed part of each leading singular vector.

    Based on NNDSVD (Boutsidis, Gallopoulos 2008). The vectors come from two passes of subspace
    iteration starting at the densest columns, so no random seed is needed.
    """

    def identity_loadings(_: np.ndarray, projected: np.ndarray) -> np.ndarray:
        return projected

    probes = {
        name: np.eye(min(_PROBE_COLUMNS + rank, n), n)
        for name, n in column_counts.items()
    }
    bases = {}
    for name, (cross, _) in _compute_matrix_products(
        df, probes, identity_loadings
    ).items():
        # Collinear columns yield near-zero singular values whose vectors are only rounding noise.
        _, singular_values, vt = np.linalg.svd(cross, full_matrices=False)
        bases[name] = vt[singular_values >= 1e-9 * singular_values[0]]
    factors = {}
    for name, (_, gram) in _compute_matrix_products(
        df, bases, identity_loadings
    ).items():
        singular_vectors = np.linalg.eigh(gram)[1].T[::-1] @ bases[name]
        leading = singular_vectors[np.arange(rank) % len(singular_vectors)]
        dominant_sign = np.where(
            (leading * np.abs(leading)).sum(axis=1, keepdims=True) < 0, -1, 1
        )
        positive_part = np.maximum(leading * dominant_sign, 0)
        factors[name] = positive_part / np.linalg.norm(
            positive_part, axis=1, keepdims=True
        )
    return factors


def _normalise_rows(factor: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm so that loadings are comparable; all-zero rows use `fallback`."""
    norms = np.linalg.norm(factor, axis=1, keepdims=True)
    return np.divide(factor, norms, out=fallback.copy(), where=norms > 0)
