"""Deterministic random sampling.

Each random value is a hash of a seed, a salt and the row's key. Unlike `rand`, the result is
unaffected by row order, partitioning and task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName

Seed = int | Column

# NumPy's hypergeometric sampler requires a population smaller than this.
_MAX_POPULATION = 10**9


def keyed_hash(seed: Seed, salt: str, *keys: ColumnOrName) -> Column:
    """Return a signed 64-bit pseudorandom value. Different salts give independent values."""
    return F.xxhash64(F.lit(seed).cast("long"), F.lit(salt), *keys)


def keyed_uniform(seed: Seed, salt: str, *keys: ColumnOrName) -> Column:
    """Return a uniform pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(keyed_hash(seed, salt, *keys), 11) / float(2**53)


def sample_without_replacement(
    category_counts: ColumnOrName, sample_size: ColumnOrName, seed_hash: ColumnOrName
) -> Column:
    """Sample `sample_size` items from a `category_counts` array and return counts per category.

    Every item is equally likely, and all are selected if there are too few. `seed_hash` is a
    `keyed_hash` value that determines the result. The cost does not grow with the population size.
    """

    def sample_counts(
        counts: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        if counts.sum() < _MAX_POPULATION:
            return rng.multivariate_hypergeometric(counts, min(size, counts.sum()))
        # Halve the population with a binomial split and recurse, exhausting the first half first.
        first_half = rng.binomial(counts, 0.5)
        if size <= first_half.sum():
            return sample_counts(first_half, size, rng)
        return first_half + sample_counts(
            counts - first_half, size - first_half.sum(), rng
        )

    @F.arrow_udf("array<long>")
    def sample_batch(
        populations: pa.Array, sizes: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        rows = zip(populations.to_pylist(), sizes.to_pylist(), seeds.to_pylist())
        samples = [
            sample_counts(np.array(counts), n, np.random.default_rng(seed))
            for counts, n, seed in rows
        ]
        return pa.array(samples, pa.list_(pa.int64()))

    return sample_batch(
        category_counts, sample_size, F.shiftrightunsigned(seed_hash, 1)
    )
