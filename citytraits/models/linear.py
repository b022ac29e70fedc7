"""Linear algebra on sparse rows, whose ``entries`` are an array of ``(index, value)``."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import (
    create_local_df,
    materialize,
    materialize_with_count,
    union_all,
)

# The index of the feature that is 1 in every row; its weight is the intercept.
INTERCEPT_INDEX = -1

_ROWS_PER_SHARD = 50_000
_ROWS_PER_BLOCK = 2048
_MERGE_BYTES = 512 << 20
_MAX_WEIGHTS_PER_SOLVE = 1 << 21
_FIT_SCHEMA = "key string, index int, weight double, n bigint"
_BLOCK_TYPES = {
    "labels": "float64",
    "lengths": "int32",
    "indexes": "int32",
    "columns": "int32",
    "values": "float64",
}
_BLOCK_SCHEMA = ", ".join(
    ["keys array<string>", *(f"{name} binary" for name in _BLOCK_TYPES)]
)


class _SparseBlock(NamedTuple):
    """A sparse matrix of examples with ``labels`` for the same ``keys``, with one column per entry in ``indexes``."""

    keys: list[str]
    labels: np.ndarray
    lengths: np.ndarray
    indexes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.values * vector.take(self.columns),
            np.cumsum(self.lengths) - self.lengths,
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * np.repeat(vector, self.lengths))


def with_intercept(entries_col: str) -> Column:
    """Append the constant feature at ``INTERCEPT_INDEX`` to a sparse row."""
    return F.array_append(
        entries_col,
        F.struct(F.lit(INTERCEPT_INDEX).alias("index"), F.lit(1.0).alias("value")),
    )


def compute_gram_matrices(
    df: DataFrame, n_features: int, rows_per_shard: int = _ROWS_PER_SHARD
) -> DataFrame:
    """Compute the Gram matrix (the sum of row outer products) per ``key``, serialized as bytes in ``gram``.

    Rows are hashed by ``screen_name`` into shards of bounded size, whose sums are merged by tree aggregation.
    """

    def serialize_gram(group: pa.Table, gram: np.ndarray) -> pa.Table:
        return (
            group.select(["key", "shard"])
            .slice(0, 1)
            .append_column("gram", pa.array([gram.tobytes()]))
        )

    def compute_partial_gram(shard: pa.Table) -> pa.Table:
        gram = np.zeros((n_features, n_features))
        for block in shard.to_batches(_ROWS_PER_BLOCK):
            dense = to_dense(block["entries"], n_features)
            gram += dense.T @ dense
        return serialize_gram(shard, gram)

    def merge_partial_grams(shards: pa.Table) -> pa.Table:
        return serialize_gram(
            shards, sum(to_matrix(gram.as_py()) for gram in shards["gram"])
        )

    df, n_rows = materialize_with_count(df.select("key", "screen_name", "entries"))
    n_shards = max(math.ceil(n_rows / rows_per_shard), 1)
    schema = "key string, shard bigint, gram binary"
    sharded = df.withColumn("shard", F.pmod(F.xxhash64("screen_name"), F.lit(n_shards)))
    grams = sharded.groupBy("key", "shard").applyInArrow(compute_partial_gram, schema)
    while n_shards > 1:
        n_shards = math.ceil(
            n_shards / max(_MERGE_BYTES // (8 * n_features * n_features), 2)
        )
        grams = (
            grams.withColumn("shard", F.col("shard") % n_shards)
            .groupBy("key", "shard")
            .applyInArrow(merge_partial_grams, schema)
        )
    return grams.drop("shard")


def fit_ridge(
    examples: DataFrame,
    penalty: float,
    tolerance: float = 1e-8,
    weights_at_once: int = _MAX_WEIGHTS_PER_SOLVE,
) -> DataFrame:
    """Fit a ridge regression on ``label`` for each ``key``.

    Returns a ``weight`` per ``key`` and observed ``index``, with the key's example count ``n``.

    The weights minimise the sum of squared errors plus ``penalty`` times the sum of squared weights, excluding
    the intercept. The conjugate gradient solver is matrix-free and makes one pass over the examples per
    iteration, so it supports any number of features. Keys are solved in batches of about ``weights_at_once``
    weights, until each key's gradient has shrunk by a factor of ``tolerance``.
    """
    labels = F.array(F.struct("key", "label")).alias("labels")
    return fit_multi_target_ridge(
        examples.select(labels, "entries"), penalty, tolerance, weights_at_once
    )


def fit_multi_target_ridge(
    examples: DataFrame,
    penalty: float,
    tolerance: float = 1e-8,
    weights_at_once: int = _MAX_WEIGHTS_PER_SOLVE,
) -> DataFrame:
    """Fit ridge regressions as in ``fit_ridge``, on examples whose ``labels`` are an array of ``(key, label)``.

    Each example is packed once, regardless of its number of keys, into blocks that every iteration reuses.
    """
    if penalty <= 0:
        raise ValueError(f"The penalty must be positive, not {penalty}.")
    training_df = examples.select(
        F.sort_array("labels").alias("labels"),
        with_intercept("entries").alias("entries"),
    )
    arrays = training_df.select(
        "labels.key", "labels.label", "entries.index", "entries.value"
    )
    blocks = materialize(
        arrays.withColumn("kind", F.to_json("key")).mapInArrow(
            _pack_blocks, _BLOCK_SCHEMA
        )
    )
    feature_stats, n_weights = materialize_with_count(
        blocks.mapInArrow(
            _column_sums,
            "key string, index int, total double, squares double, moment double",
        )
        .groupBy("key", "index")
        .agg(*[F.sum(name).alias(name) for name in ("total", "squares", "moment")])
    )
    n_batches = math.ceil(n_weights / weights_at_once)
    results = [create_local_df(training_df.sparkSession, [], _FIT_SCHEMA)]
    for batch_id in range(n_batches):
        if batch_stats := feature_stats.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_batches)) == batch_id
        ).toArrow():
            fitted = _solve_conjugate_gradient(
                blocks,
                batch_stats.sort_by([("key", "ascending"), ("index", "ascending")]),
                penalty,
                tolerance,
            )
            results.append(
                materialize(
                    training_df.sparkSession.createDataFrame(fitted, _FIT_SCHEMA)
                )
            )
    return union_all(results)


def to_dense(entries: pa.Array, n_features: int) -> np.ndarray:
    """Convert sparse rows of ``(index, value)`` entries to a dense matrix."""
    dense = np.zeros((len(entries), n_features))
    flat_entries = entries.flatten()
    row_indexes = np.repeat(
        np.arange(len(entries)), pc.list_value_length(entries).to_numpy()
    )
    dense[row_indexes, flat_entries.field("index").to_numpy()] = flat_entries.field(
        "value"
    ).to_numpy()
    return dense


def to_matrix(gram: bytes) -> np.ndarray:
    """Deserialize a square matrix produced by ``compute_gram_matrices``."""
    values = np.frombuffer(gram)
    return values.reshape(math.isqrt(len(values)), -1)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys_json in batch["kind"].unique():
            group = batch.filter(pc.equal(batch["kind"], keys_json))
            for start in range(0, len(group), _ROWS_PER_BLOCK):
                rows = group.slice(start, _ROWS_PER_BLOCK)
                encoded_indexes = rows["index"].flatten().dictionary_encode()
                labels = rows["label"].flatten()
                values = rows["value"].flatten()
                arrays = (
                    labels,
                    rows["index"].value_lengths(),
                    encoded_indexes.dictionary,
                    encoded_indexes.indices,
                    values,
                )
                fields = zip(_BLOCK_TYPES.items(), arrays, strict=True)
                serialized = {
                    name: [np.asarray(array, dtype).tobytes()]
                    for (name, dtype), array in fields
                }
                yield pa.record_batch(
                    {
                        "keys": pa.array(
                            [rows["key"][0].as_py()], pa.list_(pa.string())
                        ),
                        **serialized,
                    }
                )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_SparseBlock]:
    for batch in batches:
        for row_index in range(len(batch)):
            arrays = (
                np.frombuffer(batch[name][row_index].as_py(), dtype)
                for name, dtype in _BLOCK_TYPES.items()
            )
            yield _SparseBlock(batch["keys"][row_index].as_py(), *arrays)


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        total = np.bincount(block.columns, block.values)
        sum_squares = np.bincount(block.columns, block.values**2)
        for key, labels in zip(
            block.keys, block.labels.reshape(len(block.lengths), -1).T, strict=True
        ):
            sums = {
                "total": total,
                "squares": sum_squares,
                "moment": block.transposed_times(labels),
            }
            yield pa.record_batch(
                {"key": pa.repeat(key, len(total)), "index": block.indexes, **sums}
            )


def _encode_slots(key_ids: np.ndarray | int, indexes: np.ndarray) -> np.ndarray:
    """Encode each (key ID, feature index) pair as a single int64 that preserves sort order."""
    return (np.asarray(key_ids, np.int64) << 32) + indexes


def _solve_conjugate_gradient(
    blocks: DataFrame, stats: pa.Table, penalty: float, tolerance: float
) -> pa.Table:
    """Solve the centred normal equations by preconditioned conjugate gradient, with a step size per key."""
    indexes, totals, sum_squares, moments = (
        stats[name].to_numpy() for name in ("index", "total", "squares", "moment")
    )
    encoded_keys = stats["key"].combine_chunks().dictionary_encode()
    key_ids = encoded_keys.indices.to_numpy()
    key_to_id = {key: i for i, key in enumerate(encoded_keys.dictionary.to_pylist())}
    slots = _encode_slots(key_ids, indexes)
    is_intercept = indexes == INTERCEPT_INDEX

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        return np.bincount(key_ids, values)[key_ids]

    n = sum_by_key(totals * is_intercept)
    means = totals / n
    mean_label = sum_by_key(moments * is_intercept) / n
    diagonal = np.maximum(sum_squares - totals * means, 0) + penalty
    weights = np.zeros(len(stats))
    residual = (moments - totals * mean_label) * ~is_intercept
    direction = residual / diagonal
    norm_sq = sum_by_key(residual**2 / diagonal)
    # The second term is a floor: anything below it is floating-point rounding error.
    threshold = np.maximum(
        tolerance**2 * norm_sq, 1e-26 * sum_by_key(moments**2 / diagonal)
    )
    for _ in range(10 * len(stats)):
        if not (unconverged := norm_sq > threshold).any():
            weights[is_intercept] = (mean_label - sum_by_key(means * weights))[
                is_intercept
            ]
            return pa.table(
                {
                    "key": stats["key"],
                    "index": stats["index"],
                    "weight": weights,
                    "n": n.astype(np.int64),
                }
            )
        gram_product = _gram_matvec(blocks, key_to_id, slots, direction)
        hessian_product = (
            gram_product - totals * sum_by_key(means * direction) + penalty * direction
        )
        step_size = np.divide(
            norm_sq,
            sum_by_key(direction * hessian_product),
            out=np.zeros_like(norm_sq),
            where=unconverged,
        )
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product * ~is_intercept
        norm_sq, prev_norm_sq = sum_by_key(residual**2 / diagonal), norm_sq
        direction = (
            residual / diagonal
            + np.divide(
                norm_sq, prev_norm_sq, out=np.zeros_like(norm_sq), where=unconverged
            )
            * direction
        )
    raise ArithmeticError(
        "The ridge regression did not converge; try a larger penalty."
    )


def _gram_matvec(
    blocks: DataFrame, key_to_id: dict[str, int], slots: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    broadcast_arrays = blocks.sparkSession.sparkContext.broadcast((slots, vector))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_slots, local_vector = broadcast_arrays.value
        product = np.zeros(len(local_slots))
        for block in _unpack_blocks(batches):
            for key in block.keys:
                if key in key_to_id:
                    positions = np.searchsorted(
                        local_slots, _encode_slots(key_to_id[key], block.indexes)
                    )
                    product[positions] += block.transposed_times(
                        block.times(local_vector[positions])
                    )
        yield pa.record_batch(
            {"place": np.flatnonzero(product), "value": product[product != 0]}
        )

    matching_blocks = blocks.filter(F.arrays_overlap("keys", F.lit([*key_to_id])))
    sums = (
        matching_blocks.mapInArrow(multiply_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    broadcast_arrays.destroy()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(slots))
