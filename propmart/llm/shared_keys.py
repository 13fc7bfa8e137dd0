"""Find records with duplicate keys among a very large number of small records.

A corpus has several signatures per sentence and nearly all are unique. As Spark rows they would
cost more than the text itself, so they are shuffled in binary blocks, one per hash bucket.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propmart.llm.arrays import sizes_to_bounds, parent_indices, places, is_run_start
from propmart.llm.tasks import Columns, arrow_schema, map_batches, partition_count

_RECORDS_IN_MEMORY = 1 << 19


def records_with_shared_key(
    df: DataFrame,
    generate_records: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
    estimated_records: int,
    pair_threshold: int = 1,
) -> DataFrame:
    """Return the records from ``generate_records`` whose ``key`` occurs more than once.

    A record has a uniformly distributed unsigned 64-bit ``key`` and the numeric ``fields``.
    ``estimated_records`` is used to size the buckets. Returned keys are truncated to their bucket
    id plus 32 bits, so about one in 8,000 unique records is included as a false positive.

    A key with at most ``pair_threshold`` records produces one row per pair, with the second record
    in the ``partner`` struct. More frequent keys produce one row per record, with a null partner.

    To prevent skew, a task sends a key's bucket only enough records to exceed the threshold, and
    routes the rest to overflow buckets. A retried task must route records the same way, so ``df``
    has to be a stored table or sorted within partitions.
    """
    schema = f"key BIGINT, {fields}"
    dtype = np.dtype([(f.name, f.type.to_pandas_dtype()) for f in arrow_schema(schema)])
    n_buckets = max(
        4 * partition_count(df.sparkSession), estimated_records // _RECORDS_IN_MEMORY
    )
    max_per_key = pair_threshold + 1

    def partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for records in _coalesce_batches(generate_records(batches), dtype):
            records["key"] = (records["key"] >> 32) % n_buckets << 32 | records[
                "key"
            ] & 0xFFFFFFFF
            order = np.argsort(records["key"])
            keys = records["key"][order]
            is_overflow = np.zeros(len(keys), bool)
            is_overflow[max_per_key:] = keys[max_per_key:] == keys[:-max_per_key]
            if is_overflow.any():
                block = _to_byte_planes(records, order[is_overflow]).tobytes()
                yield {"bucket": [-1 - zlib.crc32(block)], "block": [block]}
            bucket, planes = keys[~is_overflow] >> 32, _to_byte_planes(
                records, order[~is_overflow]
            )
            starts = np.flatnonzero(is_run_start(bucket))
            blocks = [
                planes[:, a:b].copy().tobytes()
                for a, b in pairwise([*starts, len(bucket)])
            ]
            yield {"bucket": bucket[starts], "block": blocks}

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        blocks = (
            np.frombuffer(block.as_buffer(), np.uint8) for block in bucket["block"]
        )
        planes = np.hstack([block.reshape(dtype.itemsize, -1) for block in blocks])
        unpaired, left, right = np.arange(planes.shape[1]), *np.empty((2, 0), np.int64)
        if bucket["bucket"][0].as_py() >= 0:
            local_keys = np.stack(planes[:4], axis=1).view("<u4")[:, 0]
            unpaired, left, right = _split_singles_and_pairs(local_keys, pair_threshold)
        columns, partner = (
            _from_byte_planes(planes, np.append(unpaired, side), dtype)
            for side in (left, right)
        )
        is_unpaired = pa.array(np.arange(len(unpaired) + len(left)) < len(unpaired))
        partner = pa.StructArray.from_arrays(
            partner[1:], dtype.names[1:], mask=is_unpaired
        )
        return pa.table([*columns, partner], [*dtype.names, "partner"])

    blocks = map_batches(df, partition_records, "bucket BIGINT, block BINARY")
    return blocks.groupBy("bucket").applyInArrow(
        find_duplicates, f"{schema}, partner STRUCT<{fields}>"
    )


def _split_singles_and_pairs(
    keys: np.ndarray, pair_threshold: int
) -> tuple[np.ndarray, ...]:
    """Return the record indices for frequent keys, and left and right pair indices for the rest."""
    indexed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    is_repeat = ~is_run_start(indexed_keys >> 32)
    indexed_keys = indexed_keys[is_repeat | np.append(is_repeat[1:], False)]
    order = indexed_keys & 0xFFFFFFFF
    bounds = np.append(np.flatnonzero(is_run_start(indexed_keys >> 32)), len(order))
    is_frequent = np.repeat(np.diff(bounds) > pair_threshold, np.diff(bounds))
    # Pair each record with every earlier record that has the same key.
    pair_bounds = sizes_to_bounds(np.where(is_frequent, 0, places(bounds)))
    later_idx = parent_indices(pair_bounds)
    return (
        order[is_frequent],
        order[later_idx],
        order[later_idx - 1 - places(pair_bounds)],
    )


def _coalesce_batches(
    batches: Iterable[Columns], dtype: np.dtype
) -> Iterator[dict[str, np.ndarray]]:
    """Coalesce small record batches into columns large enough to sort efficiently."""

    def concat_batches(parts: list[Columns]) -> dict[str, np.ndarray]:
        columns = {
            name: np.concatenate([part[name] for part in parts]) for name in dtype.names
        }
        return {
            name: column.astype(dtype[name], copy=False)
            for name, column in columns.items()
        }

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(batch["key"]) for batch in buffer) >= _RECORDS_IN_MEMORY:
            yield concat_batches(buffer)
            buffer = []
    if buffer:
        yield concat_batches(buffer)


def _to_byte_planes(records: dict[str, np.ndarray], indices: np.ndarray) -> np.ndarray:
    """Transpose the records at ``indices`` into byte planes: row i holds byte i of each record.

    Most planes are nearly constant, so they compress far better than the records.
    """
    columns = [
        column.take(indices)[:, None].view(np.uint8) for column in records.values()
    ]
    return np.stack([plane for column in columns for plane in column.T])


def _from_byte_planes(
    planes: np.ndarray, indices: np.ndarray, dtype: np.dtype
) -> list[pa.Array]:
    records = planes.take(indices, axis=1).T.copy().reshape(-1).view(dtype)
    return [pa.array(records[name].copy()) for name in dtype.names]
