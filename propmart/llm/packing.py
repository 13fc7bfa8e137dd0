"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are split. Pieces shorter than a sequence are randomly
assigned to shards. Each shard is bin-packed by an island-model grouping genetic algorithm: islands
evolve in separate tasks, and each one's best packing migrates to the next island after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.llm import arrays
from propmart.llm.corpus import select_texts
from propmart.llm.genetic import Island
from propmart.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    partition_count,
    stage_and_free_shuffles,
)
from propmart.llm.tokens import TextEncoder, load_tokenizer, broadcast_tokenizer
from propmart.operators.dedup import dedup_keep_first

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ISLAND_SCHEMA = (
    "shard BIGINT, island INT, sizes ARRAY<INT>, packings ARRAY<ARRAY<INT>>, bins INT"
)

# Each distinct word is looked up only once per chunk of this many bytes.
_TOKENIZE_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SearchSettings:
    """Genetic search parameters. A shard wastes half a sequence on average, regardless of size."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, eos_token_id: int = 1
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Each piece has a ``doc_id``, an index ``piece``, a ``start`` and ``length`` in tokens, and token
    ``ids`` encoded as little-endian uint32. A null or empty text yields only the EOS token. Mixes
    repeat documents intentionally, so duplicate rows are kept, as are rows with a null ``doc_id``.
    Other columns are ignored, and empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for chunk in iter_chunks(batches, chunk_bytes=_TOKENIZE_CHUNK_BYTES):
            encoder = encoder or TextEncoder(load_tokenizer(tokenizer))
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            piece_bounds = arrays.sizes_to_bounds(-(-sizes // capacity))
            row_index = arrays.parent_indices(piece_bounds)
            piece_index = arrays.places(piece_bounds)
            length = np.minimum(sizes[row_index] - piece_index * capacity, capacity)
            yield {
                "doc_id": chunk["doc_id"].take(row_index),
                "piece": piece_index,
                "start": piece_index * capacity,
                "length": length,
                "ids": arrays.split_bytes(ids, arrays.sizes_to_bounds(4 * length)),
            }

    return map_batches(select_texts(docs), tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Lengths must be between 1 and ``capacity``. Offsets start at 0 and leave no gaps. Existing
    ``sequence_id`` and ``offset`` columns are replaced; other columns are passed through and
    excluded from the search.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    # Stage the generated ids first, so a task retry cannot assign a piece a different id.
    rows = stage_and_free_shuffles(
        rows.withColumn("item", F.monotonically_increasing_id())
    )
    short_pieces = rows.selectExpr("item", "int(row.length) AS size").filter(
        f"size < {capacity}"
    )

    shard = F.pmod(
        F.xxhash64("item"), max(-(-short_pieces.count() // search.shard_pieces), 1)
    )
    members = F.sort_array(F.collect_list(F.struct("size", "item")))
    shards = stage_and_free_shuffles(
        short_pieces.groupBy(shard.alias("shard")).agg(members.alias("members"))
    )
    assignments = (
        shards.join(
            _find_best_packings(shards, capacity, search).hint("merge"), "shard"
        )
        .selectExpr("shard", "inline(arrays_zip(members, packing)) AS (member, bin)")
        .select("shard", "bin", "member.*")
        .selectExpr(
            "item",
            "min(item) OVER (PARTITION BY shard, bin ORDER BY item) AS sequence_id",
            "sum(size) OVER (PARTITION BY shard, bin ORDER BY item) - size AS offset",
        )
    )
    return rows.join(assignments.hint("merge"), "item", "left").select(
        "row.*",
        F.coalesce("sequence_id", "item").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, search: SearchSettings
) -> DataFrame:
    """Return the ``packing`` with the fewest bins across all islands of each ``shard``."""
    num_partitions = partition_count(shards.sparkSession)
    populations = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {search.islands - 1})) AS island",
        "members.size AS sizes",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS packings",
    )
    for epoch in range(search.epochs):
        # Use an explicit partition count, since islands are CPU-heavy relative to their data size.
        islands = populations.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        islands = islands.agg(
            F.expr("first(sizes) IGNORE NULLS AS sizes"),
            F.expr("sort_array(flatten(collect_list(packings))) AS packings"),
        )
        evolve = partial(_evolve_islands, capacity=capacity, search=search, epoch=epoch)
        evolved = map_batches(islands, evolve, _ISLAND_SCHEMA)
        migrant_expr = f"(island + 1) % {search.islands}, NULL, slice(packings, 1, 1)"
        populations = evolved.selectExpr(
            "shard",
            f"stack(2, island, sizes, packings, {migrant_expr}) AS (island, sizes, packings)",
        )
    best_per_island = evolved.selectExpr(
        "shard", "island", "bins", "packings[0] AS packing"
    )
    return dedup_keep_first(best_per_island, ["shard"], ["bins", "island"]).select(
        "shard", "packing"
    )


def _evolve_islands(
    batches: Iterator[pa.RecordBatch], capacity: int, search: SearchSettings, epoch: int
) -> Iterator[Columns]:
    """Run one epoch on each island, using a seed that is deterministic across task retries."""
    for batch in batches:
        for shard, island_id, sizes, packings in zip(*batch.columns):
            shard = shard.as_py()
            island_id = island_id.as_py()
            sizes = sizes.values.to_numpy()
            island = Island(sizes, capacity, [search.seed, shard, island_id, epoch])
            parents = [packing.values.to_numpy() for packing in packings.values]
            population = island.evolve(parents, search.population, search.generations)
            yield {
                "shard": [shard],
                "island": [island_id],
                "sizes": [sizes],
                "packings": [population],
                "bins": [island.cost(population[0])[0]],
            }
