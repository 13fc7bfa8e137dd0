"""Remove long repeated byte strings using log-structured levels of suffix arrays.

Each new batch of documents gets a suffix array, which is merge-joined against the existing levels
to find long matches. Levels with the same batch count are then merged, like carries in a binary
counter, so log2(n) + 1 bounds both the number of levels and the writes per entry for n batches.

The arrays are sparse. Each window of ``min_bytes`` selects one suffix by content hash (its
minimizer), so equal windows select equal suffixes and no repeat is missed, while only about one
suffix in 85 is stored. Suffixes are sorted by their first ``key_bytes``; matches are then extended
against the text.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propmart.functions.quoting import literal
from propmart.llm import arrays
from propmart.llm.corpus import documents
from propmart.llm.repeats import (
    RUN_FIELDS,
    WindowScheme,
    remove_repeats,
    iter_window_blocks,
    build_window_runs,
)
from propmart.llm.tasks import (
    Columns,
    iter_chunks,
    shuffle_cleanup,
    map_batches,
    partition_count,
    stage_and_free_shuffles,
)
from propmart.operators.joins import balanced_join
from propmart.operators.reshape import union_all
from propmart.session import temporary_settings
from propmart.sources import files
from propmart.sources.scratch import create_scratch_folder, release_staged

# A suffix is located by the run of windows that select it, at offset ``lead`` from the run's start.
_LOCATION_COLUMNS = ("doc_id", "start", "windows", "lead")
_LOCATION_FIELDS = f"{RUN_FIELDS}, lead INT"
_LEVEL_SCHEMA = f"key BINARY, copies BIGINT, {_LOCATION_FIELDS}"
_MATCH_SCHEMA = f"anchor BIGINT, {_LOCATION_FIELDS}"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Index ``docs`` in ``batches`` hash-partitioned batches and run ``SuffixIndex.remove_repeats``.

    Rows that share an id count as one document, rows with a null id are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    if batches < 1:
        raise ValueError("batches must be positive")
    spark, texts = docs.sparkSession, documents(docs)
    index = SuffixIndex(spark, create_scratch_folder(spark, "suffix-index"), min_bytes)
    for batch in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("doc_id"), batches) == batch))
    return index.remove_repeats(texts)


class SuffixIndex:
    """An incremental suffix index, persisted in ``folder`` across Spark applications.

    Each level is a bucketed table of ``shards`` files sorted by suffix, so scanning and merging
    levels needs no shuffle. It has one row per key, with the occurrence count in ``copies``. A
    batch is committed once its manifest is written; an interrupted batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 200,
        key_bytes: int = 32,
        shards: int | None = None,
    ) -> None:
        if min(min_bytes, key_bytes) < 8:
            raise ValueError("min_bytes and key_bytes must be at least 8")
        self.spark, self.folder = spark, folder
        self._made: dict[str, str] = {}
        index_params = {"min_bytes": min_bytes, "key_bytes": min(key_bytes, min_bytes)}
        if manifests := files.glob(spark, f"{folder}/manifest-*.json"):
            self._state = json.loads(files.read_text_file(spark, max(manifests)))
        else:
            shards = shards or partition_count(spark)
            self._state = {
                "shape": index_params,
                "shards": shards,
                "levels": [],
                "matches": [],
            }
        if self._state["shape"] != index_params:
            raise ValueError(
                f"the index in {folder} was built with {self._state['shape']}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest level first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record its matches. Ids must not be indexed already."""
        sample_fn = partial(_sample_suffixes, **self._state["shape"])
        suffixes = stage_and_free_shuffles(
            map_batches(documents(docs), sample_fn, f"key BINARY, {_LOCATION_FIELDS}")
        )
        level_name = self._write_level(_aggregate_by_key(suffixes))
        matches_name = self._write_matches(suffixes, self._read_level(level_name))
        release_staged(suffixes)

        levels = list(self._state["levels"])
        size = 1
        obsolete_levels = []
        while levels and levels[-1][0] == size:
            merge_inputs = level_name, levels.pop()[1]
            level_name = self._write_level(
                _merge_levels(*map(self._read_level, merge_inputs))
            )
            obsolete_levels += merge_inputs
            size *= 2
        self._commit(
            [*levels, (size, level_name)], [*self._state["matches"], matches_name]
        )
        for name in obsolete_levels:
            self._discard(name)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

        ``docs`` must be the full set of indexed documents. Texts are treated as UTF-8 bytes, and
        null as empty. All occurrences are removed, including overlapping ones within a document,
        and matches never span documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the
        maximal removed ``spans`` and the ``kept`` bytes, which may begin or end mid-character.
        """
        paths = [f"{self.folder}/{name}" for name in self._state["matches"]]
        matches = self.spark.read.schema(_MATCH_SCHEMA).parquet(*paths)
        scheme = _ByteWindows(self._state["shape"]["min_bytes"])
        return remove_repeats(documents(docs), matches, scheme).withColumnRenamed(
            "size", "n_bytes"
        )

    def _write_matches(self, suffixes: DataFrame, new_level: DataFrame) -> str:
        """Write the new and previously indexed suffixes that this batch reveals as duplicates."""
        match_dfs = [
            balanced_join(
                suffixes, new_level.filter("copies > 1"), ["key"], "left_semi"
            )
        ]
        for _, name in self._state["levels"]:
            old_level = self._read_level(name).hint("merge")
            joined = new_level.alias("new").join(
                old_level.alias("old"), F.expr("new.key = old.key")
            )
            matched_entries = joined.selectExpr(
                "inline(array(struct(new.*), struct(old.*)))"
            )
            # Keys with multiple copies had their locations recorded when they became duplicates.
            match_dfs.append(matched_entries.filter("copies = 1").drop("copies"))
        name = f"matches-{uuid.uuid4().hex}"
        matches = union_all(match_dfs).select(
            F.xxhash64("key").alias("anchor"), *_LOCATION_COLUMNS
        )
        with shuffle_cleanup(self.spark):
            matches.write.parquet(f"{self.folder}/{name}")
        return name

    def _write_level(self, level: DataFrame) -> str:
        """Write a level as one sorted file per shard and return its name."""
        name = f"level-{uuid.uuid4().hex}"
        shards = self._state["shards"]
        self._made[name] = f"{self.folder}/{name}"
        writer = level.write.bucketBy(shards, "key").sortBy("key")
        # With one partition per shard, grouping or joining by key keeps each shard in one task.
        shard_partitioning = temporary_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(shards)}
        )
        with shard_partitioning, shuffle_cleanup(
            self.spark
        ), self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=self._made[name])
        return name

    def _read_level(self, name: str) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet"
                f" CLUSTERED BY (key) SORTED BY (key) INTO {self._state['shards']} BUCKETS"
                f" LOCATION {literal(f'{self.folder}/{name}')}"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table that is dropped on exit.

        Spark only tracks bucketing metadata through the catalog.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, levels: list, matches: list[str]) -> None:
        state = self._state | {"levels": levels, "matches": matches}
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        files.write_text_file(self.spark, temp_path, json.dumps(state))
        files.move(
            self.spark, temp_path, f"{self.folder}/manifest-{len(matches):09}.json"
        )
        self._state = state

    def _discard(self, name: str) -> None:
        """Delete a level written by this instance. Levels from earlier runs are left in place."""
        if name in self._made:
            file_system, path = files.resolve_hadoop_path(
                self.spark, self._made.pop(name)
            )
            file_system.delete(path, True)


class _ByteWindows(WindowScheme):
    """A window scheme that compares raw bytes and removes every occurrence of a repeat."""

    keep_first, stride = False, 1

    @property
    def width(self) -> int:
        return self.length

    def comparable(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return arrays.flatten_bytes(texts)

    def lanes(self, excerpts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group windows by the offset of their suffix, which is the same for equal windows."""
        lead = excerpts["lead"].to_numpy().astype(np.int64)
        windows = excerpts["windows"].to_numpy()
        for offset in range(lead.max() + 1):
            rows = np.flatnonzero((offset <= lead) & (lead - offset < windows))
            yield rows, lead[rows] - offset

    def units(self, text: bytes) -> bytes:
        return text

    def text(self, pieces: Iterable[bytes]) -> bytes:
        return b"".join(pieces)


def _aggregate_by_key(suffixes: DataFrame) -> DataFrame:
    """Aggregate suffixes to one level entry per key. Locations are valid only if ``copies`` is 1."""
    location_aggs = (F.min(column).alias(column) for column in _LOCATION_COLUMNS)
    return suffixes.groupBy("key").agg(F.expr("count(*) AS copies"), *location_aggs)


def _merge_levels(new_level: DataFrame, old_level: DataFrame) -> DataFrame:
    """Merge two levels into one entry per key with a sort-merge join on each shard.

    A union followed by ``groupBy`` would be incorrect: Spark 4.1 plans no shuffle for a union of
    bucketed scans but reads them in separate tasks, so equal keys are never combined.
    """
    join_condition = F.expr("new.key = old.key")
    joined = new_level.alias("new").join(
        old_level.hint("merge").alias("old"), join_condition, "full"
    )
    return joined.selectExpr(
        "nvl(old.key, new.key) AS key",
        "nvl(old.copies, 0) + nvl(new.copies, 0) AS copies",
        *(
            f"nvl(old.{column}, new.{column}) AS {column}"
            for column in _LOCATION_COLUMNS
        ),
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int, key_bytes: int
) -> Iterator[Columns]:
    """Yield the minimizer suffixes, each with the run of windows that select it."""
    for chunk in iter_chunks(batches):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        for starts in iter_window_blocks(offsets, min_bytes):
            block = data[starts[0] : starts[-1] + min_bytes]
            minimizers = (
                starts[0]
                + _find_minimizers(block, min_bytes - key_bytes + 1)[starts - starts[0]]
            )
            is_new_run = arrays.is_run_start(minimizers)
            keys = sliding_window_view(data, key_bytes)[minimizers[is_new_run]]
            runs = build_window_runs(
                chunk["doc_id"].to_numpy(), offsets, starts, is_new_run
            )
            yield {
                "key": arrays.as_binary(keys),
                **runs,
                "lead": minimizers[is_new_run] - starts[is_new_run],
            }


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the lowest-hashing 8-byte sequence per window, leftmost on ties."""
    ngrams = arrays.sliding_uint64_view(data)
    minima = arrays.mix64(ngrams) << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)
