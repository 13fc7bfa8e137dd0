"""Mix sources according to target weights, in blocks of a fixed number of words.

The documents of each source are shuffled and packed into numbered blocks. For every output shard,
the number of slots per source is sampled. A source's slots iterate over its blocks in a different
pseudorandom order each epoch, and a join on block number fetches the words.

The plan uses only document sizes; text is not moved until it is requested. All randomness comes
from seeded hashes, so reruns and task retries are deterministic. Only Spark built-ins are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propmart.llm.corpus import join_annotations, deduplicate_by_id
from propmart.llm.tasks import partition_count, stage_and_free_shuffles
from propmart.llm.text import let, words
from propmart.operators.joins import balanced_join
from propmart.operators.ordered import running_totals

# Wrap the source in a struct to make the join key null-safe.
_ORIGIN_EXPR = "struct(string(source) AS source) AS origin"

_SHUFFLE_STEPS = 24
_TICKETS_PER_ROW = 256


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``segments`` has one row per document segment in a slot: ``shard``, ``slot``, ``origin``,
    ``epoch``, ``doc_id``, ``first_word`` (zero-based), ``n_words`` and ``offset`` within the slot.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    segments: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and ``target``."""
        sampled_counts = self.segments.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        rows = balanced_join(self.sizes, self.targets, ["origin"]).join(
            sampled_counts, "doc_id", "left"
        )
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "origin.source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``words``."""
        segments_by_doc = self.segments.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("parts")
        )

        def attach_segment_words(doc_words: Column) -> Column:
            return F.transform(
                "parts",
                lambda segment: segment.withField(
                    "words", _slice_segment(doc_words, segment)
                ),
            )

        texts = join_annotations(self.docs.select("doc_id", "text"), segments_by_doc)
        segments = texts.select(F.inline(let(words("text"), attach_segment_words)))
        sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "words")))
        slots = segments.groupBy(
            "shard", "slot", F.col("origin.source").alias("source"), "epoch"
        )
        return slots.agg(F.flatten(sorted_segments["words"]).alias("words"))

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        A document sampled in full within an epoch keeps its original text. Otherwise ``text``
        holds the sampled words, joined by single spaces.
        """
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("first_word", "n_words"))
        )
        sampled_docs = self.segments.groupBy("doc_id", "epoch").agg(
            F.when(F.sum("n_words") < F.max("size"), sorted_segments).alias("parts")
        )

        def concat_segments(doc_words: Column) -> Column:
            return F.concat_ws(
                " ",
                F.flatten(
                    F.transform(
                        "parts", lambda segment: _slice_segment(doc_words, segment)
                    )
                ),
            )

        text = F.col("row.text")
        text = F.when(F.isnull("parts"), text).otherwise(
            let(words(text), concat_segments)
        )
        rows = join_annotations(
            self.docs.select("doc_id", F.struct("*").alias("row")), sampled_docs
        )
        return rows.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    sample_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``sample_ratio`` times the words in ``docs``, split by ``source`` ``weight``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the others by weight. Targets are met to the nearest word. A null source is treated like any
    other. Sources without a positive weight and null or empty texts contribute nothing. If
    ``weights`` lists a source twice, the larger weight is used. Rows are deduplicated by id, rows
    with a null id are dropped, and empty input produces an empty mix.
    """
    if sample_ratio < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and the epoch and block sizes positive"
        )
    docs = deduplicate_by_id(docs)
    size = F.size(words("text")).cast("long").alias("size")
    sizes = stage_and_free_shuffles(docs.select("doc_id", F.expr(_ORIGIN_EXPR), size))
    targets = stage_and_free_shuffles(
        _compute_source_targets(sizes, weights, sample_ratio, max_epochs, block_words)
    )
    slots = _assign_slots(targets, block_words, shard_blocks, seed)
    slot_segments = slots.join(
        _pack_blocks(sizes, block_words, seed).hint("merge"), ["origin", "block"]
    )
    segments = slot_segments.filter("offset < room").selectExpr(
        *("shard", "slot", "origin", "epoch", "doc_id", "size", "first_word"),
        "least(n_words, room - offset) AS n_words",
        "offset",
    )
    return MixPlan(docs, sizes, targets, segments)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in pattern])[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle: each step pairs up the indices and a hash decides which pairs
    swap. It is a bijection for any size and needs no lookup table.
    """

    def swap_or_not(current: Column, step_key: Column) -> Column:
        partner = F.pmod(F.pmod(step_key, size) - current, size)
        return F.when(
            F.xxhash64(step_key, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    steps = F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS))
    step_keys = let(
        key,
        lambda base_key: F.transform(steps, lambda step: F.xxhash64(base_key, step)),
    )
    return F.aggregate(step_keys, index.cast("long"), swap_or_not)


def _slice_segment(doc_words: Column, segment: Column) -> Column:
    return F.slice(
        doc_words, segment["first_word"].cast("int") + 1, segment["n_words"].cast("int")
    )


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    sample_ratio: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target`` word count and its range of ticket ids, one per slot."""
    weights_by_source = weights.selectExpr(
        _ORIGIN_EXPR, "double(weight) AS weight"
    ).groupBy("origin")
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_by_source.agg(F.max("weight").alias("weight")), "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    # Water-filling: for each source, assume all earlier sources are capped and the rest split the
    # remainder. Each estimate is a lower bound on the words per unit of weight, and one is exact.
    capped_words = (
        "sum(cap) OVER (ORDER BY try_divide(cap, weight) NULLS LAST, origin) - cap"
    )
    uncapped_weight = "sum(weight) OVER (ORDER BY try_divide(cap, weight) DESC NULLS FIRST, origin DESC)"
    words_per_weight = f"try_divide({float(sample_ratio)!r}D * sum(source_size) OVER () - ({capped_words}), {uncapped_weight})"
    return (
        sources.selectExpr("*", f"{words_per_weight} AS guess")
        .selectExpr(
            "*", "least(double(cap), weight * nvl(max(guess) OVER (), 0)) AS target"
        )
        .selectExpr(
            *("origin", "source_size", "target"),
            "bigint(round(target)) AS quota",
            f"(source_size + {block_words - 1}) DIV {block_words} AS blocks",
            f"""if(quota = 0, 0, quota DIV source_size * blocks
                + (quota % source_size + {block_words - 1}) DIV {block_words}) AS tickets""",
        )
        .selectExpr(
            "*",
            "sum(tickets) OVER (ORDER BY origin) - tickets AS first_ticket",
            "sum(tickets) OVER () AS all_tickets",
        )
    )


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source.

    Documents are ordered by a seeded hash and bucketed by its leading bits (``shelf``). Running
    totals are computed per bucket, so even a large source is distributed across many tasks.
    """
    bucket_bits = (4 * partition_count(sizes.sparkSession)).bit_length()
    bucketed = sizes.filter("size > 0").selectExpr(
        "*",
        f"xxhash64({seed}L, doc_id) AS turn",
        f"turn >> {64 - bucket_bits} AS shelf",
    )
    bucket_sizes = bucketed.groupBy("origin", "shelf").agg(F.sum("size").alias("held"))
    bucket_start = (
        "sum(held) OVER (PARTITION BY origin ORDER BY shelf) - held AS before"
    )
    offset_in_bucket = (
        "sum(size) OVER (PARTITION BY origin, shelf ORDER BY turn, doc_id) - size"
    )
    with_bucket_start = bucketed.join(
        bucket_sizes.selectExpr("origin", "shelf", bucket_start), ["origin", "shelf"]
    )
    block_range = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return (
        with_bucket_start.selectExpr(
            "origin", "doc_id", "size", f"before + {offset_in_bucket} AS start"
        )
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr(
            *("origin", "block", "doc_id", "size"),
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"greatest(start - block * {block_words}, 0) AS offset",
            f"least(size - first_word, {block_words} - offset) AS n_words",
        )
    )


def _sample_shard_counts(targets: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the number of slots (``drawn``) that each source fills in each ``shard``.

    Ticket ids are permuted and split into shards. This is a multinomial draw per shard, conditioned
    on the totals: independent draws would miss the targets and exceed the epoch limit.
    """
    ticket_batches = targets.filter("tickets > 0").selectExpr(
        "*", f"explode(sequence(0L, tickets - 1, {_TICKETS_PER_ROW}L)) AS lot"
    )
    repartitioned = ticket_batches.repartition(
        partition_count(targets.sparkSession), "origin", "lot"
    )
    ticket_range = f"sequence(lot, least(lot + {_TICKETS_PER_ROW}, tickets) - 1)"
    tickets = repartitioned.selectExpr("*", f"explode({ticket_range}) AS number")
    position = permute_index(
        F.expr("first_ticket + number"), F.col("all_tickets"), F.lit(seed)
    )
    permuted = tickets.select("origin", position.alias("place"))
    shards = permuted.groupBy(
        "origin", F.expr(f"place DIV {shard_blocks}").alias("shard")
    )
    return shards.agg(F.expr("count(*) AS drawn"))


def _assign_slots(
    targets: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a ``block`` and a quota-based word limit (``room``)."""
    counts = _sample_shard_counts(targets, shard_blocks, seed)
    counts = running_totals(counts, ["origin"], ["shard"], ["drawn"])
    by_shard = balanced_join(counts, targets, ["origin"]).repartition(
        partition_count(targets.sparkSession), "shard"
    )
    draws = by_shard.selectExpr(
        "*", "explode(sequence(running_drawn - drawn, running_drawn - 1)) AS draw"
    ).selectExpr(
        "*",
        "draw DIV blocks AS epoch",
        "draw % blocks AS turn",
        f"source_size DIV {block_words} AS full_blocks",
        f"least(quota - epoch * source_size - turn * {block_words}, {block_words}) AS room",
    )
    # Keep a source's partial block last in every epoch, so the word count before any slot is known.
    index_in_epoch = F.col("turn")
    full_blocks = F.col("full_blocks")
    permuted_block = permute_index(
        index_in_epoch, full_blocks, F.xxhash64(F.lit(seed), "origin", "epoch")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "origin", "draw"), "origin", "draw"
    )
    return draws.select(
        *("shard", "origin", "epoch", "room"),
        (F.row_number().over(shard_window) - 1).alias("slot"),
        F.when(index_in_epoch < full_blocks, permuted_block)
        .otherwise(index_in_epoch)
        .alias("block"),
    )
