"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Each fingerprint is split into segments and embedded as a vector of per-segment bit counts. Flipping
a bit changes one count by one, so Manhattan distance is a lower bound on Hamming distance. A range
join on the vector grid therefore finds every close pair; candidates are then verified exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propmart.llm.corpus import documents, exclude_documents
from propmart.llm.tasks import partition_count, stage_and_free_shuffles
from propmart.llm.text import lower_ascii, shingle_hashes
from propmart.operators.graph import connected_components
from propmart.operators.joins import balanced_join

FINGERPRINT_BITS = 64


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 32,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each ``doc_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its smallest id. Null texts and texts without words have
    fingerprint zero and are linked like any others. Fingerprints are deduplicated before the join,
    so exact duplicates add no join cost. Rows that share an id count as one document, rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = stage_and_free_shuffles(compute_fingerprints(docs, shingle_words))
    nodes = stage_and_free_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        stage_and_free_shuffles(find_similar_pairs(nodes, max_distance, num_segments))
    )
    component_ids = nodes.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    grouped = balanced_join(fingerprints, component_ids, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the lowest-id document of each ``simhash_groups`` component, with all its columns."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs,
        stage_and_free_shuffles(
            groups.filter("doc_id != component_id").select("doc_id")
        ),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` per ``doc_id`` from its ASCII-lowercased text.

    A bit is set if it is set in more than half of the text's shingle hashes.
    """
    hashes = F.explode_outer(shingle_hashes(lower_ascii("text"), shingle_words)).alias(
        "hash"
    )
    # Each sum packs the counters for two bit positions, one in each half of a long.
    half = FINGERPRINT_BITS // 2
    sums = [f"sum((hash >> {bit}) & {1 << half | 1}L) AS v{bit}" for bit in range(half)]
    hashes_by_doc = documents(docs).select("doc_id", hashes).groupBy("doc_id")
    counts = [f"v{bit} & {2**half - 1}L" for bit in range(half)]
    counts += [f"shiftright(v{bit}, {half})" for bit in range(half)]
    majority = "(n, bit) -> if(2 * n > total, shiftleft(1L, bit), 0L)"
    bits = f"transform(array({', '.join(counts)}), {majority})"
    return hashes_by_doc.agg(
        F.count("hash").alias("total"), *map(F.expr, sums)
    ).selectExpr(
        "doc_id", f"aggregate({bits}, 0L, (so_far, bit) -> so_far | bit) AS fingerprint"
    )


def find_similar_pairs(
    nodes: DataFrame, max_distance: int = 2, num_segments: int = 32
) -> DataFrame:
    """Find ``node`` pairs ``a < b`` whose ``fingerprint`` differs in at most ``max_distance`` bits.

    Each vector is expanded to the grid cells within half of ``max_distance``, so close vectors
    share a cell to join on. To emit each pair once, only one shared cell is kept: the midpoint of
    the shortest path that adjusts the segments from first to last.

    Raising ``num_segments`` gives more cells per vector and fewer false positives per cell. With 32
    segments and a distance of two, a vector has about 49 cells and collides with about one in 10^10
    random vectors.
    """
    if num_segments not in (2, 4, 8, 16, 32, 64) or max_distance < 0:
        raise ValueError(
            "segments must be a power of two from 2 to 64, max_distance at least 0"
        )
    segment_bits = FINGERPRINT_BITS // num_segments
    # Pack each cell into a long by replacing every segment with its bit count.
    cell_expr = " | ".join(
        f"(bigint(bit_count((fingerprint >> {shift}) & {2**segment_bits - 1}L)) << {shift})"
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    )
    # Repartition up front: the input is small, but each vector explodes into many cells.
    walks = nodes.repartition(partition_count(nodes.sparkSession), "node").selectExpr(
        "node",
        "fingerprint",
        f"{cell_expr} AS cell",
        "0 AS steps",
        f"{2 * FINGERPRINT_BITS} AS first_move",
        "-2 AS last_move",
    )
    for steps in range((max_distance + 1) // 2):
        walks = _extend_walks(walks, steps, segment_bits)

    candidates = walks.alias("a").join(walks.hint("merge").alias("b"), "cell")
    return (
        candidates.filter("a.node < b.node AND a.steps - b.steps IN (0, 1)")
        .filter(_in_path_order("a.last_move", "b.first_move ^ 1"))
        .filter(f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}")
        .selectExpr("a.node AS a", "b.node AS b")
    )


def _extend_walks(walks: DataFrame, steps: int, segment_bits: int) -> DataFrame:
    """Return ``walks`` plus every valid one-step extension of the walks of length ``steps``.

    Move 2i decrements the bit count of segment i and move 2i + 1 increments it.
    """
    moves = f"if(steps = {steps}, sequence(-1, {2 * FINGERPRINT_BITS // segment_bits - 1}), array(-1))"
    shift = f"(move >> 1) * {segment_bits}"
    count = f"((cell >> {shift}) & {2**segment_bits - 1}L)"
    new_count = f"({count} + 2 * (move & 1) - 1)"
    is_valid_move = f"{new_count} BETWEEN 0 AND {segment_bits} AND {_in_path_order('last_move', 'move')}"
    candidates = walks.selectExpr("*", f"explode({moves}) AS move")
    return candidates.filter(f"move < 0 OR {is_valid_move}").selectExpr(
        "node",
        "fingerprint",
        f"if(move < 0, cell, cell ^ (({count} ^ {new_count}) << {shift})) AS cell",
        "if(move < 0, steps, steps + 1) AS steps",
        "if(move < 0, first_move, least(first_move, move)) AS first_move",
        "if(move < 0, last_move, move) AS last_move",
    )


def _in_path_order(move: str, next_move: str) -> str:
    """Build a SQL predicate that ``next_move`` repeats ``move`` or targets a later segment."""
    return f"(({next_move}) = {move} OR (({next_move}) >> 1) > ({move} >> 1))"
