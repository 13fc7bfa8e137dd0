import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propmart.llm.genetic import Island
from propmart.llm.packing import (
    SearchSettings,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from propmart.llm.queries import PACKING_TOKENIZER
from propmart.llm.tokens import TextEncoder, tokenizer_path
from tests.support import create_df


def get_validated_sequences(pieces, capacity):
    """Group pieces by sequence, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_every_token_is_packed_exactly_once(docs):
    path = tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected[doc_id, piece, start, len(chunk), chunk.tobytes()] += 1

    packed_df = pack_pieces(tokenize_into_pieces(docs, path))
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = get_validated_sequences(pieces, 4096)
    assert len(sequences) == -(-sum(piece.length for piece in pieces) // 4096)
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        key: b"".join(p.ids for p in sequence) for key, sequence in sequences.items()
    }


def test_genetic_search_outperforms_best_fit_decreasing_across_shards(spark):
    rng = random.Random(5)
    rows = [(rng.randint(22, 45), "mine", "old") for _ in range(900)]
    pieces_df = create_df(spark, "length BIGINT, item STRING, offset STRING", rows)
    baseline = SearchSettings(
        shard_pieces=300, islands=1, population=1, epochs=1, generations=0
    )
    sequence_counts = []
    for search_settings in (baseline, SearchSettings(shard_pieces=300)):
        packed = pack_pieces(pieces_df, 100, search_settings).collect()
        assert sorted(piece[:2] for piece in packed) == sorted(row[:2] for row in rows)
        sequence_counts.append(len(get_validated_sequences(packed, 100)))
    assert sequence_counts[1] <= 0.98 * sequence_counts[0]


@settings(max_examples=100)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_crossover_preserves_items_and_respects_bin_capacity(sizes):
    island = Island(np.array(sizes), 30, [0])
    child = island.crossover(np.arange(len(sizes)), island.evolve([], 3, 0)[-1])
    bin_loads = np.bincount(child, sizes)
    assert (
        bin_loads.min() > 0 and bin_loads.max() <= 30 and bin_loads.sum() == sum(sizes)
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    fragments = [*"aBz.,'s 1\t\n\v\f\r\x1c\x85\xa0éÉßµªÿΣİ\u0301字😀!$"]
    fragments += ["'ll", "The", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    ids, offsets = TextEncoder(tokenizer).encode(pa.array(texts))
    actual = [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_on_all_latin1_pairs():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    pairs = map("".join, product(map(chr, range(256)), repeat=2))
    texts = [f"{pair} Word{pair}" for pair in pairs]
    ids, offsets = TextEncoder(tokenizer).encode(pa.array(texts))
    actual = [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_blank_texts_produce_no_token_ids():
    encoder = TextEncoder(Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER)))
    for blank in ("", " \n", "\xa0"):
        ids, offsets = encoder.encode(pa.array([blank, blank]))
        assert (ids.tolist(), offsets.tolist()) == ([], [0, 0, 0])


def test_empty_input_returns_no_pieces(no_docs):
    assert (
        pack_pieces(
            tokenize_into_pieces(no_docs, tokenizer_path(PACKING_TOKENIZER))
        ).collect()
        == []
    )
