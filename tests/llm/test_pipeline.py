"""End-to-end tests for the pipeline stages and the predefined queries on sample data."""

from collections import Counter

import duckdb

import corpus_pipeline
from propmart.expected_sql import expected_sql
from propmart.llm import queries
from propmart.llm.corpus import read_table
from propmart.sources.scratch import stage
from tests.llm.samples import COLLIDING_COLUMNS, split_words
from tests.support import assert_same_rows, create_df, collect_sorted


def test_each_stage_processes_previous_stage_output(strained, docs, texts, tmp_path):
    create_df(strained, "doc_id BIGINT, quality INT", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    results, current_df = [], docs
    for _, transform in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = stage(transform(strained, current_df, str(tmp_path)))
        results.append(current_df.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = results

    ids = [{row.doc_id for row in rows} for rows in results]
    assert set(texts) > ids[0] > ids[1] >= ids[2] >= ids[3] == ids[4]
    assert all(
        row.text == texts[row.doc_id] and len(split_words(row.text)) >= 20
        for row in filtered
    )
    lines = [
        line
        for row in line_deduped
        for line in row.text.split("\n")
        if split_words(line)
    ]
    assert len(set(lines)) == len(lines)
    assert all(
        row.n_chars == len(row.text) and row[5:] == COLLIDING_COLUMNS
        for row in line_deduped + mixed
    )
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert abs(word_counts[0] - word_counts[1]) <= 2
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 3
    assert Counter(piece.doc_id for piece in packed if piece.piece == 0) == copy_counts


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id BIGINT, quality INT", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_deduplicated_passages_match_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(expected_sql("deduplicated_passages")).fetchall()
    assert any(removed for _, _, removed, _ in expected)
    assert_same_rows(
        collect_sorted(queries.deduplicated_passages(spark, small_dir)), expected
    )


def test_quality_verdicts_match_sample_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    calibrated_df = verdicts_df.filter(
        "NOT base_failed AND risk_bound IS NOT NULL"
    ).select("quality", "kept")
    confusion = Counter(map(tuple, calibrated_df.collect()))
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, False] > 10 * confusion[0, True]
    )
