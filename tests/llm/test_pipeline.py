"""Stage-by-stage pipeline tests on a corpus seeded with low-quality text, duplicates and a shared passage."""

import random
from collections import Counter

import corpus_pipeline
from tests.comparing import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tidemark.frames import create_small_df
from tidemark.sources.tables import write_new_table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: prose(rng, rng.randint(60, 150)) for doc_id in range(120)}
    shared_passage = prose(rng, 60)
    low_quality_texts = {doc_id: junk(rng, 100) for doc_id in range(200, 240)}
    duplicate_texts = {300: clean_texts[0], 301: clean_texts[1].replace(" ", "  ")}
    unique_prefixes = {400: prose(rng, 90), 401: prose(rng, 90)}
    shared_suffix_texts = {
        doc_id: f"{text}\n{shared_passage}" for doc_id, text in unique_prefixes.items()
    } | {402: shared_passage}
    texts = clean_texts | low_quality_texts | duplicate_texts | shared_suffix_texts
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        *((None, text, None, None) for text in (*EDGE_CASE_TEXTS, prose(rng, 20_000))),
    ]
    labels = [
        (doc_id, int(doc_id in clean_texts))
        for doc_id in [*clean_texts, *low_quality_texts][::2]
    ]
    create_small_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = input_df = with_conflicting_columns(
        documents(spark, rows), "score", "findings", "shard", "epoch", "length"
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = write_new_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        stage_outputs.append(
            [row for row in collect_records(docs) if row["doc_id"] is not None]
        )
    filtered, near_deduped, substring_deduped, mixed, packed = stage_outputs

    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [*texts.keys() - low_quality_texts.keys(), 2]
    )
    assert sorted(row["doc_id"] for row in near_deduped) == [
        *clean_texts,
        *unique_prefixes,
        402,
    ]
    assert {
        row["doc_id"]: row["text"] for row in substring_deduped
    } == clean_texts | unique_prefixes
    assert all(
        row["n_chars"] == len(row["text"])
        and row["shard"] == row["findings"] == "extra"
        for row in mixed
    )
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert all(
        sample_counts[row["doc_id"]] == 2
        for row in substring_deduped
        if row["source"] == "a"
    )
    assert (
        Counter(row["doc_id"] for row in packed if row["start"] == 0) == sample_counts
    )
    assert sum(row["length"] for row in packed) > sum(
        len(split_words(row["text"])) for row in mixed
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
