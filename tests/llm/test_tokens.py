"""Tests for token files, packing and token counts, validated against tokenizing each full text directly."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    collect_records,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tidemark.frames import create_small_df
from tidemark.llm import packing, queries
from tidemark.llm.encoding import Vocabulary
from tidemark.llm.token_counts import (
    BoundaryTokenPolicy,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tidemark.llm.token_files import OrcLayout, read_token_files, write_token_files

_rng = random.Random(1)
ROWS = [
    *((50 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (_rng.randrange(-(2**63), 2**63), prose(_rng, _rng.randint(1, 900)))
        for _ in range(20)
    ),
    (7, prose(_rng, 350_000)),
    *[(8, "the same row")] * 2,
    (8, "the same id"),
    (None, "no id"),
]


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return _tokenizer(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def encoded(tokenizer) -> list[tuple]:
    """Return (doc_id, token IDs) for each row, with end-of-document token 3 appended."""
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 3))
        for doc_id, text in ROWS
    ]


def test_token_files_round_trip_in_document_order(spark, vocabulary, encoded, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        with_conflicting_columns(documents(session, ROWS), "n_tokens"),
        f"{tmp_path}/ids",
        vocabulary,
        3,
    )
    actual = sorted(
        collect_records(read_token_files(session, f"{tmp_path}/ids")),
        key=lambda row: row["start"],
    )
    assert len(list(tmp_path.glob("ids/parts/*.orc"))) > 1
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"])) for row in actual
    ) == Counter(encoded)
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS[:-1]),
    ]
    lengths = [len(row["token_ids"]) for row in actual]
    assert [(row["start"], row["n_tokens"]) for row in actual] == list(
        zip([0, *itertools.accumulate(lengths)], lengths)
    )


def test_partitions_with_disjoint_id_ranges_are_not_repartitioned(
    spark, vocabulary, tmp_path
):
    descending_df = spark.range(90, 0, -1, 3).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    write_token_files(descending_df, f"{tmp_path}/ids", vocabulary, 3)
    assert len(list(tmp_path.glob("ids/parts/*.orc"))) == 3
    offsets_df = read_token_files(spark, f"{tmp_path}/ids").select("doc_id", "start")
    assert_rows_equal(offsets_df, enumerate(range(0, 180, 2), start=1))


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, vocabulary, tmp_path
):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    even_ids_df = documents(
        session, ((2 * i, prose(rng, 40)) for i in range(5000))
    ).coalesce(1)
    write_token_files(
        even_ids_df, f"{tmp_path}/ids", vocabulary, 3, OrcLayout(2**16, 1000, 0.0001)
    )
    [file] = tmp_path.glob("ids/parts/*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000
    tokens_df = read_token_files(session, f"{tmp_path}/ids")
    assert tokens_df.select(spark_partition_id()).distinct().count() > 1
    assert "EqualTo(doc_id,2500)" in get_physical_plan(
        tokens_df.filter("doc_id = 2500")
    )

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = session.read.orc(str(file)).filter(col("doc_id") == doc_id)
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(2500) <= 1000
    # This odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(2501) == 0


def test_packing_splits_documents_into_power_of_two_chunks(
    spark, vocabulary, encoded, tmp_path
):
    expected = Counter()
    for doc_id, ids in encoded:
        start = 0
        while remaining := len(ids) - start:
            length = min(256, 2 ** (remaining.bit_length() - 1))
            expected[
                doc_id,
                start,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
                length,
            ] += 1
            start += length
    input_df = with_conflicting_columns(
        documents(spark, ROWS), "length", "start", "sequence_id"
    )
    actual = collect_sorted_rows(
        packing.pack_sequences(
            input_df, f"{tmp_path}/packed", vocabulary, end_id=3, max_length=256
        )
    )
    assert Counter(row[1:] for row in actual) == expected
    assert len({row[0] for row in actual}) == len(actual)
    lengths_per_file = [
        pq.read_table(file)["length"].to_pylist()
        for file in tmp_path.glob("packed/*.parquet")
    ]
    assert lengths_per_file and all(
        lengths == sorted(lengths) for lengths in lengths_per_file
    )


def test_max_length_must_be_a_power_of_two(spark, vocabulary, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_sequences(
            documents(spark, []),
            f"{tmp_path}/packed",
            vocabulary,
            end_id=3,
            max_length=1000,
        )


def test_empty_input_produces_no_tokens(spark, vocabulary, tmp_path):
    empty_df = documents(spark, [])
    write_token_files(empty_df, f"{tmp_path}/ids", vocabulary, end_id=3)
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()
    assert packing.pack_sequences(
        empty_df, f"{tmp_path}/packed", vocabulary, end_id=3
    ).isEmpty()
    assert count_tokens(empty_df, line_sections(col("text")), vocabulary).isEmpty()


def _reference_token_attribution(
    offsets: list[tuple], layout: list[tuple], policy: BoundaryTokenPolicy
) -> tuple:
    char_to_section, section_tokens = [], [0.0] * len(layout)
    for section, (gap, length) in enumerate(layout):
        char_to_section += [None] * max(gap or 0, 0) + [section] * max(length or 0, 0)
    overlaps = [
        Counter(index for index in char_to_section[start:end] if index is not None)
        for start, end in offsets
    ]
    for sections in filter(None, overlaps):
        section_by_policy = {
            "first": min(sections),
            "last": max(sections),
            "majority": sections.most_common(1)[0][0],
        }
        for section, num_chars in sections.items():
            section_tokens[section] += (
                section == section_by_policy[policy]
                if policy in section_by_policy
                else num_chars / sections.total()
            )
    return (
        len(offsets),
        sum(len(sections) > 1 for sections in overlaps),
        overlaps.count(Counter()),
        section_tokens,
    )


@pytest.mark.parametrize("rule", BoundaryTokenPolicy)
def test_tokens_are_attributed_to_sections_by_boundary_policy(
    spark, vocabulary, tokenizer, rule
):
    rng, rows, expected = random.Random(3), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(prose(rng, 20) + " understanding" for _ in range(30))]
    ):
        layout = [
            (rng.choice([0, 0, 0, 2, None, -1]), rng.choice([0, 1, 2, 5, 9, None]))
            for _ in range(3 * doc_id)
        ]
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        rows += [(doc_id, text, layout), (doc_id, text, None)]
        expected += [
            (doc_id, "extra", *_reference_token_attribution(offsets, sections, rule))
            for sections in (layout, [])
        ]
    input_df = create_small_df(
        spark, rows, "doc_id int, text string, layout array<struct<gap:int,length:int>>"
    ).coalesce(2)
    counts_df = count_tokens(
        with_conflicting_columns(input_df, "n_tokens"), col("layout"), vocabulary, rule
    )
    assert sum(
        row[3] for row in expected
    ) > 100 and "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df.select(
            "doc_id", "size", "n_tokens", "n_crossing", "n_outside", "section_tokens"
        ),
        expected,
    )


def test_line_token_counts_sum_to_document_total(spark, vocabulary, encoded):
    counts_df = count_tokens(
        documents(spark, ROWS), line_sections(col("text")), vocabulary
    )
    actual = [
        (row["doc_id"], row["n_tokens"], sum(row["section_tokens"]))
        for row in collect_records(counts_df)
    ]
    assert actual == [(doc_id, len(ids) - 1, len(ids) - 1) for doc_id, ids in encoded]


def test_field_token_counts_use_concatenated_text(spark, vocabulary):
    fields_df = create_small_df(
        spark,
        [("The title", None, "and the body")],
        "title string, lead string, body string",
    )
    text, sections = concat_fields_with_sections(["title", "lead", "body"], "|")
    counts_df = count_tokens(fields_df.withColumn("text", text), sections, vocabulary)
    assert_rows_equal(
        counts_df.select("n_tokens", "n_outside", "section_tokens"),
        [(6, 1, [2.0, 0.0, 3.0])],
    )


def _expected_token_ids(
    spark, data_dir: str, vocabulary_name: str, end_id: int
) -> dict[int, np.ndarray]:
    texts = dict(
        collect_sorted_rows(
            queries.read_corpus_table(spark, data_dir, "documents").select(
                "doc_id", "text"
            )
        )
    )
    encodings = _tokenizer(vocabulary_name).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def test_token_file_index_matches_reference(spark, small_tables):
    ids = _expected_token_ids(spark, small_tables, queries.WORD_VOCABULARY, end_id=1)
    starts = itertools.accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    ]
    assert_rows_equal(queries.token_file_index(spark, small_tables), expected)


def test_packed_pieces_and_line_token_counts_match_reference(spark, small_tables):
    ids = _expected_token_ids(spark, small_tables, queries.BYTE_VOCABULARY, end_id=0)
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, offset in collect_sorted_rows(
        queries.packed_pieces(spark, small_tables)
    ):
        assert (start, doc_tokens, offset, 1024 % length) == (
            packed_counts[doc_id],
            len(ids[doc_id]),
            0,
            0,
        )
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    line_counts = collect_records(queries.line_token_counts(spark, small_tables))
    assert packed_counts == {
        row["doc_id"]: sum(row["line_tokens"]) + 1 for row in line_counts
    }
