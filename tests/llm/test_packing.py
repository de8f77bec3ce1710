"""Tests for sequence packing, which must preserve every document's tokens in order."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from freshet.llm import jobs, packing
from freshet.llm.packing import FILE_ORDER, assemble_sequences, cut_into_pieces
from freshet.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_rows_equal


def reference_boundaries(rows, vocabulary, sequence_length):
    """Yield the expected boundary records by packing the documents sequentially."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while piece := ids[start : start + sequence_length - offset % sequence_length]:
            packed = np.array(piece, "<u4").tobytes()
            yield doc_id, start, len(piece), len(ids), *divmod(
                offset, sequence_length
            ), packed
            start = start + len(piece)
            offset = offset + len(piece)


@pytest.mark.parametrize("vocabulary", [jobs.PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_packs_edge_case_rows_across_partitions(spark, vocabulary):
    rng = random.Random(9)
    rows = EDGE_CASE_ROWS + [
        (n, random_text(rng, rng.randrange(300))) for n in range(40)
    ]
    docs_df = make_documents_df(spark, rows, "ids", "offset", "partition", "place")
    pieces_df = cut_into_pieces(docs_df, vocabulary_path(vocabulary), 512)
    assert_rows_equal(pieces_df, reference_boundaries(rows, vocabulary, 512))


def test_per_word_encoding_matches_full_text_encoding_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.PACKING_VOCABULARY))
    encoder = packing._Encoder(tokenizer.to_str(), 2)
    rng = random.Random(10)
    assert encoder.by_word
    fragments = [
        *"  \t\n\r\x0b\x0c\x1c\x85\xa0aBİΣßé\u0301漢🙂1.'<",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    for alphabet in [fragments] * 30 + [[*fragments, "\x01"]] * 5:
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(20)]
        for text, ids in zip(
            texts, encoder(pa.array(texts))[0].to_pylist(), strict=True
        ):
            expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == [*expected_ids, 2]


def test_preserves_file_order_regardless_of_split_size(spark, tmp_path, configure):
    rng = random.Random(11)
    rows = [(-n, random_text(rng, 40)) for n in range(120)]
    for name, file_rows in {
        "part-8": rows[:5],
        "part-9": rows[5:90],
        "part-10": rows[90:],
    }.items():
        table = pa.table(list(map(list, zip(*file_rows))), ["doc_id", "text"])
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=10)
    for split_size in ("3000", "100m"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        configure("spark.sql.files.openCostInBytes", "1")
        docs_df = spark.read.parquet(str(tmp_path))
        vocabulary = jobs.PACKING_VOCABULARY
        pieces_df = cut_into_pieces(
            docs_df, vocabulary_path(vocabulary), 100, order=FILE_ORDER
        )
        assert_rows_equal(pieces_df, reference_boundaries(rows, vocabulary, 100))


@pytest.mark.parametrize("words, last", [(2, [320, 2]), (3, [320, 320, 2, 7, 7, 7])])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, last):
    docs_df = make_documents_df(spark, [(1, "a a a"), (2, None), (3, "a " * words)])
    pieces_df = cut_into_pieces(docs_df, vocabulary_path(jobs.PACKING_VOCABULARY), 6)
    first, second = sorted(assemble_sequences(pieces_df, 6, pad_id=7).collect())
    assert np.frombuffer(first.ids, "<u4").tolist() == [320, 320, 320, 2, 2, 320]
    assert first.boundaries == [(0, 4, 1, 0), (4, 1, 2, 0), (5, 1, 3, 0)]
    assert (second.n_tokens, np.frombuffer(second.ids, "<u4").tolist()) == (words, last)


def test_handles_empty_input(spark):
    pieces_df = cut_into_pieces(
        make_documents_df(spark, []), vocabulary_path(jobs.PACKING_VOCABULARY)
    )
    assert_rows_equal(assemble_sequences(pieces_df), [])


def test_job_matches_reference_on_sample_data(spark, sample):
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    pieces = reference_boundaries(
        zip(documents["doc_id"], documents["text"]), jobs.PACKING_VOCABULARY, 4096
    )
    expected = [(*piece[:3], zlib.crc32(piece[6]), *piece[3:6]) for piece in pieces]
    assert_rows_equal(jobs.pack_documents(spark, sample), expected)
