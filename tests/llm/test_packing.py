"""Test sequence packing against a linear best-fit search and check that token ids round-trip."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastegrid.llm import jobs, packing
from tastegrid.llm.kernels.best_fit import OpenWindows
from tastegrid.llm.kernels.tokens import CachingEncoder
from tastegrid.plans.scratch import materialize
from tests.llm import corpus
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [*"  \n\taB.,'é1!漢 　", "'s", "<|endoftext|>"]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def expected_token_chunks(rows, window):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, ids[start : start + window], len(ids)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 21, 31]))
def test_each_chunk_is_placed_in_best_fit_window(lengths, size):
    windows = OpenWindows(size)
    used_tokens = defaultdict(int)
    for length in lengths:
        best_fit_offset = max(
            (used for used in used_tokens.values() if used + length <= size), default=0
        )
        window, offset = windows.place(length)
        assert offset == used_tokens[window] == best_fit_offset
        used_tokens[window] += length


@pytest.mark.parametrize("cache_bytes", [3_000, 1 << 25])
@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name, cache_bytes, monkeypatch):
    monkeypatch.setattr("tastegrid.llm.kernels.tokens.CACHE_BYTES", cache_bytes)
    tokenizer_json = get_tokenizer_path(name).read_text()
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = np.random.default_rng(0)
    for fragment_limit in [1, 1, 3, *[15] * 100]:
        texts = [
            "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(fragment_limit)))
            for _ in range(20)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, tmp_path):
    rows = corpus.EDGE_CASE_ROWS + corpus.read_test_data_rows()
    chunks = jobs.packed_pieces(
        spark, corpus.write_corpus_tables(spark, rows, tmp_path)
    ).collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids), n_tokens)
        for doc_id, start, ids, n_tokens in expected_token_chunks(rows, 1024)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    used_tokens = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == used_tokens[chunk.sequence_id]
        used_tokens[chunk.sequence_id] += chunk.length
    assert max(used_tokens.values()) <= 1024 and sum(
        used_tokens.values()
    ) > 0.98 * 1024 * len(used_tokens)


def test_multi_shard_sequences_contain_chunks_followed_by_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 4)
    rows = corpus.EDGE_CASE_ROWS[:-2] + corpus.make_document_rows(
        corpus.generate_text(n, n) for n in range(1, 30)
    )
    chunks = packing.tokenize_documents(
        corpus.table(spark, rows), get_tokenizer_path(), window=40
    )
    packed = materialize(packing.pack_pieces(chunks, 40))
    sequences = {
        row[0]: row
        for row in packing.assemble_sequences(packed, 40, pad_id=9).collect()
    }
    ids = {key: np.frombuffer(row.ids, "<u4") for key, row in sequences.items()}
    actual = [
        (
            c.doc_id,
            c.start,
            ids[c.sequence_id][c.offset : c.offset + c.length].tobytes(),
        )
        for c in packed.collect()
    ]
    assert_same_rows(
        actual, [(*c[:2], c[2].tobytes()) for c in expected_token_chunks(rows, 40)]
    )
    for key, (_, n_tokens, *_) in sequences.items():
        assert ids[key][n_tokens:].tolist() == [9] * (40 - n_tokens) * (
            n_tokens.bit_count() > 1
        )


def test_downstream_filters_and_aggregations_do_not_change_placement(spark):
    docs = corpus.table(
        spark,
        corpus.make_document_rows(corpus.generate_text(n, n) for n in range(1, 60)),
    )
    packed = packing.pack_pieces(
        materialize(packing.tokenize_documents(docs, get_tokenizer_path(), 40)), 40
    )
    expected = [
        (c.doc_id, c.sequence_id, c.offset) for c in packed.collect() if c.start == 0
    ]
    first_chunks = (
        packed.filter("start = 0").groupBy("doc_id").max("sequence_id", "offset")
    )
    assert_same_rows(first_chunks, expected)
