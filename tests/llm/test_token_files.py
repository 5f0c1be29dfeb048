"""Tests that token files round-trip the tokenizer's output exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spectadeck.llm.encoding import Encoder
from spectadeck.llm.planes import compress_planes, decompress_planes
from spectadeck.llm.queries import VOCABULARY_FILE
from spectadeck.llm.token_files import get_tokenizer_path, write_token_files
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    add_edge_case_rows,
)

_PARTS = [" ", "  ", "\n", "\t", " ", " ", "　", "\x85", "\x1c", "'", "s", "ll", "7"]
_PARTS += ["the", "É", "語", "\U0001f600", ".", "<|endoftext|>", "\0", "x" * 30]
_BLOCK_IDS = 500


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer, slots=50)


@pytest.fixture(scope="module")
def expected():
    encode = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE)).encode
    texts = sorted(make_edge_case_texts().items())
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts
    }


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    docs = add_edge_case_rows(documents(spark, make_edge_case_texts()))
    output_dir = tmp_path_factory.mktemp("ids")
    return write_token_files(
        docs,
        str(output_dir),
        get_tokenizer_path(VOCABULARY_FILE),
        block_ids=_BLOCK_IDS,
        shard_bytes=400_000,
    )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_PARTS), max_size=12).map("".join), min_size=1
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected_ids


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_planes_round_trip(ids):
    assert (
        decompress_planes(compress_planes(np.array(ids, np.uint32)), np.uint32).tolist()
        == ids
    )


def test_corrupted_plane_raises_zstd_error():
    low, high = compress_planes(np.arange(1000, dtype=np.uint32))
    with pytest.raises(zstandard.ZstdError):
        decompress_planes([low[:20] + bytes([low[20] ^ 1]) + low[21:], high], np.uint32)


def test_documents_round_trip_with_correct_index_offsets(files, expected):
    actual = {
        doc_id: np.frombuffer(row["ids"], "<u4")
        for doc_id, row in collect_by_doc_id(files.documents()).items()
    }
    assert {doc_id: ids.tolist() for doc_id, ids in actual.items()} == expected
    starts = np.cumsum([0, *map(len, expected.values())]).tolist()
    expected_index = list(zip(expected, starts, map(len, expected.values())))
    assert collect_sorted(files.table("document_index")) == expected_index


def test_only_last_block_of_each_shard_may_be_partial(files):
    chunks = collect_sorted(files.table("chunk_index"), "shard", "offset", "n_ids")
    last_offsets = {shard: offset for shard, offset, _ in chunks}
    assert len(last_offsets) > 1
    assert all(
        n_ids == _BLOCK_IDS
        for shard, offset, n_ids in chunks
        if offset != last_offsets[shard]
    )


def test_reads_arbitrary_ranges_via_chunk_index(files, expected):
    stream = [token for ids in expected.values() for token in ids]
    for start, end in [
        (499, 1501),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        content = b"".join(
            ids for _, ids in collect_sorted(files.read_range(start, end))
        )
        assert np.frombuffer(content, "<u4").tolist() == stream[start:end]


def test_writes_empty_input_and_rejects_existing_output(spark, tmp_path):
    args = (documents(spark, {}), str(tmp_path), get_tokenizer_path(VOCABULARY_FILE))
    assert collect_sorted(write_token_files(*args).documents()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)
