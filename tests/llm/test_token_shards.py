from __future__ import annotations

import tempfile
import zlib

import numpy as np
import pytest

from droughtlens.llm import bpe
from droughtlens.llm.token_shards import KeyIndex, ShardReader, look_up, read_token_shards, shard_digests, write_token_shards


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return f"{tokenizers_dir}/byte_bpe_50k.json"


def folder():
    return "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 1000, 70_000):
        keys = np.arange(n, dtype=np.uint64) * np.uint64(977)
        assert sorted(KeyIndex.build(keys).find(keys).tolist()) == list(range(n))


def test_files_give_back_every_document_in_key_order(path, odd_docs):
    whole = bpe.load_tokenizer(path)
    manifest = write_token_shards(odd_docs, folder(), path, end_id=2, shard_bytes=4000)
    rows = sorted(read_token_shards(manifest).collect(), key=lambda r: r.start)
    expected = [(r.doc_id, [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_docs.collect()]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.ids)) for r in rows)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    place = 0
    for r in rows:
        assert r.start == place
        place += len(r.ids)
    digests = {r.start: r for r in shard_digests(manifest).collect()}
    assert all(digests[r.start].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in rows)
    assert all(digests[r.start].n_tokens == len(r.ids) for r in rows)


def test_keyed_access(path, odd_docs):
    manifest = write_token_shards(odd_docs, folder(), path, end_id=None)
    found = sorted((r.doc_id, len(r.ids)) for r in look_up(manifest, [3, 4, 999, -1]).collect())
    assert [k for k, _ in found] == [3, 3, 4]  # a repeated key gives each of its documents


def test_documents_are_read_where_the_index_leads(path, spark):
    docs = spark.createDataFrame([(k, f"document {k}" + " more" * k) for k in range(80)], "doc_id long, text string")
    for shard in write_token_shards(docs, folder(), path, end_id=2).collect():
        reader = ShardReader(shard.path)
        plain = [reader.ids(*reader.offsets[k:k + 2]).tolist() for k in range(len(reader.keys))]
        assert len(plain) > 1
        reader.places_of = lambda keys: np.arange(len(keys))[::-1]
        assert [x.tolist() for _, _, ids in reader.documents() for x in ids] == plain[::-1]


def test_no_documents_give_no_shards(path, empty_docs):
    manifest = write_token_shards(empty_docs, folder(), path, end_id=2)
    assert manifest.count() == 0 and shard_digests(manifest).count() == 0


def test_white_space_beside_spaces(path):
    from droughtlens.llm.token_shards import IdEncoder

    encoder, whole = IdEncoder(path), bpe.load_tokenizer(path)
    for text in ["a  b", " a b", "a b ", "a \n b c", "a b\tc d", "x, y. z's", "", " ", "a  b", "it 's 're a<|endoftext|> b"]:
        assert np.frombuffer(encoder.encode(text), encoder.width).tolist() == whole.encode(text, add_special_tokens=False).ids
