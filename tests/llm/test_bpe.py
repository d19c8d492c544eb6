from __future__ import annotations

import hashlib
import random

import pytest

from droughtlens.llm import bpe

ALPHABET = ["e", "́", "a", "'s", "'re", "l", "ss", "!", "?", "1", "23", "é", "Σ", "the", "ing", "<|endoftext|>",
            "-", "ß", "日本", "İ", " ", "\x1c", " ", ",", ".", "\n"]


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return f"{tokenizers_dir}/word_bpe_49k.json"


def test_pieces_join_to_what_the_whole_text_gives(path):
    draw, whole = random.Random(1), bpe.load_tokenizer(path)
    encoder = bpe.RunEncoder(path)
    for _ in range(1500):
        some = ALPHABET[:draw.choice([3, 8, 20, len(ALPHABET)])]
        text = "".join(draw.choice(some) for _ in range(draw.choice([5, 60, 300])))
        size = draw.choice([4, 7, 20, 50])
        encoder.known = bpe.RunMemory(whole, lambda run, size=size: bpe.encode_run(whole, run, size), "<u4", limit=9000)
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_very_long_unsplit_text(path):
    draw, whole = random.Random(2), bpe.load_tokenizer(path)
    text = "".join(draw.choice("abcdefghij") for _ in range(200_000))
    assert bpe.encode_run(whole, text, 1000) == whole.encode(text, add_special_tokens=False).ids


def test_round_trip_of_odd_documents(path, odd_docs, empty_docs):
    whole = bpe.load_tokenizer(path)
    rows = bpe.with_round_trip(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.token_ids == whole.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == whole.decode(r.token_ids, skip_special_tokens=False)
    digests = {(r.doc_id, r.text): r for r in bpe.token_digests(odd_docs, path).collect()}
    for r in rows:
        d = digests[r.doc_id, r.text]
        assert d.n_tokens == len(r.token_ids)
        assert d.ids_sha256 == hashlib.sha256(" ".join(map(str, r.token_ids)).encode()).hexdigest()
        assert d.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    assert bpe.with_round_trip(empty_docs, path).count() == 0
