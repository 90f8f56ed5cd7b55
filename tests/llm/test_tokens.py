"""Encoding, token-id files and packing against the plain libraries."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from podium.llm import encoding, packing, planes
from tests.llm.conftest import ODD_TEXTS


def plain_ids(vocabulary, text):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def test_word_by_word_ids_equal_whole_text_ids(vocabulary):
    encoder = encoding.WordwiseEncoder(vocabulary("byte_bpe_50k.json"))
    for text in [t for t in ODD_TEXTS if t] + [" ".join(t or "" for t in ODD_TEXTS)]:
        assert encoder.encode(text) == raw(plain_ids(vocabulary, text)), text[:50]
        assert encoder.encode(text) == raw(plain_ids(vocabulary, text))


def test_word_by_word_ids_around_every_space_like_character(vocabulary):
    encoder = encoding.WordwiseEncoder(vocabulary("byte_bpe_50k.json"))
    spaces = [chr(c) for c in range(0x3100) if chr(c).isspace() or c < 33 or 0x2000 <= c < 0x2070]
    for c in spaces:
        text = f"a{c}b.{c}{c} c,{c}d{c}. {c}e 5{c}"
        assert encoder.encode(text) == raw(plain_ids(vocabulary, text)), hex(ord(c))


def test_full_memory_starts_again(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_WORDS", 3)
    encoder = encoding.WordwiseEncoder(vocabulary("byte_bpe_50k.json"))
    text = "one two three four five one two three"
    assert encoder.encode(text) == raw(plain_ids(vocabulary, text)) and len(encoder) <= 3


def test_rank_round_trip(odd_docs, vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "PIECE_CHARS", 1000)
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    plain = encoding.RankEncoder(path).encoding
    assert isinstance(plain, tiktoken.Encoding)
    got = Counter(map(tuple, encoding.rank_round_trip(odd_docs, path).collect()))
    want = Counter()
    for row in odd_docs.collect():
        ids = plain.encode_ordinary(row.text or "")
        want[(row.doc_id, len(ids), hashlib.sha256(raw(ids)).hexdigest(),
              hashlib.sha256((row.text or "").encode()).hexdigest())] += 1
    assert got == want


def test_long_texts_are_cut_where_no_token_crosses(vocabulary, monkeypatch):
    plain = encoding.RankEncoder(vocabulary("byte_bpe_multi_50k.tiktoken"))
    monkeypatch.setattr(encoding, "PIECE_CHARS", 1000)
    text = " \n ".join(t or "" for t in ODD_TEXTS) * 3
    parts = list(encoding.pieces(text, 50))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for p in parts for i in plain.encoding.encode_ordinary(p)] == plain.encoding.encode_ordinary(text)


@pytest.mark.parametrize("after", ["", "word", ", x", "\n", "\x1cx"])
@pytest.mark.parametrize("space", [" ", "\n", " \t\u2003"])
def test_long_white_space_has_the_ids_of_whole_texts(vocabulary, space, after):
    encoder = encoding.rank_encoder(vocabulary("byte_bpe_multi_50k.tiktoken"))
    text = f"a word{space * 11_000}{after}"
    assert np.concatenate([*encoder.encode(text)]).tolist() == encoder.encoding.encode_ordinary(text)


def test_millions_of_spaces_round_trip(vocabulary):
    encoder = encoding.rank_encoder(vocabulary("byte_bpe_multi_50k.tiktoken"))
    text = "a" + " " * 5_000_000 + "b"
    assert b"".join(map(encoder.decode, encoder.encode(text))).decode() == text


def test_planes_round_trip():
    for n in (0, 1, 7, 100, 257):
        ids = raw(np.random.default_rng(n).integers(0, 2**32, n))
        assert planes.restore_planes(*planes.shuffle_planes(ids, 100)) == ids


def test_token_files(spark, odd_docs, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(planes, "CHUNK_IDS", 50)
    path = f"file://{tmp_path}/ids"
    planes.write_token_files(odd_docs, path, vocabulary("byte_bpe_50k.json"))
    got = planes.read_token_files(spark, path).collect()
    want = Counter((r.doc_id, len(i := plain_ids(vocabulary, r.text) + [0]), zlib.crc32(raw(i))) for r in odd_docs.collect())
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_token_files_of_an_empty_table(spark, odd_docs, vocabulary, tmp_path):
    path = f"file://{tmp_path}/none"
    planes.write_token_files(odd_docs.limit(0), path, vocabulary("byte_bpe_50k.json"))
    assert planes.read_token_files(spark, path).count() == 0


def test_packing_whole_documents(odd_docs, vocabulary, monkeypatch):
    capacity = 64
    got = packing.pack_documents(odd_docs, vocabulary("byte_bpe_50k.json"), capacity).collect()
    used = defaultdict(list)
    for r in got:
        used[r.sequence_id].append((r.offset, r.length))
    for spans in used.values():
        spans.sort()
        assert [o for o, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
        assert sum(n for _, n in spans) <= capacity
    want = Counter()
    for r in odd_docs.collect():
        ids = plain_ids(vocabulary, r.text) + [0]
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)] if len(ids) > capacity else [0]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want[(r.doc_id, k, a, b - a, zlib.crc32(raw(ids[a:b])))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert len(used) <= -(-sum(r.length for r in got) // capacity) + 2
    assert packing.pack_documents(odd_docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_groups_use_their_own_sequences(spark):
    rows = spark.createDataFrame([(n, n % 50 + 1) for n in range(1000)], "nth long, length long")
    got = packing.pack(rows, 50, group_pieces=100).collect()
    used = defaultdict(int)
    for r in got:
        used[r.sequence_id] += r.length
    assert len(got) == 1000 and max(used.values()) <= 50 and sum(used.values()) == sum(r.length for r in got)


def test_placing_prefers_exact_fits():
    sequence, offset = packing.place(np.array([60, 60, 40, 40, 100]), 100)
    assert sequence.tolist()[:4].count(0) == 2 and len(set(sequence.tolist())) == 3
    assert offset.tolist() == [0, 0, 60, 60, 0]
