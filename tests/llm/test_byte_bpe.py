import random
import struct

import pytest
import tiktoken

from marketlens.llm.byte_bpe import MergeReplay, encode_texts, read_ranks, tokenize

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_replay_equals_word_by_word_encoding(ranks, plain):
    made = random.Random(1)
    signs = "aaaabbcdeehnorst  \n\t'’.,!0123é中文ßñ\0\x1c\x1f\x85​　\U0001f600́ⅷ²"
    texts = ["".join(made.choices(signs, k=made.randrange(60))) for _ in range(5000)]
    texts += ["", "a" * 5000, "ab" * 3000, " " * 300, "aaaaaaaaab" * 50, "<|endoftext|>"]
    replay = MergeReplay(ranks)
    for start in range(0, len(texts), 700):
        part = texts[start : start + 700]
        for text, ids in zip(part, replay.encode(part)):
            assert unpack(ids) == plain.encode_ordinary(text)
            assert replay.decode(ids) == text.encode()


def test_documents_round_trip(make_docs, ranks, plain):
    rows = [(1, "Hello there, it's 2024!"), (1, "Hello there, it's 2024!"), (2, None), (3, ""), (None, "né " * 40_000)]
    found = encode_texts(make_docs(rows), ranks).collect()
    assert sorted((str(r.doc.doc_id), unpack(r.tokens)) for r in found) == sorted((str(i), plain.encode_ordinary(t or "")) for i, t in rows)
    assert all(r.decoded == (r.doc.text or "").encode() for r in found)
    assert all(r.decodes and r.n_tokens == len(r.tokens) // 4 for r in tokenize(make_docs(rows), ranks).collect())
    assert encode_texts(make_docs([]), ranks).count() == 0
