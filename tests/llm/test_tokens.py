import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clubpulse.llm import bpe, tokens
from clubpulse.llm.bpe import ChunkEncoder, encode_documents
from clubpulse.llm.token_counts import count_tokens

PARTS = ["a", "b", "word", " ", "  ", "\n", "\t", "é", "日本", "'s", "'", ".", "<|endoftext|>", "12", "😀", "\x1c", "\x85",
         "don't", "᠎", "​", "́", "　", "ﬁ", "ǅ", "٣"]


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_any_mixture_encodes_as_the_library_does(library, tokenizer_file, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_BITS", 4)  # many joins
    monkeypatch.setattr(bpe, "CACHED_BYTES", 5000)
    monkeypatch.setattr(tokens, "CACHED_PIECES", 50)
    encoder = ChunkEncoder(tokens.read_tokenizer(tokenizer_file))
    draw = random.Random(3)
    for _ in range(1500):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 120)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids, repr(text)
        assert encoder.decode(encoder.encode(text.encode())) == library.decode(ids, skip_special_tokens=False)
        assert len(encoder.pieces.ids(text)) == 4 * len(ids)


def test_chunks_end_at_the_same_places_in_a_shifted_text():
    draw = random.Random(1)
    shared = bytes(draw.choices(b"abcdefgh ", k=20_000))
    ends, shifted = bpe.chunk_ends(shared), bpe.chunk_ends(b"another start" + shared)
    assert len(ends) > 5
    assert {e + 13 for e in ends} <= set(shifted)


def test_documents(make_docs, odd_texts, library, tokenizer_file):
    docs = make_docs(odd_texts)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    counted = {r.doc_id: r for r in count_tokens(docs, tokenizer_file).collect()}
    encoded = {r.doc_id: r for r in encode_documents(docs, tokenizer_file).collect()}
    digests = {r.doc_id: r for r in encode_documents(docs, tokenizer_file, digests=True).collect()}
    for i, text in enumerate(odd_texts):
        assert (counted[i].n_tokens, counted[i].n_bytes) == (len(ids[i]), len((text or "").encode()))
        assert np.frombuffer(encoded[i].token_ids, "<u4").tolist() == ids[i]
        assert encoded[i].decoded == (text or "")
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids[i], "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert counted[i].score == "x"
    assert count_tokens(docs.limit(0), tokenizer_file).count() == 0
    assert encode_documents(docs.limit(0), tokenizer_file).count() == 0
