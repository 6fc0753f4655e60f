import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clubpulse.llm.sentence_pieces import Normalizer, PieceEncoder, encode_pieces

PARTS = ["a", "b", "word", " ", "  ", "\n", "\t", "é", "日本", "'s", ".", "<s>", "</s>", "<unk>", "<0x41>", "12", "😀", "\x00",
         "\x85", "▁", "▁▁", "​", "́", "　", "ﬁ", "ǅ", "Ⅷ", "¨"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixtures(count):
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 900 if i % 10 == 0 else 40))) for i in range(count)]


def test_any_mixture_encodes_as_the_library_does(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as f:
        encoder = PieceEncoder(f.read())
    for text in mixtures(1500):
        ids, spans = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(text), repr(text)
        assert encoder.decode(ids.tolist()) == library.decode(library.encode(text))
        for piece, span in zip(library.encode_as_proto(text).pieces, spans.tolist(), strict=True):
            if not library.is_byte(piece.id):
                assert [piece.begin, piece.end] == span, repr(text)


@pytest.mark.parametrize(("rules", "squeeze"), [("nmt_nfkc", True), ("nfkc_cf", False)])
def test_normalisation_and_sources_equal_the_librarys(rules, squeeze):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rules, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    ours = Normalizer(ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    assert len(ours.rules) > 100_000
    for text in [*mixtures(500), "", "  ", "a▁ ▁", " ▁"]:
        plain, source = ours(text.encode())
        expected, places = library.normalize(text, with_offsets=True)
        assert plain == expected, repr(text)
        bytes_before = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert source[:-1].tolist() == bytes_before[places][:-1].tolist(), repr(text)


def test_documents_with_odd_texts(make_docs, odd_texts, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {r.doc_id: r for r in encode_pieces(make_docs(odd_texts), model_file).collect()}
    for i, text in enumerate(odd_texts):
        assert found[i].piece_ids == library.encode(text or "")
        assert found[i].decoded == (text or "")
        spans = np.array(found[i].piece_spans).reshape(-1, 2)
        assert len(spans) == len(found[i].piece_ids)
        assert (spans[1:, 0] <= spans[:-1, 1]).all()
    assert encode_pieces(make_docs([]), model_file).count() == 0
    assert found[0].score == "x"
