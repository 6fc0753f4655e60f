import os

import pytest

# Python workers of a local session import the package from here.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, score string, spans int, secrets string, "
          "perplexity string, text_hash string, n_words string, n_tokens string, label string, root int")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with further columns, whose names operators use themselves."""
    def make(texts, ids=None, lang="en"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, lang, None, len(t or ""), "x", 7, "x", None, "x", "x", "x", None, 1)
                for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, repeated and foreign texts."""
    passage = " ".join(f"word{i}" for i in range(40))
    return [None, "", " \n\t ", "one", "word " * 60_000, "x" * 200_000, passage, passage, f"intro {passage} end",
            "日本語 のテキスト é ñ 😀   <|endoftext|> don't\r\n\n  stop", "Ünïcödé\u0085line᠎ end"]
