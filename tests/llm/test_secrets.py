import random
import re
import string

import pytest

from clubpulse.llm.secret_scan import KINDS, find_secrets, mask_secrets

# All keys and passwords here are made up for the tests.
ASSIGNMENT = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def known(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_forms_match_a_plain_search(make_docs, odd_texts):
    draw = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", " ", "=", ": ", "'", '"', "abc", "hunter22", "AKIA", "ABCDEFGHIJ012345",
             "0123456789abcdef", "deadbeef", "é", "😀", "\n", "x.y-z", "=="]
    texts = [*odd_texts, *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(300)),
             "token=abcdefgh " * 700]
    found = find_secrets(make_docs(texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(s.start, s["rank"], s.end) for s in row.secrets]
        assert [s for s in spans if KINDS[s[1]] != "random"] == known(row.text), row.text
    assert find_secrets(make_docs(texts).limit(0)).count() == 0


def test_random_strings_stand_out_from_writing(make_docs):
    draw = random.Random(9)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(20)]
    writing = ["verylongcompoundwordwithoutspaces", "path/to/some/folder/with/names", "snake_case_identifier_name",
               "=" * 40, "abcdefghijklmnopqrstuvwxyz", "zzzzzzzzzzyyyyyyyyyyyyxxxxxx", "CamelCaseNameOfSomeClassFactory"]
    texts = [f"see {k} here" for k in keys] + [f"see {w} here" for w in writing * 20]
    for row in find_secrets(make_docs(texts)).collect():
        found = [row.text[s.start:s.end] for s in row.secrets]
        assert found == ([keys[row.doc_id]] if row.doc_id < 20 else [])


@pytest.mark.parametrize(("text", "masked"), [
    ("a password=hunter22, b", "a [secret], b"),
    ("é😀 token: 0123456789abcdef0123456789abcdef.", "é😀 [secret]"),
    ("nothing here", "nothing here"), (None, None), ("", "")])
def test_masks_once(make_docs, text, masked):
    docs = make_docs([text])
    result = mask_secrets(docs)
    assert result.columns == docs.columns
    row = result.first()
    assert (row.text, row.secrets) == (masked, "x")
