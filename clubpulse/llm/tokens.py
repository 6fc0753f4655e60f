"""Token ids of whole texts, with each distinct piece of text encoded once."""

from __future__ import annotations

import os
import re

import numpy as np

from clubpulse.llm.batches import kept

# A byte-level tokenizer with the usual split pattern never lets a token run
# across the position before a space that follows a visible character: spaces
# only start a token or fill one of white space alone. Both sides of such a
# position encode as they do in the whole text. U+180E counted as white space
# in older Unicode versions, so no cut relies on it.
SAFE_CUT = re.compile("(?<=[^\\s᠎]) ")
UNSAFE_SPACE = re.compile("[\\s᠎] ")

# Letters at the start of a piece, up to its end or an ASCII character that is no
# letter: a token never runs across the end of a run of letters either.
WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\\x00-\\x40\\x5b-\\x60\\x7b-\\x7f]|\\Z)")

# Words kept by a Python worker before it starts again with an empty table.
CACHED_PIECES = 250_000
LONGEST_CACHED = 64


def cut(text: str) -> list[str]:
    """Cut a text at every safe position; each piece after the first has lost
    the one space it begins with."""
    return SAFE_CUT.split(text) if UNSAFE_SPACE.search(text) else text.split(" ")


def byte_letters() -> dict[str, int]:
    """The alphabet in which byte-level vocabularies spell bytes: printable
    bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PieceTable(dict):
    """Maps a piece that :func:`cut` made (not the first of its text) to the
    little-endian unsigned 32-bit ids of the piece with its leading space."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merges = tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.rests: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = WORD.match(piece)
        if word is None:
            ids = self.encode(" " + piece)
        else:
            ids = self._word(word[0]) + self._rest(piece[word.end():])
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a space and letters, which the split pattern keeps together:
        only the merges have to be applied."""
        spelled = (" " + word).encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.merges.tokenize(spelled)], "<u4").tobytes()

    def _rest(self, rest: str) -> bytes:
        if rest not in self.rests:
            if len(self.rests) >= CACHED_PIECES // 8:
                self.rests.clear()
            self.rests[rest] = self.encode(rest) if rest else b""
        return self.rests[rest]

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *rest = cut(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file. It travels to the executors with the
    job, so only the machine that plans the job needs the file. Truncation and
    padding settings are dropped: whole texts are encoded."""
    import json
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    split = model.get("pre_tokenizer") or {}
    if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True),
            model.get("normalizer")) != ("ByteLevel", False, True, None):
        raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
    if any(re.search(r"^\w|\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
           for t in model.get("added_tokens", [])):
        raise ValueError("added tokens must start with a symbol, hold no space and match anywhere")
    return json.dumps(model | {"truncation": None, "padding": None}, ensure_ascii=False)


def new_piece_table(model: str) -> PieceTable:
    """An empty table for a tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return PieceTable(Tokenizer.from_str(model))


def piece_table(model: str) -> PieceTable:
    """The worker's table for a tokenizer, kept from task to task."""
    return kept(new_piece_table, model)
