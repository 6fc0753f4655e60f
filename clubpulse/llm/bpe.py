"""Encode documents to BPE token ids and back, reusing chunks that documents share."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clubpulse.llm.batches import append_columns, kept, raw_texts
from clubpulse.llm.tokens import byte_letters, cut, new_piece_table, read_tokenizer

# Chunks end where the rolling hash of the last WINDOW bytes has CHUNK_BITS
# leading zero bits, so about every 2^CHUNK_BITS bytes and at the same places
# in every document that holds the same passage.
WINDOW = 48
CHUNK_BITS = 10
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)

# Bytes of chunks and their ids that a Python worker keeps.
CACHED_BYTES = 24 << 20


def chunk_ends(text: bytes) -> list[int]:
    """Content-defined chunk boundaries of a text, its end included."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= WINDOW:
        return [len(data)]
    total = np.cumsum(BYTE_VALUES[data])
    rolling = (total[WINDOW:] - total[:-WINDOW]) * np.uint64(0x9E3779B97F4A7C15)
    # A chunk starts with a whole character: never with a continuation byte.
    starts = np.flatnonzero((rolling[:-1] >> np.uint64(64 - CHUNK_BITS) == 0)
                            & (data[WINDOW + 1:] & 0xC0 != 0x80)) + WINDOW + 1
    return [*starts.tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts chunk by chunk; a chunk seen before is not encoded again.

    A chunk's inside, between its first and last safe cuts, has the same ids in
    every text. What is left over at a join of two chunks is put together and
    encoded again between the safe cuts around it, where the ids agree exactly
    with those of the whole text (see :mod:`clubpulse.llm.tokens`). A chunk
    without safe cuts becomes part of a longer join.
    """

    def __init__(self, model: str):
        self.pieces = new_piece_table(model)
        tokenizer = self.pieces.tokenizer
        letters = byte_letters()
        self.token_bytes = {i: bytes(letters[c] for c in token)
                            for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.token_bytes |= {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.chunks: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.size = 0

    def chunk(self, data: bytes) -> tuple[str, bytes | None, str]:
        """Text before the first safe cut, ids between the cuts, text after the
        last; without a cut all is in the first and there are no ids."""
        found = self.chunks.get(data)
        if found is None:
            first, *rest = cut(data.decode())
            found = ((first, b"".join(map(self.pieces.__getitem__, rest[:-1])), " " + rest[-1])
                     if rest else (first, None, ""))
            self.size += 2 * len(data) + len(found[1] or b"")
            if self.size > CACHED_BYTES:
                self.chunks.clear()
                self.size = 0
            self.chunks[data] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text."""
        ids, join, start = [], [], 0
        for end in chunk_ends(text):
            head, inside, tail = self.chunk(text[start:end])
            join.append(head)
            if inside is not None:
                ids += self._joined(join), inside
                join = [tail]
            start = end
        return b"".join([*ids, self._joined(join)])

    def _joined(self, parts: list[str]) -> bytes:
        text = "".join(parts)
        return self.pieces[text[1:]] if text[:1] == " " else self.pieces.encode(text)

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__,
                            np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def chunk_encoder(model: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    return kept(ChunkEncoder, model)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text",
                     digests: bool = False) -> DataFrame:
    """Append ``token_ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded``, the text that the ids give back.

    With ``digests`` the columns are instead ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``, which spares moving the ids out of the Python worker.
    Null and empty texts have no tokens and decode to an empty text; repeated
    rows are encoded alike; an empty table gives an empty result; input columns
    named like the added ones are replaced.
    """
    model = read_tokenizer(tokenizer_file)

    def compute(column):
        encoder = chunk_encoder(model)
        ids = [encoder.encode(t) for t in raw_texts(column)]
        if not digests:
            return [ids, [encoder.decode(i) for i in ids]]
        return [[len(i) // 4 for i in ids],
                [hashlib.sha256(i).hexdigest() for i in ids],
                [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]]

    added = ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
             else "token_ids binary, decoded string")
    return append_columns(docs, text, added, compute)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text
    decoded from them, to verify a tokenized copy of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, path, digests=True).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
