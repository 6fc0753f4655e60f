"""Encode documents to SentencePiece ids that remember where in the text they come from."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clubpulse.llm.batches import append_columns, kept, raw_texts

# The mark that stands for a space in pieces. No piece has it after another
# character, so what stands before such a mark encodes apart from what follows.
SPACE = "▁"

# The library gets so many characters at a time, up to the next safe boundary:
# short stretches are quicker and need little memory.
STRETCH = re.compile(f".{{400}}.*?[^{SPACE}](?={SPACE})|.+", re.DOTALL)

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def character_map(compiled: bytes) -> dict[str, str]:
    """The rules of a compiled character map: what each sequence becomes.

    The map is a double-array trie of the sequences' bytes, whose leaves point
    into a list of zero-terminated replacements. An entry of the array holds its
    label in the low byte, whether a leaf follows in bit 8 and the distance to
    its children above, in steps of 256 if bit 9 is set.
    """
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4), compiled[4 + size:]
    labels, own = np.arange(1, 256), units & 0x800000FF
    rules, open_ = {}, [(0, b"")]
    while open_:
        node, path = open_.pop()
        unit = int(units[node])
        first = node ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))
        if unit >> 8 & 1:
            start = int(units[first]) & 0x7FFFFFFF
            rules[path.decode()] = texts[start:texts.index(b"\0", start)].decode()
        # The array is padded to whole blocks of 256, so all these places exist.
        for label in labels[own[first ^ labels] == labels].tolist():
            open_.append((first ^ label, path + bytes([label])))
    return rules


class Normalizer:
    """Rewrites a text as a model wants it and keeps, for each character of the
    result, where its source begins in the text's bytes."""

    def __init__(self, spec):
        self.rules = character_map(spec.precompiled_charsmap)
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces
        starts: dict[str, set[int]] = {}
        for sequence in self.rules:
            starts.setdefault(sequence[0], set()).add(len(sequence))
        self.lengths = {first: sorted(lengths, reverse=True) for first, lengths in starts.items()}

    def __call__(self, text: bytes) -> tuple[str, np.ndarray]:
        """The normalised text and one source position per character, with one
        more for the end of the text."""
        data = np.frombuffer(text, np.uint8)
        source = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        plain = text.decode()
        if self.rules:
            plain, source = self._rewrite(plain, source)
        if self.squeeze:
            # Runs of spaces keep their first, those at the ends nothing. At the
            # end of a text the mark for a space counts as one.
            plain = plain.rstrip(" " + SPACE)
            kept = [m.span() for m in re.finditer(r"(?:(?<=[^ ]) (?= *[^ ]))|[^ ]+", plain)]
            end = source[kept[-1][1]] if kept else len(data)
            source = np.append(np.concatenate([source[a:b] for a, b in kept] or [source[:0]]), end)
            plain = "".join(plain[a:b] for a, b in kept)
        if self.prefix and plain:
            plain, source = " " + plain, np.concatenate([source[:1], source])
        return plain.replace(" ", SPACE), source

    def _rewrite(self, plain: str, source: np.ndarray) -> tuple[str, np.ndarray]:
        """Apply the longest rule at each position, from left to right."""
        parts, places, i, done = [], [], 0, 0
        while i < len(plain):
            for n in self.lengths.get(plain[i], ()):
                made = self.rules.get(plain[i:i + n])
                if made is not None and i + n <= len(plain):
                    parts += plain[done:i], made
                    places += source[done:i], np.full(len(made), source[i])
                    i = done = i + n
                    break
            else:
                i += 1
        return ("".join([*parts, plain[done:]]), np.concatenate([*places, source[done:]]))


class PieceEncoder:
    """Encodes whole texts with a model and decodes them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto
        proto = ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or any(
                p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) or re.search(f"[^{SPACE}]{SPACE}", p.piece)
                for p in proto.pieces):
            raise ValueError("a model with byte fallback, but no user-defined pieces or pieces across spaces, is needed")
        self.normalize = Normalizer(proto.normalizer_spec)
        self.surfaces = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else b"" if p.type == CONTROL
                         else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                         else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        # Characters that a piece covers, and those that it adds to the pieces
        # before: the bytes of a character share its place.
        self.widths = np.array([1 if p.type == BYTE else len(p.piece) for p in proto.pieces])
        self.steps = np.array([w if p.type != BYTE else s[0] & 0xC0 != 0x80
                               for p, s, w in zip(proto.pieces, self.surfaces, self.widths, strict=True)])
        # Texts come normalised, so the library only has to find the pieces.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix = b"", False
        spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a whole text, and the bytes of it (begin, end) behind each."""
        plain, source = self.normalize(text)
        ids = np.concatenate([np.zeros(0, np.int32), *map(self.library.encode_as_numpy, STRETCH.findall(plain))])
        ends = np.cumsum(self.steps[ids])
        return ids, source[np.stack([ends - self.widths[ids], ends], axis=1)]

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.normalize.prefix and text[:1] == " " else text


def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a model, kept from task to task."""
    return kept(PieceEncoder, model)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", digests: bool = False) -> DataFrame:
    """Append ``piece_ids``, ``piece_spans`` (begin and end of each piece in the
    text's UTF-8 bytes, one after another) and ``decoded``, the text that the
    ids give back.

    The ids are those of the sentencepiece library without begin or end ids. The
    mark for a space that a model puts before a text has an empty span; the byte
    pieces of a character share its span. With ``digests`` the columns are
    ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas), ``decoded_sha256``
    and ``spans_sha256`` (little-endian 64-bit), which spares moving the ids.

    Null and empty texts have no pieces and decode to an empty text; repeated
    rows are encoded alike; an empty table gives an empty result; input columns
    named like the added ones are replaced. The model file is read where the job
    is planned and travels with it.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def compute(column):
        encoder = piece_encoder(model)
        columns = []
        for t in raw_texts(column):
            ids, spans = encoder.encode(t)
            ids = ids.tolist()
            decoded = encoder.decode(ids)
            columns.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(decoded.encode()).hexdigest(), hashlib.sha256(spans.tobytes()).hexdigest())
                           if digests else (ids, spans.ravel(), decoded))
        return [list(c) for c in zip(*columns, strict=True)]

    added = ("n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string" if digests
             else "piece_ids array<int>, piece_spans array<long>, decoded string")
    return append_columns(docs, text, added, compute)


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece count of each document with digests of its ids, their places in the
    text and the text decoded from them, to verify a tokenized copy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), digests=True).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256")
