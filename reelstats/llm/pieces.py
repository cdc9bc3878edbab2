"""SentencePiece BPE encoding and decoding, exact and in linear time.

Merging pairs in order of rank gives one segmentation of a text: the one in which every two neighbouring
pieces, merged anew from their characters, come out as the same two pieces.  The encoder therefore walks
the text with the longest vocabulary match at each position, keeps it if it is compatible with the piece
before, tries shorter matches if not, and steps back when none fits.  A bitfield of failed
positions remembers from where no segmentation leads on, so each is tried once.  Compatibility of a pair is remembered too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words and piece pairs that a Python worker remembers before it starts over.
REMEMBERED = 300_000
#: Longest part that is remembered.  Where a language has no spaces a part is a whole line, which hardly ever comes again.
REMEMBERED_CHARS = 32


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.silent = {i for i in range(size) if library.is_control(i)}
        self.unknown = library.unk_id()
        special = self.silent | set(self.bytes.values()) | {self.unknown}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        #: Decimal form and decoded text of each id, and the byte that each byte id stands for.
        self.decimal = [str(i).encode() for i in range(size)]
        self.byte_values = {i: b for b, i in self.bytes.items()}
        self.surface = [" ⁇ " if i == self.unknown else "" if i in self.silent else piece.replace(SPACE, " ") for i, piece in enumerate(self.pieces)]
        self.fits: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}
        #: Parts met lately, and those met before them: the older half goes when the newer one is full.
        self.words: dict[str, tuple[bytes, str, bytes]] = {}
        self.older: dict[str, tuple[bytes, str, bytes]] = {}
        inner = "".join(piece for piece in self.ids if len(piece) > 1)
        alone = "" if "\n" in inner else "\\n"
        joined = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        #: Text between these cuts is encoded on its own: no piece reaches across them.
        self.cuts = re.compile("(?s).+" if joined else rf" *[^ {alone}]+|{alone or ' +'}| +")

    def merged(self, text: str) -> list[str]:
        """Plain rank-order merging, for the short texts of compatibility checks."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters anew gives the same two pieces; the answer is remembered."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fit = self.fits[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return fit

    def segment(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already marks; a character outside the vocabulary is its own piece."""
        size = len(text)
        longest = [1] * size
        for end, length in self.matches.iter(text):  # by ascending end, so the longest match of a start comes last
            longest[end - length + 1] = length
        failed = bytearray(size + 1)
        fits, shorter = self.fits, self.shorter
        found: list[str] = []
        at, before = 0, ""
        piece = text[: longest[0]] if size else ""
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end]:
                    fit = fits.get((before, piece))
                    if fit if fit is not None else self.compatible(before, piece):
                        found.append(piece)
                        at, before = end, piece
                        piece = text[at : at + longest[at]] if at < size else ""
                        break
                piece = shorter[piece] if piece in shorter else self.next_shorter(piece)
            else:
                failed[at] = 1
                last = found.pop()
                at -= len(last)
                piece = shorter[last] if last in shorter else self.next_shorter(last)
                before = found[-1] if found else ""
        return found

    def next_shorter(self, piece: str) -> str:
        """The next shorter vocabulary match at the same place; a single character always counts as one."""
        cut = next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), min(1, len(piece) - 1))
        own = self.shorter[piece] = piece[:cut]
        return own

    def piece_ids(self, pieces: list[str]) -> list[int]:
        """The ids of pieces; one outside the vocabulary becomes its UTF-8 bytes."""
        ids = self.ids
        try:
            return [ids[piece] for piece in pieces]
        except KeyError:
            return [i for piece in pieces for i in ([ids[piece]] if piece in ids else self.outside(piece))]

    def outside(self, piece: str) -> list[int]:
        """The ids of a character outside the vocabulary."""
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> list[int]:
        """All ids of a text, without begin or end ids; null counts as empty."""
        return np.frombuffer(b"".join([p[2] for p in self.parts(text)]), dtype=np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the mark that encoding puts first goes, the other marks become spaces."""
        text = self.raw_text(ids)
        return text[1:] if text.startswith(" ") else text

    def raw_text(self, ids: list[int]) -> str:
        """The text of ids with the first mark left in place."""
        surface, values = self.surface, self.byte_values
        if values.keys().isdisjoint(ids):
            return "".join([surface[i] for i in ids])
        out, run = [], bytearray()
        for i in ids:
            if i in values:
                run.append(values[i])
                continue
            out.append(run.decode(errors="replace"))
            run.clear()
            out.append(surface[i])
        return "".join([*out, run.decode(errors="replace")])

    def parts(self, text: str | None) -> list[tuple[bytes, str, bytes]]:
        """For each separately encoded part of a text: its ids in decimal, the text they decode to, its ids as 32-bit numbers."""
        if not text:
            return []
        known, decimal, out = self.words, self.decimal, []
        for part in self.cuts.findall(" " + text.replace(SPACE, " ")):
            own = known.get(part)
            if own is None:
                own = self.older.get(part)
                if own is None:
                    ids = self.piece_ids(self.segment(part.replace(" ", SPACE)))
                    decoded = self.raw_text(ids)
                    own = (b",".join([decimal[i] for i in ids]), part if decoded == part else decoded, np.array(ids, dtype=np.int32).tobytes())
                if len(part) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        self.older, self.words = known, {}
                        known = self.words
                    known[part] = own
            out.append(own)
        return out


_CODECS: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python process."""
    key = hashlib.sha256(model).digest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The piece ids of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id, n_tokens, ids and restored:
    whether the ids decode to the text itself, which fails only for texts that hold the space mark.  A null or
    empty text has no ids.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                packed, restored = [], []
                for text in part["text"].to_pylist():
                    parts = own.parts(text)
                    packed.append(b"".join([p[2] for p in parts]))
                    restored.append("".join([p[1] for p in parts])[1:] == (text or ""))
                counts = np.array([len(p) // 4 for p in packed], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
                yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": counts, "ids": ids, "restored": restored})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, restored boolean")


def token_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text that these decode to.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id, n_tokens,
    ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the decoded text in UTF-8),
    both in lowercase hex.  Null and empty texts have no tokens and the digests of an empty text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                parts = own.parts(text.as_py())
                ids = b",".join([p[0] for p in parts])
                decoded = "".join([p[1] for p in parts])
                counts.append(ids.count(b",") + 1 if ids else 0)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256((decoded[1:] if decoded.startswith(" ") else decoded).encode()).hexdigest())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
