"""SentencePiece encoding of BPE models by backtracking, and decoding.

The longest piece at each place is tried first. Two neighbours are compatible
if merging their joined text again gives the same two pieces; places from which
no compatible piece leads on are marked and never entered again.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from paylens.llm.packing import encoded_texts

BLANK = "▁"
# Units whose ids a task remembers; finding them anew takes long.
REMEMBERED_UNITS = 600_000


class Compatible(dict):
    """Whether two neighbouring pieces stay as they are when their joined text is merged again; bounded memory."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by merging the best-scored neighbours, leftmost first."""
        score = self.scores.get
        parts = list(text)
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > -np.inf:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) > 500_000:
            self.clear()
        left, right = pair
        fits = self[pair] = self.merged(left + right) == ([left, right] if left else [right])
        return fits


class PieceEncoder:
    """Ids of texts for one BPE model whose pieces hold blanks only at their start."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(self.model.vocab_size()) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in normal}
        self.codes = {self.model.id_to_piece(i): i.to_bytes(4, "little") for i in normal}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.pieces = ahocorasick.Automaton()
        # The longest piece that starts a piece and is shorter, or an empty text.
        self.shorter: dict[str, str] = {}
        for piece in scores:
            if len(piece) > 1:
                self.pieces.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in scores), "")
        self.pieces.make_automaton()
        self.compatible = Compatible(scores)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters all are pieces."""
        compatible, shorter = self.compatible, self.shorter
        # Matches come by their end, so the last one from a place is its longest; without any, its character is.
        longest = [*text, ""]
        for end, piece in self.pieces.iter(text):
            longest[end + 1 - len(piece)] = piece
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        at, last, piece = 0, "", longest[0]
        while at < len(text):
            while piece and (failed[at + len(piece)] or not compatible[last, piece]):
                piece = shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                last, piece = piece, longest[at]
            else:
                failed[at] = 1
                at -= len(last)
                piece = shorter[found.pop()]
                last = found[-1] if found else ""
        return found

    def _encode_unit(self, unit: str) -> bytes:
        if self.characters.issuperset(unit):
            return b"".join([self.codes[piece] for piece in self.split(unit)])
        codes, start = [], 0
        for i, character in enumerate(unit):
            if character not in self.characters:
                codes += [self.codes[piece] for piece in self.split(unit[start:i])]
                codes += [self.bytes[b] for b in character.encode()]
                start = i + 1
        codes += [self.codes[piece] for piece in self.split(unit[start:])]
        return b"".join(codes)

    def encode(self, texts):
        """Yield each text's ids as little-endian unsigned 32-bit numbers."""
        # Normal texts hold no real blanks, so one can part the units: words with the blank signs before them.
        units = (self.model.normalize(text).replace(BLANK, " " + BLANK).replace(BLANK + " ", BLANK) for text in texts)
        return encoded_texts(units, self.known, lambda new: map(self._encode_unit, new), REMEMBERED_UNITS)


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder that the tasks of one Python process share, with the words it knows."""
    return PieceEncoder(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded`` text of every row.

    Null texts count as empty; repeated rows and other columns are fine. The
    model file is read on the driver.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def code(batches):
        encoder = piece_encoder(model)
        end = np.array([encoder.model.eos_id()], dtype="<u4").tobytes()
        for whole in batches:
            encoded = encoder.encode(t.as_py() or "" for t in whole.column(1))
            for i in range(0, len(whole), 500):
                batch = whole.slice(i, 500)
                codes = [ids + end for ids in islice(encoded, 500)]
                flat = np.frombuffer(b"".join(codes), dtype="<i4")
                offsets = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
                decoded = [encoder.model.decode(flat[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(offsets, flat), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id long, ids array<int>, decoded string")
