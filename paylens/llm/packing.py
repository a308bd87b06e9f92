"""Packing of tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of sequences open, puts a document's rest where
it fits best and closes the fullest when it fits nowhere. What is still open
at the end of the tasks is packed once more, together.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm.storage import written

OPEN_SEQUENCES = 64
# Pieces of unfinished sequences that one task packs again at most, about.
MERGED_PIECES = 200_000
# Words whose ids a task remembers.
REMEMBERED_WORDS = 100_000
# Text whose words are looked up together.
GROUP_CHARACTERS = 4_000_000

_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
           "offset long, closed boolean")
_ARROW = pa.schema([(name, pa.int64()) for name in
                    ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
                   + [("closed", pa.bool_())])


def encoded_texts(texts, known: dict[str, bytes], encode_words, remembered: int | None = None):
    """Yield the joined codes of each text's words, which single blanks part.

    Equal words have equal codes, so each is looked up once in a group of texts.
    ``encode_words`` gives the codes of new words, and ``known`` remembers
    ``remembered`` of them (default: ``REMEMBERED_WORDS``).
    """
    group: list[str] = []
    ends: list[bool] = []

    def codes():
        words = pc.split_pattern(pa.array(group, pa.large_string()), " ")
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, distinct))
        new = [word for word, code in zip(distinct, found) if code is None]
        if new:
            if len(known) + len(new) > (remembered or REMEMBERED_WORDS):
                recent = {word: code for word, code in zip(distinct, found) if code is not None}
                known.clear()
                known.update(recent)
            known.update(zip(new, encode_words(new)))
            found = list(map(known.get, distinct))
        joined = pa.array(found, pa.large_binary()).take(places.indices)
        _, offsets, data = joined.buffers()
        starts = np.frombuffer(offsets, dtype=np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [data[start:end].tobytes() for start, end in zip(starts, starts[1:])]

    size, parts = 0, []
    for text in texts:
        start = 0
        while True:
            cut = text.find(" ", start + GROUP_CHARACTERS) if len(text) > start + GROUP_CHARACTERS else -1
            part = text[start:cut] if cut >= 0 else text[start:] if start else text
            group.append(part)
            ends.append(cut < 0)
            size += len(part)
            if size >= GROUP_CHARACTERS:
                for code, last in zip(codes(), ends):
                    parts.append(code)
                    if last:
                        yield b"".join(parts)
                        parts = []
                group, ends, size = [], [], 0
            if cut < 0:
                break
            start = cut + 1
    if group:
        for code, last in zip(codes(), ends):
            parts.append(code)
            if last:
                yield b"".join(parts)
                parts = []


class LatinWords:
    """Ids of words in Latin-1 letters, digits and ASCII signs, for BPE tokenizers that mark word ends.

    A part of a word and its end mark, here a blank, are merged as bytes. Pairs merge
    by the vocabulary's order, as they do in the tokenizers library, at half its time or less.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    NORMALIZERS = ["NFC", "Replace", "Lowercase"]
    WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
    PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ a-zß-öø-ÿ0-9]+")

    def __init__(self, definition: dict):
        suffix = definition["model"]["end_of_word_suffix"]
        special = {token["content"] for token in definition["added_tokens"]}
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = (b for b in range(256) if b not in printable)
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, number in definition["model"]["vocab"].items():
            if token not in special:
                stem = token.removesuffix(suffix) or token
                ranks[bytes(to_byte[c] for c in stem) + (b" " if stem != token else b"")] = number
        self.blank = ranks[b" "]
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]* ", mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, definition: dict) -> LatinWords | None:
        """The encoder for a definition, or None if that splits or merges words in another way."""
        model, normalizer, splitter = (definition.get(k) or {} for k in ("model", "normalizer", "pre_tokenizer"))
        steps = splitter.get("pretokenizers", [])
        fits = (model.get("type") == "BPE" and model.get("end_of_word_suffix")
                and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix"))
                and [n["type"] for n in normalizer.get("normalizers", [])] == cls.NORMALIZERS
                and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["pattern"] == {"Regex": cls.SPLIT}
                and all(token["content"].startswith("<|") for token in definition["added_tokens"]))
        return cls(definition) if fits else None

    def covers(self, word: str) -> bool:
        return "<|" not in word and self.WORD.fullmatch(word) is not None

    def encode(self, words: list[str]) -> np.ndarray:
        """The words' ids, each word's followed by ``blank``."""
        parts = self.PART.sub(r"\g<0> ", " ".join(words).lower() + " ")
        return np.array(self.encoding.encode_ordinary(parts), dtype="<u4")


def _cut(ids: np.ndarray, mark: int) -> list[bytes]:
    """The ids before each ``mark``, as bytes."""
    codes, ends = ids.tobytes(), (4 * np.flatnonzero(ids == mark)).tolist()
    return [codes[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]


class WordEncoder:
    """Token ids of texts, for tokenizers in which white space never shares a token with a word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.latin = LatinWords.of(json.loads(definition))
        self.known: dict[str, bytes] = {}
        # A character that is a token of its own between blanks parts words that are encoded together.
        self.mark = self._ids("\0")
        self.together = len(self.mark) == 1 and len(self._ids("a \0 b")) == len(self._ids("a b")) + 1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode_words(self, words: list[str]):
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            latin = [word for word in some if self.latin.covers(word)] if self.latin else []
            codes = dict(zip(latin, _cut(self.latin.encode(latin), self.latin.blank))) if latin else {}
            others = [word for word in some if word not in codes]
            text = " \0 ".join([*others, ""])
            if self.together and text.count("\0") == len(others):
                codes.update(zip(others, _cut(self._ids(text), self.mark[0])))
            else:
                codes.update((word, self._ids(word).tobytes()) for word in others)
            yield from map(codes.get, some)

    def encode(self, texts):
        """Yield each text's ids as little-endian unsigned 32-bit numbers."""
        return encoded_texts((text.replace("\n", " ") for text in texts), self.known, self._encode_words)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder that the tasks of one Python process share, with the words it knows."""
    return WordEncoder(definition)


class OpenSequences:
    """Sequences being filled, sorted by the room they have left."""

    def __init__(self, capacity: int, limit: int | None, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.room: list[tuple[int, int]] = []
        self.closed: set[int] = set()

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece; the tightest fit wins."""
        at = bisect_left(self.room, (length, -1))
        if at < len(self.room):
            room, sequence = self.room.pop(at)
        else:
            if self.limit and len(self.room) >= self.limit:
                self.closed.add(self.room.pop(0)[1])
            room, sequence = self.capacity, self.new_id()
        if room > length:
            insort(self.room, (room - length, sequence))
        else:
            self.closed.add(sequence)
        return sequence, self.capacity - room


def _first_id() -> int:
    """Sequence ids of a task start here: the same when it is run again, and apart from other tasks'."""
    return TaskContext.get().partitionId() << 36


def _pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    def pack(batches):
        encoder = word_encoder(definition)
        sequences = OpenSequences(capacity, OPEN_SEQUENCES, _first_id())
        end = np.array([end_id], dtype="<u4").tobytes()
        # Pieces wait here until their sequence closes.
        waiting: dict[int, list[tuple]] = {}
        done: list[tuple] = []

        def flush(rows):
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)],
                                              schema=_ARROW)

        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    if length == capacity:
                        done.append((doc_id, start, length, crc, total, sequences.new_id(), 0, True))
                        continue
                    sequence, offset = sequences.place(length)
                    waiting.setdefault(sequence, []).append((doc_id, start, length, crc, total, sequence, offset, True))
                    for closed in sequences.closed:
                        done += waiting.pop(closed)
                    sequences.closed.clear()
                if len(done) > 20_000:
                    yield flush(done)
                    done = []
        done += [(*row[:-1], False) for rows in waiting.values() for row in rows]
        if done:
            yield flush(done)

    return docs.select("doc_id", "text").mapInArrow(pack, _PIECES)


def _packed_again(pieces: DataFrame, capacity: int, tasks: int, first_id: int) -> DataFrame:
    """The pieces of unfinished sequences in new ones, the longest pieces first."""
    def pack(batches):
        sequences = OpenSequences(capacity, None, first_id + _first_id())
        for batch in batches:
            places = [sequences.place(length) for length in batch.column(2).to_pylist()]
            sequence, offset = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), batch.column(7)],
                schema=_ARROW)

    order = [F.desc("length"), "doc_id", "start", "ids_crc32"]
    return pieces.repartition(tasks, F.xxhash64("sequence_id")).sortWithinPartitions(*order).mapInArrow(pack, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Where each piece of every document lies in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``. Returns per piece ``doc_id``,
    ``start`` and ``length`` in its document, ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit numbers, ``doc_tokens``, ``sequence_id`` and
    ``offset`` there; a sequence's pieces lie gapless from 0. Only documents
    longer than a sequence are cut. Null and empty texts hold the end id alone;
    rows that repeat an id are documents of their own. ``tokenizer_file`` is a
    definition for the tokenizers library, read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = written(_pieces(docs, definition, end_id, capacity), "packing")
    left = pieces.filter("not closed")
    tasks = -(-left.count() // MERGED_PIECES) or 1
    return pieces.filter("closed").union(_packed_again(left, capacity, tasks, 1 << 62)).drop("closed")
