"""SentencePiece encoding and decoding of whole texts.

If no piece of a model has a white-space marker behind another character, no
piece crosses from one marked word to the next.  A text's ids are then those of
its words, one after the other.  Each run of texts makes a table of its
distinct words, each is segmented once, and the ids are put together by
position.  Texts of other models are encoded whole.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space in pieces
_INNER_SPACE = re.compile("(?<![^ ]) ")  # one that doesn't end a word
_TABLES: dict[str, WordTable] = {}


class WordTable:
    """The library's processor of a model, and the ids of all marked words segmented so far; beyond ``remember`` it starts afresh."""

    def __init__(self, model: bytes, remember: int = 700_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.pieces = SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        self.remember = remember
        parsed = sentencepiece_model_pb2.ModelProto()
        parsed.ParseFromString(model)
        rules = parsed.normalizer_spec
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        prefixed = plain and not parsed.trainer_spec.treat_whitespace_as_suffix
        self.by_word = prefixed and not any(MARK in p.piece.lstrip(MARK) for p in parsed.pieces)
        kinds = parsed.SentencePiece
        own = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(MARK, " ").encode() for p in parsed.pieces]
        self.surfaces = pa.array([*own, *(x[1:] for x in own)], pa.binary())
        self.marked = np.array([prefixed and p.type == kinds.NORMAL and p.piece[:1] == MARK for p in parsed.pieces])
        self.unknown = np.array([p.type == kinds.UNKNOWN for p in parsed.pieces])

    def _segment(self, texts: list[str]) -> list[bytes]:
        return [array("i", ids).tobytes() for ids in self.pieces.encode(texts, num_threads=1)]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.remember:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._segment(new)))
        if "" in new:
            self.known[""] = array("i", [self.pieces.piece_to_id(MARK)]).tobytes()
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.by_word:
            own = self._segment(texts)
            return np.frombuffer(b"".join(own), np.int32), np.array([len(ids) // 4 for ids in own], np.int64)
        # every space left stands before a word; the library sets a marker before each text by itself
        texts = [t.replace(MARK, " ") if MARK in t else t for t in texts]
        texts = [_INNER_SPACE.sub(MARK, t) if "  " in t or t[:1] == " " else t for t in texts]
        lists = pc.split_pattern(pa.array([t or None for t in texts], pa.large_string()), " ")
        table = lists.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(table.dictionary.to_pylist()), pa.binary()).take(table.indices)
        words = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        found, ends = _flat(ids)
        return found.view(np.int32), np.diff(ends[np.concatenate([[0], np.cumsum(words)])]) // 4

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of ids, as the library decodes them: the pieces' characters without the first marker.

        Ids that don't begin with a marked word, unknown pieces and bytes that
        are no text are left to the library.
        """
        ends = ids.offsets.to_numpy()
        flat, ends = ids.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]].copy(), ends - ends[0]
        filled = np.flatnonzero(np.diff(ends))
        firsts = ends[filled]
        plain = np.zeros(len(ids), bool)
        plain[filled] = self.marked[flat[firsts]]
        if len(flat):
            unknown = np.add.reduceat(self.unknown[flat], firsts) > 0
            plain[filled[unknown]] = False
        flat[firsts[self.marked[flat[firsts]]]] += len(self.marked)  # the same piece without its marker
        text, at = _flat(self.surfaces.take(pa.array(flat)))
        texts = pa.StringArray.from_buffers(len(ids), pa.py_buffer(at[ends].astype(np.int32)), pa.py_buffer(text))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            plain[:] = False
        if plain.all():
            return texts
        others = [None if x is None else self.pieces.decode(x) if x else "" for x in ids.filter(pa.array(~plain)).to_pylist()]
        texts = texts if plain.any() else pa.nulls(len(ids), pa.string())
        return pc.replace_with_mask(texts, pa.array(~plain), pa.array(others, pa.string()))


def _flat(items: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array without nulls in a row, and where each item starts and the last ends."""
    _, ends, data = items.buffers()
    ends = np.frombuffer(ends, np.int32)[items.offset : items.offset + len(items) + 1] if len(items) else np.zeros(1, np.int32)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _table(model: bytes) -> WordTable:
    name = hashlib.sha256(model).hexdigest()
    if name not in _TABLES:
        _TABLES[name] = WordTable(model)
    return _TABLES[name]


def _runs(texts: pa.Array, characters: int) -> Iterator[list[str]]:
    """The texts in runs of about so many characters; a longer text is a run of its own."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // characters, prepend=0)).tolist()
    for first, last in zip([0, *cuts], [*cuts, len(texts)]):
        if first < last:
            yield [t or "" for t in texts.slice(first, last - first).to_pylist()]


def encode(spark: SparkSession, text: Column, model_file: str, end: bool = True, characters: int = 3_000_000) -> Column:
    """Piece ids (``array<int>``) of whole texts, as the library gives them, then the end id if ``end``.

    A null text counts as empty.  Texts are encoded in runs of about
    ``characters``, which changes no result.
    """
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table, found, sizes = _table(shared.value), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for run in _runs(texts, characters):
            own, size = table.encode(run)
            if end:
                own, size = np.insert(own, np.cumsum(size), table.pieces.eos_id()), size + 1
            found.append(own)
            sizes.append(size)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(found)))

    return ids(text)


def decode(spark: SparkSession, ids: Column, model_file: str, rows: int = 200) -> Column:
    """The text of piece ids; null ids give null."""
    with open(model_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        table = _table(shared.value)
        return pa.concat_arrays([pa.array([], pa.string()), *(table.decode(ids.slice(at, rows)) for at in range(0, len(ids), rows))])

    return texts(ids)
