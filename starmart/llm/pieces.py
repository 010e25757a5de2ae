"""Byte-pair encoding with a SentencePiece model, and decoding.

A text's encoding has one property that makes merging unnecessary: the encoding of
each prefix ends in exactly one piece. An automaton reports every piece that ends at a
position; the one whose left neighbour (the last piece of the prefix before it) would
stay apart from it when both are merged is that prefix's last piece. Following the table
from the end of the text to its start gives the ids.

No piece of a supported model goes on after a word's last letter, so words are encoded on
their own and their ids are kept for the next time they occur.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words and pairs of pieces that a worker keeps before it starts afresh; a matter of speed only.
KEPT_WORDS = 150_000
KEPT_PAIRS = 250_000
#: Texts whose ids are gathered at a time.
ROWS = 500


def read_model(path: str) -> bytes:
    """The model file's content (some hundred kilobytes), to be sent to the executors."""
    with open(path, "rb") as f:
        return f.read()


class PrefixEncoder(dict):
    """Ids of words by the prefix table; as a dict it keeps each word's ids as int32 bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = {i for i in range(len(self.model)) if self.model.is_control(i) or self.model.is_unknown(i)}
        self.byte_ids = [i for i in range(len(self.model)) if self.model.is_byte(i)]
        self.pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        text_ids = [i for i in range(len(self.model)) if i not in special and i not in set(self.byte_ids)]
        self.ids = {self.pieces[i]: i for i in text_ids}
        self.scores = {self.pieces[i]: self.model.get_score(i) for i in text_ids}
        if len(self.byte_ids) != 256:
            raise ValueError("the model must be able to spell unknown characters as bytes")
        if any(c not in self.ids for piece in self.ids for c in piece):
            raise ValueError("the model has pieces with characters that are no pieces")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.words = self.word_pattern()
        self.apart: dict[int, bool] = {}

    def word_pattern(self) -> re.Pattern:
        """Spaces, marks and the letters after them. No piece goes on where a match ends.

        That is before a space, and between a letter and a mark. After the few characters that
        a piece joins with a following mark, the match goes on.
        """
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in pairs):
            raise ValueError("the model has pieces that span several words")
        joined = {a for a, b in pairs if re.match(r"\w", a) and not re.match(r"\w", b)}
        marks = rf"[^\w{SPACE}]"
        more = rf"(?:(?<=[{re.escape(''.join(sorted(joined)))}]){marks}+\w*)*" if joined else ""
        return re.compile(rf"{SPACE}*(?:{marks}*\w+{more}|{marks}+)|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """Merge a short text by the definition: the best-scored neighbours first, ties from the left."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best[0]):
                    best = (score, i)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        key = left * len(self.pieces) + right
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) >= KEPT_PAIRS:
                self.apart.clear()
            pair = [self.pieces[left], self.pieces[right]]
            known = self.apart[key] = self.merged(pair[0] + pair[1]) == pair
        return known

    def word(self, word: str) -> list[int]:
        size = len(word)
        last: list[tuple[int, int] | None] = [None] * (size + 1)
        apart, pieces = self.apart, len(self.pieces)
        for at, match in self.automaton.iter(word):
            at += 1
            if last[at] is None:
                start = at - match[0]
                before = last[start]
                if before is None:  # the piece starts the word or follows a character that is no piece
                    last[at] = match
                else:
                    known = apart.get(before[1] * pieces + match[1])
                    if known or known is None and self.stay_apart(before[1], match[1]):
                        last[at] = match
        ids = []
        while size:
            match = last[size]
            if match is None:
                ids.extend(self.byte_ids[b] for b in reversed(word[size - 1].encode()))
                size -= 1
            else:
                ids.append(match[1])
                size -= match[0]
        ids.reverse()
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = np.array(self.word(word), dtype=np.int32).tobytes()
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words.findall(self.model.normalize(text))))


class Spelling:
    """Text of ids, as the model's library spells them."""

    def __init__(self, model: bytes):
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spelled: list[bytes] = []
        for i in range(len(known)):
            if known.is_control(i):
                self.spelled.append(b"")
            elif known.is_byte(i):
                self.spelled.append(bytes([int(known.id_to_piece(i)[3:5], 16)]))
            elif known.is_unknown(i):
                self.spelled.append(" ⁇ ".encode())
            else:
                self.spelled.append(known.id_to_piece(i).replace(SPACE, " ").encode())
        self.leading = known.normalize("a").startswith(SPACE)
        self.spaced = {i for i in range(len(known)) if known.id_to_piece(i).startswith(SPACE)}

    def text(self, ids: list[int]) -> str:
        spelled = b"".join(map(self.spelled.__getitem__, ids))
        first = next((i for i in ids if self.spelled[i]), None)
        if self.leading and first in self.spaced:
            spelled = spelled[1:]
        return spelled.decode("utf-8", "one_mark_per_byte")


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PrefixEncoder:
    return PrefixEncoder(model)


@lru_cache(maxsize=2)
def _spelling(model: bytes) -> Spelling:
    codecs.register_error("one_mark_per_byte", _one_mark_per_byte)
    return Spelling(model)


def _encoded(texts: pa.Array, model: bytes) -> pa.ListArray:
    encoder = _encoder(model)
    found = [encoder.text(t.as_py()) for t in texts]
    ends = itertools.accumulate((len(x) // 4 for x in found), initial=0)
    offsets = np.fromiter(ends, dtype=np.int32, count=len(found) + 1)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _decoded(lists: pa.ListArray, model: bytes) -> pa.Array:
    spelling = _spelling(model)
    ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
    return pa.array([spelling.text(ids[a:b].tolist()) for a, b in zip([0, *ends], ends)], type=pa.string())


def encode(text: Column, model_file: str) -> Column:
    """Ids of a text column as ``array<int>``, without begin or end ids.

    The ids equal those of the sentencepiece library. NULL and empty texts give an empty
    array; a text of any length is encoded whole. Characters that the model lacks become
    one id for each of their UTF-8 bytes.
    """
    model = read_model(model_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, model_file: str) -> Column:
    """Text of an ``array<int>`` column of ids; NULL gives an empty text.

    Byte ids that form no character become one U+FFFD each. NULL ids are left out.
    """
    model = read_model(model_file)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model)

    return texts(F.coalesce(F.array_compact(ids), F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text of these ids; columns of those names are replaced.

    Only the texts pass through Python. Both results come from one pass, by the rules of
    ``encode`` and ``decode``. Repeated rows are encoded as often as they occur.
    """
    model = read_model(model_file)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                ids = _encoded(texts.slice(at, ROWS), model)
                yield pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["token_ids", "decoded"])

    kept = [docs[c] for c in docs.columns if c not in ("token_ids", "decoded")]
    coded = docs.select(*kept, code(F.coalesce(docs[text], F.lit(""))).alias("_coded"))
    return coded.select(*[c for c in coded.columns if c != "_coded"], "_coded.token_ids", "_coded.decoded")
