"""Byte-level byte-pair encoding by a finite-state transducer, and streaming decoding.

The merges of a rank file act on words alone, so a text is split into words first. Within a
word, the encoding of each prefix is unique, and two tokens can stand side by side only if
merging their joint text leaves both. A transducer's state therefore holds the few ways in
which the bytes read so far can go on: the tokens not yet certain, and the bytes of the token
that is still open. A token is emitted as soon as all ways agree on it, which takes no more
bytes than the longest tokens have. States and their moves are worked out when a text first
needs them.

Decoding reads the tokens' bytes piece by piece. A character that is spread over several
tokens waits in an incremental decoder until its last byte is there.
"""

from __future__ import annotations

import base64
import codecs
import itertools
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.kept import Kept

#: What is a word of its own to the byte-level vocabularies: contractions, letters, digits, marks, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and pairs of tokens that a worker keeps before it starts afresh; a matter of speed only.
KEPT_WORDS = 250_000
KEPT_PAIRS = 250_000
#: Bytes of a word after which tokens are emitted as far as they are certain.
AHEAD = 1024
#: Texts that are encoded, and tokens that are decoded, at a time.
ROWS = 500
TOKENS = 4096
START = -1


def read_ranks(path: str) -> bytes:
    """The rank file's content (about a megabyte), to be sent to the executors."""
    with open(path, "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens in base64 with their ranks, one to a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _characters(kind: str) -> str:
    """The characters of a class such as ``\\p{L}`` as ranges, by the tables of the tokenizer's library.

    Python's own tables are of another Unicode version, and would split new letters differently.
    """
    single = {bytes([i]): i for i in range(256)}
    found = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    points = np.array([ord(c) for c in found.decode_bytes(found.encode_ordinary(every)).decode()])
    ends = np.flatnonzero(np.diff(points, append=0x200000) != 1)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(points[starts], points[ends]))


def word_pattern(pattern: str = PATTERN) -> re.Pattern:
    """``pattern`` with its character classes spelled out."""
    for kind in set(re.findall(r"\\p\{\w+\}|\\s", pattern)):
        members = _characters(kind)
        pattern = re.sub(r"\[[^\]]*\]", lambda m: m[0].replace(kind, members), pattern).replace(kind, f"[{members}]")
        if kind == r"\s":
            pattern = pattern.replace(r"\S", f"[^{members}]")
    return re.compile(pattern)


class State(dict):
    """A set of open tokens: the parts of tokens that the last bytes may have begun.

    As a dict it leads from each byte to the next state. ``ended`` has the tokens that may end
    here, as ``(length, id)``.
    """

    def __init__(self, transducer: "Transducer", parts: tuple[bytes, ...]):
        super().__init__()
        self.transducer, self.parts = transducer, parts
        self.ended = [(len(p), transducer.ranks[p]) for p in parts if transducer.halves(p) is not None]

    def __missing__(self, byte: int) -> "State":
        move = self[byte] = self.transducer.move(self.parts, byte)
        return move


class Transducer:
    """Ids of texts by the merges of a vocabulary, and texts of ids."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        self.ranks = parse_ranks(content)
        if any(bytes([i]) not in self.ranks for i in range(256)):
            raise ValueError("the vocabulary must have every single byte")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.begun = {token[:n] for token in self.ranks for n in range(1, len(token) + 1)}
        self.words = word_pattern(pattern)
        self.split: dict[bytes, tuple[bytes, bytes] | tuple[()] | None] = {}
        self.apart = Kept(self.stay_apart, KEPT_PAIRS)
        self.known = Kept(lambda word: np.array(self.word(word.encode()), dtype=np.int32).tobytes(), KEPT_WORDS)
        self.states: dict[tuple[bytes, ...], State] = {}
        self.start = State(self, ())

    def move(self, parts: tuple[bytes, ...], byte: int) -> State:
        end = bytes([byte])
        longer = tuple(p for p in (*(part + end for part in parts), end) if p in self.begun)
        if longer not in self.states:
            self.states[longer] = State(self, longer)
        return self.states[longer]

    def halves(self, token: bytes) -> tuple[bytes, bytes] | tuple[()] | None:
        """The two tokens that a token is merged from; nothing for a byte, None for what merging never gives."""
        if token not in self.split:
            parts = [token[i : i + 1] for i in range(len(token))]
            found = () if len(parts) == 1 else None
            while token in self.ranks and len(parts) > 1:
                known = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
                if not known:
                    break
                at = min(known)[1]
                found = (parts[0], parts[1]) if len(parts) == 2 else None
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.split[token] = found
        return self.split[token]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at a token's left (0) or right (1) end while it is merged, with the rank that ends it."""
        found, until = [(token, len(self.ranks) + 256)], self.ranks[token]
        while halves := self.halves(token):
            until, token = self.ranks[token], halves[side]
            found.append((token, until))
        return found

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens can be neighbours: their edges never merge before either is merged away.

        Of equal merges the left one comes first. Every token can start a word.
        """
        left, right = pair
        return left == START or not any(
            self.ranks.get(a + b, until_a) < until_a and self.ranks[a + b] <= until_b
            for a, until_a in self.edge(self.tokens[left], 1)
            for b, until_b in self.edge(self.tokens[right], 0)
        )

    def word(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word)  # a word that is a token is that token, whatever merging gives
        if whole is not None:
            return [whole]
        ids: list[int] = []
        state, apart = self.start, self.apart
        last = [START]  # the last token of each prefix since the last certain one
        for begin in range(0, len(word), AHEAD):
            for at, byte in enumerate(word[begin : begin + AHEAD], len(last)):
                state = state[byte]
                for length, token in state.ended:
                    if apart[last[at - length], token]:
                        last.append(token)
                        break
            end = len(last) - 1
            if begin + AHEAD < len(word):
                end = self.certain(last, {end, *(end - len(p) for p in state.parts)})
            ids.extend(self.path(last, end))
            last = last[end:]
        return ids

    def certain(self, last: list[int], starts: set[int]) -> int:
        """The end of the tokens that are the same wherever the next token starts."""
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - len(self.tokens[last[latest]]))
        return starts.pop()

    def path(self, last: list[int], at: int) -> list[int]:
        ids = []
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def text(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def spell(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ids, in parts; bytes that form no character become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while part := list(itertools.islice(ids, TOKENS)):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, part)))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _transducer(content: bytes, pattern: str) -> Transducer:
    return Transducer(content, pattern)


def _encoded(texts: pa.Array, transducer: Transducer) -> pa.ListArray:
    found = [transducer.text(t.as_py()) for t in texts]
    offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _decoded(lists: pa.ListArray, transducer: Transducer) -> pa.Array:
    ids, ends = lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
    return pa.array(["".join(transducer.spell(ids[a:b].tolist())) for a, b in zip([0, *ends], ends)], type=pa.string())


def encode(text: Column, ranks_file: str, pattern: str = PATTERN) -> Column:
    """Ids of a text column as ``array<int>``, without special tokens.

    The ids equal those of the tiktoken library for the same ranks and pattern. NULL and empty
    texts give an empty array; a text of any length is encoded whole.
    """
    content = read_ranks(ranks_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _transducer(content, pattern))

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks_file: str) -> Column:
    """Text of an ``array<int>`` column of ids; NULL gives an empty text and NULL ids are left out.

    Bytes that form no character become U+FFFD. An id that the vocabulary lacks is an error.
    """
    content = read_ranks(ranks_file)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return _decoded(lists, _transducer(content, PATTERN))

    return texts(F.coalesce(F.array_compact(ids), F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text of these ids; columns of those names are replaced.

    Only the texts pass through Python, and both results come from one pass, by the rules of
    ``encode`` and ``decode``. Repeated rows are encoded as often as they occur.
    """
    content = read_ranks(ranks_file)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(content, pattern)
        for texts in batches:
            for at in range(0, len(texts), ROWS):
                ids = _encoded(texts.slice(at, ROWS), transducer)
                yield pa.StructArray.from_arrays([ids, _decoded(ids, transducer)], ["token_ids", "decoded"])

    kept = [docs[c] for c in docs.columns if c not in ("token_ids", "decoded")]
    coded = docs.select(*kept, code(F.coalesce(docs[text], F.lit(""))).alias("_coded"))
    return coded.select(*[c for c in coded.columns if c != "_coded"], "_coded.token_ids", "_coded.decoded")
