"""Byte-level BPE as a transducer that reads bytes and emits token ids.

Merge rules say nothing about reading order, yet their result can be built
from left to right: the last token of each prefix's encoding is the one token
whose pairing with the token before it the merges leave alone. A state of the
transducer therefore holds only the bytes since the last boundary that every
continuation shares, with the token before it. Tokens left of that boundary
are emitted at once, so lookahead is bounded by the longest token. States and
transitions are determinised when a text first needs them and then reused.

Defined cases: a NULL text counts as empty and gives no ids; texts of any
length are read piece by piece; characters outside the vocabulary fall back
to their bytes, so decoding always restores the text.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.runtime import ship_package

#: The published pattern that splits a text into the stretches to encode.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class _State:
    """Bytes since the last certain boundary. For each end of a prefix within
    them, ``last`` has the last token of that prefix's encoding and ``back``
    where it begins; ``live`` are the ends that some token can continue from."""

    __slots__ = ("tail", "last", "back", "live", "next")

    def __init__(self, tail: bytes, last: list[int], back: list[int], live: list[int]):
        self.tail, self.last, self.back, self.live = tail, last, back, live
        self.next: dict[int, tuple[tuple[int, ...], _State]] = {}

    def path(self, end: int) -> tuple[int, ...]:
        ids = []
        while end:
            ids.append(self.last[end])
            end = self.back[end]
        return tuple(ids[::-1])


class Encoder:
    """Encodes text by the ranks of a vocabulary.

    ``words`` and ``states`` bound what is remembered. Words that were not
    met again while half of ``words`` others were are forgotten; beyond
    ``states`` the transitions are dropped and built anew.
    """

    def __init__(self, ranks: dict[bytes, int], words: int = 1_000_000, states: int = 500_000):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        self.split = regex.compile(SPLIT)
        self.max_words, self.max_states = words, states
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.states: dict[tuple[int, bytes], _State] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self._forget()

    def _forget(self) -> None:
        for state in self.states.values():
            state.next.clear()  # states refer to each other in circles, which would keep them in memory
        self.stable: dict[tuple[int, int], bool] = {}
        self.states = {}
        self.start = self.states[-1, b""] = _State(b"", [-1], [0], [0])

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge joins into ``token``; more if no merges lead to it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.ranks]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the token's first (0) or last (-1) byte while merges
        build it, each with the rank of the merge that takes it in. Empty for
        a token that no merges lead to."""
        edge = self.edges.get((token, side))
        if edge is None:
            part, edge = self.tokens[token], [(self.tokens[token], float("inf"))]
            while len(part) > 1:
                halves = self._halves(part)
                if len(halves) != 2:
                    edge = []
                    break
                edge.append((halves[side], self.ranks[part]))
                part = halves[side]
            edge = self.edges[token, side] = edge[::-1]
        return edge

    def _stays(self, before: int, token: int) -> bool:
        """Whether no merge joins parts of two neighbouring tokens."""
        right = self._edge(token, 0)
        if before < 0 or not right:
            return bool(right)
        left = self._edge(before, -1)
        i = j = 0
        while i < len(left) and j < len(right):
            (a, a_until), (b, b_until) = left[i], right[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_until and across <= b_until:
                return False
            if a_until == b_until == float("inf"):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1
        return True

    def _step(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        """The transition of a state by a byte: the tokens that are now
        certain, and the next state."""
        tail, last, live = state.tail + bytes((byte,)), state.last, []
        end, begin, token = len(tail), -1, -1
        ranks, prefixes, stable = self.ranks, self.prefixes, self.stable
        for j in state.live:
            part = tail[j:]
            if part in prefixes:
                live.append(j)
            if begin < 0 and (t := ranks.get(part)) is not None:
                pair = (last[j], t)
                stays = stable.get(pair)
                if stays is None:
                    stays = stable[pair] = self._stays(*pair)
                if stays:
                    begin, token = j, t
        last, back = [*last, token], [*state.back, begin]
        meet = end  # where the encodings of all live ends agree for the last time
        for j in live:
            while j != meet:
                if j > meet:
                    j = back[j]
                else:
                    meet = back[meet]
        live.append(end)
        key = (last[meet], tail[meet:])
        after = self.states.get(key)
        grown = _State(tail, last, back, live)
        if after is None:
            after = grown
            if meet:
                after = _State(key[1], last[meet:], [max(0, b - meet) for b in back[meet:]], [j - meet for j in live])
            self.states[key] = after
        step = state.next[byte] = (grown.path(meet) if meet else (), after)
        return step

    def _stretch(self, data: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        state, out = self.start, []
        for byte in data:
            emitted, state = state.next.get(byte) or self._step(state, byte)
            if emitted:
                out += emitted
        return (*out, *state.path(len(state.tail)))

    def _word(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._new_word(word)
        if len(word) < 64:
            if 2 * len(self.words) >= self.max_words:
                self.older, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def _new_word(self, word: str) -> bytes:
        stretches = self.split.findall(word)
        if len(self.states) >= self.max_states or len(self.stable) >= 4 * self.max_states:
            self._forget()
        if len(stretches) == 1:
            return array("i", self._stretch(word.encode())).tobytes()
        return b"".join([self.words.get(s) or self._word(s) for s in stretches])

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        # A space before anything but white space always starts a new stretch.
        first, *more = re.split(r" (?=\S)", text)
        known, word = self.words.get, self._word
        out = [word(first)]
        for w in more:
            w = " " + w
            ids = known(w)
            out.append(word(w) if ids is None else ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int], chunk: int = 1 << 16) -> Iterator[str]:
        """The text of ``ids`` in pieces; a character whose bytes lie in two
        pieces is held back until it is complete."""
        ids = np.asarray(ids)
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for i in range(0, len(ids), chunk):
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids[i : i + chunk].tolist())))
        yield machine.decode(b"", final=True)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a Base64 token and its rank per line."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}


_encoders: dict[tuple[str, int, int], Encoder] = {}


def shared_encoder(content: bytes, words: int = 1_000_000, states: int = 500_000) -> Encoder:
    """The worker's own encoder for a vocabulary, kept between tasks."""
    key = (hashlib.sha256(content).hexdigest(), words, states)
    if key not in _encoders:
        # States are many small objects that stay; searching them for garbage takes a third of the time.
        gc.set_threshold(2_000_000)
        _encoders[key] = Encoder(parse_ranks(content), words, states)
    return _encoders[key]


_libraries: dict[str, tiktoken.Encoding] = {}


def library_encoder(content: bytes) -> tiktoken.Encoding:
    """The tiktoken library's encoder for the same vocabulary, for jobs that
    only need ids fast; its ids are the same."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _libraries:
        _libraries[key] = tiktoken.Encoding(key, pat_str=SPLIT, mergeable_ranks=parse_ranks(content), special_tokens={})
    return _libraries[key]


def vocabulary_bytes(path: str | None = None) -> bytes:
    """A vocabulary file's content; by default the one of many languages in
    the folder that TOKENIZER_DIR names. The driver reads it and sends it along."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, vocabulary: str | None = None, words: int = 300_000, states: int = 100_000
) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids.

    ``words`` and ``states`` bound what each worker remembers, here about
    200 MB, so that it fits beside what earlier steps of a job left in memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value, words, states)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the number of the text's token ids."""
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(content.value)
        for batch in batches:
            lengths = [len(encoder.encode_ordinary(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode each text and decode the ids again: the number of ids, the
    SHA-256 of the ids as decimals with commas, and that of the decoded text."""
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(vocabulary_bytes(vocabulary))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        decimal = [str(i) for i in range(len(encoder.tokens))]
        for batch in batches:
            counts, digests, decoded = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                whole = hashlib.sha256()
                for piece in encoder.decode(ids):
                    whole.update(piece.encode())
                decoded.append(whole.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        check, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def byte_bpe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoding and decoding of the whole documents table."""
    return round_trip(spark.read.parquet(f"{source_dir}/documents.parquet"))
