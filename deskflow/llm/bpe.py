"""Byte-pair encoding by longest matches, and decoding by an offset table.

Merging pairs in rank order gives the one token sequence in which every two
neighbours are compatible: merged on their own, they come out as the same two tokens.
So a word is encoded by taking the longest token at each place that is compatible with
the token before it, and stepping back where none is. An Aho-Corasick automaton finds
all tokens in one pass, answers on pairs are kept in a table, and a place that failed
once is never tried again, which keeps the work in proportion to the word.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deskflow.llm.text_chunks import CACHED_LENGTH, IDS, ChunkEncoder, pack
from deskflow.session import ship_package

#: Stands for the end-of-word suffix; byte-level text never holds a line break.
END = "\n"
#: Answers on token pairs, and encoded words, that a Python worker keeps before it starts afresh.
PAIRS = 200_000
WORDS = 200_000
#: Bytes of text and tokens in one batch from Python to Spark. Each worker holds a batch several
#: times over, as rows, columns and message, and keeps that memory for its next task.
BATCH_BYTES = 1 << 20


class BacktrackingEncoder:
    """Encodes chunks of text with the vocabulary, merges and splitting rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self._splitter = Tokenizer.from_str(tokenizer_json)
        self._suffix = model["end_of_word_suffix"] or ""
        self._ids = {self._mark(token): i for token, i in model["vocab"].items()}
        self._ranks = {tuple(map(self._mark, m if isinstance(m, list) else m.split(" "))): i for i, m in enumerate(model["merges"])}
        added = {t.content: i for i, t in self._splitter.get_added_tokens_decoder().items()}
        self._added = added
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        #: How each token that merging can reach is built: rank of its last merge, left part, right part.
        self._built: dict[str, tuple[int, str, str]] = {}
        for (left, right), rank in self._ranks.items():
            if self._reached(left) and self._reached(right) and self._undisturbed(left, right, rank):
                self._built.setdefault(left + right, (rank, left, right))
        self._automaton = ahocorasick.Automaton()
        for token in self._ids:
            if self._reached(token):
                self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}

    def _mark(self, token: str) -> str:
        return token[: -len(self._suffix)] + END if self._suffix and token.endswith(self._suffix) else token

    def _reached(self, token: str) -> bool:
        """Whether merging gives this token: it is a single character, with or without the end mark, or built of such."""
        return len(token) - token.endswith(END) == 1 or token in self._built

    def _undisturbed(self, left: str, right: str, before: int) -> bool:
        """Whether two neighbours come about as they are, with no merge across their border earlier than rank ``before``.

        Goes back in time: of the two parts at the border the one built last is taken
        apart. The pair that then meets at the border must not merge before that part is
        built. Equal pairs merge from left to right.
        """
        while True:
            if self._ranks.get((left, right), before) < before:
                return False
            of_left, of_right = self._built.get(left), self._built.get(right)
            if of_left and (not of_right or of_left[0] > of_right[0]):
                before, left = of_left[0], of_left[2]
            elif of_right:
                before, right = of_right[0] + 1, of_right[1]
            else:
                return True

    def _fits(self, left: str, right: str) -> bool:
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > PAIRS:
                self._compatible.clear()
            known = self._compatible[left, right] = self._undisturbed(left, right, len(self._ranks))
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one byte-level word without its end mark."""
        word += END if self._suffix else ""
        if not word:
            return []
        starting: list[list[str]] = [[] for _ in word]
        for last, (before, token) in self._automaton.iter(word):
            starting[last - before].append(token)
        taken: list[str] = []
        at, failed = 0, set()
        while at < len(word):
            options = starting[at]
            while options:
                token = options.pop()
                if at + len(token) not in failed and (not taken or self._fits(taken[-1], token)):
                    taken.append(token)
                    at += len(token)
                    break
            else:
                if not taken:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                failed.add(at)
                at -= len(taken.pop())
        return [self._ids[token] for token in taken]

    def _word_ids(self, word: str) -> bytes:
        """Packed ids of one byte-level word."""
        ids = self._words.get(word)
        if ids is None:
            ids = pack(self.encode_word(word))
            if len(word) <= CACHED_LENGTH:
                if len(self._words) > WORDS:
                    self._words.clear()
                self._words[word] = ids
        return ids

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of each word of a text without added tokens."""
        for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(self._splitter.normalizer.normalize_str(text)):
            yield self._word_ids(word)

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """Packed ids of each chunk; the strings of added tokens stand for those tokens."""
        joined = " ".join(chunks)
        if joined.split() != chunks or (self._added_pattern and self._added_pattern.search(joined)):
            for chunk in chunks:
                parts = self._added_pattern.split(chunk) if self._added_pattern else [chunk]
                yield b"".join(ids for part in parts if part for ids in (
                    [pack([self._added[part]])] if part in self._added else self._encode_plain(part)))
            return
        text = self._splitter.normalizer.normalize_str(joined)
        ends = [at for at, character in enumerate(text) if character == " "] + [len(text)]
        found: list[list[bytes]] = [[] for _ in chunks]
        at = 0
        for word, (start, _) in self._splitter.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            found[at].append(self._word_ids(word))
        yield from map(b"".join, found)


class OffsetDecoder:
    """Turns ids into text: all token strings in one run of bytes, and where each one starts."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if tokenizer.decoder is not None:
            raise ValueError("only tokenizers without a decoder of their own are supported")
        size = max(tokenizer.get_vocab().values(), default=-1) + 1
        tokens = [((tokenizer.id_to_token(i) or "") + " ").encode() for i in range(size)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)

    def decode(self, packed: bytes) -> str:
        """The tokens of ids packed as IDS, with a space between each two."""
        ids = np.frombuffer(packed, IDS)
        starts = self._starts[ids]
        lengths = self._starts[ids + 1] - starts
        shift = starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(ids) else starts
        return self._bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()[:-1].decode()


_MADE: dict[tuple[type, str], object] = {}


def once_per_worker(kind: type, tokenizer_json: str):
    """One encoder for each Python worker, kept from task to task with all that it has cached."""
    if (kind, tokenizer_json) not in _MADE:
        _MADE.clear()
        _MADE[kind, tokenizer_json] = kind(tokenizer_json)
    return _MADE[kind, tokenizer_json]


class _TextEncoder(ChunkEncoder):
    def __init__(self, tokenizer_json: str):
        super().__init__(BacktrackingEncoder(tokenizer_json).encode_chunks)


def batches(rows: Iterable[tuple[int, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about BATCH_BYTES from (bytes, row) pairs; unused Arrow memory is given back after the last."""
    size, held = 0, []
    for n, row in rows:
        held.append(row)
        size += n
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            size, held = 0, []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    pa.default_memory_pool().release_unused()


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, read by the driver and sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, tokens): every whole text as token ids, packed as little-endian unsigned 32-bit.

    Null text gives no tokens. Repeated rows are encoded one by one, an empty table
    gives no rows, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_worker(_TextEncoder, content.value)

        def rows():
            for table in tables:
                for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
                    packed = encoder.encode(text.as_py())
                    yield len(packed), (doc_id, len(packed) // IDS.itemsize, packed)
        yield from batches(rows(), schema)

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, tokens binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The result of ``encode_documents`` with the decoded text of each document as ``text``."""
    ship_package(encoded.sparkSession)
    content = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("text", pa.string())])

    def decode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = OffsetDecoder(content.value)

        def rows():
            for table in tables:
                for doc_id, n, packed in zip(table["doc_id"].to_pylist(), table["n_tokens"].to_pylist(), table["tokens"]):
                    text = decoder.decode(packed.as_py())
                    yield len(text) + 4 * n, (doc_id, n, packed.as_py(), text)
        yield from batches(rows(), schema)

    return (encoded.select("doc_id", "n_tokens", "tokens")
            .mapInArrow(decode, "doc_id bigint, n_tokens bigint, tokens binary, text string"))


def round_trip_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """What ``encode_documents`` and then ``decode_documents`` give, in one step, so that tokens cross to Python and back once."""
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("text", pa.string())])

    def convert(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = once_per_worker(_TextEncoder, content.value), OffsetDecoder(content.value)

        def rows():
            for table in tables:
                for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"]):
                    packed = encoder.encode(text.as_py())
                    decoded = decoder.decode(packed)
                    yield len(decoded) + len(packed), (doc_id, len(packed) // IDS.itemsize, packed, decoded)
        yield from batches(rows(), schema)

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "text")
            .mapInArrow(convert, "doc_id bigint, n_tokens bigint, tokens binary, text string"))
