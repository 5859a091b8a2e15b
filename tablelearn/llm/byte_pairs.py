"""Byte-pair encoding by a compiled automaton.

The merges of a BPE vocabulary are compiled, one after the other, into a
deterministic automaton over tokens whose paths are exactly the token sequences
that merging produces. It starts as one state with an arc to itself for each
single symbol. The gadget for a merge of u and v gives u a new target state,
a copy of the old one without the arc v, and adds an arc uv, beside every arc u,
that ends where v ended. So u can no longer be followed by v, and uv stands for
the two. A word has one path that spells it; the encoder follows the table's
transitions to find it, and decoding emits the arc labels.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm.text import text_chunks
from tablelearn.sources.tables import read_table

#: Words whose codes a task keeps; the table starts anew when it is full.
WORD_MEMORY = 250_000

#: Texts of these characters need no Unicode tables: they are in composed form,
#: and the classes of letters, numbers and white space among them are stated here.
_OTHER = re.compile("[^\x00-įı-ȹȻ-ȽȿɀɁ-ɏ]")
_LETTERS = "a-zªµºß-öø-ÿĀ-ʯ"
_NUMBERS = "0-9²³¹¼-¾"
_BLANKS = "\t-\r \x85\xa0"
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_BLANKS}{_LETTERS}{_NUMBERS}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others for the characters from
    256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a list of merges, with rows filled in as they are used.

    A state is stored as what its gadget changed: the state it copies, the arc
    it lacks and the merge that made it. ``follows`` answers from these whether a
    state has an arc, and remembers the answer as an entry of the transition table.
    """

    def __init__(self, symbols: list[str], merges: list[tuple[str, str]], ids: dict[str, int]) -> None:
        self.ids = ids
        self.target = {ids[s]: 0 for s in symbols}
        self.born = dict.fromkeys(self.target, -1)
        self.halves: dict[int, int] = {}
        self.copied, self.lacks, self.made = [-1], [-1], [-1]
        self.table: dict[tuple[int, int], bool] = {}
        for step, (left, right) in enumerate(merges):
            u, v, uv = ids[left], ids[right], ids[left + right]
            if u not in self.target or v not in self.target or not self.follows(self.target[u], v):
                continue  # the two never meet, so the merge is never made
            self.target[uv], self.born[uv], self.halves[uv] = self.target[v], step, u
            self.copied.append(self.target[u])
            self.lacks.append(v)
            self.made.append(step)
            self.target[u] = len(self.copied) - 1
        self.live = {text: i for text, i in ids.items() if i in self.target}
        self.reach: dict[str, int] = {}  # the longest token that begins with these characters
        for text in self.live:
            self.reach[text[:3]] = max(len(text), self.reach.get(text[:3], 2))

    def follows(self, state: int, token: int) -> bool:
        """Whether the state has an arc for the token."""
        known = self.table.get((state, token))
        if known is not None:
            return known
        at, arc = state, token
        while at:
            if self.born[arc] >= self.made[at]:
                arc = self.halves[arc]  # added later, beside the arc of its left half
            elif self.lacks[at] == arc:
                break
            else:
                at = self.copied[at]
        self.table[state, token] = answer = not at
        return answer

    def encode(self, word: str, end: str) -> list[int]:
        """The labels of the path that spells ``word`` followed by the end mark.

        From each place the longest arc is tried first; where no arc leads on,
        the last one is taken back for a shorter one.
        """
        live, table, target, reach, n = self.live, self.table, self.target, self.reach, len(word)
        path: list[int] = []
        places: list[int] = []
        at = state = 0
        size = n
        while True:
            token = None
            if at + size == n:
                token = live.get(word[at:] + end)
                if token is not None:
                    known = table.get((state, token))
                    if known or known is None and self.follows(state, token):
                        path.append(token)
                        return path
                size -= 1
            size = min(size, reach.get(word[at : at + 3], 2))
            while size > 0:
                token = live.get(word[at : at + size])
                if token is not None:
                    known = table.get((state, token))
                    if known or known is None and self.follows(state, token):
                        break
                size -= 1
            if size > 0:
                path.append(token)
                places.append(at)
                at += size
                size = n - at
                state = target[token]
            elif path:
                path.pop()
                size, at = at - places[-1] - 1, places.pop()
                state = target[path[-1]] if path else 0
            else:
                raise ValueError(f"no path spells {word!r}")


class WordCodec:
    """Encodes and decodes texts with a word-ended BPE vocabulary file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.bytes = byte_characters()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        symbols = [c + e for c in self.bytes for e in ("", self.end)]
        self.automaton = MergeAutomaton(symbols, merges, model["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: struct.pack("<I", i) for text, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.labels = {i: text for text, i in {**model["vocab"], **special}.items()}
        self.steps = Tokenizer.from_str(content)  # its Unicode normalizer and splitter
        self.codes = _Codes(self)

    def _pieces(self, text: str) -> list[str]:
        """The words of a text without special tokens, lower case."""
        if _OTHER.search(text) is None:
            return _PIECE.findall(text.lower())
        pieces = self.steps.pre_tokenizer.pre_tokenize_str(self.steps.normalizer.normalize_str(text))
        back = {c: b for b, c in enumerate(self.bytes)}
        return [bytes(back[c] for c in piece).decode("utf-8") for piece, _ in pieces]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.cut is None or "<|" not in text:
            return b"".join(map(self.codes.__getitem__, self._pieces(text)))
        parts = []
        for part in self.cut.split(text):
            parts.append(self.special[part] if part in self.special else b"".join(map(self.codes.__getitem__, self._pieces(part))))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The labels of the ids, with blanks between them."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class _Codes(dict):
    """Codes of the words met so far; a new word is encoded when it is looked up."""

    def __init__(self, codec: WordCodec) -> None:
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_MEMORY:
            self.clear()
        plain = word.isascii() and word.isprintable()
        symbols = word if plain else "".join(map(self.codec.bytes.__getitem__, word.encode("utf-8")))
        ids = self.codec.automaton.encode(symbols, self.codec.end)
        self[word] = code = struct.pack(f"<{len(ids)}I", *ids)
        return code


_LOADED: dict[str, WordCodec] = {}


def _codec(content: str) -> WordCodec:
    """The codec of a vocabulary, compiled once in each Python process."""
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordCodec(content)
    return _LOADED[key]


def encode_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the content of a tokenizer file. Returns doc_id, ids
    (array; left out without ``with_ids``), n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    text), and the columns ``keep`` of ``docs``. A null text counts as an empty
    one, which has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column("text")
            for begin, end, _, _ in text_chunks(texts):
                codes = [codec.encode(text or "") for text in texts.slice(begin, end - begin).to_pylist()]
                columns = {
                    "doc_id": batch.column("doc_id").slice(begin, end - begin),
                    "n_tokens": pa.array([len(c) // 4 for c in codes], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(c).hexdigest() for c in codes]),
                    "decoded_sha256": pa.array([hashlib.sha256(codec.decode(c).encode("utf-8")).hexdigest() for c in codes]),
                }
                if with_ids:
                    columns["ids"] = pa.array([np.frombuffer(c, dtype="<i4") for c in codes], pa.list_(pa.int32()))
                columns |= {name: batch.column(name).slice(begin, end - begin) for name in keep}
                yield pa.record_batch(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    return rows.mapInArrow(work, schema)


def read_vocabulary(folder: str, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file, read where the job is started."""
    with open(f"{folder.rstrip('/')}/{name}", encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every row of ``documents``.

    ``tokenizer_dir`` is the folder of tokenizer files, by default that which
    the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary, with_ids=False)
