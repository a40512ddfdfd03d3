"""Byte-level BPE encoding and decoding, with shared prefixes encoded once.

Texts are split into words by array operations on their code points. Of all the
words of a slice, only the distinct ones are encoded: sorted, they are walked like
a trie in depth-first order. For each prefix the walk keeps one state, the last
token of the prefix's encoding; the encodings of all longer words follow from it.
A token may follow the last token before it only if BPE, given both together,
would keep them apart, and exactly one last token of a prefix passes that test.

The vocabulary is a `tokenizers` JSON file of a byte-level BPE model. It is read
once and sent to the tasks. Its size does not depend on the texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from segmint.llm.storage import extended
from segmint.llm.words import mix, power_tables
from segmint.sources.tables import read_table

SLICE_CHARS = 1 << 19
CACHED_WORDS = 400_000
LETTER, NUMBER, OTHER, SPACE, SPECIAL = range(1, 6)
WHITE_SPACE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # a word of their own after an apostrophe


def _byte_names() -> dict[str, int]:
    """Vocabulary files write a byte as itself if it is printable, else as the next code point from 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for c in range(sys.maxunicode + 1):
        group = unicodedata.category(chr(c))[0]
        if group in "LN":
            kinds[c] = LETTER if group == "L" else NUMBER
    kinds[list(WHITE_SPACE)] = SPACE
    return kinds


class Encoder:
    """The encodings of words for one vocabulary, with those of recent words at hand."""

    def __init__(self, source: bytes):
        file = json.loads(source)
        names = _byte_names()
        plain = lambda token: bytes(names[c] for c in token)
        vocabulary = {plain(t): i for t, i in file["model"]["vocab"].items() if all(c in names for c in t)}
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.unknown = max([*vocabulary.values(), *self.specials.values()]) + 1
        # Tokens are numbered in the order in which merges make them: bytes first.
        self.halves: list[tuple[int, int]] = []
        self.ids: list[int] = []
        number: dict[bytes, int] = {}
        for b in range(256):
            number[bytes([b])] = b
            self.halves.append((b, b))
            self.ids.append(vocabulary[bytes([b])])
        self.merged: dict[tuple[int, int], int] = {}
        for merge in file["model"]["merges"]:
            left, right = (plain(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            if left + right not in number:
                number[left + right] = len(self.ids)
                self.ids.append(vocabulary[left + right])
                self.halves.append((number[left], number[right]))
            self.merged.setdefault((number[left], number[right]), number[left + right])
        self.endings: dict[bytes, int] = {}  # every ending of a token; -1 where it is no token itself
        for token in number:
            for i in range(len(token)):
                self.endings.setdefault(token[i:], -1)
        self.endings |= number
        self.lengths = [len(t) for t in number]
        self.apart: dict[tuple[int, int], bool] = {}
        table = [b""] * self.unknown
        for token, i in vocabulary.items():
            table[i] = token
        for token, i in self.specials.items():
            table[i] = token.encode()
        self.table = pa.array(table, pa.binary())
        self.kinds = _kinds()
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.flat, self.starts = np.zeros(0, np.int32), [0]

    def keeps_apart(self, left: int, right: int) -> bool:
        """Whether BPE over the text of both tokens gives just these two.

        Undo merges on either side of the border, latest first. If a pair that
        then touches at the border merges earlier than the one undone, BPE had joined it.
        """
        a, b, limit, free = left, right, len(self.ids), True
        while True:
            if self.merged.get((a, b), limit) < limit:
                free = False
                break
            if a < 256 and b < 256:
                break
            if a > b:
                limit, a = a, self.halves[a][1]
            else:
                limit, b = b + 1, self.halves[b][0]
        self.apart[left, right] = free
        return free

    def encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each word; sorted words share the work on common prefixes."""
        last: list[int] = []
        endings, lengths, known, ids = self.endings, self.lengths, self.apart.get, self.ids
        for word, shared in zip(words, shared_prefixes(words), strict=True):
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start:
                    token = endings[word[start:end]]
                    if token >= 0:
                        before = last[start - 1]
                        free = known((before, token))
                        if free or free is None and self.keeps_apart(before, token):
                            break
                    start -= 1
                last.append(token if start else endings[word[:end]])
            out, end = [], len(word)
            while end:
                token = last[end - 1]
                out.append(ids[token])
                end -= lengths[token]
            out.reverse()
            yield out

    def _word_starts(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """First code point of every word, and the ids of special tokens by their start."""
        kinds = self.kinds[points]
        special: dict[int, int] = {}
        fresh = np.zeros(len(points) + 1, bool)
        fresh[bounds] = True  # words end where texts end
        for token, number in self.specials.items():
            codes = np.array([ord(c) for c in token], np.uint32)
            at = np.flatnonzero(points == codes[0])
            for i, c in enumerate(codes):
                at = at[at + len(codes) <= len(points)]
                at = at[points[at + i] == c]
            free = 0
            for a in at:
                if a >= free and np.searchsorted(bounds, a, "right") == np.searchsorted(bounds, a + len(codes) - 1, "right"):
                    special[int(a)], free = number, a + len(codes)
                    kinds[a:free] = SPECIAL
                    fresh[[a, free]] = True
        edge = fresh.copy()  # where the splitting rules start anew
        fresh[1:-1] |= kinds[1:] != kinds[:-1]
        starts = np.flatnonzero(fresh[:-1])
        ends = np.append(starts[1:], len(points))
        kind = kinds[starts]
        # White space before a word in the same text: its last character is a word of
        # its own, and a plain blank goes with the word that follows.
        gap = (kind == SPACE) & (ends < len(points)) & ~edge[ends]
        fresh[ends[gap] - 1] = True
        blank = gap & (points[ends - 1] == 32)
        fresh[ends[blank]] = False
        # An apostrophe at the start of a word takes a short ending with it.
        lone = np.flatnonzero((kind == OTHER) & (ends - starts == 1) & (points[starts] == 39) & fresh[starts] & ~edge[ends])
        for i in lone:
            a = starts[i]
            if i + 1 < len(starts) and kind[i + 1] == LETTER:
                letters = "".join(map(chr, points[a + 1:min(ends[i + 1], a + 3)]))
                taken = next((e for e in ENDINGS if letters.startswith(e)), None)
                if taken:
                    fresh[a + 1] = False
                    if a + 1 + len(taken) < ends[i + 1]:
                        fresh[a + 1 + len(taken)] = True
        return np.flatnonzero(fresh[:-1]), special

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, and where each text's ids begin (with the end of the last)."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        if not len(points):
            return np.zeros(0, np.int32), bounds
        starts, special = self._word_starts(points, bounds)
        ends = np.append(starts[1:], len(points))
        hashes = word_hashes(points, starts, ends)
        for a, number in special.items():
            hashes[np.searchsorted(starts, a)] = number  # no hash is that small
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.places) > CACHED_WORDS:
            self.forget()
        keys = distinct.tolist()
        new = [i for i, h in enumerate(keys) if h not in self.places]
        at = first[new]
        spans = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
        words = sorted(zip((joined[a:b].encode() for a, b in spans), (keys[i] for i in new), strict=True))
        numbers = set(special.values())
        words = [w for w in words if w[1] not in numbers]
        found = [*zip((h for _, h in words), self.encode_words([w for w, _ in words]), strict=True),
                 *((n, [n]) for n in numbers if n not in self.places)]
        size, flat = self.starts[-1], []
        for h, ids in found:
            self.places[h] = len(self.starts) - 1
            flat += ids
            self.starts.append(size + len(flat))
        self.flat = np.append(self.flat, np.array(flat, np.int32))
        begins = np.array(self.starts, np.int64)
        place = np.array([self.places[h] for h in keys], np.int64)[which]
        counts = begins[place + 1] - begins[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.flat[np.repeat(begins[place] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are no UTF-8 become U+FFFD. Unknown ids have no text."""
        ids = ids[(ok := (ids >= 0) & (ids < self.unknown))] if len(ids) else ids
        bounds = np.concatenate([[0], np.cumsum(ok)])[bounds] if len(bounds) and bounds[-1] else bounds
        tokens = self.table.take(pa.array(ids, pa.int32()))
        at = np.frombuffer(tokens.buffers()[1], np.int32)[:len(ids) + 1][bounds] if len(ids) else bounds
        data = (tokens.buffers()[2] or b"") if len(ids) else b""
        data = memoryview(data)
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def shared_prefixes(words: list[bytes], most: int = 24) -> list[int]:
    """Length of the prefix that each word shares with the word before it, as far as `most`."""
    if not words:
        return []
    table = np.array([w[:most] for w in words], f"S{most}").view(np.uint8).reshape(len(words), most)
    differs = np.ones((len(words), most + 1), bool)
    differs[1:, :most] = (table[1:] != table[:-1]) | (table[1:] == 0) | (table[:-1] == 0)
    differs[0] = True
    return differs.argmax(1).tolist()


def word_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes, none below 2**32, of the runs of code points from starts to ends."""
    up, down = power_tables(len(points) + 1)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]) | np.uint64(2**40)


_encoders: dict[str, Encoder] = {}


def encoder(source: bytes) -> Encoder:
    """The encoder for a vocabulary file's content, made once in each Python process."""
    key = hashlib.sha256(source).hexdigest()
    if key not in _encoders:
        _encoders[key] = Encoder(source)
    return _encoders[key]


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with about `size` characters of text each; NULL texts are empty."""
    texts, first, held = batch[column].to_pylist(), 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size or i + 1 == len(texts):
            yield batch.slice(first, i + 1 - first), [t or "" for t in texts[first:i + 1]]
            first, held = i + 1, 0


def encode_texts(texts: DataFrame, column: str = "text", vocabulary: str | None = None, output: str = "ids") -> DataFrame:
    """Add the token ids of a text column as array<int>; a NULL or empty text has none."""
    source = read_vocabulary(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in text_slices(batch, column):
                ids, bounds = encoder(source).encode(values)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, output])

    kept = texts.drop(output)
    return kept.mapInArrow(encode, extended(kept, **{output: "array<int>"}))


def decode_ids(rows: DataFrame, column: str = "ids", vocabulary: str | None = None, output: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids; NULL ids give an empty text."""
    source = read_vocabulary(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[column]
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))])
            texts = encoder(source).decode(np.asarray(lists.flatten()), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, output])

    kept = rows.drop(output)
    return kept.mapInArrow(decode, extended(kept, **{output: "string"}))


ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode each document in one pass and keep only digests of both results."""
    source = read_vocabulary(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(source)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids, bounds = coder.encode(texts)
                decoded = coder.decode(ids, bounds)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pc.cast(pa.array(ids, pa.int32()), pa.string()))
                listed = pc.binary_join(lists, ",").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds), pa.int64()),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed]),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])],
                    [f.split()[0] for f in ROUND_TRIP.split(", ")])

    return rows.select("doc_id", "text").mapInArrow(digest, ROUND_TRIP)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    return token_digests(read_table(spark, data_dir, "documents"))
