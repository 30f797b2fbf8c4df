"""Byte pair encoding and decoding with forced boundaries.

A pair of adjacent bytes that occurs inside no vocabulary token can never be
joined by a merge, so a text may be cut there with certainty.  The encoder
reads these pairs off the vocabulary once, cuts the raw UTF-8 buffer of many
texts at the pairs where the tokenizer's word pattern ends as well, encodes
each *distinct* fragment once and concatenates the ids.  Natural text repeats
its fragments, so few of them need any merging.

Two kinds of tokenizer files are understood: byte-level vocabularies, where a
space belongs to the word after it, and vocabularies with an end-of-word
suffix, which fold case and drop white space.

Null and empty texts give no ids.  The text of a special token stands for
that token, as in the tokenizers library.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from larder.llm.common import binary_array, chunks, documents, text_buffer

# Word pattern of byte-level vocabularies; the tokenizer files leave it to the library.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Stands for the end-of-word suffix while merging; this byte is never part of UTF-8 text.
WORD_END = b"\xff"
# Distinct fragments remembered by one Python worker.
CACHE_ENTRIES = 200_000
# Fragments with characters beyond this one are rare; the library encodes them.
LAST_LATIN = "\u024f"
WHITE = (9, 10, 11, 12, 13, 32)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _values(array: pa.LargeBinaryArray) -> list[bytes]:
    """All values as bytes, several times as fast as ``to_pylist``."""
    ends = np.frombuffer(array.buffers()[1], np.int64)[:len(array) + 1].tolist()
    data = (array.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class Codec:
    """Encodes and decodes whole Arrow columns of text with one tokenizer file."""

    def __init__(self, spec: str):
        self.spec = spec
        config = json.loads(spec)
        model = config["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        to_byte = _byte_of_symbol()
        ranks, self.tokens = {}, dict.fromkeys(self.special.values(), b"")
        inside = np.zeros((256, 256), bool)
        for token, number in model["vocab"].items():
            if token.encode() in self.special:
                continue
            ends = bool(suffix) and token.endswith(suffix)
            raw = bytes(to_byte[c] for c in (token[:-len(suffix)] if ends else token))
            ranks[raw + (WORD_END if ends else b"")] = number
            self.tokens[number] = token.encode() + b" " if suffix else raw
            inside[list(raw[:-1]), list(raw[1:])] = True
        for content, number in self.special.items():
            self.tokens[number] = content + (b" " if suffix else b"")
        self.suffix = suffix
        self.pattern = regex.compile(
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] if suffix else BYTE_LEVEL_PATTERN)
        self.merger = tiktoken.Encoding("merges", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.merge = self.merger._core_bpe.encode_single_piece  # takes bytes, which the suffix needs
        self.cuts = self._cut_table(inside)
        self.cache: dict[bytes, bytes] = {}
        pieces = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.pieces = pa.array(pieces, pa.large_binary())

    @staticmethod
    def _cut_table(inside: np.ndarray) -> np.ndarray:
        """1: cut between these two bytes; 2: cut if the first ends an accented Latin letter.

        A cut needs a pair that no token contains, and a change of kind at which the word
        pattern ends whatever surrounds it: never after white space (runs of it are split by
        what follows) nor after an apostrophe (it may begin a contraction).
        """
        kind = np.full(256, 4, np.uint8)
        for b in range(128):
            c = chr(b)
            kind[b] = 0 if b in WHITE else 1 if c.isalpha() else 2 if c.isdigit() else 3
        table = np.zeros((256, 256), np.uint8)
        for a in range(256):
            for b in range(128):
                if inside[a, b] or kind[a] == kind[b] or kind[a] == 0 or (a == ord("'") and kind[b]):
                    continue
                table[a, b] = 1 if a < 128 else 2 if a < 192 and kind[b] != 1 else 0
        return table.ravel()

    def _boundaries(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        mark = np.zeros(len(raw) + 1, bool)
        if len(raw) > 1:
            found = self.cuts[(raw[:-1].astype(np.uint16) << 8) | raw[1:]]
            mark[1:-1] = found == 1
            at = np.flatnonzero(found == 2)
            at = at[at > 0]
            lead, last = raw[at - 1], raw[at]
            # U+00C0 to U+017F are letters but for the two signs U+00D7 and U+00F7
            letter = (lead >= 0xC3) & (lead <= 0xC5) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
            letter &= ~((lead == 0xC4) & (last == 0xB0))  # in lower case, the dotted I ends with a sign of its own
            mark[at[letter] + 1] = True
        edges = np.zeros(len(raw) + 1, bool)
        edges[offsets] = True
        whole = raw.tobytes()
        for content in self.special:
            at = whole.find(content)
            while at >= 0:
                end = at + len(content)
                if not edges[at + 1:end].any():
                    mark[at + 1:end] = False
                    mark[[at, end]] = True
                at = whole.find(content, end)
        return np.flatnonzero(mark | edges)

    def _encode_fragment(self, fragment: bytes) -> bytes:
        merge = self.merge
        word = fragment.strip()
        if word.isalpha() and (self.suffix or fragment in (word, b" " + word)):
            ids = merge(word.lower() + WORD_END if self.suffix else fragment)  # a lone word of unaccented letters
        elif fragment in self.special:
            ids = [self.special[fragment]]
        elif self.suffix:
            text = fragment.decode()
            if max(text) > LAST_LATIN:
                ids = self.library.encode(text, add_special_tokens=False).ids
            else:
                text = unicodedata.normalize("NFC", text).lower()
                ids = [i for word in self.pattern.findall(text) for i in merge(word.encode() + WORD_END)]
        else:
            ids = self.merger.encode_ordinary(fragment.decode())
        return array("I", ids).tobytes()

    @cached_property
    def library(self) -> Tokenizer:
        """For characters that Python's Unicode tables may know in another version than the library's."""
        return Tokenizer.from_str(self.spec)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets where each text's ids begin."""
        raw, offsets = text_buffer(texts)
        if not len(raw):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = self._boundaries(raw, offsets)
        coded = binary_array(raw, bounds).dictionary_encode()
        distinct = _values(coded.dictionary)
        known = self.cache
        encoded = [known.get(fragment) for fragment in distinct]
        for at, ids in enumerate(encoded):
            if ids is None:
                encoded[at] = known[distinct[at]] = self._encode_fragment(distinct[at])
        if len(known) > CACHE_ENTRIES:  # keep what this text uses, which holds all common words
            self.cache = dict(zip(distinct, encoded, strict=True))
        joined = pa.array(encoded, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1]
        data = joined.buffers()[2]
        ids = np.frombuffer(data, np.uint32, ends[-1] // 4) if data is not None else np.empty(0, np.uint32)
        return ids, ends[np.searchsorted(bounds, offsets)] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Text of each run of ids, in UTF-8; special tokens are kept.

        A vocabulary with a word-end suffix gives its tokens as written, with spaces between.
        """
        joined = self.pieces.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1]
        data = memoryview(joined.buffers()[2] or b"")
        spans = ends[offsets]
        if self.suffix:
            return [bytes(data[a:max(a, b - 1)]) for a, b in zip(spans[:-1], spans[1:], strict=True)]
        return [bytes(data[a:b]).decode("utf-8", "replace").encode()
                for a, b in zip(spans[:-1], spans[1:], strict=True)]


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """One codec per Python worker and tokenizer."""
    return Codec(spec)


def encode_texts(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each document's whole text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, offsets = codec(spec).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))],
                ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, spec: str) -> DataFrame:
    """``doc_id, text``: the text that each document's ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").fill_null([])
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
            texts = [t.decode() for t in codec(spec).decode(flat, offsets.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encode_round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the text decoded from them.

    Digests let large corpora be compared between engines without moving texts.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, offsets = codec(spec).encode(batch.column("text"))
            decoded = codec(spec).decode(ids, offsets)
            raw = memoryview(ids.astype("<u4")).cast("B")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest()
                          for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word vocabulary and decode it again; return digests of both."""
    return encode_round_trip(documents(spark, folder), read_tokenizer("word_bpe_49k.json"))
