"""Encoding, token files and packing against the tokenizers library and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from larder.llm import bpe, packing, token_files
from larder.session import new_work_dir

ODD = ["", None, "  a  b", "foo  bar   baz", "it's 'tis we'll l'été «x» ÉCOLE.", "\n\n The\n\nThe  \t x",
       "a<|endoftext|>b  <|endoftext|> c", "Σίσυφος ΣΑΣ. İstanbul 12345 3.14", "日本語 テスト 🎉🎉 é x",
       "\x00\x01 a\x1cb", "don't'll''s '$'s", "ß×÷ é÷ ×. à .", "<|startoftext|>x<|endof", "text|>", "x" * 50_000]
DOCS = "doc_id long, text string, ids string, part string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_library(name):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice("ab cdE'.,!é ß\n12$") for _ in range(draw.randrange(60))) for _ in range(2000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    codec = bpe.codec(bpe.read_tokenizer(name))
    ids, offsets = codec.encode(pa.array(texts))
    decoded = codec.decode(ids, offsets)
    for text, a, b, back in zip(texts, offsets[:-1], offsets[1:], decoded, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected, text
        assert back.decode() == library.decode(expected, skip_special_tokens=False)


def test_encode_and_decode_frames(spark):
    spec = bpe.read_tokenizer("byte_bpe_50k.json")
    back = bpe.decode_ids(bpe.encode_texts(docs(spark, ODD), spec), spec)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_token_files(spark):
    spec = bpe.read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(docs(spark, ODD), spec, path)
    found = sorted(tuple(r) for r in token_files.token_file_summary(spark, path).collect())
    start, expected = 0, []
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected
    one = token_files.read_token_files(spark, path).where("doc_id = 3").first()
    assert one.ids == [*library.encode(ODD[3], add_special_tokens=False).ids, 2]


def test_packing_keeps_every_id_once(spark):
    spec = bpe.read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choices(["red", "blue", "green", "sea", "sky"], k=draw.randrange(400)))
                   for _ in range(60)]
    rows = packing.pack_documents(docs(spark, texts), spec, window=256, shard_docs=20).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    used = sum(r.length for r in rows)
    assert len(sequences) <= used / 256 + 8  # a partial sequence per shard at most


def test_packing_puts_related_texts_together():
    """The neighbour that shares the seed's ids comes first."""
    runs = [np.array([1, 2, 3, 4]), np.array([9, 8, 7, 6]), np.array([1, 2, 3, 5])]
    rarity = packing.inverse_frequency(np.bincount(np.concatenate(runs)), len(runs))
    placed = [run for run, _, _, sequence, _ in packing.pack_runs(runs, rarity, window=8) if sequence == 0]
    assert placed == [0, 2]


def related_share(spark, count):
    """Share of pairs packed into one sequence; made-up texts that share twelve names and much common wording."""
    draw, syllables = random.Random(count), [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    common = ["".join(draw.choices(syllables, k=2)) for _ in range(1000)]
    texts = []
    for _ in range(count // 2):
        names = ["".join(draw.choices(syllables, k=5)).title() for _ in range(12)]
        for _ in range(2):
            words = names + draw.choices(common, k=60)
            draw.shuffle(words)
            texts.append(" ".join(words))
    order = draw.sample(range(count), count)
    table = spark.createDataFrame(list(zip(order, texts, strict=True)), "doc_id long, text string")
    places = {}
    for r in packing.pack_documents(table, bpe.read_tokenizer("byte_bpe_50k.json"), window=512).collect():
        places.setdefault(r.doc_id, set()).add(r.sequence_id)
    return sum(bool(places[a] & places[b]) for a, b in zip(order[::2], order[1::2], strict=True)) / (count // 2)


def test_related_texts_meet_in_corpora_of_any_size(spark):
    small, large = related_share(spark, 1000), related_share(spark, 8000)
    assert large > 0.75 * small and large > 0.3, (small, large)


def test_holders_of_token_ids(spark):
    runs = [[1, 1, 5], [5], None, [70, 1]]
    table = spark.createDataFrame([(None if r is None else np.array(r, "<u4").tobytes(),) for r in runs], "ids binary")
    found = packing.holders_of(table)
    assert {i: int(n) for i, n in enumerate(found) if n} == {1: 2, 5: 2, 70: 1}


def test_empty_tables(spark):
    spec = bpe.read_tokenizer("byte_bpe_50k.json")
    none = docs(spark, ["x"]).where("false")
    assert bpe.encode_round_trip(none, spec).count() == 0
    assert packing.pack_documents(none, spec).count() == 0
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(none, spec, path)
    assert token_files.token_file_summary(spark, path).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_kind_of_character(name):
    """Alone, within words and before signs; capitals whose lower case has more characters among them."""
    spec = bpe.read_tokenizer(name)
    codec, library = bpe.Codec(spec), Tokenizer.from_str(spec)
    signs = [chr(c) for c in [*range(0x600), *range(0x600, 0xD800, 41), *range(0xE000, 0x20000, 97)]]
    texts = ["TÜRKİYE EKONOMİSİ.", *[f"{c} aB{c}.cd {c}{c}! E{c}" for c in signs]]
    ids, ends = codec.encode(pa.array(texts))
    for i, expected in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert ids[ends[i]:ends[i + 1]].tolist() == expected.ids, texts[i]
