"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Training
collects excerpts of each language into a raw-content zstandard dictionary;
classification encodes every block of a text with each dictionary and picks
the language whose total is smallest.  Blocks are short, so the dictionary
rather than the text's own history decides, and long texts are judged whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import annotate, documents, fold, text_buffer, unused_name

UNDETERMINED = "und"
FOLDS, HELD_OUT = 4, 2
EXCERPT_CHARS = 400
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 2048
# Of learned languages, one text in a hundred or fewer has so narrow a margin; of others, most.
MIN_MARGIN = 0.01
NOT_LETTERS = re.compile(r"[\W\d_]+")
FIELDS = "lang string, score double, margin double, rejected boolean"


def learn_dictionaries(labelled: DataFrame, excerpts: int = 400) -> dict[str, bytes]:
    """A raw-content dictionary per value of ``lang``, from about ``excerpts`` documents each.

    The excerpts are 400 characters from a random place of documents chosen by a hash of their
    id; this bounds what is gathered here.  They fill the dictionary in the order of another hash,
    so which ones fit has nothing to do with where a document stands in the corpus.  Rows without
    text or language are passed over.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, excerpts / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20))
    start = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    rows = (labelled.where(draw < share[F.col("lang")] * (1 << 20))
            .select("lang", "doc_id", F.substring(F.col("text"), start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"))
            .orderBy(F.xxhash64("doc_id", F.lit(3)), "text").collect())
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: _letters("\n".join(texts))[:DICTIONARY_BYTES] for lang, texts in sorted(found.items())}


def _letters(text: str) -> bytes:
    """The text's words in lower case: digits and signs say nothing about the language.

    Empty if the text has no letter; numerals such as one half or Roman four are none.
    """
    words = NOT_LETTERS.sub(" ", text.lower())
    return words.encode() if any(map(str.isalpha, words)) else b""


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        # matches of four bytes let the fragments of words count that tell related languages apart
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=BLOCK_BYTES, dict_size=len(content), strategy=zstandard.STRATEGY_GREEDY,
            min_match=4, search_log=3)
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=parameters)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=parameters))
    return made


def classify(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str], name: str,
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """The ``keep`` columns and a struct ``name``: ``lang``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is how much larger the runner-up's encoding is; ``score`` (0 to 1) grows with it.
    A narrower margin than ``min_margin`` is rejected.  Texts that are null or have no letter, and
    all texts if nothing was learned, are undetermined with score 0, and rejected.
    """
    learned = tuple(dictionaries.items())
    names = [*dictionaries]

    def measure(texts: pa.Array) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "score": [], "margin": [], "rejected": []}
        compressors = _compressors(learned)
        raw, offsets = text_buffer(texts)
        whole, ends = raw.tobytes(), offsets.tolist()
        for a, b in zip(ends, ends[1:], strict=False):
            body = _letters(whole[a:b].decode())
            lang, score, margin = UNDETERMINED, 0.0, 0.0
            if names and body:
                blocks = [body[i:i + BLOCK_BYTES] for i in range(0, len(body), BLOCK_BYTES)]
                sizes = np.array([sum(len(c.compress(x)) for x in blocks) for c in compressors], float)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                margin = float((rest.min() - sizes[best]) / rest.min()) if len(rest) else 1.0
                lang = names[best]
                score = float(1 / np.exp((sizes[best] - sizes) / (0.02 * sizes[best])).sum())
            for key, value in zip(out, (lang, score, margin, lang == UNDETERMINED or margin < min_margin),
                                  strict=True):
                out[key].append(value)
        return out

    return annotate(docs, keep, name, FIELDS, measure)


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, margin, rejected``; three of four folds teach the languages."""
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    dictionaries = learn_dictionaries(docs.where(~held_out))
    return (classify(docs, dictionaries, ["doc_id"], "of")
            .select("doc_id", held_out.alias("held_out"), F.col("of.lang").alias("lang_pred"), "of.score",
                    "of.margin", "of.rejected"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with all their columns."""
    dictionaries = learn_dictionaries(docs.where(fold("doc_id", FOLDS) != HELD_OUT))
    name = unused_name(docs, "language")
    return classify(docs, dictionaries, docs.columns, name).where(~F.col(name)["rejected"]).drop(name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from its text alone."""
    return identify_languages(documents(spark, folder))
