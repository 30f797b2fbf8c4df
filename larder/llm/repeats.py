"""Periodic runs of words: stretches that repeat one phrase again and again.

A run with period p is a stretch whose words p apart are equal and that no neighbouring word
continues.  Comparing a text with itself shifted by p words, the run is a stretch of matches on one
diagonal.  Runs are found by seed and extension:

* A run of period p that spans ``MIN_REPEATS`` periods matches itself over the remaining words.  For
  the periods from q up to 2q, any such run thus holds a phrase of at least ``k(q)`` words twice, p
  apart.  All phrases of ``k(q)`` words are indexed by a hash.
* That phrase is no shorter than the period, so within a run it returns after exactly one period.
  Only neighbouring occurrences are looked at: there are never more pairs than words, however often
  a phrase occurs, and a multiple of a period is never taken for a period.
* A pair is extended word by word in both directions.  For each lag the furthest word covered so far
  is kept, and pairs below it, which lie in a known run, are passed over.

Texts are read whole.  A null, empty or blank text has no words and no runs, and collapses to an
empty text.  Repeated rows each get their own result, and rows without an id are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import ODD, annotate, mix, powers, split_words, text_buffer

MIN_WORDS, MIN_REPEATS = 6, 4
FIELDS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def least_length(period: int) -> int:
    """Words that a run of this period has at least."""
    return max(MIN_WORDS, MIN_REPEATS * period)


def _agreement(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words agree from places ``a`` and ``b`` on, going up or down, at most ``most``."""
    done, width = 0, 32
    while done < most:
        width = min(2 * width, most - done)
        x, y = a + step * done, b + step * done
        left, right = ((words[x:x + width], words[y:y + width]) if step > 0 else
                       (words[x - width + 1:x + 1][::-1], words[y - width + 1:y + 1][::-1]))
        unequal = np.flatnonzero(left != right)
        if len(unequal):
            return done + int(unequal[0])
        done += width
    return done


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Indexes, in order, of all keys that occur more than once, and of a few others.

    Plain sorting is several times faster than sorting indexes, so the index replaces the lowest
    bits of each key.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64))
    equal = (packed[1:] ^ packed[:-1]) <= low
    found = np.concatenate([equal, [False]]) | np.concatenate([[False], equal])
    return np.sort(packed[found[:len(packed)]] & low).astype(np.int64)


def seeds(total: np.ndarray, owner: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, from ``least`` up to twice as much, at which a long enough phrase returns.

    They are ordered by lag and place; of neighbouring places with one lag only the first is given.
    ``total`` holds running sums of the words' weighted numbers, so that equal phrases have equal
    differences, and ``owner`` the text of each word.
    """
    size = least_length(least) - least
    at = np.flatnonzero(np.arange(len(owner)) + size <= bounds[1:][owner])
    downs = powers(len(total))[1]
    keys = mix((total[at + size] - total[at]) * downs[at] + (owner[at] + 1).astype(np.uint64) * ODD)
    again = _repeated(keys)
    keys, at = keys[again], at[again]
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    lag = np.diff(at)
    near = np.flatnonzero((keys[1:] == keys[:-1]) & (lag >= least) & (lag < 2 * least))
    places, lags = at[near], lag[near]
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    first = np.ones(len(places), bool)
    first[1:] = (lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + 1)
    return places[first], lags[first]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows ``start, period, length`` of all runs, by start and period.

    ``words`` numbers the words of all texts end to end and ``bounds`` is where each text begins,
    with the total at its end; runs never cross a bound.
    """
    runs = []
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    weighted = mix((words + 1).astype(np.uint64) * ODD) * powers(len(words) + 1)[0][:len(words)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
    longest = int(np.diff(bounds).max(initial=0))
    least = 1
    while least_length(least) <= longest:
        covered: dict[int, int] = {}
        for place, lag in zip(*(x.tolist() for x in seeds(total, owner, bounds, least)), strict=True):
            if place < covered.get(lag, 0):
                continue
            text = int(np.searchsorted(bounds, place, side="right")) - 1
            up = _agreement(words, place, place + lag, int(bounds[text + 1]) - place - lag, 1)
            down = _agreement(words, place - 1, place + lag - 1, place - int(bounds[text]), -1)
            covered[lag] = place + up
            if up + down + lag >= least_length(lag):
                runs.append((place - down, lag, up + down + lag))
        least *= 2
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """The runs of each text, and the text without the repeats."""
    raw, offsets = text_buffer(texts)
    spelled, owner = split_words(raw, offsets)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    numbers = spelled.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    start, period, length = find_runs(numbers, bounds).T
    change = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.LargeListArray.from_arrays(ends, spelled.filter(pa.array(kept))),
                               pa.scalar(b" ", pa.large_binary()))

    text = np.searchsorted(bounds, start, side="right") - 1
    items = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[text], length, period)], fields=list(RUN))
    runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), items)
    return {"runs": runs, "collapsed": collapsed.cast(pa.string())}


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` (start, length and period, in words) and ``collapsed``.

    The collapsed text has one space between its words and keeps only the first period of each run.
    """
    return annotate(docs, ["doc_id"], "of", FIELDS, measure).select("doc_id", "of.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
