"""Periodic runs against a plain search over all periods, on made-up texts."""

import hashlib
import random
import re

from larder.llm import repeats


def plain_runs(words):
    """Every maximal stretch per period, smallest periods first, without those of a multiple."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                part = words[start:start + length]
                if not any(all(a == b for a, b in zip(part, part[q:])) for q in range(1, period)):
                    found[start, period] = length
            start = max(end, start + 1)
    return [(s, n, p) for (s, p), n in sorted(found.items())]


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "ha " * 6, "ha " * 5, "a b " * 3, "a\x0bb c " * 5, "é " * 100_000]
    for size in (1, 2, 3, 5, 9):
        for _ in range(60):
            words = draw.choices("abcdefghi"[:size], k=draw.randrange(1, 90))
            at, period = draw.randrange(len(words)), draw.randrange(1, 12)
            phrase = words[at:at + period]
            texts.append("  ".join(words[:at] + phrase * draw.randrange(1, 9) + words[at:]))
    # each phrase of five words occurs twice within this period
    texts.append(" ".join([*"abcdeabcdef", *"abcdeabcdeg"] * 5))
    return texts + texts[-3:]


def test_runs_equal_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in repeats.periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in repeats.run_report(docs).collect()}
    assert len(found) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed == collapse(words, runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        row = report[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def test_no_documents(spark):
    assert repeats.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
