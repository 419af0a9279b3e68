"""Periodic runs against a search that tries every period."""

import random

import pytest

from litscope.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """(start, length, period) of all runs, by start and period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rng):
    """A made-up text of stretches that repeat, cut off anywhere, with other words between them."""
    words, kinds = [], rng.choice([1, 2, 3, 50])
    for _ in range(rng.randint(0, 6)):
        period = rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 64, 65, 130, 200])
        base = [f"w{rng.randrange(kinds)}" for _ in range(period)]
        words += [base[i % period] for i in range(rng.randint(1, 5 * period))]
        words += [f"w{rng.randrange(50)}" for _ in range(rng.choice([0, 0, 30]))]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [*(looping(rng) for _ in range(120)), None, "", " \n ", "one", "a " * 23, "a " * 24, "A a " * 30, "é é " * 40, "x " * 40_000,
            "b c d " * 7 + "b c", "b c d " * 8]


def test_runs_equal_plain_search(spark, texts):
    rows = [(i, text, "taken", i) for i, text in enumerate(texts)] + [(3, texts[3], "taken", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string, period long").repartition(3)
    got = collapse_runs(docs).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    for row in got:
        words = (row["text"] or "").encode().split()
        expected = [(0, len(words), 1)] if len(words) > 10_000 else plain_runs(words)
        assert [tuple(run) for run in row["runs"]] == expected, row["doc_id"]
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        best = min(expected, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert (row["strongest"] and tuple(row["strongest"])) == best


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string, lang string")).columns == ["text", "lang", "runs", "strongest", "collapsed"]
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
