"""Periodic runs against a search of every period at every place; all texts are made up."""

from __future__ import annotations

import random

import pytest

from runwarden.llm import periodic_runs


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(shortest, 2 * period):
                    runs.setdefault((start, end - start), period)  # the smallest comes first
                start = end - period + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [3, 12])
def test_runs_of_random_words(spark, shortest):
    rng = random.Random(shortest)
    texts: list[list[str]] = [[], ["a"] * 40, ["a", "b"] * 6, ["a", "b", "c", "d", "e", "f"] * 2]
    for _ in range(300):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 30))]
        texts.append(words[: rng.randint(1, 9)] * rng.randint(1, 6) + words)
    rows = [(n, rng.choice(" \n\t").join(words), n, "x") for n, words in enumerate(texts)]
    df = spark.createDataFrame([*rows, (-1, None, 0, "x"), rows[1]], "doc_id long, text string, runs int, _text string")
    got = periodic_runs.with_runs(df, shortest).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = texts[row.doc_id] if row.doc_id >= 0 else []
        want = plain_runs(words, shortest)
        assert [tuple(run) for run in row.runs] == want
        dropped = {place for start, length, period in want for place in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for place, word in enumerate(words) if place not in dropped)
    assert periodic_runs.with_runs(df.limit(0)).count() == 0


def test_very_long_text(spark):
    text = " ".join(["before", *[str(n % 5000) for n in range(200_000)], "after"])
    (row,) = periodic_runs.with_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(run) for run in row.runs] == [(1, 200_000, 5000)] and len(row.collapsed.split()) == 5002
