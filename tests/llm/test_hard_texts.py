"""Texts that are hard to search or to tell apart; all are made up."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from runwarden.llm import jaccard_join, language_id, passage_dedup, pseudonyms


def test_an_address_with_very_many_parts(spark):
    df = spark.createDataFrame([(1, "x@" + "a." * 200_000), (2, "x@" + "a." * 200_000 + "org")], "doc_id long, text string")
    assert [row.n_replaced for row in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()] == [0, 1]


def test_a_secret_key_is_used_unless_one_is_set(spark):
    assert pseudonyms.session_key(spark) != pseudonyms.session_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "own")
    try:
        assert pseudonyms.session_key(spark) == "own"
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)


def test_different_long_words_stay_different(spark):
    first = "a"
    while len(first) < 4096:  # each half is the other with its letters swapped
        first += first.translate(str.maketrans("ab", "ba"))
    other = first.translate(str.maketrans("ab", "ba"))
    shared = " ".join(f"w{n}" for n in range(12))
    df = spark.createDataFrame([(1, f"{shared} {first}"), (2, f"{shared} {other}"), (3, first), (4, other)], "doc_id long, text string")
    assert passage_dedup.remove_repeats(df).filter("n_removed > 0").count() == 0
    assert {row.component_id for row in jaccard_join.near_copies(df, 3, 90).collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("percent", [40, 55, 80, 90])
def test_links_at_every_threshold(spark, percent):
    rng = random.Random(percent)
    rows, linked = [], []
    for n in range(60):
        size = rng.randint(20, 200)
        words = [f"{n}.{k}" for k in range(size + 4)]
        cut = max(1, round(size * percent / 100) + rng.choice([-1, 0, 1]))  # shingles that the shorter text keeps
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[: cut + 4]))]
        linked.append(100 * min(cut, size) >= percent * size)
    got = {row.doc_id: row.component_id for row in jaccard_join.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), 5, percent).collect()}
    assert [got[2 * n + 1] == 2 * n for n in range(60)] == linked


def test_numbers_are_no_letters():
    judge = language_id.WordCosts(language_id.LanguageSamples({"aa": " word "})).judge
    assert judge("½ ² 12") == (language_id.UNDETERMINED, 0.0) and judge("½ a")[0] == "aa"


def test_shingles_of_all_documents_are_counted(spark):
    # More documents than a few thousand; the phrase is made up and stands in every fiftieth.
    phrase = "all rights to this text are reserved"
    rows = spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", f"concat_ws(' ', id, 'a' || id, 'b' || id, if(id % 50 = 0, '{phrase}', 'c' || id)) AS text")
    counted = jaccard_join.described(rows, 3).localCheckpoint()
    slices = [np.frombuffer(row.counts, np.uint32).sum() for row in counted.filter("slice is not null").collect()]
    assert sum(slices) == counted.agg({"n_shingles": "sum"}).first()[0]
    shingles, _ = jaccard_join.shingle_sets(pa.table({"text": [phrase, "never seen before"]}), 3)
    assert jaccard_join.common_slots(counted)[jaccard_join._slots(shingles)].tolist().count(True) == 5


def test_hashing_a_block_takes_little_memory():
    texts = [" ".join(f"w{document}x{n}" for n in range(150)) for document in range(3_000)]
    table = pa.table({"text": texts})
    alone = [jaccard_join.shingle_sets(table.slice(at, 1), 3)[0] for at in range(0, 3_000, 500)]
    tracemalloc.start()
    try:
        shingles, first = jaccard_join.shingle_sets(table, 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15 * table.nbytes
    assert np.diff(first).tolist() == [148] * 3_000
    assert all((shingles[first[at * 500] : first[at * 500 + 1]] == own).all() for at, own in enumerate(alone))


def test_linking_shuffles_no_text(spark):
    rows = spark.createDataFrame([(n, f"{n} " * 9) for n in range(20)], "doc_id long, text string").localCheckpoint()
    common = np.zeros(1 << 20, bool)
    for step in [jaccard_join.described(rows, 3), jaccard_join.with_sets(rows, 3), jaccard_join.candidates(rows, 3, 90, common, 4)]:
        plan = step._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and not re.search(r"MapInArrow.*(Repartition|Join|FlatMapGroups|Aggregate)", plan, re.S)


def test_copies_link_through_the_first_of_them(spark):
    text = " ".join(f"w{n}" for n in range(40))
    near = text.replace("w0 ", "x ")
    rows = [(5, text), (3, text), (9, near), (1, near), (7, None), (7, text), (None, text), (8, ""), (2, "")]
    got = {(row.doc_id, row.component_id) for row in jaccard_join.near_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert got == {(5, 1), (3, 1), (9, 1), (1, 1), (7, 1), (None, None), (8, 8), (2, 2)}


def test_known_words_take_few_states_and_keep_every_substring():
    words = [f"{stem}{ending}" for stem in ("walk", "talk", "jump", "turn", "play") for ending in ("", "s", "ed", "ing", "er", "ers")]
    automaton = language_id.WordAutomaton(" ".join(["", *words, ""]))
    spaced = [f" {word} " for word in words]
    assert len(automaton.next) < sum(map(len, words)) / 2

    def phrases(text):
        count = 0
        while text:
            longest = max((end for end in range(1, len(text) + 1) if any(text[:end] in word for word in spaced)), default=1)
            count, text = count + 1, text[longest:]
        return count

    for word in [*words, "walkturn", "player", "erlk", "ingjump", "xylophone", "s"]:
        assert automaton.phrases(f" {word} ") == phrases(f" {word} ")
