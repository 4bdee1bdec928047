"""Corpus operators against brute-force versions on small rows; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from runwarden.llm import (
    decontamination, jaccard_join, language_id, license_scan, packing, passage_dedup, pseudonyms, sharding,
    substring_dedup, vector_dedup)

SCHEMA = "doc_id long, text string, lang string, _block string, order int"
OPERATORS = {
    "near_copies": jaccard_join.near_copies,
    "passages": passage_dedup.remove_repeats,
    "substrings": substring_dedup.remove_repeats,
    "pseudonyms": lambda df: pseudonyms.pseudonymise(df, "key"),
    "licences": lambda df: license_scan.scan(df, license_scan.NOTICES),
    "languages": lambda df: language_id.identify(df, language_id.learn(df)),
    "packing": lambda df: packing.pack(df, packing.default_tokenizer(), capacity=64),
    "leaks": lambda df: decontamination.with_leaks(df, df.withColumnRenamed("doc_id", "item_id")),
    "shards": lambda df: sharding.assign_shards(df.withColumn("size", sharding.stored_size("text")), 3, "size", ["doc_id"]),
}


def corpus(seed: int = 5) -> list[tuple]:
    """Random sentences with copies, near copies, shared passages, nulls and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(400)]
    shared = [rng.choice(words) for _ in range(45)]
    texts: list[str | None] = [None, "", "   ", "one", "two words", "7 7 7", "é" * 300, "ab" * 400]
    for number in range(40):
        own = [rng.choice(words) for _ in range(rng.choice([5, 30, 120]))]
        if number % 4 == 0:
            own[2:2] = shared[rng.randint(0, 5):]
        texts.append(" ".join(own))
        if number % 3 == 0:
            own[rng.randrange(len(own))] = "changed"
            texts += ["\n".join(own), " ".join(own).upper()]
    rows = [(doc_id, text, "x", "b", 1) for doc_id, text in enumerate(texts)]
    return [*rows, (None, texts[20], None, None, None), (3, texts[3], "x", "b", 1), rows[-1]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, documents, name):
    assert OPERATORS[name](documents).count() >= 0
    assert OPERATORS[name](documents.limit(0)).count() == 0


def test_near_copies(documents):
    rows = [(row[0], re.findall(r"[^\x20\x09-\x0d]+", (row[1] or "").lower())) for row in corpus()]
    sets = [(doc_id, {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())) for doc_id, w in rows]
    component = {doc_id: doc_id for doc_id, _ in sets}
    for _ in sets:
        for (a, one), (b, other) in combinations(sets, 2):
            if a is not None and b is not None and one and 100 * len(one & other) >= 80 * len(one | other):
                component[a] = component[b] = min(component[a], component[b])
    got = Counter(map(tuple, jaccard_join.near_copies(documents).collect()))
    assert got == Counter((doc_id, len(own), component[doc_id]) for doc_id, own in sets)
    assert any(a is not None and a != b for a, b in component.items())


def test_passages(documents):
    rows = [(row[0], re.findall(r"[^\x20\x09-\x0d]+", row[1] or "")) for row in corpus()]
    least: dict[tuple, int] = {}
    for doc_id, words in rows:
        for at in range(len(words) - 12) if doc_id is not None else ():
            key = tuple(words[at : at + 13])
            least[key] = min(least.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, words in rows:
        gone = {at + step for at in range(len(words) - 12) for step in range(13)
                if doc_id is not None and least[tuple(words[at : at + 13])] < doc_id}
        want[doc_id, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)] += 1
    got = passage_dedup.remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want


def test_substrings(documents):
    texts = [(row[0], (row[1] or "").encode()) for row in corpus()]
    seen = Counter(text[at : at + 200] for _, text in texts for at in range(len(text) - 199))
    want = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if seen[text[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(byte for byte, cut in zip(text, gone) if not cut)
        want[doc_id, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()] += 1
    got = substring_dedup.remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want


def test_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (np.repeat(centres, 5, axis=0) + rng.normal(size=(150, 16)) * 0.08).tolist()
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)] + [
        (200, vectors[0], 0), (201, [0.0] * 16, 0), (202, None, 0), (203, vectors[0], None), (204, [float("nan")] * 16, 1),
        (205, [None] * 16, 1), (206, [1.0], 1), (None, vectors[0], 0)]
    links, component = Counter(), {row[0]: row[0] for row in rows}
    usable = [(n, np.array(v) / np.linalg.norm(v), label) for n, v, label in rows[:151]]
    for _ in range(6):
        links.clear()
        for (a, one, label), (b, other, same) in combinations(usable, 2):
            if label == same and one @ other >= 0.98:
                links.update([a, b])
                component[a] = component[b] = min(component[a], component[b])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {row.vec_id: (row.n_links, row.component_id) for row in vector_dedup.near_vectors(df).collect()}
    assert got == {n: (links[n], component[n]) for n, _, _ in rows}
    assert sum(links.values()) > 50
    assert vector_dedup.near_vectors(df.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), (F.col("id") % 90 + 1).alias("size"))
    got = sharding.assign_shards(rows, 10, "size", ["doc_id"]).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 5000 and len(sizes) == 10 and sizes.max() - sizes.min() <= 2 * 90
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])
    spans = got.groupby("shard")["doc_id"].agg(["min", "max"]).dropna()
    assert (spans["min"].iloc[1:].to_numpy() > spans["max"].iloc[:-1].to_numpy()).all()


def test_packing_keeps_all_tokens(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    lengths = [len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in corpus()]
    got = packing.pack(documents, packing.default_tokenizer(), capacity=64).toPandas()
    assert got["length"].sum() == sum(lengths)
    assert got["sequence_id"].nunique() <= -(-sum(lengths) // 64) * 1.1 + 1
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() <= 64


def test_pseudonyms(spark):
    # Addresses, numbers and the credential are made up.
    texts = ["mail ann.lee@mail.example.com or 10.1.2.3", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "on 2024-02-29, not 2023-02-29", "call +1 (555) 010-7713", 'token = "0f3a9b2c7d1e5a60"', "plain 12 words", None,
             "again ann.lee@mail.example.com"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(row.text, row.n_replaced) for row in pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()]
    assert [count for _, count in got] == [2, 1, 1, 1, 1, 0, 0, 1]
    assert got[5][0] == texts[5] and got[6][0] is None
    assert "4111 1111 1111 1112" in got[1][0] and "2023-02-29" in got[2][0]
    card = [int(digit) for digit in re.sub(r"\D", "", got[1][0].split(",")[0])]
    assert sum(card[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in card[-2::-2]) and (
        sum(card[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in card[-2::-2])) % 10 == 0
    assert got[0][0].split()[1] == got[7][0].split()[1] != "ann.lee@mail.example.com"


def test_pseudonyms_beside_other_numbers(spark):
    # Card and phone numbers are made up.
    texts = {"4111 1111 1111 1111 12/25": " 12/25", "2025 4111 1111 1111 1111": "2025 ", "4111-1111-1111-1111 123": " 123",
             "555-123-4567 2025": " 2025", "3782 822463 10005 7": " 7", "123-45-6789 20251": " 20251"}
    pairs = ["555-123-4567 555-987-6543", "4111 1111 1111 1111 5500 0000 0000 0004", "4111111111111111 555 123 4567"]
    df = spark.createDataFrame(list(enumerate([*texts, *pairs])), "doc_id long, text string")
    got = pseudonyms.pseudonymise(df, "k").orderBy("doc_id").collect()
    assert [row.n_replaced for row in got] == [1] * len(texts) + [2] * len(pairs)
    for row, (text, rest) in zip(got, texts.items()):
        value = text.replace(rest, "", 1)
        assert rest in row.text and value not in row.text and len(row.text) == len(text)


def test_number_permutation_is_one_to_one(spark):
    moved = spark.range(7 * 11).select(pseudonyms.permute_number(F.col("id"), 7, 11, "k").alias("to"))
    assert sorted(row.to for row in moved.collect()) == list(range(77))


def test_licences(spark):
    filler = "some words that say nothing " * 9
    rows = [(n, f"{filler}{notice.upper()} {filler}") for n, notice in enumerate(license_scan.NOTICES.values())]
    rows += [(100, filler), (101, "The licence to kill is not in this document under any name."), (102, None)]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.NOTICES)
    found = {(row.doc_id, row.license) for row in got.collect()}
    assert found >= set(enumerate(license_scan.NOTICES)) and all(doc_id < 100 for doc_id, _ in found)


def test_key_words_miss_no_notice():
    for notice in license_scan.NOTICES.values():
        words = re.findall(r"\w+", notice.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        without = [pair for pair in pairs if not re.search(license_scan.KEY_WORDS, pair)]
        assert len(set(without)) < license_scan.CONTAINMENT * len(set(pairs)), notice


def test_licence_headers_and_bodies(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your "
           "option) any later version.")
    two = license_scan.TEXTS["BSD-2-Clause"][0]
    texts = {
        gnu.format("General Public", 3): {"GPL-3.0"}, gnu.format("General Public", 2): set(),
        gnu.format("Lesser General Public", 3): {"LGPL-3.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": {"MPL-2.0"},
        "Copyright 2020 A. Writer. " + license_scan.TEXTS["MIT"][0]: {"MIT"},
        "BSD 2-Clause. " + two: {"BSD-2-Clause"}, license_scan.TEXTS["BSD-3-Clause"][0]: {"BSD-3-Clause"},
        license_scan.TEXTS["CC-BY-NC-4.0"][0]: {"CC-BY-NC-4.0"},
    }
    filler = "some words that say nothing " * 9
    df = spark.createDataFrame([(n, f"{filler}{text} {filler}") for n, text in enumerate(texts)], "doc_id long, text string")
    found = {(row.doc_id, row.license) for row in license_scan.scan(df, license_scan.all_notices()).collect()}
    assert found == {(n, name) for n, names in enumerate(texts.values()) for name in names}


def test_licence_with_added_words_at_any_place(spark):
    rows = [(n, "word " * n + "Released under the terms of the MIT License" + " word" * 20) for n in range(10)]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.NOTICES)
    assert {row.doc_id for row in got.filter("license = 'MIT'").collect()} == set(range(10))


def test_key_words_miss_no_header_or_body():
    for notice in (text for own in license_scan.all_notices().values() for text in own):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = {f"{a} {b}" for a, b in zip(words, words[1:])}
        without = {pair for pair in pairs if not re.search(license_scan.KEY_WORDS, pair)}
        assert len(without) < license_scan.CONTAINMENT * len(pairs), notice


def test_leaks_with_edits(spark):
    rng = random.Random(2)
    items = [(n, " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(3, 9))) for _ in range(35))) for n in range(120)]
    edited = []
    for n, text in items:
        letters = list(text)
        for _ in range(len(text) // 20 if n % 2 else 0):
            letters[rng.randrange(len(letters))] = rng.choice("abcdefghijk")
        edited.append((n, f"before it {''.join(letters).upper()}, and after"))
    clean = [(1000 + n, " ".join(rng.choices(" ".join(text for _, text in items).split(), k=60))) for n in range(100)]
    got = decontamination.with_leaks(spark.createDataFrame(edited + clean, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    found = [(row.doc_id, leak.item_id) for row in got.collect() for leak in row.leaks]
    assert all(a == b for a, b in found)
    assert len({a for a, _ in found if a % 2 == 0}) == 60 and len(found) >= 114


@pytest.mark.parametrize("letters", [390, 600])
def test_leaks_with_all_edits_at_the_start(letters):
    rng = random.Random(letters)
    texts = [" ".join("".join(rng.choices("abcdefghijk", k=rng.randint(3, 9))) for _ in range(letters))[:letters].strip()
             for _ in range(50)]
    changed = [" ".join(["xyz"] * (letters // 40)) for _ in texts]
    got = decontamination.Items(list(range(50)), texts).leaks(
        [f"before it {start} {text[len(start) + 1:]} and after" for start, text in zip(changed, texts)])
    assert [[leak["item_id"] for leak in own] for own in got] == [[n] for n in range(50)]


def test_languages_on_held_out_documents(spark, root):
    got = language_id.document_languages(spark, root).filter("held_out").join(
        spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.97 and got["score"].between(0, 1).all()


def test_vectors_of_every_length_are_linked(spark):
    rows = [(n, [1.0, float(n % 3), 0.0, 2.0], 0) for n in range(9)] + [(10, [1.0, 5.0], 0), (11, [1.0, 5.01], 0), (12, [3.0], 0), (13, [4.0], 0)]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {row.vec_id: (row.n_links, row.component_id) for row in got.collect()}
    assert found == {n: (2, n % 3) for n in range(9)} | {10: (1, 10), 11: (1, 10), 12: (1, 12), 13: (1, 12)}
