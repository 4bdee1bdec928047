"""Leaks found by random walks, held against plain edit distance between every item and text."""

import random

import pytest

from runwarden.llm.decontamination import MAX_EDITS, Items, plain


def fewest_edits(item: str, text: str) -> int:
    """Edit distance between ``item`` and the closest part of ``text``, row by row."""
    row = [0] * (len(text) + 1)
    for at, letter in enumerate(item, 1):
        before, row = row, [at]
        for place, other in enumerate(text, 1):
            row.append(min(before[place] + 1, row[-1] + 1, before[place - 1] + (letter != other)))
    return min(row)


def sentence(rng: random.Random, words: int, letters: str = "abcdefghijk") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))


def edited(rng: random.Random, text: str, edits: int, reach: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(min(reach, len(letters)))
        letters[at : at + 1] = rng.choice([[], ["z"], [letters[at], "y"]])
    return "".join(letters)


@pytest.mark.parametrize("clustered", [False, True])
def test_nine_in_ten_edited_copies_are_found(clustered):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(20, 60)) for _ in range(40)]
    documents = []
    for text in texts * 2:
        edits = int(MAX_EDITS * len(text)) - 1
        documents.append(f"{sentence(rng, 9)} {edited(rng, text, edits, edits + 5 if clustered else len(text))}. And more")
    documents += [sentence(rng, 70) for _ in range(20)]
    found = {(number, leak["item_id"]): leak["edits"]
             for number, own in enumerate(Items(list(range(40)), texts).leaks(documents)) for leak in own}
    expected = {}
    for number, document in enumerate(documents):
        item = number % 40
        edits = fewest_edits(texts[item], plain(document))
        if edits <= int(MAX_EDITS * len(texts[item])):
            expected[number, item] = edits
    assert len(expected) >= 75 and set(found) <= set(expected)
    assert len(found) >= 0.9 * len(expected)
    assert all(expected[pair] <= edits for pair, edits in found.items())


def test_exact_copies_of_any_length_are_found_at_their_word():
    rng = random.Random(1)
    texts = ["a b c", "is it so", "one two three", "ёлка стоит в лесу", *(sentence(rng, n, "abcdeéж") for n in range(4, 200, 7))]
    documents = [f"First, some words: {text.upper()}!" for text in texts]
    got = Items(list(range(len(texts))), texts).leaks([None, "", *documents, "this it so", "one two threes"])
    assert got[:2] == [[], []] and got[-2:] == [[], []]
    assert got[2:-2] == [[{"item_id": n, "edits": 0, "first_word": 3}] for n in range(len(texts))]
