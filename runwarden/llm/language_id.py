"""Tell a text's language by how few phrases of known text it can be cut into.

For each language an automaton holds every substring of some labelled words.
A text is cut greedily into the longest phrases that occur there; each phrase costs
as many bits as naming a position in the labelled text takes. The language with the
fewest bits a character wins. Phrases end with their word, so a word's cost is worked
out once however often it comes back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwarden.llm.arrow import with_computed
from runwarden.llm.reuse import kept_for
from runwarden.session import ensure_session_settings
from runwarden.sources.tables import read_table

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


class WordAutomaton:
    """Accepts exactly the substrings of the words of a text, each with a space on either side.

    It is grown word by word as a suffix automaton, in which states that go on alike are then one.
    """

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        for word in text.split():
            last = 0
            for letter in f" {word} ":
                last = self._extended(last, letter)
        self._merge_equal_states()
        del self._link, self._length

    def _extended(self, last: int, letter: str) -> int:
        """The state of what ``last`` stands for with one more letter."""
        link, length, at, state = self._link, self._length, last, None
        if letter not in self.next[last]:
            state = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and letter not in self.next[at]:
                self.next[at][letter] = state
                at = link[at]
            if at < 0:
                return state
        target = self.next[at][letter]
        if length[target] > length[at] + 1:  # split: shorter contexts end here too
            copy = len(self.next)
            self.next.append(dict(self.next[target]))
            link.append(link[target])
            length.append(length[at] + 1)
            while at >= 0 and self.next[at].get(letter) == target:
                self.next[at][letter] = copy
                at = link[at]
            link[target] = copy
            target = copy
        if state is None:
            return target
        link[state] = target
        return state

    def _merge_equal_states(self) -> None:
        number: dict[tuple[tuple[str, int], ...], int] = {}
        merged = [0] * len(self.next)
        # A letter always leads to a state of greater length, so that one is numbered already.
        for state in sorted(range(1, len(self.next)), key=self._length.__getitem__, reverse=True):
            following = tuple(sorted((letter, merged[target]) for letter, target in self.next[state].items()))
            merged[state] = number.setdefault(following, len(number) + 1)
        start = {letter: merged[target] for letter, target in self.next[0].items()}
        self.next = [start, *map(dict, number)]

    def phrases(self, text: str) -> int:
        """Into how many longest matches ``text`` is cut; an unknown letter is one by itself."""
        count, state, start = 0, 0, self.next[0]
        for letter in text:
            following = self.next[state].get(letter)
            if following is None:
                count += state != 0
                following = start.get(letter, 0)
                count += following == 0
            state = following
        return count + (state != 0)


@dataclass(frozen=True)
class LanguageSamples:
    """Labelled words by language; small enough to hand to every task."""

    words: dict[str, str]


def learn(labelled: DataFrame, rows_per_language: int = 200, letters_per_language: int = 120_000) -> LanguageSamples:
    """Gather distinct words of a bounded, evenly spread sample of rows for each language.

    ``labelled`` has doc_id, text and lang. At most ``rows_per_language`` rows of a
    language are read and at most ``letters_per_language`` letters of their words kept.
    Rows whose text or lang is null teach nothing.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("_number", F.row_number().over(order))
              .filter(F.col("_number") <= rows_per_language))
    texts = labelled.join(F.broadcast(chosen.drop("_number").distinct()), ["doc_id", "lang"]).select(
        "lang", "doc_id", F.lower(F.substring("text", 1, letters_per_language)).alias("text"))
    words: dict[str, dict[str, None]] = {}
    for row in sorted(texts.toLocalIterator(), key=lambda row: (row["lang"], row["doc_id"], row["text"])):
        own = words.setdefault(row["lang"], {})
        own.update(dict.fromkeys(_LETTERS.findall(row["text"])))
    samples = {}
    for language, own in words.items():
        kept, letters = [], 0
        for word in own:
            letters += len(word) + 1
            if letters > letters_per_language:
                break
            kept.append(word)
        samples[language] = " ".join(["", *kept, ""])
    return LanguageSamples(samples)


class WordCosts(dict):
    """Bits that each word takes in each language, as rows of a growing table."""

    def __init__(self, samples: LanguageSamples):
        self.languages = sorted(samples.words)
        self.automata = [WordAutomaton(samples.words[name]) for name in self.languages]
        self.bits = np.array([log2(len(samples.words[name]) + 2) for name in self.languages])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.costs = np.zeros((1024, len(self.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        spaced = f" {word} "
        self.costs[row] = [automaton.phrases(spaced) for automaton in self.automata] * self.bits
        self[word] = row
        return row

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and by what share the runner-up takes more bits."""
        words = _LETTERS.findall((text or "").lower())
        if not self.languages or not any(letter.isalpha() for word in words for letter in word):
            return UNDETERMINED, 0.0
        if len(self) > 150_000:
            self.forget()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        totals = self.costs[rows].sum(axis=0)
        best = int(np.argmin(totals))
        if len(totals) == 1:
            return self.languages[best], 1.0
        return self.languages[best], float(1 - totals[best] / np.partition(totals, 1)[1])


def identify(rows: DataFrame, samples: LanguageSamples) -> DataFrame:
    """``rows`` with ``lang_pred`` and ``score`` (0 to 1: how clearly it won).

    Whole texts are judged and only the text counts. A null text or one without any
    letter gives ``und`` and 0, as does every text when nothing was learnt; equal costs
    go to the language first in the alphabet. Other columns are kept.
    """
    ensure_session_settings(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(samples)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        ready, key = kept_for("languages"), hash(tuple(sorted(shared.value.words.items())))
        if key not in ready:
            ready.clear()
            ready[key] = WordCosts(shared.value)
        found = [ready[key].judge(text.as_py()) for text in batch["text"]]
        return [pa.array([name for name, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64())]

    return with_computed(rows, "lang_pred string, score double", predict)


def remainder_is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of documents by id, never learnt from, so accuracy can be measured there."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(documents: DataFrame) -> LanguageSamples:
    return learn(documents.filter(~remainder_is_held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read_table(spark, root, "documents")
    rows = documents.select("doc_id", remainder_is_held_out().alias("held_out"), "text")
    return identify(rows, learn_from_documents(documents)).drop("text")
