"""Token files against the plain tokenizer and a textbook code; all texts are made up."""

from __future__ import annotations

import heapq
import random
import zlib

import numpy as np
import pytest

from runwarden.llm import token_files
from runwarden.llm.packing import default_tokenizer


def test_code_is_as_short_as_can_be():
    rng = random.Random(1)
    for _ in range(40):
        counts = [rng.choice([1, 2, 50, 10_000]) * rng.randint(1, 9) for _ in range(rng.randint(2, 60))]
        heap, total = list(counts), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            joined = heapq.heappop(heap) + heapq.heappop(heap)
            total += joined
            heapq.heappush(heap, joined)
        assert (token_files.code_lengths(np.array(counts), 40) * counts).sum() == total
        short = token_files.code_lengths(np.array(counts), 7)
        assert short.max() <= 7 and (2.0**-short).sum() == 1


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 70_000])
@pytest.mark.parametrize("symbols", [1, 2, 40_000])
def test_round_trip_of_ids(count, symbols):
    rng = np.random.default_rng(count)
    ids = np.minimum(rng.zipf(1.3, count), symbols).astype(np.uint32) * 3
    used = np.arange(1, symbols + 1) * 3
    code = token_files.Code(used, token_files.code_lengths(np.bincount(ids // 3, minlength=symbols + 1)[1:] + 1))
    bits, checkpoints = code.encode(ids)
    assert np.array_equal(code.decode(code.decoder(), bits, checkpoints, count), ids)


def test_files_hold_what_the_tokenizer_says(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", " ", "One, two; it's 3 o'clock!", "ÉTÉ naïve ½ 漢字 ​", "word " * 5000, "x" * 3000]
    texts += [" ".join(rng.choice(["tree", "Tree's", "42", "(no)", "über", "..."]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = [(7 * n % 101, text, n) for n, text in enumerate(texts)] + [(None, "no id", 0), (7, "again", 0), (7, "again", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    token_files.write_token_files(df, default_tokenizer(), f"{tmp_path}/files")
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted((doc_id if doc_id is not None else -1, zlib.crc32(np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for doc_id, text, _ in rows)
    assert sorted((row.doc_id if row.doc_id is not None else -1, zlib.crc32(row.ids)) for row in got) == want
    assert [row.doc_id if row.doc_id is not None else -1 for row in got] == [doc_id for doc_id, _ in want]
    assert [row.start for row in got] == np.cumsum([0, *(row.n_tokens for row in got)])[:-1].tolist()
    assert all(len(row.ids) == 4 * row.n_tokens for row in got)
    token_files.write_token_files(df.limit(0), default_tokenizer(), f"{tmp_path}/empty")
    assert token_files.read_token_files(spark, f"{tmp_path}/empty").count() == 0
