"""Very large and hostile files, and plans that leave untouched data alone; all contents are made up."""

from __future__ import annotations

import io
import json
import tarfile
import time

import gzip
from pyspark.sql import functions as F

from helpers import key
from runwarden.functions.prefilter import possible_matches, split_by_match
from runwarden.operators import artifacts, discovery
from test_artifacts import RULE_CASES, codes, manifest, raw, result, run_results


def test_a_valid_file_with_one_very_long_string_passes(spark):
    text = "x" * (40 << 20)
    cases = [(manifest(macros={"text": text}), run_results()),
             (manifest(), run_results([result("model.p.m", message=text)])),
             (manifest(), run_results([result(text)])),
             (raw(manifest(macros={"text": text}))[:-1], run_results())]
    assert codes(spark, cases) == [None, None, "ARTIFACT_FIELD_INVALID", "ARTIFACT_JSON_INVALID"]


def test_text_after_the_document_is_rejected(spark):
    document = raw(run_results())
    tails = [b' "end"', b',"end"]', b',{}],"end"]', b"]", b"}", b" \n"]
    assert codes(spark, [(manifest(), document + tail) for tail in tails]) == ["ARTIFACT_JSON_INVALID"] * 5 + [None]


def test_reduced_documents_keep_their_codes(spark):
    def reduced(document) -> bytes:
        text = artifacts.reduce_json(raw(document))
        return b"{" if text is None else text.encode()

    cases = [case for case in RULE_CASES if None not in case[:2]]
    assert codes(spark, [(reduced(m), reduced(r)) for m, r, _ in cases]) == [code for _, _, code in cases]
    assert "password" not in artifacts.reduce_json(raw(run_results()))


def test_prefilter_misses_no_match(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 500).alias("k"))
    keys = spark.range(0, 500, 50).select(F.col("id").alias("k"))
    near, far = split_by_match(rows, keys, ["k"])
    assert near.count() + far.count() == 20_000 and far.join(keys, "k").count() == 0
    assert near.columns == rows.columns and near.count() < 1_000
    assert possible_matches(rows, keys, ["k"]).count() == near.count()
    assert possible_matches(rows, keys.limit(0), ["k"]).count() == 0
    assert split_by_match(rows, keys.limit(0), ["k"])[1].count() == 20_000


def test_bytes_of_other_attempts_are_not_read_into_the_join(spark):
    labels = [("/".join(f"{name}={value}" for name, value in key(n).items())) for n in range(1, 40)]
    files = [(f"/s/{label}", True, 0, None) for label in labels]
    files += [(f"/s/{label}/target/{name}.json", False, 2, b"{}") for label in labels for name in ("manifest", "run_results")]
    df = spark.createDataFrame(files, "path string, is_dir boolean, length long, content binary")
    attempts = discovery.staged_attempts(df, "/s").filter("task_run_id <= 2")
    got = discovery.staged_artifacts(df, attempts).collect()
    assert sorted((row.task_run_id, bytes(row.manifest), bytes(row.run_results)) for row in got) == [(1, b"{}", b"{}"), (2, b"{}", b"{}")]
