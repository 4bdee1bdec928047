"""Artifact validation and flattening, one case per rule, plus a brute-force cross-check.

The artifact documents below are made up for the tests; the "canary" values
stand in for secrets that must never reach a fact table.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import key
from runwarden.operators import artifacts
from runwarden.plans.settings import MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA
from runwarden.schemas import KEY

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
SECRET = "canary-secret-test"


def manifest(nodes=None, schema=MANIFEST_SCHEMA, invocation="inv-1", adapter="spark", **extra):
    doc = {"metadata": {"dbt_schema_version": schema, "invocation_id": invocation,
                        "adapter_type": adapter, "env": {"TOKEN": SECRET}},
           "nodes": nodes if nodes is not None else {
               "seed.p.s": {"name": "s", "resource_type": "seed"},
               "model.p.m": {"name": "m", "resource_type": "model"},
               "test.p.t1": {"name": "t1", "resource_type": "test"},
               "test.p.t2": {"name": "t2", "resource_type": "test"}}}
    doc.update(extra)
    return doc


def result(uid, status="success", **extra):
    out = {"unique_id": uid, "status": status, "execution_time": 1.5, "failures": 0,
           "message": SECRET, "compiled_code": f"select '{SECRET}'",
           "adapter_response": {"rows_affected": 3, "_message": SECRET},
           "timing": [{"name": "compile", "started_at": "2026-01-01T00:00:00Z",
                       "completed_at": "2026-01-01T00:00:01Z"},
                      {"name": "execute", "started_at": "2026-01-01T00:00:01Z",
                       "completed_at": "2026-01-01T00:00:03Z"}]}
    out.update(extra)
    return out


def run_results(results=None, schema=RUN_RESULTS_SCHEMA, invocation="inv-1",
                generated="2026-01-01T00:00:05Z", version="1.9.6", which="build", **extra):
    doc = {"metadata": {"dbt_schema_version": schema, "invocation_id": invocation,
                        "generated_at": generated, "dbt_version": version},
           "args": {"which": which, "vars": {"password": SECRET}},
           "elapsed_time": 12.5,
           "results": results if results is not None else [
               result("seed.p.s", adapter_response={"rows_affected": -1}),
               result("model.p.m"), result("test.p.t1", "pass"), result("test.p.t2", "pass")]}
    doc.update(extra)
    return doc


def raw(doc) -> bytes:
    return doc if isinstance(doc, bytes) else json.dumps(doc).encode()


def parse(spark, cases: list[tuple[bytes | dict | None, bytes | dict | None]]):
    data = []
    for i, (m, r) in enumerate(cases, start=1):
        k = key(i)
        data.append((*k.values(), None if m is None else raw(m), None if r is None else raw(r)))
    df = spark.createDataFrame(data, "workspace_id long, job_id long, job_run_id long, "
                                     "repair_count int, task_run_id long, execution_count int, "
                                     "manifest binary, run_results binary")
    df = df.withColumn("error_code", artifacts.member_codes(F.col("manifest"),
                                                            F.col("run_results")))
    return artifacts.parse_artifacts(df, MANIFEST_SCHEMA, RUN_RESULTS_SCHEMA)


def codes(spark, cases) -> list:
    parsed = parse(spark, cases)
    got = {r["task_run_id"]: r["error_code"] for r in artifacts.validation_codes(parsed).collect()}
    return [got[i] for i in range(1, len(cases) + 1)]


def test_valid_pair_flattens(spark):
    parsed = parse(spark, [(manifest(), run_results())])
    inv = artifacts.invocation_rows(parsed, NOW).collect()
    assert len(inv) == 1
    row = inv[0]
    assert (row.invocation_status, row.total_nodes, row.success_nodes, row.command) == \
        ("success", 4, 4, "build")
    assert row.elapsed_seconds == 12.5 and row.parser_version == "1.0.0"
    assert row.generated_at == datetime(2026, 1, 1, 0, 0, 5)
    nodes = {r.unique_id: r for r in artifacts.node_rows(parsed, NOW).collect()}
    assert nodes["seed.p.s"].rows_affected == -1
    assert nodes["model.p.m"].compile_seconds == 1.0
    assert nodes["model.p.m"].execute_seconds == 2.0
    assert nodes["test.p.t1"].resource_type == "test" and nodes["test.p.t1"].node_name == "t1"


def test_status_classes_give_warning(spark):
    results = [result("seed.p.s", "no-op"), result("model.p.m", "partial success"),
               result("test.p.t1", "pass"), result("test.p.t2", "PASS")]
    row = artifacts.invocation_rows(parse(spark, [(manifest(), run_results(results))]),
                                    NOW).collect()[0]
    assert (row.invocation_status, row.success_nodes, row.warning_nodes) == ("warning", 3, 1)


def test_empty_results_are_success(spark):
    row = artifacts.invocation_rows(parse(spark, [(manifest(), run_results([]))]),
                                    NOW).collect()[0]
    assert (row.invocation_status, row.total_nodes) == ("success", 0)


RULE_CASES = [
    (b"{not json", run_results(), "ARTIFACT_JSON_INVALID"),
    (b"[1, 2]", run_results(), "ARTIFACT_STRUCTURE_INVALID"),
    (manifest(), b'{"metadata": {}} trailing', "ARTIFACT_JSON_INVALID"),
    (manifest(), b"\xff\xfe{}", "ARTIFACT_JSON_INVALID"),
    ({"nodes": {}}, run_results(), "ARTIFACT_METADATA_MISSING"),
    (manifest(), run_results(metadata=5), "ARTIFACT_METADATA_MISSING"),
    (manifest(schema=""), run_results(), "ARTIFACT_FIELD_INVALID"),
    (manifest(schema="https://schemas.example.org/dbt/manifest/v11.json"), run_results(),
     "UNSUPPORTED_ARTIFACT_SCHEMA"),
    (manifest(), run_results(invocation="inv-2"), "INVOCATION_ID_MISMATCH"),
    (manifest(invocation=7), run_results(), "ARTIFACT_FIELD_INVALID"),
    (manifest(nodes=[]), run_results(), "ARTIFACT_STRUCTURE_INVALID"),
    (manifest(), run_results(results={}), "ARTIFACT_STRUCTURE_INVALID"),
    (manifest(), run_results([result("model.p.m"), 5]), "ARTIFACT_STRUCTURE_INVALID"),
    (manifest(), run_results([result("")]), "ARTIFACT_FIELD_INVALID"),
    (manifest(), run_results([result("model.p.m"), result("model.p.m")]),
     "DUPLICATE_NODE_RESULT"),
    (manifest(), run_results([result("model.p.m", status=None)]), "ARTIFACT_FIELD_INVALID"),
    (manifest(), run_results([result("model.p.m", status="exploded")]),
     "UNSUPPORTED_NODE_STATUS"),
    (manifest(), run_results([result("model.p.m", timing=[
        {"name": "compile", "started_at": "yesterday", "completed_at": "2026-01-01T00:00:00"}])]),
     "ARTIFACT_TIMESTAMP_INVALID"),
    (manifest(), run_results(generated=""), "ARTIFACT_FIELD_INVALID"),
    (manifest(), run_results(generated="2026-13-01T00:00:00Z"), "ARTIFACT_TIMESTAMP_INVALID"),
    (manifest(), run_results(version=None), "ARTIFACT_FIELD_INVALID"),
    (manifest(), None, "MISSING_REQUIRED_ARTIFACT"),
]


def test_each_rule_has_its_code(spark):
    got = codes(spark, [(m, r) for m, r, _ in RULE_CASES])
    assert got == [code for _, _, code in RULE_CASES]


def test_first_failure_wins_across_two_faults(spark):
    cases = [
        # results not JSON is checked before the manifest's schema version
        (manifest(schema="v0"), b"nope"),
        # an unknown status at position 0 comes before a duplicate at position 2
        (manifest(), run_results([result("a", "bad"), result("b"), result("b")])),
        # a result error comes before a bad generated_at
        (manifest(), run_results([result("a", status=3)], generated="bad")),
        # the schema version is checked before the invocation ids
        (manifest(schema="v0"), run_results(invocation="other")),
    ]
    assert codes(spark, cases) == ["ARTIFACT_JSON_INVALID", "UNSUPPORTED_NODE_STATUS",
                                   "ARTIFACT_FIELD_INVALID", "UNSUPPORTED_ARTIFACT_SCHEMA"]


def test_json_dialect(spark):
    bom = b"\xef\xbb\xbf" + raw(manifest())
    nan = raw(run_results()).replace(b'"elapsed_time": 12.5', b'"elapsed_time": NaN')
    nan = nan.replace(f'"message": "{SECRET}"'.encode(), b'"message": "NaN and Infinity"', 1)
    dup = raw(run_results()).replace(b'"dbt_version": "1.9.6"',
                                     b'"dbt_version": 5, "dbt_version": "1.9.7"')
    parsed = parse(spark, [(bom, run_results()), (manifest(), nan), (manifest(), dup)])
    rows = {r.task_run_id: r for r in artifacts.invocation_rows(parsed, NOW).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].elapsed_seconds == 0.0
    assert rows[3].dbt_version == "1.9.7"


def test_lenient_fields(spark):
    long_name = "n" * 600
    nodes = {"a": {"name": long_name, "resource_type": ""}, "b": {"name": 5},
             "c": "not an object", "d": {"name": "d", "resource_type": "model"}}
    results = [
        result("a", failures=1.0, execution_time="3"),
        result("b", failures=True, execution_time=True, adapter_response={"rows_affected": 2.0}),
        result("c", failures="2", execution_time=-1, adapter_response="none"),
        result("d", failures=-1, execution_time=0, timing=[
            {"name": "compile", "started_at": 5, "completed_at": "2026-01-01T00:00:00Z"},
            {"name": "compile", "started_at": "2026-01-01T00:00:00Z",
             "completed_at": "2026-01-01T00:00:09Z"},
            {"name": "execute", "started_at": "2026-01-01T01:00:00+01:00",
             "completed_at": "2026-01-01T00:00:02.5"}]),
        result("e"),
    ]
    parsed = parse(spark, [(manifest(nodes=nodes), run_results(results))])
    got = {r.unique_id: r for r in artifacts.node_rows(parsed, NOW).collect()}
    assert got["a"].node_name == "n" * 512 and got["a"].resource_type == "unknown"
    assert got["a"].failures is None and got["a"].execution_seconds == 0.0
    assert got["b"].node_name == "b" and got["b"].failures is None
    assert got["b"].rows_affected is None and got["b"].execution_seconds == 0.0
    assert got["c"].resource_type == "unknown" and got["c"].node_name == "c"
    assert got["c"].failures is None and got["c"].rows_affected is None
    assert got["d"].failures == -1 and got["d"].resource_type == "model"
    # the first compile entry has a non-text end, so it gives null; later ones are not used
    assert got["d"].compile_seconds is None
    assert got["d"].execute_seconds == 2.5
    assert got["e"].node_name == "e" and got["e"].resource_type == "unknown"


def test_no_free_text_reaches_facts(spark):
    parsed = parse(spark, [(manifest(), run_results())])
    for df in [artifacts.invocation_rows(parsed, NOW), artifacts.node_rows(parsed, NOW)]:
        for row in df.collect():
            assert SECRET not in repr(row)


# ---------------------------------------------------------------- brute force

_ISO = re.compile(r"\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
                  r"(?:Z|[+-]\d{2}:\d{2})?")
KNOWN = {"success", "pass", "no-op", "warn", "partial success", "error", "fail",
         "runtime error", "skipped"}


def _stamp(text):
    if not _ISO.fullmatch(text):
        return None
    text = text.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", text)
    if frac and len(frac.group(1)) != 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6].ljust(6, "0"))
    try:
        value = datetime.fromisoformat(text)
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _text(mapping, name, limit):
    value = mapping.get(name)
    return value if isinstance(value, str) and 1 <= len(value) <= limit else None


def _timing_error(timing, name):
    if not isinstance(timing, list):
        return False
    for entry in timing:
        if isinstance(entry, dict) and entry.get("name") == name:
            a, b = entry.get("started_at"), entry.get("completed_at")
            if isinstance(a, str) and isinstance(b, str):
                return _stamp(a) is None or _stamp(b) is None
            return False
    return False


def brute_force_code(m: bytes | None, r: bytes | None) -> str | None:
    """The first failing rule, written directly against Python's JSON parser."""
    if m is None or r is None:
        return "MISSING_REQUIRED_ARTIFACT"
    docs = []
    for payload in (m, r):
        try:
            doc = json.loads(payload)
        except (ValueError, RecursionError):
            return "ARTIFACT_JSON_INVALID"
        if not isinstance(doc, dict):
            return "ARTIFACT_STRUCTURE_INVALID"
        docs.append(doc)
    man, res = docs
    if not isinstance(man.get("metadata"), dict) or not isinstance(res.get("metadata"), dict):
        return "ARTIFACT_METADATA_MISSING"
    mm, rm = man["metadata"], res["metadata"]
    ms, rs = _text(mm, "dbt_schema_version", 200), _text(rm, "dbt_schema_version", 200)
    if ms is None or rs is None:
        return "ARTIFACT_FIELD_INVALID"
    if ms != MANIFEST_SCHEMA or rs != RUN_RESULTS_SCHEMA:
        return "UNSUPPORTED_ARTIFACT_SCHEMA"
    mi, ri = _text(mm, "invocation_id", 128), _text(rm, "invocation_id", 128)
    if mi is None or ri is None:
        return "ARTIFACT_FIELD_INVALID"
    if mi != ri:
        return "INVOCATION_ID_MISMATCH"
    if not isinstance(man.get("nodes"), dict) or not isinstance(res.get("results"), list):
        return "ARTIFACT_STRUCTURE_INVALID"
    seen = set()
    for item in res["results"]:
        if not isinstance(item, dict):
            return "ARTIFACT_STRUCTURE_INVALID"
        uid = _text(item, "unique_id", 1024)
        if uid is None:
            return "ARTIFACT_FIELD_INVALID"
        if uid in seen:
            return "DUPLICATE_NODE_RESULT"
        seen.add(uid)
        status = _text(item, "status", 64)
        if status is None:
            return "ARTIFACT_FIELD_INVALID"
        if status.lower() not in KNOWN:
            return "UNSUPPORTED_NODE_STATUS"
        if _timing_error(item.get("timing"), "compile") or _timing_error(item.get("timing"),
                                                                         "execute"):
            return "ARTIFACT_TIMESTAMP_INVALID"
    generated = _text(rm, "generated_at", 64)
    if generated is None:
        return "ARTIFACT_FIELD_INVALID"
    if _stamp(generated) is None:
        return "ARTIFACT_TIMESTAMP_INVALID"
    if _text(rm, "dbt_version", 64) is None:
        return "ARTIFACT_FIELD_INVALID"
    return None


def test_validation_matches_brute_force_on_staged_files(spark, root):
    from runwarden.plans.artifacts import parsed_staged, staged_pairs

    pairs = {tuple(r[k] for k in KEY): (r.manifest, r.run_results)
             for r in staged_pairs(spark, root).collect()}
    got = {tuple(r[k] for k in KEY): r.error_code
           for r in artifacts.validation_codes(parsed_staged(spark, root)).collect()}
    assert set(got) == set(pairs)
    expected = {k: brute_force_code(*v) for k, v in pairs.items()}
    assert got == expected
    assert any(code is None for code in got.values())


def test_invocation_counts_match_brute_force(spark, root):
    from runwarden.plans.artifacts import parsed_staged, staged_pairs

    pairs = {tuple(r[k] for k in KEY): (r.manifest, r.run_results)
             for r in staged_pairs(spark, root).collect()}
    for row in artifacts.invocation_rows(parsed_staged(spark, root), NOW).collect():
        res = json.loads(pairs[tuple(row[k] for k in KEY)][1])
        statuses = [x["status"].lower() for x in res["results"]]
        assert row.total_nodes == len(statuses)
        assert row.failed_nodes == sum(s in {"error", "fail", "runtime error"} for s in statuses)
        elapsed = res.get("elapsed_time")
        ok = (isinstance(elapsed, (int, float)) and not isinstance(elapsed, bool)
              and math.isfinite(elapsed) and elapsed >= 0)
        assert row.elapsed_seconds == (float(elapsed) if ok else 0.0)


def test_phase_seconds_of_each_node(spark):
    def timing(*entries):
        return [dict(zip(("name", "started_at", "completed_at"), entry)) for entry in entries]

    noon, later = "2026-01-01T12:00:00Z", "2026-01-01T13:00:01.5+01:00"
    results = [result("a", timing=timing(("execute", noon, later), ("execute", noon, noon), ("compile", later, noon))),
               result("b", timing=timing(("compile", None, later))), result("c", timing=None)]
    got = {row.unique_id: (row.compile_seconds, row.execute_seconds)
           for row in artifacts.phase_seconds(parse(spark, [(manifest(), run_results(results))])).collect()}
    assert got == {"a": (0.0, 1.5), "b": (None, None), "c": (None, None)}
