"""Results do not depend on how many partitions Spark shuffles into."""

from __future__ import annotations

import pytest

from runwarden.plans import health


def collect_with_partitions(spark, build, partitions: int) -> list:
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(map(tuple, build().collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("name, query", [
    ("job_health", health.job_health),
    ("latest_terminal_task_slice", health.latest_terminal_task_slice),
])
def test_partition_count_does_not_change_results(spark, root, name, query):
    one = collect_with_partitions(spark, lambda: query(spark, root), 1)
    many = collect_with_partitions(spark, lambda: query(spark, root), 7)
    assert one == many, name
