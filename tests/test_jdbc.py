"""Results published to a database in one transaction, on a database inside the Spark process."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections import Counter

import pytest

from ledgerline.sources.jdbc import SparkConnection, jdbc_append, jdbc_replace, jdbc_scan, slice_starts

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_publishing_replaces_a_day_all_at_once(spark):
    url = f"jdbc:derby:memory:publish{uuid.uuid4().hex[:8]};create=true"
    columns = ["id", "run_date", "score"]

    def rows(*values):
        return spark.createDataFrame(list(values), "id int, run_date string, score double")

    def stored():
        found = spark.read.format("jdbc").options(url=url, dbtable="SCORES", **DRIVER).load()
        return sorted(tuple(r) for r in found.collect())

    jdbc_append(rows((1, "a", 0.1), (2, "a", 0.2), (3, "b", 0.3)), url, "SCORES", columns, DRIVER)
    day = "CAST(\"run_date\" AS VARCHAR(9)) = 'a'"
    jdbc_replace(rows((1, "a", 0.9)), url, "SCORES", columns, day, lambda: SparkConnection(spark, url), DRIVER)
    assert stored() == [(1, "a", 0.9), (3, "b", 0.3)]
    with pytest.raises(Exception):
        jdbc_replace(rows((5, "a", 0.5)), url, "SCORES", columns, "no_such_column = 1", lambda: SparkConnection(spark, url), DRIVER)
    assert stored() == [(1, "a", 0.9), (3, "b", 0.3)]


def test_slices_of_a_crowded_column_have_like_sizes():
    # Nine tenths of the rows lie in a thousandth of the range; one number repeats.
    ids = [*range(5_000_000, 5_009_000), *range(0, 10_000_000, 10_000), *[77] * 3_000]

    def count_cells(low, high, width):
        return Counter((i - low) // width for i in ids if low <= i <= high)

    starts = slice_starts(min(ids), max(ids), 1_000, count_cells)
    assert starts == sorted(set(starts))
    sizes = Counter(bisect_right(starts, i) for i in ids)
    assert sum(sizes.values()) == len(ids)
    assert sorted(sizes.values())[-2] <= 1_000 < sizes[bisect_right(starts, 77)] <= 3_001
    assert len(starts) <= 40


def test_a_sliced_scan_reads_every_row_once(spark):
    url = f"jdbc:derby:memory:slices{uuid.uuid4().hex[:8]};create=true"
    ids = [None, None, *range(-5, 40), *range(1_000_000, 1_000_003)]
    rows = spark.createDataFrame([(i, str(n)) for n, i in enumerate(ids)], "ID long, NAME string")
    jdbc_append(rows, url, "ENTRIES", rows.columns, DRIVER)
    found = jdbc_scan(spark, url, "ENTRIES", ["ID", "NAME"], properties=DRIVER, partition_column="ID", num_partitions=4)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.collect()))
    assert 4 <= found.rdd.getNumPartitions() <= 10
