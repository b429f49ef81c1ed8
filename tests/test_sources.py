"""Test table folders, CSV I/O, scratch storage and keyed tables."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from notegauge.conform import raw_export
from notegauge.sources import schemas, scratch
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.tables import TableFolder, run_concurrently
from tests import awkward
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = random.Random(5)
    characters = 'a,"\\\r\n\t #é\ufeff\0'
    random_texts = ["".join(rng.choices(characters, k=1 + n % 7)) for n in range(3000)]
    texts = [*awkward.TEXTS, *random_texts, None]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, 0.1 * n, timestamp, date(1500, 1, 1), text)
        for n, text in enumerate(texts)
    ]
    schema = "first string, number double, moment timestamp_ntz, day date, last string"

    round_trip_df = TableFolder(spark, tmp_path, "csv").write(
        "texts", make_df(spark, schema, rows)
    )
    expected = [(first or None, *middle, last or None) for first, *middle, last in rows]
    assert_same_rows(round_trip_df.collect(), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_with_declared_schema(spark, tmp_path, line_end):
    lines = [
        "activity_id,scribe_id,encounter_id,start_time,end_time,edits_count,quality_score",
        "1,2,,2024-01-05 09:30:00,2024-01-05T10:45:00.25+01:00,3,0.9",
    ]
    (tmp_path / "scribe_activity.csv").write_bytes(
        (line_end.join(lines) + line_end).encode()
    )
    start = datetime(2024, 1, 5, 9, 30)
    end = datetime(2024, 1, 5, 9, 45, 0, 250_000)
    activity_df = TableFolder(spark, tmp_path)["scribe_activity"]
    assert collect_sorted_rows(activity_df) == [(1, 2, None, start, end, 3, 0.9)]


@pytest.mark.parametrize(
    "content",
    [
        "diagnosis_id,description,icd_code,category\n1,Swapped,A1,Acute\n",
        "diagnosis_id,icd_code,description,category\none,A1,Not a number,Acute\n",
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "diagnoses.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        TableFolder(spark, tmp_path)["diagnoses"].collect()


def test_csv_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for table, line_template in [
        ("scribe_activity", "{},,,,,,"),
        ("diagnoses", '{},A,"one, two",B'),
    ]:
        lines = [
            ",".join(schemas.COLUMNS[table]),
            *map(line_template.format, range(900)),
        ]
        (tmp_path / f"{table}.csv").write_text("\n".join(lines))

    def count_partitions(table, **options):
        df = TableFolder(session, tmp_path, **options)[table]
        assert sorted(row[0] for row in df.collect()) == list(range(900))
        return df.rdd.getNumPartitions()

    assert count_partitions("scribe_activity") > 3
    assert count_partitions("diagnoses") == 1
    assert count_partitions("diagnoses", single_line=True) > 3


def test_raw_export_preserves_line_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        "ENCOUNTER,PATIENT,CODE,DESCRIPTION",
        *(f"e,p,{n},text" for n in range(1, 900)),
    ]
    (tmp_path / "conditions.csv").write_text("\n".join(lines))
    export = TableFolder(session, tmp_path, "csv", single_line=True)
    numbered_rows = collect_sorted_rows(
        raw_export.read(export, "source_conditions"), "line_no", "condition_code"
    )
    assert_same_rows(numbered_rows, [(n, str(n)) for n in range(1, 900)])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="scribes"):
        TableFolder(spark, tmp_path)["scribes"]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.write(
        "visits", make_df(spark, "id int, month string", []), partition_by="month"
    )
    assert folder["visits"].dtypes == [("id", "int"), ("month", "string")]


def test_cleanup_scope_deletes_only_its_own_intermediates(spark):
    def create_intermediate():
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    existing_path = create_intermediate()
    with scratch.intermediates_discarded(spark), ThreadPoolExecutor() as executor:
        scoped_paths = [
            create_intermediate(),
            *run_concurrently(spark, {"a": create_intermediate}).values(),
        ]
        unrelated_path = executor.submit(create_intermediate).result()
    assert existing_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert existing_path.exists() and unrelated_path.exists()
    assert not any(path.exists() for path in scoped_paths)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_is_broadcastable_uses_input_sizes_and_row_limits(spark):
    large_df = spark.range(10**12)
    assert scratch.is_broadcastable(spark.range(1000))
    assert scratch.is_broadcastable(large_df.limit(20))
    assert not scratch.is_broadcastable(large_df.groupBy(F.col("id") % 10**9).count())


def test_fan_out_from_small_inputs_is_not_broadcastable(spark):
    keys_df = spark.range(200_000).select((F.col("id") % 2).alias("key"))
    assert scratch.is_broadcastable(keys_df)
    assert not scratch.is_broadcastable(keys_df.join(keys_df, "key"))
    assert not scratch.is_broadcastable(
        keys_df.select(F.explode(F.sequence("key", F.lit(10**5)))).distinct()
    )
    assert not scratch.is_broadcastable(
        keys_df.mapInArrow(lambda batches: batches, keys_df.schema)
    )
    small_exploded_df = spark.range(3).select(F.explode(F.sequence("id", F.lit(9))))
    assert scratch.is_broadcastable(scratch.materialize_if_large(small_exploded_df))


@pytest.fixture
def prices(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, tmp_path, ["key"], buckets=3)
    table.upsert(
        0, make_df(spark, "key int, price int", [(1, 10), (1, 11), (2, 20), (None, 0)])
    )
    cleared_keys_df = make_df(spark, "key int", [(1,), (2,)])
    table.upsert(
        1,
        make_df(spark, "key int, price int", [(1, 12), (3, 30)]),
        clear=cleared_keys_df,
    )
    return table


def test_keyed_table_reads_latest_version_of_each_key(spark, prices):
    assert collect_sorted_rows(prices.read()) == [(1, 12), (3, 30), (None, 0)]
    assert collect_sorted_rows(prices.read(up_to=0)) == [
        (1, 10),
        (1, 11),
        (2, 20),
        (None, 0),
    ]
    keys_df = make_df(spark, "key int", [(None,), (2,), (3,)])
    assert collect_sorted_rows(prices.read(keys=keys_df)) == [(3, 30), (None, 0)]
    assert prices.read(up_to=-1) is None


def test_uncommitted_version_is_ignored_and_can_be_rewritten(spark, prices, tmp_path):
    (tmp_path / "changes-0000000001" / "_FINISHED").unlink()
    assert prices.latest_version() == 0
    prices.upsert(1, make_df(spark, "key int, price int", [(1, 13)]))
    assert collect_sorted_rows(prices.read()) == [(1, 13), (2, 20), (None, 0)]


def test_compaction_preserves_rows_and_supersedes_old_versions(spark, prices):
    before = collect_sorted_rows(prices.read())
    prices.compact()
    assert collect_sorted_rows(prices.read()) == before
    assert all("snapshot" in name for name in prices.read().inputFiles())
    prices.upsert(2, make_df(spark, "key int, price int", [(None, 1)]))
    assert collect_sorted_rows(prices.read()) == [(1, 12), (3, 30), (None, 1)]


def test_read_by_keys_prunes_other_buckets(spark, tmp_path):
    KeyedTable(spark, tmp_path, ["id"], buckets=16).upsert(0, spark.range(1600))
    keys_df = make_df(spark, "id int", [(0,), (1599,)])
    stored_df = spark.read.parquet(f"{tmp_path}/changes-0000000000")
    matching_buckets = {
        f"_bucket={row._bucket}" for row in stored_df.join(keys_df, "id").collect()
    }
    for part_file in tmp_path.glob("changes-*/*/*.parquet"):
        if part_file.parent.name not in matching_buckets:
            part_file.write_text("Damaged on purpose: reading this file would fail.")
    assert collect_sorted_rows(
        KeyedTable(spark, tmp_path, ["id"]).read(keys=keys_df)
    ) == [(0,), (1599,)]


def test_compaction_deletes_only_superseded_folders_from_current_run(
    spark, prices, tmp_path
):
    reopened_table = KeyedTable(spark, tmp_path, ["key"])
    for version in (2, 3, 4):
        reopened_table.upsert(
            version, make_df(spark, "key int, price int", [(1, version)])
        )
        reopened_table.compact()
    remaining_folders = sorted(
        folder.name.replace("000000000", "") for folder in tmp_path.glob("*-0*")
    )
    assert remaining_folders == [
        "changes-0",
        "changes-1",
        "changes-4",
        "snapshot-3",
        "snapshot-4",
    ]
    assert [folder[-2:] for folder in reopened_table.superseded()] == ["00", "01"]
    assert collect_sorted_rows(reopened_table.read(up_to=3)) == [
        (1, 3),
        (3, 30),
        (None, 0),
    ]
