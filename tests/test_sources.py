"""Tests for file sources, versioned tables, scratch directories and default session settings."""

from __future__ import annotations

import gzip
import random
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetwake.session import default_settings, scratch_folder, scratch_root
from fleetwake.sources.folders import Folder, s3_options
from fleetwake.sources.profiles import read_profile_documents
from fleetwake.sources.traces import read_trace_lines
from fleetwake.sources.versioned import VersionedTable
from tests.rows import frame, collect_tuples

SCHEMA = "day int, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    table.append(frame(spark, [(1, 10), (2, 20)], SCHEMA), batch_id=0)
    return table


def summed(rows):
    return rows.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_replayed_batch_is_idempotent(spark, table, tmp_path):
    for _ in range(2):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"), summed)
        table.append(frame(spark, [(2, 1), (3, 30)], SCHEMA), batch_id=1)
    assert collect_tuples(table.read()) == [(1, 10), (2, 21), (3, 30)]
    assert collect_tuples(table.read(version=1)) == [(1, 10), (2, 20)]


def test_rejects_concurrent_writer(spark, table, tmp_path):
    concurrent_writer = VersionedTable(spark, str(tmp_path), SCHEMA, F.col("day"))
    table.append(frame(spark, [(3, 30)], SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(frame(spark, [(4, 40)], SCHEMA))
    assert collect_tuples(concurrent_writer.read()) == [(1, 10), (2, 20), (3, 30)]


def test_replace_with_empty_dataframe_clears_partition(spark, table):
    table.replace(frame(spark, [], SCHEMA), lambda day: day == "1")
    assert collect_tuples(table.read()) == [(2, 20)]
    assert collect_tuples(table.read(lambda day: day == "1")) == []


def test_failed_update_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100).selectExpr(
        "1 AS day", "if(id < 99, id, raise_error('lost executor')) AS amount"
    )
    with pytest.raises(PySparkException, match="lost executor"):
        table.replace(failing_df, batch_id=1)
    assert collect_tuples(table.read()) == [(1, 10), (2, 20)]
    table.append(frame(spark, [(1, 11)], SCHEMA), batch_id=1)
    assert collect_tuples(table.read()) == [(1, 10), (1, 11), (2, 20)]


def test_compaction_preserves_rows_and_last_batch_id(spark, table):
    table.append(frame(spark, [(1, 11)], SCHEMA), batch_id=1)
    table.compact(max_pieces=1)
    table.append(frame(spark, [(1, 11)], SCHEMA), batch_id=1)
    assert collect_tuples(table.read()) == [(1, 10), (1, 11), (2, 20)]
    assert len(table.read().inputFiles()) == len(table.superseded_folders()) == 2


def test_escaped_folder_round_trips_special_names_and_prevents_path_traversal(
    spark, tmp_path
):
    names = [
        "ingest/_a/.gz",
        "ingest/50%25 +/c:d.gz",
        "ingest//x.gz",
        "ingest/../../../out.gz",
        "ingest/é/[*].gz",
    ]
    lines = [
        (name, line_no, f"{name} {line_no}") for name in names for line_no in (3, 1, 2)
    ]
    folder = Folder.at(spark, str(tmp_path / "uploads"), escaped=True)
    folder.write_lines(
        frame(spark, lines, "rawpath string, line_no bigint, line_text string"),
        block_lines=2,
    )

    assert [path.name for path in tmp_path.iterdir()] == ["uploads"]
    assert collect_tuples(folder.list_files(spark), "rawpath") == [
        (name,) for name in sorted(names)
    ]
    expected_contents = [
        (name, f"{name} 1\n{name} 2\n{name} 3\n") for name in sorted(names)
    ]
    assert (
        collect_tuples(folder.read_files(folder.list_files(spark)), "rawpath", "block")
        == expected_contents
    )
    assert collect_tuples(read_trace_lines(spark, folder)) == sorted(
        line for line in lines if line[0].count("/") == 2
    )
    written_text = gzip.decompress(
        (tmp_path / "uploads" / names[-1]).read_bytes()
    ).decode()
    assert written_text.splitlines() == [
        f"{names[-1]} {line_no}" for line_no in (1, 2, 3)
    ]


def test_oversized_file_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    (tmp_path / "ingest" / "car").mkdir(parents=True)
    for name, line_count in {"big.gz": 40_000, "small.gz": 5}.items():
        text = "\n".join(rng.randbytes(40).hex() for _ in range(line_count))
        (tmp_path / "ingest" / "car" / name).write_bytes(gzip.compress(text.encode()))
    folder = Folder.at(spark, str(tmp_path))
    lines_df = read_trace_lines(spark, folder, folder.list_files(spark))
    partition_sizes = [
        count
        for _, count in collect_tuples(lines_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 40_005
    assert max(partition_sizes) <= 40_000 / spark.sparkContext.defaultParallelism + 1


def test_reads_profiles_with_special_names_as_whole_files(spark, tmp_path):
    documents = {
        "_a.json": '{\n"a": 1\n}\n',
        ".b.json": "{}",
        "c:d.json": "[",
        "empty.json": "",
    }
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    assert collect_tuples(read_profile_documents(spark, str(tmp_path))) == sorted(
        documents.items()
    )


def test_s3_options_use_session_settings_without_exposing_secrets():
    # The endpoints and the secret key are dummy values.
    settings = {
        "fs.s3a.endpoint": "general.example",
        "fs.s3a.bucket.fleet.endpoint": "own.example",
        "fs.s3a.secret.key": "made-up",
    }
    options = s3_options(settings.get, "fleet")
    assert options == {"endpoint_override": "own.example", "secret_key": "made-up"}
    ingest_folder = Folder("s3a", "fleet", "/uploads", s3_options=options) / "ingest"
    assert (
        ingest_folder.s3_options == options
        and "made-up" not in f"{ingest_folder} {ingest_folder!r}"
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folders = {scratch_folder(spark, "test") for _ in range(2)}
    assert len(folders) == 2
    assert all(
        folder.startswith(spark.sparkContext.getCheckpointDir()) for folder in folders
    )


def test_default_settings_preserve_explicit_values_and_reset_on_exit(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.broadcastTimeout"
    session.conf.set(explicit_key, "5")
    with default_settings(session, {explicit_key: 7, unset_key: 7}):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "5",
            "7",
        )
    assert (session.conf.get(explicit_key), session.conf.get(unset_key, None)) == (
        "5",
        None,
    )


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    key = "spark.sql.broadcastTimeout"
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_settings(session, {key: 7}))
        with default_settings(session, {key: 7}):
            outer_stack.close()
            assert session.conf.get(key) == "7"
    assert session.conf.get(key, None) is None


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
