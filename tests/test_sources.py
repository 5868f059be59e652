"""Tests for reading, writing and publishing data."""

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from recallmill.schemas import DATE, LONG, TEXT, make_schema
from recallmill.sources import keyed_table
from recallmill.sources.csv_files import read_csv, write_csv
from recallmill.sources.folders import Folder
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.lookups import Lookups
from recallmill.sources.pulls import FolderPullSource
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.starter_lookups import write_starter_lookups
from recallmill.sources.tables import (
    SchemaMismatchError,
    read_validated_table,
    write_table,
)
from recallmill.sources.versions import Versions
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import rows
from tests.tables import make_manifest, make_page

KEY_VALUE_SCHEMA = make_schema(key=LONG, value=TEXT)


def create_incomplete_version(store, label):
    with pytest.raises(InterruptedError), store.publish(
        label, resume=True
    ) as version_dir:
        Path(version_dir).mkdir(parents=True, exist_ok=True)
        raise InterruptedError
    return version_dir


def test_incomplete_version_does_not_replace_current_version(spark, output_dir):
    store = Versions(spark, output_dir)
    assert store.current() is None
    with store.publish() as first_dir:
        pass
    incomplete_dir = create_incomplete_version(store, "")
    assert store.current() == first_dir
    with store.publish() as third_dir:
        pass
    assert store.current() == third_dir != incomplete_dir


def test_incomplete_version_is_resumed_only_for_same_label(spark, output_dir):
    store = Versions(spark, output_dir)
    incomplete_dir = create_incomplete_version(store, "a")
    assert create_incomplete_version(store, "a") == incomplete_dir
    assert create_incomplete_version(store, "b") != incomplete_dir


def test_long_running_writer_does_not_relist_versions(spark, output_dir, stop_once):
    writer = Versions(spark, output_dir)
    reader = Versions(spark, output_dir)
    with writer.publish("first"):
        pass
    assert writer.latest() == reader.latest() == 1
    stop_once(Folder, "names")
    for label in "abc":
        with writer.publish(label):
            pass
    assert (reader.latest(), reader.label()) == (4, "c")


def get_layer_dirs(df):
    return {Path(path).parents[1] for path in df.inputFiles()}


def make_key_value_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )


def test_small_batches_prune_buckets_and_never_rewrite_base_layer(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 50_000)
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"], bucket_by=["key"])
    table.replace_all(make_key_value_df(spark, 5000))
    [base_dir], base_files = get_layer_dirs(table.read()), table.read().inputFiles()
    single_key_df = table.rows_for(spark.range(7, 8).toDF("key"))
    assert (
        len(single_key_df.inputFiles()) == 1 == single_key_df.count()
        and len(base_files) >= 8
    )

    table.upsert(make_key_value_df(spark, 0))
    assert get_layer_dirs(table.read()) == {base_dir}
    table.upsert(make_key_value_df(spark, 0), deleted=spark.range(30, 40).toDF("key"))
    for key in range(20):
        table.upsert(
            spark.range(key, key + 1, numPartitions=1).selectExpr(
                "id key", "'new' value"
            )
        )
    assert (
        set(base_files) <= set(table.read().inputFiles())
        and len(get_layer_dirs(table.read())) <= 6
    )
    keys_df = spark.range(15, 45).toDF("key")
    current_rows, initial_rows = (
        rows(table.rows_for(keys_df, version)) for version in (None, 1)
    )
    assert (
        current_rows
        == [(key, "new") for key in range(15, 20)]
        + initial_rows[5:15]
        + initial_rows[25:]
    )


def test_upsert_replaces_and_deletes_all_rows_for_key(spark, output_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_MERGED_LAYERS", 3)
    table = KeyedTable(spark, output_dir, KEY_VALUE_SCHEMA, ["key"])
    steps = [
        (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            [],
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        ([(1, "e")], [2], [(1, "e"), (3, "d")]),
        ([(2, "f"), (4, None)], [2, 9], [(1, "e"), (2, "f"), (3, "d"), (4, None)]),
        ([], [1, 3], [(2, "f"), (4, None)]),
    ]
    assert rows(table.read()) == []
    for upserts, deleted_keys, expected in steps:
        deletes_df = spark.createDataFrame([[key] for key in deleted_keys], "key long")
        table.upsert(spark.createDataFrame(upserts, KEY_VALUE_SCHEMA), deletes_df)
        assert rows(table.read()) == expected
    assert len(get_layer_dirs(table.read())) == 2


def test_csv_round_trips_and_parses_with_standard_reader(spark, output_dir):
    schema = make_schema(key=LONG, text=TEXT, day=DATE)
    records = [
        (i, text, date(216, 3, 1))
        for i, text in enumerate(filter(None, EDGE_CASE_TEXTS))
    ]
    write_csv(
        spark.createDataFrame([*records, (99, None, None)], schema).coalesce(1),
        output_dir,
    )
    assert rows(read_csv(spark, output_dir, schema)) == [*records, (99, None, None)]
    [path] = Path(output_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        expected_rows = [[str(key), text, "0216-03-01"] for key, text, _ in records]
        assert list(csv.reader(csv_file)) == [
            schema.names,
            *expected_rows,
            ["99", "", ""],
        ]


def test_page_files_are_read_whole_and_matched_to_manifests(spark, tmp_path):
    body = make_page(0, 2020, "R-é")["body"]
    for pull_dir in (tmp_path / "7", tmp_path / "latest"):
        pull_dir.mkdir()
        for name in ("2020_page_000000.json", "2020_page_001000.json.tmp"):
            (pull_dir / name).write_text(body)
        (pull_dir / "manifest.json").write_text(
            json.dumps(make_manifest(0, day=1), indent=2)
        )
    source = FolderPullSource(spark, str(tmp_path))
    files = source.files()
    assert rows(files, "file_name", "body") == [("2020_page_000000.json", body)] * 2
    assert (7,) in rows(files, "pull_id")
    assert rows(source.manifests(), "pull_id") == rows(files, "pull_id")


def test_read_validated_table_rejects_schema_mismatch(spark, output_dir):
    write_table(spark.range(1).toDF("recall_number"), output_dir, "raw_recalls")
    with pytest.raises(
        SchemaMismatchError, match="record_seq .* missing; recall_number .* is bigint"
    ):
        read_validated_table(spark, output_dir, "raw_recalls")


def test_starter_lookups_match_sample_lookups(spark, sample_dir, output_dir):
    write_starter_lookups(spark, output_dir)
    starter = Lookups(spark, output_dir)
    sample = Lookups(spark, sample_dir)
    assert starter.reason_rules == sample.reason_rules
    assert sorted(starter.missing_tokens) == sorted(sample.missing_tokens)
    assert rows(starter.table("state_codes")) == rows(sample.table("state_codes"))


def test_oversized_lookup_raises_instead_of_truncating(spark, make_data):
    assert len(Lookups(spark, make_data(), max_setting_rows=4).state_codes) == 4
    with pytest.raises(ValueError, match="state_codes"):
        len(Lookups(spark, make_data(), max_setting_rows=3).state_codes)


def test_lookup_with_misnamed_column_is_rejected(spark, output_dir):
    write_table(
        spark.createDataFrame([["CA"]], "code string"), output_dir, "state_codes"
    )
    with pytest.raises(ValueError, match="without a state_code"):
        len(Lookups(spark, output_dir).state_codes)


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_shared_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session).startswith(
        "hdfs:///shared/recallmill-app-1/"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}))
