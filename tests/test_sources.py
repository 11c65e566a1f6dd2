"""Tests for text formats, model storage and versioned tables. All file contents are synthetic."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from tastegrid.sources.lines import read_archived_lines, write_archived_lines
from tastegrid.sources.tables import create_local_table
from tastegrid.sources.versions import KeyedTable, read_latest_table, replace_table
from tests.made_up import make_edge_case_rows
from tests.support import assert_same_rows

LINES_SCHEMA = "file_name string, line_text string"
FACTORS_SCHEMA = "id bigint, features array<double>"


def test_archived_lines_round_trip_preserves_file_names_and_text(spark, tmp_path):
    lines = [row[1:] for row in make_edge_case_rows()["rating_lines"]]
    with_bom, plain = "\ufeff1\t2\t3", "1\t2\t3"
    lines += [
        ("a" * 200, with_bom),
        ("a" * 200, plain),
        ("b", plain),
        ("b", with_bom),
        ("b", "\\x"),
    ]
    lines_df = create_local_table(spark, lines, LINES_SCHEMA)
    write_archived_lines(lines_df, str(tmp_path))
    file_names_df = lines_df.select("file_name").distinct()
    assert_same_rows(
        read_archived_lines(spark.read, str(tmp_path), file_names_df), lines
    )


def corrupt_manifest_rank(folder):
    manifest = json.loads((folder / "versions/0.json").read_text())
    (folder / "versions/.0.json.crc").unlink()
    (folder / "versions/0.json").write_text(json.dumps(manifest | {"rank": 3}))


def truncate_manifest(folder):
    (folder / "versions/.0.json.crc").unlink()
    (folder / "versions/0.json").write_text('{"rank": 2')


def delete_manifest(folder):
    (folder / "versions/0.json").unlink()


def delete_part_file(folder):
    next(folder.glob("data/*/item_factors/part-*")).unlink()


def test_replace_table_is_atomic(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        replace_table(
            spark.range(9).filter("assert_true(id < 8) IS NULL"), str(tmp_path)
        )
    assert read_latest_table(spark, str(tmp_path)).count() == 2
    assert replace_table(spark.range(3), str(tmp_path)).count() == 3


def test_keyed_table_handles_compaction_retries_and_failed_writes(spark, tmp_path):
    schema = "key bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_layers=2)
    expected = {}
    for version in range(5):
        changes = {0: version, version % 3 + 1: 10 * version}
        table.upsert(create_local_table(spark, changes.items(), schema), version)
        assert_same_rows(table.read(before=version), expected.items())
        expected |= changes
    assert table.versions.facts(4)["layers"] == [3, 4]

    for _ in range(2):
        table.add(create_local_table(spark, [(0, 100), (9, 1)], schema), 5)
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(99).selectExpr(
                "id AS key", "if(id < 98, id, raise_error('stop')) AS value"
            )
        )
    assert_same_rows(table.read(), (expected | {0: 104, 9: 1}).items())
