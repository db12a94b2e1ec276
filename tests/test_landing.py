"""Tests for listing the landing folder and reading its CSV files, whole or in blocks."""

from __future__ import annotations

import os
import random
from datetime import datetime
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem

from quayflow.feeds import CUSTOMS, Feed, number, text, timestamp_field
from quayflow.operators.validation import required
from quayflow.queries.bronze import list_landing_files
from quayflow.scratch import materialize, get_shared_folder
from quayflow.settings import BATCH_BYTES, WHOLE_FILE_BYTES
from quayflow.sources import csv_format, files
from quayflow.sources.csv_format import OPEN_QUOTE, WRONG_FIELD_COUNT, parse_records
from quayflow.sources.folders import Folder
from quayflow.sources.landing import UNREADABLE, LandingFolder
from quayflow.streaming.hops import run_feed_stages, load_new_files
from quayflow.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    fetch_sql_rows,
    write_files,
)

NOW = datetime(2024, 3, 2, 12)
REEFERS = Feed(
    name="reefers",
    file_pattern=r"reefer.*\.csv",
    fields=(
        text("container_id"),
        timestamp_field("read_at"),
        number("temperature", "celsius"),
    ),
    rules=(required("celsius", "NO_READING"),),
    event_time="read_at",
)

# Synthetic CSV contents, some deliberately malformed, mapped to the expected records or error.
CSV_CASES = {
    "h\na,b,c\n": [("a", "b", "c")],
    "h\r\na,b,c\r\n\r\n\n d ,#e,\\": [("a", "b", "c"), (" d ", "#e", "\\")],
    '\ufeff"h\n"a,""b""","c\r\n\nd\n",""""\n': [('a,"b"', "c\r\n\nd\n", '"')],
    'h\nNULL,null,\n"NULL","",Null\n': [(None, None, None), (None, None, "Null")],
    "\na,b,c\n#a,\0,丸\n": [("a", "b", "c"), ("#a", "\0", "丸")],
    "a,b,c": [],
    "h\r\na\r,b,c\r": [("a\r", "b", "c\r")],
    "\ufeffh\r\na,b,c\r": [("a", "b", "c\r")],
    "\ufeffh\r\na,b,c\r\n": [("a", "b", "c")],
    f'h\na,b,"{"x," * 3000}"\n': [("a", "b", "x," * 3000)],
    "h\na,b,c\na,b\n": WRONG_FIELD_COUNT,
    "h\na,b,c,\n": WRONG_FIELD_COUNT,
    "h\na,b,c\n \n": WRONG_FIELD_COUNT,
    "h\na;b;c\n": WRONG_FIELD_COUNT,
    'h\na,b,c\na,b,"c\na,b,c\n': OPEN_QUOTE,
}


def generate_csv_files(seed: int) -> dict[str, list[tuple]]:
    """Return randomly generated CSV contents mapped to their expected records."""
    rng, records_by_content = random.Random(seed), {}

    def format_field(value: str) -> str:
        should_quote = set(value) & set(',"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if should_quote else value

    for _ in range(12):
        records = [
            [
                "".join(rng.choices('ab ,""\n\r\\#é\t', k=rng.randrange(6)))
                for _ in range(3)
            ]
            for _ in range(rng.randrange(40))
        ]
        lines = ["header", *(",".join(map(format_field, record)) for record in records)]
        content = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
        records_by_content[content] = [
            tuple(value or None for value in record) for record in records
        ]
    return records_by_content


@pytest.mark.parametrize(
    "limits",
    [{}, {WHOLE_FILE_BYTES.name: 300}],
    ids=["whole", "in_blocks"],
)
def test_files_load_atomically(spark, tmp_path, limits):
    cases = {
        f"reefer{n}.csv": case
        for n, case in enumerate((CSV_CASES | generate_csv_files(7)).items())
    }
    # Pad the header so every file spans multiple blocks, with boundaries at varying offsets.
    padding = {
        name: "h" * (599 - n % 16) * bool(limits) for n, name in enumerate(cases)
    }
    write_files(
        tmp_path,
        {name: padding[name] + content for name, (content, _) in cases.items()},
    )
    landing = LandingFolder(spark, str(tmp_path))
    with settings(spark, limits):
        scan_df = landing.scan(materialize(landing.files()), REEFERS)
        rows = parse_records(scan_df, REEFERS.raw_columns).collect()

    for name, (content, expected) in cases.items():
        error, records = (
            (expected, []) if isinstance(expected, str) else (None, expected)
        )
        file_rows = [row for row in rows if row.source_file == name]
        summaries = [
            (row.record_count, row.problem)
            for row in file_rows
            if row.record_count is not None
        ]
        assert summaries == [(len(records), error)], content
        assert_same_rows(
            [row[-3:] for row in file_rows if row.record is not None], records
        )


def test_cluster_resize_during_scan_loses_no_records(spark, tmp_path, monkeypatch):
    """Both passes over a large file must use the same splits, even if Spark's split size changes."""
    write_files(tmp_path, {"reefer.csv": "h\n" + 'a,"b\nb",c\n' * 200})
    split_size_key = "spark.sql.files.maxPartitionBytes"
    original_materialize = csv_format.materialize

    def materialize_then_resize(df):
        materialized_df = original_materialize(df)
        spark.conf.set(split_size_key, 700)
        return materialized_df

    monkeypatch.setattr(csv_format, "materialize", materialize_then_resize)
    landing = LandingFolder(spark, str(tmp_path))
    with settings(spark, {WHOLE_FILE_BYTES.name: 600, split_size_key: 500}):
        records_df = (
            landing.scan(materialize(landing.files()), REEFERS)
            .select("record")
            .dropna()
        )
        assert_same_rows(records_df, [('a,"b\nb",c',)] * 200)


def test_each_path_loads_once_regardless_of_batching(spark, tmp_path):
    folder = tmp_path / "in [box] 100%"
    landing = LandingFolder(spark, str(folder))
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), [REEFERS])
    content = "h\nC1,2024-03-01 10:00:00,-18\n"
    names = [f"reefer_{index}.csv" for index in range(10)]
    write_files(folder, dict.fromkeys([*names, "old/reefer.csv"], content))
    with settings(spark, {BATCH_BYTES.name: 100}):
        load_new_files(warehouse, REEFERS, landing, NOW)
    assert warehouse.raw(REEFERS).version() == 3

    write_files(folder, {"reefer/ü (1)+%20.csv": content, "reefer_empty.csv": ""})
    os.utime(folder / "reefer/ü (1)+%20.csv", (10**9, 10**9))
    for _ in range(2):
        load_new_files(warehouse, REEFERS, landing, NOW)
    loaded_files = [*names, "reefer/ü (1)+%20.csv"]
    assert_same_rows(
        warehouse.raw(REEFERS).read().select("source_file"), zip(loaded_files)
    )
    history_df = warehouse.load_history().select("source_file", "rows_loaded")
    assert_same_rows(
        history_df, [*((name, 1) for name in loaded_files), ("reefer_empty.csv", 0)]
    )


@pytest.mark.parametrize(
    "limits", [{}, {WHOLE_FILE_BYTES.name: 9}], ids=["whole", "in_blocks"]
)
def test_loads_files_with_special_characters_in_names(spark, tmp_path, limits):
    names = ["_eu_customs_data.csv", "_late/customs_data.csv", ".x_customs_data.csv"]
    names += ["customs_data_2024-03-01T12:00.csv", "customs_data{*}.gz.csv"]
    non_utf8_name = os.fsdecode(b"\xff_customs_data.csv")
    write_files(
        tmp_path / "in", dict.fromkeys([*names, non_utf8_name], "h\nC1,,HOLD,,,\n")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [CUSTOMS])
    with settings(spark, limits):
        load_new_files(
            warehouse, CUSTOMS, LandingFolder(spark, str(tmp_path / "in")), NOW
        )
    assert_same_rows(warehouse.raw(CUSTOMS).read().select("source_file"), zip(names))
    assert_same_rows(warehouse.rejected_files(NOW).select("problem"), [(UNREADABLE,)])


def test_failure_before_commit_leaves_one_history_row_per_file(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "in"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [REEFERS])
    write_files(tmp_path / "in", {"reefer1.csv": "h\na,,1", "reefer2.csv": "h\na"})
    with mock.patch.object(Folder, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_new_files(warehouse, REEFERS, landing, NOW)
    for name in ("reefer3.csv", "reefer4.csv"):
        write_files(tmp_path / "in", {name: ""})
        load_new_files(warehouse, REEFERS, landing, NOW)
    history_df = (
        warehouse.load_history().orderBy("source_file").select("outcome", "rows_loaded")
    )
    assert history_df.collect() == [
        ("LOADED", 1),
        ("REJECTED", 0),
        ("LOADED", 0),
        ("LOADED", 0),
    ]


def test_unreadable_file_is_retried_without_blocking_others(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "in"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [REEFERS])
    write_files(tmp_path / "in", {"reefer1.csv": "h\na,,1"})
    listing_rows = [("reefer1.csv", 6, NOW), ("reefer2.csv", 6, NOW)]
    listing_df = make_df(
        spark,
        listing_rows,
        "source_file string, file_size long, landed_at timestamp_ntz",
    )
    for _ in range(2):
        load_new_files(warehouse, REEFERS, landing, NOW, found=listing_df)
    write_files(tmp_path / "in", {"reefer2.csv": "h\nb,,2"})
    load_new_files(warehouse, REEFERS, landing, NOW)
    expected = [
        ("reefer1.csv", 1, None),
        ("reefer2.csv", 0, UNREADABLE),
        ("reefer2.csv", 1, None),
    ]
    attempts_df = warehouse.load_history().select(
        "source_file", "rows_loaded", "problem"
    )
    assert_same_rows(attempts_df, expected)


def test_only_changed_content_is_reloaded(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "in"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [REEFERS])
    for content, block_size in [
        ("h\na;;1", 99),
        ("h\na,,1", 99),
        ("h\na,,1", 4),
        ("h\na,,2", 99),
    ]:
        write_files(tmp_path / "in", {"reefer.csv": content})
        os.utime(tmp_path / "in/reefer.csv", (10**9, 10**9))
        with settings(spark, {WHOLE_FILE_BYTES.name: block_size}):
            load_new_files(warehouse, REEFERS, landing, NOW, reload_changed=True)
    outcomes = (
        warehouse.load_history().orderBy("load_number").select("outcome").collect()
    )
    assert outcomes == [("REJECTED",), ("LOADED",), ("LOADED",)]
    assert_same_rows(warehouse.raw(REEFERS).read().select("temperature"), zip("12"))


def test_flat_folder_is_listed_in_bounded_batches(tmp_path):
    write_files(
        tmp_path, {f"{index}.csv": "" for index in range(files.ROWS_PER_BATCH + 1)}
    )
    root_batch = pa.record_batch([[""], [True]], files.ENTRY_SCHEMA)
    batches = files.Store(LocalFileSystem(), str(tmp_path)).open_folders(
        [root_batch], recursive=False
    )
    assert [len(batch) for batch in batches] == [files.ROWS_PER_BATCH, 1]


def test_large_file_load_leaves_no_temp_files_in_shared_folder(spark, tmp_path):
    write_files(tmp_path / "in", {"reefer.csv": 'h\n"C\n1",,1\nC2,,2\n'})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [REEFERS])
    entries_before = sorted(os.listdir(get_shared_folder(spark)))
    with settings(spark, {WHOLE_FILE_BYTES.name: 5}):
        load_new_files(
            warehouse, REEFERS, LandingFolder(spark, str(tmp_path / "in")), NOW
        )
    assert_same_rows(
        warehouse.raw(REEFERS).read().select("container_id"), zip(["C\n1", "C2"])
    )
    assert sorted(os.listdir(get_shared_folder(spark))) == entries_before


def test_new_feed_requires_only_a_definition(spark, tmp_path):
    write_files(
        tmp_path / "in", {"reefer.csv": "h\nC1,2024-03-01 10:00:00,-17.5\nC2,,warm\n"}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), [REEFERS])
    run_feed_stages(warehouse, REEFERS, LandingFolder(spark, str(tmp_path / "in")), NOW)
    clean_df = warehouse.clean(REEFERS).read().select(*REEFERS.columns)
    assert_same_rows(clean_df, [("C1", datetime(2024, 3, 1, 10), -18)])
    errors_df = (
        warehouse.errors(REEFERS).read().select("error_logged_time", "error_reason")
    )
    assert_same_rows(errors_df, [(NOW, "NO_READING")])


def test_listing_includes_files_matching_no_feed(spark, tmp_path):
    contents = {
        "reefer.csv": "é",
        "reefer.CSV": "",
        "a/b c/reefer.csv": "abc",
        "_upload/.part": "x",
    }
    write_files(tmp_path, contents)
    (tmp_path / "nothing here").mkdir()
    listing_df = LandingFolder(spark, f"file:{tmp_path}").listing([REEFERS])
    expected = [
        (name, len(content.encode()), name == "reefer.csv")
        for name, content in contents.items()
    ]
    assert_same_rows(listing_df.dropna().drop("modified_at"), expected)


def test_restored_file_listing_matches_archive(spark, awkward_extract):
    expected = fetch_sql_rows(
        awkward_extract,
        """SELECT file_path, strlen(content), file_path GLOB 'container_movement*.csv',
                  file_path GLOB 'shipment_details*.csv', file_path GLOB '*customs_data*.csv'
           FROM landing_files""",
    )
    assert_same_rows(
        list_landing_files(spark, awkward_extract).drop("modified_at"), expected
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark, [("../escaped.csv", "x")], "file_path string, content string"
    )
    with pytest.raises(Exception, match="outside the landing folder"):
        LandingFolder(spark, str(tmp_path / "in")).restore(archive_df)
    assert not (tmp_path / "escaped.csv").exists()
