"""Tests for input tables, CSV I/O, checkpoint storage and incremental tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from coverledger import schemas
from coverledger.sources import incremental, storage
from coverledger.sources.csv_files import read_csv, write_csv
from coverledger.sources.incremental import BatchLog, KeyedTable
from coverledger.sources.tables import MissingInputError, Tables
from tests.builders import make_dataframe, write_rows

KEY_TEXT_SCHEMA = {"key": "int", "text": "string"}


def test_reads_each_table_from_first_directory_containing_it(spark, tmp_path):
    write_rows(tmp_path / "online/roster.parquet", schemas.ROSTER, [{"staff_row": 1}])
    write_rows(tmp_path / "mirror/roster.parquet", schemas.ROSTER, [{"staff_row": 2}])
    write_rows(
        tmp_path / "mirror/rate_card.parquet", schemas.RATE_CARD, [{"rate_row": 3}]
    )
    tables = Tables(
        spark,
        [f"{tmp_path}/gone", f"{tmp_path}/online", f"{tmp_path}/mirror"],
        check=True,
    )
    assert (tables.roster.first().staff_row, tables.rates.first().rate_row) == (1, 3)
    with pytest.raises(MissingInputError, match="policy_ledger is missing"):
        tables.read("policy_ledger")


def test_schema_validation_reports_all_errors(spark, tmp_path):
    invalid_schema = {
        **{name: dtype for name, dtype in schemas.ROSTER.items() if name != "title"},
        "phone": "bigint",
    }
    write_rows(tmp_path / "roster.parquet", invalid_schema, [])
    with pytest.raises(
        schemas.SchemaError,
        match="roster: column phone is bigint.*column title is missing",
    ):
        Tables(spark, str(tmp_path), check=True).read("roster")


def test_csv_round_trip_preserves_all_characters(spark, tmp_path):
    # Synthetic edge-case values.
    values = [
        "007",
        " a ",
        "\ta\t",
        "a\rb",
        "a\r\nb\n",
        "\n",
        "\r",
        "a,b",
        '"',
        '""',
        'a"b"',
        "\\",
        '\\"',
        "a\\",
    ]
    values += [
        "nan",
        "None",
        "null",
        "#x",
        "1e5",
        "e\N{COMBINING ACUTE ACCENT}",
        "text",
        "x" * 20_000,
        "",
        None,
    ]
    written_df = write_csv(
        make_dataframe(spark, KEY_TEXT_SCHEMA, enumerate(values)).repartition(3),
        f"{tmp_path}/export",
    )
    assert len(list(tmp_path.glob("export/*.csv"))) == 3
    assert sorted(written_df.collect()) == [
        (key, value or None) for key, value in enumerate(values)
    ]
    assert written_df.count() == len(values)
    assert len(written_df.select("text").collect()) == len(values)


def test_csv_with_windows_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'key,text\r\n1,007\r\n2,"a\nb"\r\n')
    assert read_csv(
        spark, str(tmp_path), KEY_TEXT_SCHEMA, line_ending="\r\n"
    ).collect() == [(1, "007"), (2, "a\nb")]


def test_read_csv_fails_on_header_mismatch_in_any_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text("key,text\n1,a\n")
    (tmp_path / "swapped.csv").write_text("text,key\nb,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), KEY_TEXT_SCHEMA).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialize_deletes_replaced_checkpoint_but_not_source_table(spark, tmp_path):
    source_df = storage.write_table(spark.range(3), f"{tmp_path}/given")
    first_df = storage.materialize(source_df, replacing=source_df)
    replaced_files = first_df.inputFiles()
    second_df = storage.materialize(first_df.filter("id > 0"), replacing=first_df)
    assert (source_df.count(), second_df.count()) == (3, 2)
    assert replaced_files and not any(
        storage.exists(spark, path) for path in replaced_files
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONFIG_KEY):
        storage.new_temp_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_TEXT_SCHEMA)
    assert log.read().collect() == []
    log.append(make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, "a")]), 0)
    log.append(make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, "a")]), 0)
    write_rows(
        Path(tmp_path, "00000001-level0-crashed/part.parquet"),
        KEY_TEXT_SCHEMA,
        [{"key": 9}],
    )
    log.append(make_dataframe(spark, KEY_TEXT_SCHEMA, [(2, "b")]), 1)
    assert sorted(log.read().collect()) == [(1, "a"), (2, "b")]


def test_keyed_table_replaces_rows_by_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "FOLD_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path), KEY_TEXT_SCHEMA, ["key"])
    table.replace(
        make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    )
    table.replace(
        make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, "e")]),
        also_clear=make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, None), (2, None)]),
    )
    assert sorted(table.read().collect()) == [(1, "e"), (3, "d")]
    table.replace(make_dataframe(spark, KEY_TEXT_SCHEMA, [(4, "f")]))
    assert all("-level1-" in path for path in table.read().inputFiles())
    table.replace(make_dataframe(spark, KEY_TEXT_SCHEMA, [(3, "g")]))
    assert sorted(table.read().collect()) == [(1, "e"), (3, "g"), (4, "f")]
    table.replace(
        make_dataframe(spark, KEY_TEXT_SCHEMA, []),
        also_clear=make_dataframe(spark, KEY_TEXT_SCHEMA, [(1, None)]),
    )
    table.replace(make_dataframe(spark, KEY_TEXT_SCHEMA, [(3, "h")]))
    assert all("-level1-" in path for path in table.read().inputFiles())
    assert sorted(table.read().collect()) == [(3, "h"), (4, "f")]


def test_batch_log_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "FOLD_AFTER", 2)
    log = BatchLog(spark, str(tmp_path), KEY_TEXT_SCHEMA, partition_by="key")
    for batch_id in range(6):
        log.append(
            make_dataframe(
                spark, KEY_TEXT_SCHEMA, [(batch_id % 2 or None, str(batch_id))]
            ),
            batch_id,
        )
        assert len(log.batch_numbers()) == (batch_id + 1).bit_count()
    assert log.read().sort("text").collect() == [
        (batch_id % 2 or None, str(batch_id)) for batch_id in range(6)
    ]
