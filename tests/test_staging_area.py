"""Test loading, merging and compacting staged text files on a real filesystem."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from landfall.batch.journal import Journal
from landfall.batch.landing import Landing
from landfall.batch.staged_area import AreaLanding
from landfall.batch.staged_tables import (
    append_folder,
    merge_folder,
    preview_folder_merge,
)
from landfall.batch.text_files import compact_folders, copy_lines
from landfall.functions.folder_names import unescape
from landfall.plans.index import all_jobs
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import RANK, KeyedTable, Upkeep
from landfall.sinks.tables import BatchTable
from landfall.sources.messages import read_archive_stream
from landfall.sources.staging_area import read_staging_area
from landfall.streaming.runner import DRAIN_TRIGGER
from landfall.streaming.staging import stage_stream
from tests.support import (
    write_stream_input,
    make_envelope,
    fail_once,
    frame,
    records,
    count_rows_by_value,
    staged,
    write_data_folder,
    write_file,
)

# All staged lines in these tests are synthetic, including the malformed ones.
INSERTS = "shop-orders-INSERT"
UPDATES = "shop-orders-UPDATE"
ORDER_SCHEMA = "id string, amount string, updatetime string"


@pytest.fixture
def area(tmp_path) -> Path:
    return tmp_path / "area"


@pytest.fixture
def job(folder) -> AreaLanding:
    return AreaLanding(
        Journal(folder / "area", folder / "journal"), Landing.below(folder / "out")
    )


def test_pass_loads_only_key_folders_and_leaves_source_files_in_place(job, area):
    write_file(area / f"key={INSERTS}/a.txt", {"id": "1"}, {"id": "1"}, '{"id":')
    write_file(area / f"key={UPDATES}/a.txt", ' {"id": "1"}')
    write_file(area / "key=shop-promo-log-INSERT/a.txt", {"id": "2"})
    write_file(area / f"key={INSERTS}/b.txt.tmp", {"id": "3"})
    write_file(area / "other/a.txt", {"id": "4"})
    paths_before = sorted(area.rglob("*"))

    assert count_rows_by_value(job.run_pass()) == Counter(
        [
            (f"key={INSERTS}", "ods_shop.orders", 2, 1),
            (f"key={INSERTS}", "error", 1, 0),
            (f"key={UPDATES}", "error", 1, 1),
            ("key=shop-promo-log-INSERT", "error", 1, 1),
        ]
    )
    assert count_rows_by_value(job.landing.errors.read(), "line_text") == Counter(
        [('{"id":',), (' {"id": "1"}',), ('{"id": "2"}',)]
    )
    assert job.journal.retired_files().count() == 3
    assert sorted(area.rglob("*")) == paths_before


def test_later_passes_load_only_new_files_and_keep_earlier_errors(job, area):
    assert job.run_pass().isEmpty()
    write_file(area / f"key={UPDATES}/a.txt", {"id": "1"})
    job.run_pass()
    assert job.run_pass().isEmpty()
    write_file(area / f"key={UPDATES}/b.txt", {"id": "2"})

    assert count_rows_by_value(job.run_pass(), "line_count") == {(1,): 1}
    assert count_rows_by_value(job.landing.read(), "id") == Counter([("1",), ("2",)])


def test_failed_pass_is_retried_with_same_files(job, area):
    write_file(area / f"key={INSERTS}/a.txt", {"id": "1"})
    with fail_once(Landing, "land", "after"), pytest.raises(RuntimeError):
        job.run_pass()
    assert job.journal.retired_files().isEmpty()
    write_file(area / f"key={INSERTS}/b.txt", {"id": "2"})
    job.run_pass()
    job.run_pass()

    assert count_rows_by_value(job.landing.read(), "id") == Counter([("1",), ("2",)])


def test_loads_only_files_committed_by_staging_stream(job, area, folder, tmp_path):
    def stage_row(row_id: str) -> None:
        write_stream_input(
            tmp_path / "inbox",
            records(make_envelope("zone/x", "INSERT", {"id": row_id})),
        )
        stage_stream(
            read_archive_stream(folder / "inbox"),
            folder / "area",
            folder / "progress",
            DRAIN_TRIGGER,
        )

    job = replace(job, read_name=unescape)
    stage_row("1")
    job.run_pass()
    [processed_file] = area.glob("key=*/*.txt")
    processed_file.unlink()
    write_file(processed_file.with_name("part-of-a-failed-task.txt"), {"id": "stray"})
    stage_row("2")
    job.run_pass()

    assert count_rows_by_value(job.landing.read(), "destination", "id") == Counter(
        [("ods_shop.zone/x", "1"), ("ods_shop.zone/x", "2")]
    )


def test_append_adds_files_without_rewriting_existing_ones(spark, folder, area):
    write_file(
        area / f"key={INSERTS}/a.txt", "17", *({"x": 0, "id": str(n)} for n in range(9))
    )
    table = BatchTable(folder / "orders")
    errors = ErrorArea(folder / "errors")
    table.append(frame(spark, ORDER_SCHEMA, ("0", "5", None)))
    existing_files = set(table.read().inputFiles())
    append_folder(folder / "area", INSERTS, table, errors, batch=1, files=3)

    assert table.read().count() == 10
    assert len(set(table.read().inputFiles()) ^ existing_files) == 3
    assert count_rows_by_value(errors.read(), "line_text") == {("17",): 1}


def test_merge_result_matches_preview(spark, folder, area):
    def make_update(row_id, amount, updatetime) -> dict:
        return {"updatetime": updatetime, "amount": amount, "id": row_id}

    write_file(
        area / f"key={UPDATES}/a.txt",
        make_update("1", "tied", "t2"),
        make_update("3", "new", None),
    )
    write_file(
        area / f"key={UPDATES}/b.txt",
        make_update("1", "tied too", "t2"),
        make_update("1", "last", "t2"),
        make_update("1", "older", "t1"),
        "",
    )
    table = KeyedTable(folder / "orders", ["id"], Upkeep(rewrite_share=0, files=2))
    journal = Journal(folder / "area", folder / "journal", UPDATES)
    errors = ErrorArea(folder / "errors")
    existing_df = frame(
        spark, ORDER_SCHEMA, ("1", "x", "t9"), ("1", "y", None), (None, "z", "t")
    )
    table.start_from(existing_df)
    preview_df = preview_folder_merge(folder / "area", UPDATES, existing_df)
    merge_folder(journal, table, errors)

    assert count_rows_by_value(preview_df, "id", "amount", "outcome") == Counter(
        [("1", "last", "replaced"), ("3", "new", "inserted"), (None, "z", "kept")]
    )
    assert count_rows_by_value(table.read().drop(RANK)) == count_rows_by_value(
        preview_df.drop("outcome")
    )
    assert len(table.read().inputFiles()) == 2

    write_file(
        area / f"key={UPDATES}/_c.txt",
        make_update("3", "later", None),
        make_update(None, "n", None),
    )
    for _ in range(2):
        merge_folder(journal, table, errors)
    assert count_rows_by_value(table.read(), "amount") == Counter(
        [("last",), ("later",), ("z",), ("n",)]
    )
    assert count_rows_by_value(errors.read(), "line_text") == {("",): 1}


@pytest.mark.parametrize("max_files", [1, 3])
def test_compaction_preserves_all_lines_per_folder(folder, area, tmp_path, max_files):
    for i in range(12):
        write_file(area / f"key=a-{i % 2}-INSERT/{i}.txt", "", " x", {"id": i})
    original_df = read_staging_area(folder / "area")
    compact_folders(original_df, folder / "compacted", max_files)
    compacted_df = read_staging_area(folder / "compacted")

    assert count_rows_by_value(
        compacted_df, "stage_key", "line_text"
    ) == count_rows_by_value(original_df, "stage_key", "line_text")
    file_counts = Counter(
        file.parent for file in (tmp_path / "compacted").glob("*/*.txt")
    )
    assert max(file_counts.values()) <= max_files


def test_copy_does_not_overwrite_existing_folder(spark, folder, area):
    write_file(area / "key=a/1.txt", "one", "")
    write_file(area / "2.txt", ' "two" ')
    copy_lines(folder / "area", folder / "backup")

    with pytest.raises(FileExistsError):
        copy_lines(folder / "area", folder / "backup")
    copied_df = spark.read.text((folder / "backup").path)
    assert count_rows_by_value(copied_df) == Counter([("one",), ("",), (' "two" ',)])


def test_staged_folders_and_their_archive_produce_same_report(
    spark, job, area, tmp_path
):
    long_name = "%2F" * 70
    destination_by_path = {
        "key=shop-a%2Db-INSERT/a.txt": "ods_shop.a%2Db",
        "key=shop-zone%2Frates-INSERT/[a]*.txt": "ods_shop.zone%2Frates",
        "key=shop-zone%2Frates-UPDATE/a.txt": "error",
        f"key=shop-{long_name}-INSERT/a.txt": f"ods_shop.{long_name}",
        f"key=shop-{long_name}-DELETE/a.txt": "error",
        "key=shop-100% é+-INSERT/_b.txt": "ods_shop.100% é+",
        "key=/.c.txt": "error",
    }
    for path in destination_by_path:
        write_file(area / path, {"id": "1"})
    archived_lines = [
        line for path in destination_by_path for line in staged(path, {"id": "1"})
    ]
    data_dir = write_data_folder(tmp_path / "data", staged_lines=archived_lines)

    expected = Counter(
        (path.split("/")[0], destination, 1, 1)
        for path, destination in destination_by_path.items()
    )
    assert count_rows_by_value(job.run_pass()) == expected
    assert (
        count_rows_by_value(all_jobs()["land_staged_folders"](spark, data_dir))
        == expected
    )
    assert (
        tmp_path / "out/errors/landed_batch=1/key=shop-zone%2Frates-UPDATE"
    ).is_dir()


def test_byte_order_mark_is_preserved_in_line_text(spark, tmp_path):
    line = '\ufeff{"id":"1"}'
    data_dir = write_data_folder(
        tmp_path / "data", staged_lines=staged(f"key={INSERTS}/a.txt", line, line)
    )

    def run_job(job_name: str, *columns: str) -> Counter:
        return count_rows_by_value(all_jobs()[job_name](spark, data_dir), *columns)

    assert run_job("copy_text_lines") == {(line,): 2}
    assert run_job("compact_staged_files", "line_count", "byte_count") == {(2, 26): 1}
    assert run_job("land_staged_folders") == {(f"key={INSERTS}", "error", 2, 0): 1}
    assert run_job("append_staged_inserts") == {}


def test_size_based_compaction_writes_more_files_for_larger_folders(
    folder, area, tmp_path
):
    write_file(area / "key=large/a.txt", *["x" * 99] * 600)
    write_file(area / "key=small/a.txt", "x", "y")
    compact_folders(
        read_staging_area(folder / "area"), folder / "compacted", 1, file_bytes=10_000
    )

    file_counts = Counter(
        file.parent.name for file in (tmp_path / "compacted").glob("*/*.txt")
    )
    assert file_counts == {"key=large": 6, "key=small": 1}
