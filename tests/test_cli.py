"""End-to-end tests for every CLI command."""

import shlex
from collections import Counter

import pytest

from landfall.cli import main
from landfall.sources.staging_area import read_staging_area
from tests.support import (
    write_stream_input,
    make_envelope,
    frame,
    records,
    count_rows_by_value,
    write_data_folder,
    write_file,
)


@pytest.fixture
def landfall(spark, tmp_path, capfd):
    """Provide a CLI runner that expands ~ to the test's temp directory and returns stdout."""
    messages = records(
        make_envelope(
            "orders", "INSERT", {"id": "1", "amount": "5", "updatetime": "t1"}
        ),
        make_envelope(
            "orders", "UPDATE", {"id": "1", "amount": "6", "updatetime": "t2"}
        ),
        make_envelope(
            "orders", "INSERT", {"id": "2", "amount": "7", "updatetime": "t1"}
        ),
    )
    messages[-1]["topic"] = "other"
    write_stream_input(tmp_path / "archive", messages)
    frame(spark, "id int, amount int", (1, 0), (9, 0)).write.parquet(
        str(tmp_path / "stored")
    )

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)], spark)
        return capfd.readouterr().out

    return run_command


@pytest.mark.parametrize("mode", ["register", "append"])
def test_land_publishes_selected_topics_to_catalog(spark, landfall, mode):
    source_args = "--archive ~/archive --topics feed"
    landfall(
        f"land {source_args} --drain --out ~/out --prefix cli_{mode}_ --catalog {mode}"
    )

    assert count_rows_by_value(
        spark.table(f"cli_{mode}_shop.orders"), "id", "amount"
    ) == {("1", "5"): 1}
    assert '{"feed":{"0":2}}' in landfall("show-ledger --ledger ~/out/ledger")


def test_land_from_starting_offsets_and_verify(landfall, tmp_path):
    offsets = '{"feed":{"0":1}}'
    assert offsets in landfall(f"start-ledger --ledger ~/ledger --position '{offsets}'")
    landfall("land --archive ~/archive --drain --out ~/out --ledger ~/ledger")

    report = landfall("verify --archive ~/archive --out ~/out --ledger ~/ledger")
    assert "|shop-orders-INSERT|1|1|true|" in report.replace(" ", "")
    write_stream_input(
        tmp_path / "archive",
        records(make_envelope("goods", "INSERT", {"id": "1"}), first=1),
    )
    with pytest.raises(SystemExit, match="differ"):
        landfall("verify --archive ~/archive --out ~/out --ledger ~/ledger")


def test_merge_stream_into_typed_table(spark, landfall):
    landfall(
        "merge --archive ~/archive --drain --out ~/out --tables shop.orders "
        "--start-from shop.orders=~/stored --prefix cli_merged_ --register"
    )

    assert count_rows_by_value(
        spark.table("cli_merged_shop.orders"), "id", "amount"
    ) == Counter([("1", "6"), ("2", "7"), ("9", "0")])


def test_merge_bootstraps_from_landed_table_with_evolved_schema(
    spark, landfall, tmp_path
):
    write_stream_input(
        tmp_path / "archive",
        records(make_envelope("orders", "INSERT", {"gift": "yes"}), first=5),
    )
    landfall("land --archive ~/archive --drain --files-per-batch 1 --out ~/landed")
    landfall(
        "merge --archive ~/archive --drain --out ~/out --tables shop.orders --prefix cli_on_ "
        "--start-from shop.orders=~/landed/warehouse/table=ods_shop.orders --register"
    )

    assert count_rows_by_value(
        spark.table("cli_on_shop.orders"), "id", "amount", "gift"
    ) == Counter([("1", "6", None), ("2", "7", None), (None, None, "yes")])


def test_merge_with_custom_key_and_version_fields(spark, landfall, tmp_path):
    versions = [
        {"code": "a", "utime": "t2", "id": "1"},
        {"code": "a", "utime": "t1", "id": "2"},
    ]
    write_stream_input(
        tmp_path / "coupons", records(make_envelope("coupons", "UPDATE", *versions))
    )
    target_df = frame(spark, "code string, utime string", ("a", "t0"), ("b", "t0"))
    target_df.write.parquet(str(tmp_path / "old"))
    source_args = "--archive ~/coupons --drain"
    field_args = "--id-field code --version-field utime"

    landfall(
        f"merge {source_args} {field_args} --out ~/streamed --tables shop.coupons "
        "--start-from shop.coupons=~/old --prefix cli_ --register"
    )
    landfall(f"stage {source_args} --area ~/area --checkpoint ~/checkpoint")
    landfall(
        f"merge-area --area ~/area --key shop-coupons-UPDATE {field_args} --table ~/old "
        "--out ~/staged --register-as cli.coupons"
    )
    for name in ("cli_shop.coupons", "cli.coupons"):
        assert count_rows_by_value(spark.table(name), "code", "utime") == Counter(
            [("a", "t2"), ("b", "t0")]
        )


def test_stage_then_land_then_merge_from_error_area(spark, landfall, tmp_path):
    landfall(
        "stage --archive ~/archive --drain --area ~/area --checkpoint ~/checkpoint"
    )
    assert "ods_shop.orders" in landfall(
        "land-area --area ~/area --out ~/out --list-retired ~/old"
    )
    assert spark.read.text(str(tmp_path / "old")).count() == 2

    merge_args = "--area ~/out/errors --key shop-orders-UPDATE --table ~/stored"
    assert "replaced" in landfall(f"preview-merge {merge_args}")
    landfall(f"merge-area {merge_args} --out ~/merged --register-as cli.orders")
    assert count_rows_by_value(spark.table("cli.orders")) == Counter(
        [("1", "6"), ("9", "0")]
    )


def test_compact_and_copy(spark, landfall, folder):
    landfall(
        "stage --archive ~/archive --drain --area ~/area --checkpoint ~/checkpoint"
    )
    landfall("compact-area --area ~/area --out ~/compacted --files 1")
    landfall("copy-text --source ~/compacted --out ~/copy")

    assert read_staging_area(folder / "compacted").count() == 3
    assert spark.read.text((folder / "copy").path).count() == 3


def test_watch_writes_nothing(landfall, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    landfall("watch --archive ~/archive --drain")

    assert sorted(tmp_path.rglob("*")) == paths_before


def test_run_job_with_parameters(spark, landfall, data_dirs, tmp_path):
    landfall(
        f"run sample_rows_per_folder {data_dirs['sf0.001']} --set sample_size=2 --save ~/two"
    )

    assert count_rows_by_value(
        spark.read.parquet(str(tmp_path / "two")), "draw_no"
    ).keys() == {(1,), (2,)}


def test_brokers_option_requires_topics(landfall):
    with pytest.raises(ValueError, match="at least one topic"):
        landfall("land --brokers broker.invalid:9092 --out ~/out")


def test_single_pass_appends_and_merges_into_catalog_tables(spark, landfall, tmp_path):
    def make_line(order: str, number: str, utime: str) -> dict:
        return {"order": order, "number": number, "utime": utime}

    messages = records(
        make_envelope(
            "lines",
            "UPDATE",
            make_line("1", "2", "t2"),
            make_line("1", "2", "t1"),
            make_line("12", "", "t1"),
        ),
        make_envelope("payments", "INSERT", {"id": "5"}),
        first=9,
    )
    write_stream_input(tmp_path / "archive", messages)
    spark.sql("CREATE DATABASE cli_own_shop")
    spark.read.parquet(str(tmp_path / "stored")).write.saveAsTable(
        "cli_own_shop.orders"
    )
    for _ in range(2):
        landfall(
            "merge --archive ~/archive --drain --out ~/out --prefix cli_own_ --take-names "
            "--tables shop.orders shop.lines:order,number:utime "
            "--append-others --catalog append --table-format orc"
        )

    def count_rows(name: str, *columns: str) -> Counter:
        return count_rows_by_value(spark.table(f"cli_own_shop.{name}"), *columns)

    assert count_rows("orders", "id", "amount") == Counter(
        [("1", "6"), ("2", "7"), ("9", "0")]
    )
    assert count_rows("orders__before_merge") == Counter([(1, 0), (9, 0)])
    assert count_rows("lines") == Counter([("1", "2", "t2"), ("12", "", "t1")])
    assert count_rows("payments", "id") == {("5",): 1}
    assert all(
        path.endswith(".orc")
        for path in spark.table("cli_own_shop.payments").inputFiles()
    )
    orders_path = "~/out/merged/table=cli_own_shop.orders"
    assert "first-0" in landfall(
        f"list-superseded --table {orders_path} --keep-versions 1"
    )


def test_take_over_resumes_from_legacy_ledger(spark, landfall, tmp_path):
    write_file(tmp_path / "area/key=shop-orders-INSERT/a.txt", {"id": "1"})
    legacy_entry = {
        "entry_id": 7,
        "job_name": "old",
        "end_offset": '{"feed":{"0":1}}',
        "status": 9,
    }
    write_data_folder(tmp_path / "former", offset_ledger=[legacy_entry])
    for _ in range(2):
        landfall(
            "take-over --archive ~/archive --drain --area ~/area --out ~/out --catalog append "
            "--prefix cli_after_ --former-ledger ~/former/offset_ledger.parquet "
            "--ledger-name cli.ledger"
        )

    assert count_rows_by_value(spark.table("cli_after_shop.orders"), "id") == Counter(
        [("1",), ("2",)]
    )
    entries = spark.table("cli.ledger").sort("entry_id").collect()
    assert [(entry.entry_id, entry.status) for entry in entries] == [
        (7, 1),
        (8, 1),
        (9, 1),
        (10, 1),
        (11, 9),
    ]
    assert entries[-1].end_offset == '{"feed":{"0":2},"other":{"0":3}}'
