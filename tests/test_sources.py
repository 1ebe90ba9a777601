from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lossrun.schema import RAW_CLAIM_SCHEMA
from lossrun.sources import warehouse as warehouse_module
from lossrun.sources.files import FORMATS, read_raw_folder
from lossrun.sources.scratch import scratch_folder, shared_folder
from tests.support import assert_same_table, build, column

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    *(None, "", " ", "N/A", "null", "\\N", "007", "  padded\t", "#comment", "\xa0é😀Й"),
    *(
        '"',
        '""',
        '"quoted"',
        'a,"b",c',
        ",",
        "\\",
        'end\\"',
        "\n",
        "a\r\nb",
        "a\rb",
        "tail\r",
    ),
    *(
        "long " * 5000,
        "a\0b",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "\N{LINE SEPARATOR}",
    ),
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_claims(spark, output, file_format):
    rows = [
        {"accident_type": text, "claim_amount": "0.0005"} for text in EDGE_CASE_TEXTS
    ]
    claims = build(spark, "claims", rows).repartition(3)
    output.write("claims", claims, file_format)
    assert_same_table(output.write("claims", claims, file_format), claims)


@pytest.mark.parametrize("file_format", FORMATS)
def test_raw_reader_converts_only_missing_value_tokens_to_null(
    spark, output, file_format
):
    texts = [
        *EDGE_CASE_TEXTS,
        "NA",
        "NULL",
        "NaN",
        "nan",
        "None",
        "Unknown",
        " NA",
        "none",
    ]
    raw = build(
        spark, "raw_claims", [{"claim_id": text, "fraud_flag": text} for text in texts]
    )
    output.write("landing", raw.repartition(3), file_format)
    loaded_df = read_raw_folder(spark, output.path("landing"), file_format)
    null_tokens = {"", "N/A", "NA", "NULL", "null", "NaN", "nan", "None"}
    expected = [None if text in null_tokens else text for text in texts]
    assert column(loaded_df, "claim_id") == column(loaded_df, "fraud_flag") == expected


def test_csv_with_windows_line_endings(spark, tmp_path):
    lines = [",".join(RAW_CLAIM_SCHEMA.names), "7,CLM1" + "," * 22 + "0", ""]
    (tmp_path / "sheet.csv").write_bytes("\r\n".join(lines).encode())
    [row] = read_raw_folder(spark, str(tmp_path), "csv").collect()
    assert (row.row_id, row.claim_id, row.customer_id, row.fraud_flag) == (
        7,
        "CLM1",
        None,
        "0",
    )


def test_csv_with_mismatched_headers_is_rejected(spark, output):
    raw = build(spark, "raw_claims", [{}]).withColumnRenamed("claim_id", "ticket")
    output.write("landing", raw, "csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw_folder(spark, output.path("landing"), "csv").collect()


def test_write_rejects_overwriting_source_folder(spark, output):
    stored_df = output.write("two words", spark.range(3))
    with pytest.raises(ValueError, match="read from it"):
        output.write("two words", stored_df.filter("id > 0"))
    assert output.write("two", stored_df).count() == 3


def test_require_reports_missing_outputs(spark, output):
    output.write("there", spark.range(1))
    with pytest.raises(FileNotFoundError, match="absent$"):
        output.require(["there", "absent"])


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    assert scratch_folder(spark, "trial").startswith(shared_folder(spark))
    assert scratch_folder(spark, "trial") != scratch_folder(spark, "trial")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def build_key_value_df(spark, **values):
    return spark.createDataFrame(
        list(values.items()), "key string, value int"
    ).coalesce(1)


def test_writes_are_invisible_until_committed(spark, output):
    writer = output.warehouse("store")
    writer.replace("table", build_key_value_df(spark, a=1))
    assert "table" not in output.warehouse("store")
    writer.commit()
    uncommitted_writer = output.warehouse("store")
    uncommitted_writer.upsert("table", build_key_value_df(spark, a=2), ["key"])
    assert dict(uncommitted_writer.read("table").collect()) == {"a": 2}
    assert dict(output.warehouse("store").read("table").collect()) == {"a": 1}


@pytest.mark.parametrize("change_share", [0.5, 100])
def test_changes_are_merged_and_compacted_without_loss(
    spark, output, monkeypatch, change_share
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SHARE", change_share)
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 2)
    stale = build_key_value_df(spark, a=0, b=0, d=0)
    changes = [
        lambda store: store.replace("table", build_key_value_df(spark, a=1, b=1, c=1)),
        *(
            lambda store, k=key: store.append(
                "table", build_key_value_df(spark, **{k: 0})
            )
            for key in "xyz"
        ),
        lambda store: store.upsert(
            "table", build_key_value_df(spark, a=2, d=2), ["key"]
        ),
        lambda store: store.upsert(
            "table", build_key_value_df(spark, a=3), ["key"], stale=stale
        ),
        lambda store: store.upsert("table", build_key_value_df(spark, x=4), ["key"]),
        lambda store: store.upsert("table", build_key_value_df(spark, d=5), ["key"]),
    ]
    for apply_change in changes:
        store = output.warehouse("store")
        apply_change(store)
        store.commit()
    expected = sorted({"a": 3, "c": 1, "d": 5, "x": 4, "y": 0, "z": 0}.items())
    store = output.warehouse("store")
    assert store.version == len(changes)
    assert sorted(store.read("table").collect()) == expected
    store.compact("table")
    assert sorted(store.read("table").collect()) == expected
    assert len({Path(file).parent for file in store.read("table").inputFiles()}) == 1


@pytest.mark.parametrize("method", ["upsert", "append_missing"])
def test_write_amplification_is_bounded(spark, output, monkeypatch, method):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_FOLDERS", 6)
    store = output.warehouse("store")
    amplification_factors = []
    for batch in range(48):
        batch_df = spark.range(1000 * batch, 1000 * (batch + 1), numPartitions=1)
        getattr(store, method)(
            "table", batch_df.selectExpr("id", "xxhash64(id) AS value"), ["id"]
        )
        files = Path(store.root).glob("table/*/*.parquet")
        amplification_factors.append(
            sum(pq.read_metadata(file).num_rows for file in files)
            / (1000 * (batch + 1))
        )
        assert len(store.folders()) <= 7
    assert store.read("table").count() == 48_000
    assert max(amplification_factors) < 5


def test_high_water_mark_is_maintained_without_rescanning_table(
    spark, output, monkeypatch
):
    store = output.warehouse("store")
    store.replace("table", build_key_value_df(spark, a=7))
    assert store.highest("table", "value") == 7
    store.append("table", build_key_value_df(spark, b=9))
    store.compact("table")
    store.commit()
    monkeypatch.delattr(warehouse_module.Warehouse, "read")
    assert output.warehouse("store").highest("table", "value") == 9


def test_conflicting_commit_is_rejected(output):
    first_writer = output.warehouse("store")
    second_writer = output.warehouse("store")
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
