"""Tests for CSV files, manifests, snapshots and scratch space."""

import gzip
import json
from itertools import accumulate, product
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cupel.errors import (
    CupelError,
    HeaderMismatchError,
    MalformedRecordError,
    MissingDatasetError,
)
from cupel.functions.csv_records import BYTE_ORDER_MARK
from cupel.session import get_conf_bytes
from cupel.silver.changes import diff_latest_snapshots
from cupel.sources import csv_files, csv_pieces
from cupel.sources.batches import BatchFolder
from cupel.sources.csv_files import (
    csv_errors_explained,
    csv_writer,
    parse_chunks,
    read_csv,
    write_chunks,
)
from cupel.sources.csv_pieces import CsvFiles
from cupel.sources.scratch import disposable_scratch, materialize
from cupel.sources.snapshots import SnapshotFolder
from cupel.sources.storage import literal
from cupel.sources.table_folders import TableFolder
from cupel.sources.tables import create_local_df
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import (
    get_parquet_mtimes,
    sort_nulls_first,
    rows_of,
    settings,
    started_jobs,
    write_csv,
    write_text,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "300"}


@examples(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text('a,"\\ \r\n\0#é', max_size=6), max_size=40),
    st.sampled_from([1, 3]),
)
def test_csv_round_trip_only_changes_empty_strings_to_null(
    spark, tmp_path_factory, texts, width
):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    schema = ", ".join(f"c{i} string" for i in range(width))
    csv_writer(
        create_local_df(
            spark, [(text,) * width for text in texts + EDGE_CASE_TEXTS], schema
        )
    ).save(path)
    assert rows_of(read_csv(spark, [path], schema)) == sort_nulls_first(
        (text or None,) * width for text in texts + EDGE_CASE_TEXTS
    )


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    rows = [
        ("".join(chars),) * 2
        for length in range(1, 5)
        for chars in product('a,"\\ \r\n\0', repeat=length)
    ]
    csv_writer(create_local_df(spark, rows, "a string, b string")).save(
        f"{tmp_path}/out"
    )
    assert rows_of(read_csv(spark, [f"{tmp_path}/out"])) == sort_nulls_first(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "texts",
    [["plain", 'a,"b"', None], [*EDGE_CASE_TEXTS, "long\n" * 400]],
    ids=["one_line", "line_breaks"],
)
def test_oversized_file_is_read_in_splits_alongside_small_files(
    spark, tmp_path, texts, line_end
):
    rows = [(i, texts[i % len(texts)]) for i in range(150)]
    write_csv(
        tmp_path / "large.csv", [(BYTE_ORDER_MARK + "N", "Text"), *rows[1:]], line_end
    )
    write_csv(tmp_path / "small.csv", [("n", "text"), rows[0]], line_end)
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, [str(tmp_path)], "n int, text string")
        assert rows_of(df) == [(i, text or None) for i, text in rows]


# Raw CSV fields mapped to their expected parsed values.
CSV_FIELD_CASES = {
    "": None,
    '""': None,
    " ": " ",
    '26" wheel': '26" wheel',
    ' "a"': ' "a"',
    '"a\r\nb"': "a\r\nb",
    '"\n"': "\n",
    '"a\r"': "a\r",
    '""",\n"""': '",\n"',
    '"' + "long,\n\n" * 60 + '"': "long,\n\n" * 60,
    "é\\": "é\\",
}


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([1, 3]),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_chunking_preserves_rows_and_bytes_at_any_split_size(
    spark, tmp_path_factory, rng, width, line_end, has_bom
):
    records = [rng.choices(list(CSV_FIELD_CASES), k=width) for _ in range(60)]
    lines = [
        BYTE_ORDER_MARK * has_bom + ",".join("abc"[:width]),
        *map(",".join, records),
    ]
    write_text(
        path := tmp_path_factory.mktemp("csv") / "a b.csv",
        line_end.join(lines) + line_end * has_bom,
    )
    expected = sort_nulls_first(
        map(CSV_FIELD_CASES.get, record) for record in records if record != [""]
    )
    for split_bytes in (1 << 20, rng.randrange(40, 400)):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
            chunks_df = materialize(
                CsvFiles.below(spark, [str(path)]).pieces().coalesce(2), "pieces"
            )
        assert (
            rows_of(
                parse_chunks(
                    chunks_df, ", ".join(f"{name} string" for name in "abc"[:width])
                )
            )
            == expected
        )
        assert b"".join(row[-1] for row in rows_of(chunks_df)).rstrip(
            b"\n"
        ) == path.read_bytes().rstrip(b"\n")


@pytest.mark.parametrize(
    "session_settings", [{}, SMALL_SPLITS_CONF], ids=["whole", "split"]
)
@pytest.mark.parametrize("broken", ['1,"never closed', '1,"closed"early', "1"])
def test_malformed_record_raises_same_error_at_any_split_size(
    spark, tmp_path, broken, session_settings
):
    # The malformed records are synthetic test data.
    write_text(
        tmp_path / "odd.csv", "a,b\n" + "1,x\n" * 100 + f"{broken}\n" + "2,y\n" * 200
    )
    with settings(spark, session_settings), pytest.raises(
        MalformedRecordError, match="odd"
    ), csv_errors_explained():
        read_csv(spark, [str(tmp_path)], "a int, b string").collect()


def test_reads_uncompressed_file_with_gz_extension(spark, tmp_path):
    write_text(tmp_path / "plain [1].gz", "a\n1\n")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"a\n2\n"))
    assert rows_of(read_csv(spark, [str(tmp_path)], "a int")) == [(1,), (2,)]


@pytest.mark.parametrize(("rows", "note"), [(1, "x"), (200, "x"), (200, "x\ny")])
@pytest.mark.parametrize("header", [("b", "a"), ("a", "b", "c"), ()])
def test_header_mismatch_raises_with_file_name(spark, tmp_path, header, rows, note):
    write_csv(tmp_path / "right.csv", [("A", "B"), ("1", "2")])
    write_csv(tmp_path / "wrong.csv", [header, *[(note,) * len(header)] * rows])
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        HeaderMismatchError, match="wrong.csv"
    ), csv_errors_explained():
        read_csv(spark, [str(tmp_path)], "a string, b string").collect()


def test_validates_header_of_every_oversized_file(spark, tmp_path):
    for i in range(6):
        write_csv(tmp_path / f"{i}.csv", [("a", "b"), *[("1", "2")] * 300])
    write_csv(tmp_path / "smallest.csv", [("b", "a"), *[("1", "2")] * 200])
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        HeaderMismatchError, match="smallest"
    ), csv_errors_explained():
        read_csv(spark, [str(tmp_path)], "a string, b string").count()


@pytest.mark.parametrize("record", ["1", "1,2,3", "x,2"])
def test_record_schema_mismatch_raises_with_file_name(spark, tmp_path, record):
    write_text(tmp_path / "odd.csv", f"a,b\n1,2\n{record}\n")
    with pytest.raises(MalformedRecordError, match="odd.csv"), csv_errors_explained():
        read_csv(spark, [str(tmp_path)], "a int, b int").collect()


def test_small_files_are_copied_byte_for_byte(spark, tmp_path):
    # The malformed files are synthetic test data.
    files = [b'a,b\r\n"1",""\r\n', b"\xef\xbb\xbfa,b\ncaf\xe9\n\n", b'a,a\n"open\n']
    (tmp_path / "in").mkdir()
    for i, content in enumerate([*files, b"a,b\n1,2"]):
        (tmp_path / "in" / f"{i}.csv").write_bytes(content)
    write_chunks(CsvFiles.below(spark, [f"{tmp_path}/in"]).pieces(), f"{tmp_path}/out")
    assert sorted(part.read_bytes() for part in tmp_path.glob("out/part-*")) == sorted(
        [*files, b"a,b\n1,2\n"]
    )


@pytest.mark.parametrize("name", ["large.csv", "packed.csv.gz"])
def test_large_and_compressed_files_are_copied_record_by_record(spark, tmp_path, name):
    rows = [(str(i), f"two\nlines {i}") for i in range(200)]
    write_csv(source_path := tmp_path / name, [("n", "text"), *rows])
    if name.endswith(".gz"):
        source_path.write_bytes(gzip.compress(source_path.read_bytes()))
    with settings(spark, SMALL_SPLITS_CONF):
        write_chunks(
            CsvFiles.below(spark, [str(source_path)]).pieces(), f"{tmp_path}/out"
        )
    assert rows_of(read_csv(spark, [f"{tmp_path}/out"])) == sort_nulls_first(rows)


# Synthetic edge cases: a byte order mark, an unclosed quote and a missing trailing newline.
EDGE_CASE_FILES = {
    "marked": f'{BYTE_ORDER_MARK}a,"b\nc\nd"\r\n' + '1,"x\r\ny"\r\n,\r\n\r\n' * 12,
    "unclosed": 'a,"b\nc\nd"\r\n' + "1,x\n" * 30 + '2,"open\n' + "3,y\n" * 20,
    "unended": 'a,"b\nc\nd"\r\n' + "1,x\n" * 30 + "2,y",
}


@pytest.mark.parametrize(
    ("ending", "pack", "skipped"),
    [("gz", gzip.compress, BYTE_ORDER_MARK), ("csv", bytes, "")],
    ids=["packed", "plain"],
)
def test_unsplit_files_are_chunked_in_one_pass(spark, tmp_path, ending, pack, skipped):
    for name, text in {**EDGE_CASE_FILES, "empty": ""}.items():
        (tmp_path / f"{name}.{ending}").write_bytes(pack(text.encode()))
    with settings(
        spark, SMALL_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        with started_jobs(spark) as jobs:
            chunks = rows_of(CsvFiles.below(spark, [str(tmp_path)]).pieces())

    assert {Path(path).stem for path, *_ in chunks} == EDGE_CASE_FILES.keys()
    for name, text in EDGE_CASE_FILES.items():
        _, offsets, headers, contents = zip(
            *(chunk for chunk in chunks if Path(chunk[0]).stem == name), strict=True
        )
        assert (
            b"".join(contents)
            == text.removeprefix(skipped).encode().removesuffix(b"\n") + b"\n"
        )
        assert offsets == (0, *accumulate(map(len, contents[:-1])))
        assert headers[0] == b"" and set(headers[1:]) == {b'a,"b\nc\nd"\r\n'}
        assert all(content.count(b'"') % 2 == 0 for content in contents[:-1])
    assert len(jobs) == 2, "one job lists the files, and one reads them"


def test_only_files_exceeding_split_size_are_read_twice(spark, tmp_path, monkeypatch):
    rows = [(1, "x\ny"), (1, "x\ny"), (None, None)]
    summarized_files = set()
    original_chained = csv_pieces._chained
    for name, copies in {"small": 1, "large": 10, "oversized": 50}.items():
        write_csv(tmp_path / f"{name}.csv", [("n", "text"), *rows * copies])

    def spy_chained(summaries, *args):
        summarized_files.update(summary.file for summary in summaries)
        return original_chained(summaries, *args)

    monkeypatch.setattr(csv_pieces, "_chained", spy_chained)
    with settings(spark, SMALL_SPLITS_CONF):
        assert rows_of(
            read_csv(spark, [str(tmp_path)], "n int, text string")
        ) == sort_nulls_first(rows * 61)
    assert len(summarized_files) == 1


def test_large_file_that_grows_after_listing_is_rejected(spark, tmp_path):
    write_text(path := tmp_path / "growing.csv", "a\n" + "1\n" * 50)
    with settings(spark, SMALL_SPLITS_CONF):
        chunks_df = CsvFiles.below(spark, [str(path)]).pieces()
        write_text(path, "a\n" + "1\n" * 60)
        with pytest.raises(CupelError, match="changed"):
            write_chunks(chunks_df, f"{tmp_path}/out")


def test_unterminated_header_in_compressed_file_raises_with_file_name(spark, tmp_path):
    # The malformed header is synthetic test data.
    (tmp_path / "odd.gz").write_bytes(gzip.compress(b'a,"b\n1,2\n'))
    with pytest.raises(CupelError, match="header of .*odd.gz"), csv_errors_explained():
        read_csv(spark, [f"{tmp_path}/odd.gz"], "a int, b int").collect()
    with pytest.raises(CupelError, match="header of .*odd.gz"):
        write_chunks(
            CsvFiles.below(spark, [f"{tmp_path}/odd.gz"]).pieces(), f"{tmp_path}/out"
        )


def test_type_inference_is_opt_in(spark, tmp_path):
    write_text(tmp_path / "list.cvs", "key,name\n007,Tents\n")
    assert rows_of(read_csv(spark, [str(tmp_path)])) == [("007", "Tents")]
    assert rows_of(read_csv(spark, [str(tmp_path)], infer_types=True)) == [(7, "Tents")]


def test_infers_narrowest_compatible_type_per_column(spark, tmp_path):
    columns = {
        "bigint": ("1", "3000000000"),
        "double": ("-1", "1e3"),
        "timestamp_ntz": ("2024-01-31", "2024-01-31T10:30"),
        "boolean": ("TRUE", None),
        "string": ("2024-01-31", "2024-02-31"),
    }
    write_csv(tmp_path / "a.csv", [columns, *zip(*columns.values(), strict=True)])
    assert read_csv(spark, [str(tmp_path)], infer_types=True).dtypes == [
        (dtype, dtype) for dtype in columns
    ]


def test_reads_header_when_folder_name_contains_glob_characters(spark, tmp_path):
    write_text(
        tmp_path / "People [all]*" / "a.csv",
        f'{BYTE_ORDER_MARK}key,"a, `b`"\r\n1,"two\nlines"\r\n',
    )
    df = read_csv(spark, [literal(f"{tmp_path}/People [all]*")])
    assert (df.columns, rows_of(df)) == (["key", "a, `b`"], [("1", "two\nlines")])


@pytest.mark.parametrize(
    ("folder", "row_count"), [("People [all]", 2), ("Oversized", 300)]
)
def test_last_row_widens_inferred_type_at_any_file_size(
    spark, tmp_path, folder, row_count
):
    rows = [*((i, i, "two\nlines") for i in range(row_count)), (0, 0.5, None)]
    write_csv(tmp_path / folder / "a.csv", [("n", "share", "note"), *rows])
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, [literal(f"{tmp_path}/{folder}")], infer_types=True)
        assert df.dtypes == [("n", "int"), ("share", "double"), ("note", "string")]
        assert rows_of(df) == sort_nulls_first(rows)


def test_inference_parses_only_sample_and_records_that_could_widen_types(
    spark, tmp_path, monkeypatch
):
    rows = [(i, "2024-01-31 10:30:00", 'a "b",\nc') for i in range(1000)]
    write_csv(
        tmp_path / "a.csv",
        [("n", "at", "note"), *rows, (2**31, None, None)],
        line_end="\r\n",
    )
    record_counts = []
    original_kinds_in = csv_files._kinds_in

    def spy_kinds_in(records_df, texts):
        record_counts.append(records_df.count())
        return original_kinds_in(records_df, texts)

    monkeypatch.setattr(csv_files, "_kinds_in", spy_kinds_in)
    df = read_csv(spark, [str(tmp_path)], infer_types=True)
    assert df.dtypes == [("n", "bigint"), ("at", "timestamp_ntz"), ("note", "string")]
    assert record_counts == [100, 1]


def test_out_of_range_values_after_sample_widen_inferred_type(spark, tmp_path):
    cases = [
        ("1", "2147483647", "int"),
        ("1", "2147483648", "bigint"),
        ("3000000000", "9223372036854775808", "decimal(38,0)"),
        ("9" * 38, "9" * 39, "double"),
        ("1", "1 ", "string"),
        ("0.5", "1,5", "string"),
        ("2023-01-01", "2024-02-29", "date"),
        ("2023-01-01", "2023-02-29", "string"),
        ("2023-01-01", "2023-04-31", "string"),
        ("2023-01-01", "2023-01-01 10:00", "timestamp_ntz"),
        ("2023-01-01 10:00", "2023-01-01 24:00", "string"),
        ("true", "1", "string"),
        (None, "7", "int"),
        (None, None, "string"),
    ]
    base_row = [base_value for base_value, _, _ in cases]
    boundary_rows = [
        [*base_row[:i], value, *base_row[i + 1 :]]
        for i, (_, value, _) in enumerate(cases)
    ]
    write_csv(
        tmp_path / "a.csv",
        [[f"c{i}" for i in range(len(cases))], *[base_row] * 150, *boundary_rows],
    )
    inferred_dtypes = read_csv(spark, [str(tmp_path)], infer_types=True).dtypes
    assert [dtype for _, dtype in inferred_dtypes] == [dtype for _, _, dtype in cases]


def test_unmatched_glob_raises_missing_dataset_error(spark, tmp_path):
    with pytest.raises(MissingDatasetError, match="Sales_"):
        read_csv(spark, [f"{tmp_path}/Sales_*"])


def test_failed_replace_preserves_current_snapshot(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path))
    first_snapshot_df = folder.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        folder.replace(
            spark.range(1000).selectExpr(
                "if(id < 999, id, raise_error('disk full')) AS id"
            )
        )
    assert folder.read().count() == 3

    folder.replace(folder.read().union(first_snapshot_df))
    assert (folder.read().count(), first_snapshot_df.count()) == (6, 3)
    assert folder.superseded() == [folder.path(1), folder.path(2)]


def test_rollback_restores_previous_published_snapshot_and_progress(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path))
    folder.replace(spark.range(3), progress=1)
    spark.range(4).write.parquet(folder.path(folder.next_number()))
    folder.replace(spark.range(5), progress=2)
    folder.roll_back()
    assert (folder.read().count(), folder.progress()) == (3, 1)
    with pytest.raises(MissingDatasetError, match="no earlier snapshot"):
        folder.roll_back()
    folder.replace(spark.range(6))
    assert folder.published() == [1, 4]


def test_append_adds_files_without_modifying_existing_files(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    folder.write(spark.range(4), "append")
    mtimes_before = get_parquet_mtimes(tmp_path)
    folder.write(spark.range(4), "append")
    assert folder.read().count() == 8
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()


def test_snapshot_diff_counts_duplicates_and_is_null_safe(spark, tmp_path):
    folder = SnapshotFolder(spark, str(tmp_path))
    folder.replace(
        create_local_df(spark, [(None,), (1,), (1,), (1,), (2,)], "`a.b` int")
    )
    with pytest.raises(MissingDatasetError, match="no earlier snapshot"):
        diff_latest_snapshots(folder)
    folder.replace(
        create_local_df(
            spark,
            [(None, "x"), (1, "x"), (2, "x"), (2, "y")],
            "`a.b` int, added string",
        )
    )
    assert rows_of(diff_latest_snapshots(folder)) == [
        ("delete", 2, 1),
        ("insert", 1, 2),
    ]


def test_replayed_batch_overwrites_its_previous_output(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path / "batches"))
    assert folder.read("id bigint").isEmpty()
    for batch_no, size in ((0, 2), (1, 9), (1, 1)):
        folder.write(batch_no, spark.range(size))
    assert rows_of(folder.read_numbered("id bigint")) == [(0, 0), (0, 1), (1, 0)]


def test_compaction_merges_only_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cupel.sources.batches.SMALL_BYTES", 20_000)
    folder = BatchFolder(spark, str(tmp_path))
    with settings(spark, {"spark.cupel.mergedBatches": "3"}):
        for batch_no, size in enumerate([50_000, 1, 2, 3, 4, 5, 6]):
            folder.compact(batch_no, "id bigint", ["id"])
            folder.write(batch_no, spark.range(size, numPartitions=1))
    assert sorted(path.name for path in tmp_path.glob("batch_no=*")) == [
        "batch_no=0",
        "batch_no=1..5",
        "batch_no=6",
    ]
    assert folder.read_before(6, "id bigint").count() == 50_015
    assert (
        folder.read("id bigint").count()
        == spark.read.parquet(str(tmp_path)).count()
        == 50_021
    )


def test_compaction_interrupted_before_cleanup_does_not_duplicate_batches(
    spark, tmp_path, monkeypatch
):
    folder = BatchFolder(spark, str(tmp_path))
    for batch_no in range(3):
        folder.write(batch_no, spark.range(batch_no, batch_no + 1))
    with settings(
        spark, {"spark.cupel.mergedBatches": "2"}
    ), monkeypatch.context() as patch:
        patch.setattr("cupel.sources.storage.set_aside", lambda *_: None)
        folder.compact(2, "id bigint", ["id"])
    assert len(list(tmp_path.glob("batch_no=*"))) == 4
    assert rows_of(folder.read("id bigint")) == [(0,), (1,), (2,)]
    folder.compact(2, "id bigint", ["id"])
    assert sorted(path.name for path in tmp_path.glob("batch_no=*")) == [
        "batch_no=0..1",
        "batch_no=2",
    ]


def test_scratch_tables_are_written_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_disposable_scratch_removes_only_tables_created_in_its_scope(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3), "test").inputFiles()[0]).path)

    preexisting = create_scratch_file()
    with pytest.raises(InterruptedError), disposable_scratch(spark):
        outer = create_scratch_file()
        with disposable_scratch(spark):
            inner = create_scratch_file()
        assert outer.exists() and not inner.exists()
        later = create_scratch_file()
        raise InterruptedError
    assert [
        file.exists() for file in (preexisting, outer, later, create_scratch_file())
    ] == [True, False, False, True]


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("300", 300), ("10485760b", 10 << 20), ("2GB", 2 << 30)],
)
def test_get_conf_bytes_parses_size_strings(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
