"""Tests for the WARC data source. All pages and corrupt archives are synthetic."""

import gzip
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemarts.llm import queries
from lakemarts.llm.warc import build_page_records, read_warc, write_warc
from lakemarts.llm.warc_format import (
    WarcError,
    encode_record,
    gzip_member,
    read_records,
)
from lakemarts.llm.warc_source import WarcReader
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_table, make_df, run_sql, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
LONG, SHORT = "é" * 50, "x" * 99
EMBEDDED_RECORD = encode_record({"WARC-Type": "response"}, b"inner").decode()
EDGE_CASE_PAGES = [
    (1, "http://a.example/", LONG),
    (2, "http://b.example/\r\nWARC-Type: forged", LONG),
    (2, "http://b.example/\r\nWARC-Type: forged", LONG),
    (3, None, SHORT),
    (4, "", SHORT),
    (5, "http://é.example/", None),
    (6, "http://a.example/", ""),
    (7, "http://a.example/", f"\r\n\r\n{EMBEDDED_RECORD}\x00"),
    (8, "http://a.example/", random.Random(0).randbytes(3_000_000).hex()),
    (None, None, LONG),
]
COMPRESSORS = {
    "plain": bytes,
    "gzip": gzip.compress,
    "sized": lambda record: gzip_member(record, 6),
}


def make_warc_record(rank, record_type="resource", block=b"content"):
    headers = {
        "WARC-Type": record_type,
        "WARC-Target-URI": f"http://{rank}.example/",
        "Rank": rank,
    }
    return encode_record(headers | {"WARC-Date": f"2026-01-0{rank}T00:00:00Z"}, block)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, rows), "digest", "payload", "record_type"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(queries.sql_definition("archived_pages"), tmp_path)
    assert_same_table(queries.archived_pages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("level", [0, 6])
def test_payloads_round_trip_and_revisits_reference_original_response(
    spark, tmp_path, level
):
    output_dir = tmp_path / "web archives"
    fetched_at = datetime(2026, 3, 8, 7, 30, tzinfo=UTC)
    records_df = build_page_records(
        make_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES[:-1]).coalesce(1), fetched_at
    )
    write_warc(records_df, str(output_dir), level=level, fileBytes=1500)
    file_names = [file.name for file in output_dir.iterdir()]
    assert len(file_names) > 1 and not any(name.startswith("_") for name in file_names)
    rows = read_warc(spark, str(output_dir)).collect()
    payloads = {
        row.record_id: row.payload for row in rows if row.record_type == "response"
    }
    restored_pages = [
        (int(r.headers["page-id"]), payloads[r.refers_to or r.record_id]) for r in rows
    ]
    assert sorted(restored_pages) == [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES[:-1]
    ]
    assert [row.payload for row in rows if row.record_type == "revisit"] == [b"", b""]
    assert {(row.http_status, row.date.astimezone(UTC)) for row in rows} == {
        (200, fetched_at)
    }


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_blocks_can_be_read_or_skipped(packing):
    blocks = [b"", EMBEDDED_RECORD.encode() * 900, b"\r\n", b"last"]
    data = b"".join(
        COMPRESSORS[packing](make_warc_record(rank, block=block))
        for rank, block in enumerate(blocks, 1)
    )
    for selected_ranks in ("1234", "24", "3"):
        records = read_records(io.BytesIO(data))
        actual = [
            record.read_block()
            for record in records
            if record.headers["rank"] in selected_ranks
        ]
        assert actual == [blocks[int(rank) - 1] for rank in selected_ranks]
    with pytest.raises((WarcError, EOFError)):
        list(read_records(io.BytesIO(data[:-6])))


def test_members_with_size_metadata_are_valid_gzip():
    assert (
        gzip.decompress(gzip_member(make_warc_record(1), 1) * 2)
        == make_warc_record(1) * 2
    )


def test_filters_match_spark_semantics_with_pushdown_and_dataframe_reuse(
    spark, tmp_path
):
    record_types = ["response", "request", "response", "metadata"]
    minimal_record = encode_record({"WARC-Type": "warcinfo", "Rank": "none"}, b"")
    records = [
        make_warc_record(rank, record_type)
        for rank, record_type in enumerate(record_types, 1)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join([*records, minimal_record]))
    schema = "record_type string, target_uri string, date timestamp, rank int, payload binary"
    archive_df = read_warc(spark, str(tmp_path), schema)
    in_memory_df = spark.createDataFrame(archive_df.toArrow())
    for condition in (
        "record_type = 'response'",
        "true",
        "record_type IN ('request', 'warcinfo') AND rank IS NULL",
        "NOT target_uri LIKE 'http://2%' AND rank <= 3",
        "rank NOT IN (1, NULL)",
        "date > '2026-01-02' AND target_uri LIKE '%example/'",
        "rank = 1 OR length(payload) = 0",
    ):
        expected = collect_sorted_tuples(in_memory_df.filter(condition))
        assert (
            collect_sorted_tuples(read_warc(spark, str(tmp_path), schema, condition))
            == expected
        ), condition
        assert (
            collect_sorted_tuples(archive_df.filter(condition)) == expected
        ), condition


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(
            make_warc_record(1, "resource", random.Random(0).randbytes(50_000)), 6
        )
    )
    corrupt_member[-100] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(make_warc_record(2, "metadata"), 6)
    )
    metadata_df = read_warc(
        spark, str(tmp_path), where=F.col("record_type") == "metadata"
    )
    assert collect_sorted_tuples(metadata_df, "payload") == [(b"content",)]
    assert collect_sorted_tuples(read_warc(spark, str(tmp_path), "rank int")) == [
        (1,),
        (2,),
    ]
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_packs_files_into_partitions_and_skips_uncommitted_files(spark, tmp_path):
    file_sizes = {"a.warc": 150, "b.warc": 60, "sub/c.warc.gz": 40, "d.warc": 10}
    for name, size in (file_sizes | {"_draft.warc": 5, "notes.txt": 5}).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partitionBytes": "100"})
    partition_paths = [
        [path.removeprefix(f"{tmp_path}/") for path in p.paths]
        for p in reader.partitions()
    ]
    assert partition_paths == [["a.warc"], ["b.warc", "sub/c.warc.gz"], ["d.warc"]]


def test_failed_write_commits_no_records(spark, tmp_path):
    block = F.when(F.col("id") < 3, F.lit(b"fine")).otherwise(F.raise_error("stopped"))
    with pytest.raises(PySparkException):
        write_warc(
            spark.range(4, numPartitions=4).select(block.alias("block")), str(tmp_path)
        )
    assert read_warc(spark, str(tmp_path)).count() == 0
