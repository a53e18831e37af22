"""Tests for ORC token files: round trips, row ordering and predicate pushdown."""

import struct
import zlib

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from smelthouse.llm import jobs
from smelthouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_folder


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_edge_case_rows_round_trip_in_order(shuffling_spark, tmp_path, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], -3),
        (50, "twice"),
        (50, "twice"),
    ]
    rows.append((None, "no id"))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(shuffling_spark, rows), output_dir, end_id=50256
    )
    expected, offset = [], 0
    for doc_id, text in rows:
        ids = [*library_ids(text), 50256]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert_same_rows(read_token_files(shuffling_spark, output_dir), expected)

    tables = [orc.read_table(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    stored_ids = [ids for table in tables for ids in table["token_ids"].to_pylist()]
    assert len(tables) > 1 and stored_ids == [row[3] for row in expected]


def test_stripes_are_read_in_parallel_and_pruned(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "tokens")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs_df = session.range(40_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_files(docs_df, output_dir, stripe_bytes=1 << 18)
    (path,) = tmp_path.glob("tokens/*.orc")
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000

    session.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    stored_df = session.read.orc(output_dir)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert count_scanned_rows(stored_df.filter("doc_id = 30500")) == 1000
    # This ID is absent but within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(stored_df.filter("doc_id = 30501")) == 0
    lookup_df = read_token_files(session, output_dir).filter("doc_id = 30500")
    assert (
        "EqualTo(doc_id,30500)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, []), output_dir)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, []), output_dir)


def test_orc_token_files_job_matches_reference_tokenizer(spark, library_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows("sf0.001", "documents", "doc_id", "text")
    ):
        ids = [*library_ids(text), 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert_same_rows(jobs.orc_token_files(spark, sample_folder("sf0.001")), expected)
