"""Test operator execution: task retries, shuffle reuse and the CLI."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from lakemarts.llm import queries, toxicity, warc
from lakemarts.llm.__main__ import main
from lakemarts.llm.arrays import mix64
from lakemarts.llm.jaccard import with_jaccard_components
from lakemarts.llm.key_counts import map_with_key_counts
from lakemarts.llm.packing import pack_by_retrieval
from lakemarts.llm.passages import remove_repeated_passages
from lakemarts.llm.runtime import prepare_workers
from tests.llm.support import tokenizers
from tests.support import assert_same_table, get_physical_plan


def fail_first_attempt(rows):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.mapInArrow(yield_then_fail_once, rows.schema)


def packed(rows):
    return pack_by_retrieval(rows, tokenizers()[0], 1, shard_bytes=200_000)


def scored(rows):
    model = toxicity.train_toxicity_model(
        rows.selectExpr("text", "lang = 'en' AS toxic")
    )
    return toxicity.with_toxicity_score(rows, model)


@pytest.mark.parametrize(
    "operator", [with_jaccard_components, remove_repeated_passages, packed, scored]
)
def test_task_retries_do_not_change_results(spark, data_sets, operator):
    docs_df = queries.read_table(spark, data_sets["sf0.001"], "documents")
    assert_same_table(
        fail_first_attempt(operator(fail_first_attempt(docs_df))), operator(docs_df)
    )


def test_task_retries_do_not_duplicate_warc_records(spark, data_sets, tmp_path):
    pages_df = queries.read_table(spark, data_sets["sf0.001"], "pages")
    warc.write_warc(
        fail_first_attempt(warc.build_page_records(pages_df)),
        str(tmp_path),
        fileBytes=10_000,
    )
    assert_same_table(
        warc.read_warc(spark, str(tmp_path), "page_id long"), pages_df.select("page_id")
    )


def test_cli_writes_result(spark, data_sets, tmp_path):
    main(
        [
            "token_counts",
            "--inputs",
            data_sets["sf0.001"],
            "--to",
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 200


def test_map_with_key_counts_reuses_input_shuffle(spark):
    def flag_shared_keys(block, get_count_buckets):
        return pa.table(
            {"id": block["id"], "is_shared": get_count_buckets(extract_keys(block)) > 0}
        )

    def extract_keys(block):
        return mix64(np.minimum(block["id"].to_numpy(), 97).astype(np.uint64))

    prepare_workers(spark)
    input_df = spark.range(1000).selectExpr(
        "id % 100 AS id", "string(id % 100) AS digest"
    )
    result_df = map_with_key_counts(
        input_df, 0, extract_keys, flag_shared_keys, "id long, is_shared boolean"
    )
    assert sorted(result_df.collect()) == [
        (row_id, row_id >= 97) for row_id in range(100)
    ]
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("- ReusedExchange")) == (
        3,
        1,
    )
