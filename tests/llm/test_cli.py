"""Test the corpus jobs end to end through the CLI, using synthetic URLs and chat turns."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from renown.llm.cli import main
from renown.llm.url_filter import RULE_SCHEMA
from renown.sources.tables import table_path
from tests.llm.corpus import documents, make_df
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
REPLIES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, **tables):
        for name, df in tables.items():
            df.write.parquet(table_path(str(tmp_path), name))
        main([job, "--tables", str(tmp_path), "--output", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_job


def test_urls_job_applies_rules_and_does_not_overwrite_output(spark, run):
    urls = ["http://a.example/x", "http://b.example/x"]
    pages_df = make_df(spark, "page_id bigint, url string", enumerate(urls))
    rules_df = make_df(spark, RULE_SCHEMA, [("block", "b.example", "/")])
    result_df = run("urls", pages=pages_df, url_rules=rules_df)
    with pytest.raises(AnalysisException, match="already exists"):
        run("urls")
    assert_rows_equal(
        result_df.select("page_id", "verdict"), [(0, "allow"), (1, "block")]
    )


def test_pack_job_writes_full_length_sequences(spark, run):
    sequences_df = run("pack", documents=documents(spark, [(7, "one two")]))
    assert_rows_equal(
        sequences_df.selectExpr("doc_ids[0]", "tokens", "length(ids)"), [(7, 3, 2_048)]
    )


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (TURNS_SCHEMA, [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]),
        (
            REPLIES_SCHEMA,
            [
                (1, 1, None, "user", "Hi", None),
                (1, 2, 1, "assistant", "What", 0.1),
                (1, 3, 1, "assistant", "Hello", 0.9),
            ],
        ),
    ],
)
def test_chat_job_accepts_turns_or_reply_trees(spark, run, schema, rows):
    formatted_df = run("chat", conversations=make_df(spark, schema, rows))
    assert_rows_equal(formatted_df.select("text"), [("<s>[INST]Hi[/INST]Hello</s>",)])
