"""Tests for record encoding and decoding, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from renown.models.lexicon import LexiconScorer
from renown.operators.records import decode_records
from renown.queries import topic
from renown.sources.tables import read_table
from renown.sources.topic import FolderTopic, KafkaTopic, from_kafka, open_topic
from tests.builders import day
from tests.support import (
    assert_rows_equal,
    make_table,
    override_session_settings,
    read_table_rows,
)

# Synthetic record that the tests deliberately truncate and corrupt.
KEY = '{"run_id": "x", "index": 12, "more": [1, {"index": 3}], "product": "p\\"q"}'
VALUE = '{"meta": {"text": "inner"}, "text": "a\\n\\u00e9 ],", "country": 5, "updated_at": null}'


def make_malformed_variants(document: str) -> list[str]:
    positions = range(len(document) + 1)
    truncations = [document[:end] for end in positions]
    deletions = [document[:i] + document[i + 1 :] for i in positions]
    insertions = [
        document[:i] + char + document[i:] for i in positions for char in '",}]x'
    ]
    suffixes = [",{}] junk", "] junk", ',{"_seal": 0}] junk', ",{}", " {}", " \n"]
    return (
        truncations
        + deletions
        + insertions
        + [document + suffix for suffix in suffixes]
        + ["null", "[]", "7"]
    )


def parse_json_object(document: str) -> dict | None:
    try:
        parsed = json.loads(document)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_corrupted_records_are_valid_only_if_json_parses(spark):
    pairs = [(key, VALUE) for key in make_malformed_variants(KEY)] + [
        (KEY, value) for value in make_malformed_variants(VALUE)
    ]
    records = [
        (0, n, day(0), key.encode(), value.encode())
        for n, (key, value) in enumerate(pairs)
    ]
    expected = []
    for offset, (key, value) in enumerate(pairs):
        seq = (parse_json_object(key) or {}).get("index")
        fields = parse_json_object(value)
        expected.append(
            (offset, seq, (fields or {}).get("text"), None not in (seq, fields))
        )
    decoded_df = decode_records(make_table(spark, "topic_records", records))
    assert_rows_equal(
        decoded_df.select("record_offset", "seq", "text", "is_valid"), expected
    )


def test_non_utf8_records_are_invalid(spark):
    records = [(0, 0, day(0), b'{"index": 0}', b'{"text": "\xff"}')]
    records.append((0, 1, day(0), b'{"index": 0, "product": "\xc3"}', b"{}"))
    decoded_df = decode_records(make_table(spark, "topic_records", records), "unnamed")
    expected = [("unnamed", None, False), (None, None, False)]
    assert_rows_equal(decoded_df.select("product", "text", "is_valid"), expected)


def test_published_records_round_trip(spark, tables_dir):
    comments = read_table_rows(tables_dir, "stored_comments")
    comments_by_key = {(row["product"], row["seq"]): row for row in comments}
    published = topic.topic_publish(spark, tables_dir).collect()
    assert sorted(row[:2] for row in published) == sorted(comments_by_key)
    for product, seq, key, value in published:
        payload = {
            name: comments_by_key[product, seq][name]
            for name in ("updated_at", "text", "country")
        }
        assert json.loads(key) == {"index": seq, "product": product, "run_id": 1}
        assert json.loads(value) == payload
    encoded = [(key.encode(), value.encode()) for _, _, key, value in published]
    assert_rows_equal(topic.encode_records(spark, tables_dir), encoded)


def test_append_preserves_existing_records_and_increases_offsets(spark, tmp_path):
    folder_topic = FolderTopic(spark, str(tmp_path / "topic"))
    for read_fn in (folder_topic.read, folder_topic.read_stream):
        with pytest.raises(Exception, match=folder_topic.path):
            read_fn()
    batch_df = spark.range(9).selectExpr(
        "binary('k') AS record_key", "binary('v') AS record_value"
    )
    folder_topic.append(batch_df, run_id=2)
    first_offsets = {row[:2] for row in folder_topic.read().collect()}
    folder_topic.append(batch_df, run_id=1)
    second_offsets = {row[:2] for row in folder_topic.read().collect()} - first_offsets
    assert (
        len(first_offsets) == len(second_offsets) == 9
        and folder_topic.read().count() == 18
    )
    assert max(offset for _, offset in first_offsets) < min(
        offset for _, offset in second_offsets
    )


def test_append_continues_offsets_of_externally_written_files(spark, tmp_path):
    folder_topic = FolderTopic(spark, str(tmp_path / "topic"))
    make_table(spark, "topic_records", [(0, 41, day(0), b"k", b"v")]).write.parquet(
        folder_topic.path
    )
    folder_topic.append(folder_topic.read().coalesce(1), run_id=1)
    assert_rows_equal(folder_topic.read().select("record_offset"), [(41,), (42,)])


def test_kafka_url_parsing_and_column_mapping(spark):
    assert open_topic(spark, "kafka://a:1,b:2/talk") == KafkaTopic(
        spark, "a:1,b:2", "talk"
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:1")
    with override_session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        messages_df = spark.sql(
            "SELECT binary('k') AS key, binary('v') AS value, 2 AS partition, 7L AS offset, "
            "timestamp_seconds(60) AS timestamp"
        )
        assert_rows_equal(
            from_kafka(messages_df), [(2, 7, datetime(1970, 1, 1, 0, 1), b"k", b"v")]
        )


def test_large_lexicon_join_matches_inline_scoring(spark, odd_dir):
    lexicon_df = read_table(spark, odd_dir, "lexicon")
    comments_df = read_table(spark, odd_dir, "stored_comments").drop("seq")
    joined_df = LexiconScorer(lexicon_df, max_inline=2).score(comments_df)
    assert_rows_equal(joined_df, LexiconScorer(lexicon_df).score(comments_df).collect())
