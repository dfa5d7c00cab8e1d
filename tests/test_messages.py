"""Tests for parsing topic records. The malformed records are synthetic and intentionally corrupted."""

from datetime import UTC, datetime

import pytest

from feedtally import schemas
from feedtally.sources.messages import (
    defect,
    malformed_records,
    parse_posts,
    parse_records,
)
from tests import feed
from tests.compare import collect_rows


def message_with_data(fields: str) -> str:
    return '{"data":{' + fields + '},"matching_rules":[{"id":"7"}]}'


OUTCOMES = {
    None: "short",
    "": "short",
    "\r\n": "short",
    '{"data":1}': "short",
    '{"m":"🙂🙂"}': "short",
    '{"m":"🙂🙂🙂"}': "no_data",
    '{"errors":[{"title":"slow down"}]}': "no_data",
    '{"data":null,"matching_rules":[{"id":"7"}]}': "no_data",
    '{"Data":{},"matching_rules":[{"id":"7"}]}': "no_data",
    '{"data":{}}': "no_rule",
    '{"data":{},"matching_rules":[]}': "no_rule",
    '{"data":{},"matching_rules":[null,{"id":"7"}]}': "no_rule",
    '{"data":{},"matching_rules":[{"tag":"x"},{"id":"7"}]}': "no_rule",
    message_with_data(""): "post",
    f" \t{message_with_data('')}\r\n": "post",
    message_with_data('"unheard_of":[1,{"a":2}]'): "post",
    message_with_data('"created_at":"yesterday"'): "post",
    message_with_data('"geo":{"coordinates":{"coordinates":[1,null]}}'): "post",
    message_with_data('"public_metrics":{"like_count":"12k","like_count":3}'): "post",
    '{"data":[],"data":{"id":"1"},"matching_rules":[{"id":"7"}]}': "post",
    '{"data":7,"data":null}': "no_data",
}

DEFECTS = {
    " \r\n\t" * 3: "blank",
    "<html>bad gateway</html>": "not_an_object",
    "17095952948": "not_an_object",
    "null       ": "not_an_object",
    '"just a string"': "not_an_object",
    f"[{message_with_data('')}]": "not_an_object",
    message_with_data('"id":"1"')[:-1]: "broken_json",
    '{"data":{"id":"1","te': "broken_json",
    '{"data":"","matching_rules":[]}': "data",
    '{"data":{},"matching_rules":{"id":"7"}}': "matching_rules",
    '{"data":{},"matching_rules":[{"id":"7"},8]}': "matching_rules",
    message_with_data('"public_metrics":{"like_count":1.5}'): "data.public_metrics",
    message_with_data('"public_metrics":{"like_count":"12"}'): "data.public_metrics",
    message_with_data(
        f'"public_metrics":{{"like_count":{2**63}}}'
    ): "data.public_metrics",
    message_with_data('"geo":{"coordinates":{"coordinates":[1,"2"]}}'): "data.geo",
    message_with_data('"referenced_tweets":{"id":"1"}'): "data.referenced_tweets",
    message_with_data(
        '"context_annotations":[{"domain":"sport"}]'
    ): "data.context_annotations",
    message_with_data('"entities":{"hashtags":["sun"]}'): "data.entities",
    message_with_data('"entities":"{}"'): "data.entities",
    message_with_data(
        '"public_metrics":{"like_count":3,"like_count":"12k"}'
    ): "data.public_metrics",
    '{"data":{"id":"1"},"data":[],"matching_rules":[{"id":"7"}]}': "data",
}


@pytest.fixture
def topic_of(spark):
    def build(values):
        rows = [feed.make_record(value, offset) for offset, value in enumerate(values)]
        return spark.createDataFrame(feed.arrow_table(rows, schemas.TOPIC_RECORDS))

    return build


def collect_in_offset_order(df, column):
    return [value for _, value in collect_rows(df, "record_offset", column)]


def test_each_record_gets_first_matching_outcome(topic_of):
    actual = collect_in_offset_order(parse_records(topic_of(OUTCOMES)), "outcome")
    assert dict(zip(OUTCOMES, actual, strict=True)) == OUTCOMES


def test_malformed_records_are_quarantined_unchanged_and_not_counted(topic_of):
    records = topic_of(DEFECTS)
    quarantine = malformed_records(parse_records(records)).withColumn(
        "defect", defect()
    )
    assert dict(collect_rows(quarantine, "record_value", "defect")) == DEFECTS
    assert parse_posts(records).isEmpty()


def test_numeric_ids_parse_as_strings_and_duplicate_keys_use_last_value(topic_of):
    value = r'{"matching_rules":[{"id":4610003543031623885}],"data":{"id":5,"text":"a","text":"é\n"}}'
    assert collect_rows(
        parse_posts(topic_of([value])), "rule_id", "tweet_id", "text"
    ) == [("4610003543031623885", "5", "é\n")]


def test_overridden_duplicate_key_with_wrong_type_is_ignored(topic_of):
    fields = {
        "domains": ["News", None],
        "tags": ['~"Sun\\'],
        "things": [],
        "refers": [("quoted", 5)],
    }
    value = feed.message(
        feed.post(
            text="{é}\n",
            written=0,
            counts=[1, None, -3],
            point=[1, 2.5],
            place="",
            **fields,
        )
    )
    posts = parse_posts(topic_of([value, ' {"d\\u0061ta":1,' + value[1:]]))
    first, second = posts.drop("record_offset", "delivery_id").collect()
    assert first == second


def test_created_at_accepts_only_the_feed_timestamp_format(topic_of):
    cases = {
        "2024-02-29T23:18:47.250Z": datetime(2024, 2, 29, 23, 18, 47, 250_000, UTC),
        "2023-02-29T23:18:47.000Z": None,
        "2024-03-04T24:00:00.000Z": None,
        "2024-03-04T23:18:60.000Z": None,
        "2024-03-04T23:18:47Z": None,
        "2024-03-04 23:18:47.000Z": None,
        "2024-03-04T23:18:47.000+00:00": None,
        r"2024-03-04T23:18:47.000Z\n": None,
    }
    posts = parse_posts(
        topic_of([message_with_data(f'"created_at":"{text}"') for text in cases])
    )
    assert collect_in_offset_order(posts, "created_at") == list(cases.values())
