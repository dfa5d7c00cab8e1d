"""Builders for small test feeds. All posts, accounts and malformed records in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtally import schemas

# This date is a Monday.
START = datetime(2024, 3, 4, tzinfo=UTC)
T0 = int(START.timestamp())


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def post(
    tweet_id: str | None = "1",
    at: float = 0,
    *,
    rules: Sequence | None = ("7",),
    written: float | None = None,
    refers: Sequence[tuple] | None = None,
    counts: Sequence | None = None,
    point: Sequence | None = None,
    place: str | None = None,
    domains: Sequence | None = None,
    tags: Sequence | None = None,
    things: Sequence | None = None,
    **overrides: object,
) -> dict:
    """Build a delivery with the archive's columns. ``overrides`` sets column values directly."""

    def map_nullable(values: Sequence | None, func) -> list | None:
        return None if values is None else [func(value) for value in values]

    entities = {
        "hashtags": map_nullable(tags, lambda tag: {"tag": tag}),
        "annotations": map_nullable(
            things, lambda annotation: {"normalized_text": annotation}
        ),
    }
    geo = {
        "place_id": place,
        "coordinates": None if point is None else {"coordinates": list(point)},
    }
    return {
        "tweet_id": tweet_id,
        "arrived_at": timestamp_at(at),
        "created_at": None if written is None else timestamp_at(written),
        "matching_rules": map_nullable(rules, lambda rule_id: {"id": rule_id}),
        "referenced_tweets": map_nullable(
            refers, lambda reference: {"type": reference[0], "id": reference[1]}
        ),
        "public_metrics": (
            None if counts is None else dict(zip(schemas.METRICS, counts, strict=False))
        ),
        "geo": None if point is None and place is None else geo,
        "context_annotations": map_nullable(
            domains, lambda name: {"domain": {"name": name}}
        ),
        "entities": None if tags is None and things is None else entities,
        **overrides,
    }


def message(delivery: dict) -> str:
    """Serialize a delivery to the feed's JSON message format."""
    created_at = delivery["created_at"]
    data = {
        "id": delivery["tweet_id"],
        "created_at": created_at
        and created_at.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        **{
            name: delivery[name]
            for name in schemas.POST_FIELDS
            if delivery.get(name) is not None
        },
    }
    return json.dumps({"data": data, "matching_rules": delivery["matching_rules"]})


def make_record(
    value: str | None, offset: int = 0, at: float = 0, partition: int = 0
) -> dict:
    """Build a topic record with an arbitrary value."""
    return {
        "partition_id": partition,
        "record_offset": offset,
        "arrived_at": timestamp_at(at),
        "record_value": value,
    }


def records(*posts: dict, first_offset: int = 0, partition: int = 0) -> list[dict]:
    """Convert deliveries to topic records with consecutive offsets in a single partition."""
    return [
        {
            **make_record(message(delivery), offset, partition=partition),
            "arrived_at": delivery["arrived_at"],
        }
        for offset, delivery in enumerate(posts, first_offset)
    ]


def archive_rows(posts: Iterable[dict]) -> list[dict]:
    """Assign a sequential ``delivery_id`` to each delivery that does not already have one."""
    return [
        {"delivery_id": delivery_id, **delivery}
        for delivery_id, delivery in enumerate(posts)
    ]


def arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def add_file(
    table_dir: str | Path, rows: Iterable[dict], schema: str = schemas.TOPIC_RECORDS
) -> None:
    """Add a Parquet file to a table directory. Increasing mtimes make a stream read files in the order added."""
    Path(table_dir).mkdir(exist_ok=True)
    file_index = len(os.listdir(table_dir))
    path = Path(table_dir) / f"{file_index}.parquet"
    pq.write_table(arrow_table(rows, schema), path)
    os.utime(path, (T0 + file_index, T0 + file_index))


def write_tables(
    data_dir: Path,
    topic_files: Sequence[Sequence[dict]] = ((),),
    archive: Sequence[dict] = (),
    rules: Sequence[dict] = (),
    stop_words: Sequence[dict] = (),
    places: Sequence[dict] = (),
) -> str:
    """Write all five input tables to a data directory and return its path."""
    for rows in topic_files:
        add_file(data_dir / "topic_records.parquet", rows)
    add_file(data_dir / "post_archive.parquet", archive, schemas.POST_ARCHIVE)
    add_file(data_dir / "stream_rules.parquet", rules, schemas.STREAM_RULES)
    add_file(data_dir / "stop_words.parquet", stop_words, schemas.STOP_WORDS)
    add_file(data_dir / "places.parquet", places, schemas.PLACES)
    return str(data_dir)
