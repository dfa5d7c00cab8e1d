"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from feedtally import schemas
from feedtally.functions.times import utc_day
from feedtally.jobs import current_posts
from feedtally.jobs.compaction import compact
from feedtally.operators.deliveries import filter_by_arrival_date
from feedtally.plans.scratch import materialize, new_scratch_path
from feedtally.plans.spread import is_underpartitioned
from feedtally.queries.catalog import QUERIES
from feedtally.sinks.store import Step, TableStore
from feedtally.sources import messages, tables
from tests import feed


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "type_counts",
        "metric_totals",
        "fused_category_pivots",
        "hashtag_counts",
        "domain_top100",
    ],
)
def test_counts_scan_once_prune_text_and_shuffle_partial_aggregates_once(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert (
        count_plan_operators(plan, "Scan"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 1)
    assert "partial_" in plan and "text:string" not in plan


def test_fused_top_terms_uses_one_scan_and_no_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["fused_top_terms"](spark, awkward_dir))
    assert plan.count("post_archive.parquet") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["fused_top_terms", "domain_top_annotations", "hashtag_engagement"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, awkward_dir))
    )


def test_valid_record_is_parsed_once_regardless_of_downstream_filters(
    spark, plan_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        messages,
        "_second_reading",
        lambda: "raise_error(concat('read again: ', record_value))",
    )
    data_dir = feed.write_tables(
        tmp_path, [feed.records(feed.post(lang="en", text="sun"))]
    )
    posts = (
        tables.topic_posts(spark, data_dir)
        .filter(F.col("lang") == "en")
        .filter(F.col("text") != "")
    )
    assert plan_of(posts).count("from_json(") == 1 and posts.count() == 1


def test_merge_does_not_shuffle_stored_posts(
    spark, archived, as_if_huge, plan_of, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    for at in range(3):
        current_posts.merge_archive(
            store, archived(feed.post("a", at), feed.post(f"new{at}"))
        )
    compact(store)
    assert [(commit.first_step, commit.last_step) for commit in store.commits()] == [
        (0, 1),
        (2, 2),
    ]
    assert current_posts.read_current_posts(store).count() == 4

    plans, real_write = [], Step.write
    monkeypatch.setattr(
        Step,
        "write",
        lambda *args: plans.append(plan_of(args[-1])) or real_write(*args),
    )
    current_posts.merge_archive(store, archived(feed.post("a", 9)))
    tree = plans[0].split("\n\n")[0].splitlines()
    scan_index = next(i for i, line in enumerate(tree) if "feedtally_" in line)
    join_index = max(i for i in range(scan_index) if "LeftSemi" in tree[i])
    assert "Bucketed: true" in plans[0] and not any(
        "Exchange" in line for line in tree[join_index:scan_index]
    )


def test_date_filter_is_pushed_down_and_prunes_partitions(
    spark, archived, plan_of, tmp_path
):
    path = str(tmp_path / "archive")
    monday = feed.START.date()
    archived(feed.post(at=-1), feed.post(at=0)).withColumn(
        "day", utc_day()
    ).write.parquet(path, partitionBy="day")
    filtered = filter_by_arrival_date(spark.read.parquet(path), monday, monday)
    assert filtered.count() == 1
    assert re.search(r"PartitionFilters: .*day#\d+ >= 2024-03-04", plan_of(filtered))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(arrived_at.*LessThan\(arrived_at",
        plan_of(filtered),
    )


def test_input_is_underpartitioned_only_when_cores_would_be_idle(
    spark, configure, tmp_path
):
    def scan():
        return spark.read.schema(schemas.TOPIC_RECORDS).parquet(str(tmp_path))

    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.files.openCostInBytes": 1})
    feed.add_file(tmp_path, feed.records(feed.post()))
    assert is_underpartitioned(scan()) == (cores > 1)
    for _ in range(cores * 3):
        feed.add_file(tmp_path, feed.records(feed.post()))
    assert not is_underpartitioned(scan())


def test_intermediate_data_uses_shared_checkpoint_dir(spark):
    materialize(spark.range(3))
    checkpoint_dir = (
        spark.sparkContext.getConf().get("spark.checkpoint.dir")
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert new_scratch_path(spark) != new_scratch_path(spark)
