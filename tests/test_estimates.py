"""Tests for approximate aggregations and sampling against exact results."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from feedtally import schemas
from feedtally.functions.times import DAY
from feedtally.operators import geo, sketches
from feedtally.queries import estimates
from feedtally.queries.common_sql import ARCHIVE_POSTS, TERMS, TOPIC_POSTS
from feedtally.queries.geo import geo_sample_by_batch
from tests.compare import collect_rows, collect_sql_rows


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(0.01)


@pytest.fixture
def wordy_posts(spark):
    """Return posts with a few heavy-hitter words and far more distinct words than any sketch retains."""
    word_exprs = (
        "concat('once', id), concat('often', id % 20), concat('seldom', id % 2000)"
    )
    null_columns = {
        name: F.lit(None).cast(schemas.POST_FIELDS[name])
        for name in ("context_annotations", "entities")
    }
    posts_df = spark.range(100_000).selectExpr(
        f"concat_ws(' ', {word_exprs}) AS text", "'en' AS lang", "'7' AS rule_id"
    )
    return posts_df.withColumns(null_columns)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_distinct_terms(spark, data_dir):
    sql = f"WITH {ARCHIVE_POSTS}, {TERMS} SELECT kind, rule_id, count(DISTINCT name) FROM terms GROUP BY ALL"
    expected = [
        (kind, rule_id, approx_count(term_count))
        for kind, rule_id, term_count in collect_sql_rows(sql, data_dir)
    ]
    assert collect_rows(estimates.approx_distinct_terms(spark, data_dir)) == expected


def test_distinct_terms_ignores_duplicates_at_high_cardinality(wordy_posts):
    actual = collect_rows(sketches.distinct_terms(wordy_posts, None))
    assert actual == [("word", "7", approx_count(102_020))]
    assert (
        collect_rows(
            sketches.distinct_terms(wordy_posts.union(wordy_posts).repartition(3), None)
        )
        == actual
    )


def test_author_reach(spark, data_dir):
    sql = f"""WITH {ARCHIVE_POSTS}
    SELECT rule_id, day, count(*), count(DISTINCT author_id),
        (SELECT count(DISTINCT author_id) FROM posts w
         WHERE w.rule_id = d.rule_id AND w.day BETWEEN d.day - 6 AND d.day)
    FROM posts d WHERE author_id IS NOT NULL GROUP BY rule_id, day"""
    expected = [
        (*exact_values, approx_count(daily_authors), approx_count(weekly_authors))
        for *exact_values, daily_authors, weekly_authors in collect_sql_rows(
            sql, data_dir
        )
    ]
    assert collect_rows(estimates.approx_author_reach(spark, data_dir)) == expected


def test_author_sketch_size_is_bounded_at_high_cardinality(spark):
    posts_df = spark.range(400_000).selectExpr(
        "'7' AS rule_id",
        "string(id % 300000) AS author_id",
        f"timestamp(id div 200000 * {DAY}) AS arrived_at",
    )
    daily_sketches_df = sketches.daily_author_sketches(posts_df)
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_rows(daily_sketches_df, "authors")
    )
    assert [
        row[3:] for row in collect_rows(sketches.author_reach(daily_sketches_df))
    ] == [
        (approx_count(200_000), approx_count(200_000)),
        (approx_count(200_000), approx_count(300_000)),
    ]


def assert_frequent(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= total / 1000
    } <= set(estimated_counts)
    for name, estimate in estimated_counts.items():
        assert exact_counts[name] >= total / 2000 >= abs(estimate - exact_counts[name])


def test_frequent_words(spark, data_dir):
    sql = f"WITH {ARCHIVE_POSTS}, {TERMS} SELECT name, count(*) FROM terms WHERE kind = 'word' GROUP BY ALL"
    assert_frequent(
        dict(collect_rows(estimates.approx_frequent_words(spark, data_dir))),
        dict(collect_sql_rows(sql, data_dir)),
    )


@pytest.mark.parametrize("adaptive", [True, False])
def test_frequent_words_at_high_cardinality(wordy_posts, configure, adaptive):
    configure({"spark.sql.adaptive.enabled": adaptive})
    exact_counts = Counter(
        word for (text,) in collect_rows(wordy_posts, "text") for word in text.split()
    )
    assert_frequent(
        dict(collect_rows(sketches.frequent_words(wordy_posts, None))), exact_counts
    )


def assert_quantiles(rows, scores_by_rule):
    assert [rule_id for rule_id, *_ in rows] == sorted(scores_by_rule)
    for rule_id, post_count, *quantiles, max_score in rows:
        scores = scores_by_rule[rule_id]
        assert (post_count, max_score) == (len(scores), max(scores))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in scores
            assert (
                sum(score < estimate for score in scores) / post_count
                <= probability + 0.002
            )
            assert (
                sum(score <= estimate for score in scores) / post_count
                >= probability - 0.002
            )


def test_popularity_quantiles(spark, data_dir):
    sql = f"""WITH {ARCHIVE_POSTS}
    SELECT rule_id, list(popularity) FROM posts WHERE public_metrics IS NOT NULL GROUP BY ALL"""
    assert_quantiles(
        collect_rows(estimates.approx_popularity_quantiles(spark, data_dir)),
        dict(collect_sql_rows(sql, data_dir)),
    )


def test_popularity_quantiles_at_high_cardinality(spark):
    metrics = F.struct(
        *((F.col("id") * 7919 % 200_000).alias(name) for name in schemas.METRICS)
    )
    posts_df = spark.range(200_000).select(
        F.lit("7").alias("rule_id"), metrics.alias("public_metrics")
    )
    assert_quantiles(
        collect_rows(sketches.popularity_quantiles(posts_df)),
        {"7": range(0, 800_000, 4)},
    )


def test_geo_sample_is_weighted_subset_of_each_batch(spark, data_dir):
    sql = f"""WITH {TOPIC_POSTS}
    SELECT batch_start, partition_id, record_offset, lat, long, rule_id FROM posts WHERE lat + long IS NOT NULL"""
    points_by_batch = defaultdict(set)
    samples_by_batch = defaultdict(list)
    for point in collect_sql_rows(sql, data_dir):
        points_by_batch[point[0]].add(point)
    for *point, weight in collect_rows(geo_sample_by_batch(spark, data_dir)):
        samples_by_batch[point[0]].append(tuple(point))
        assert weight == max(len(points_by_batch[point[0]]) / 100, 1)
    for batch, candidates in points_by_batch.items():
        assert (
            len(samples_by_batch[batch])
            == len(candidates & set(samples_by_batch[batch]))
            == min(len(candidates), 100)
        )


def test_geo_sample_is_uniform_and_deterministic(spark):
    posts_df = spark.range(50_000).selectExpr(
        "id div 1000 AS batch_start",
        "id % 1000 div 100 AS partition_id",
        "id AS record_offset",
        "'7' AS rule_id",
        "named_struct('coordinates', named_struct('coordinates', array(1D, 2D))) AS geo",
    )
    sampled_rows = collect_rows(
        geo.sample_points(posts_df), "partition_id", "record_offset"
    )
    assert (
        collect_rows(
            geo.sample_points(posts_df.repartition(3)), "partition_id", "record_offset"
        )
        == sampled_rows
    )
    assert (
        list(Counter(partition for partition, _ in sampled_rows).values())
        == [pytest.approx(500, rel=0.15)] * 10
    )
    assert mean(offset % 100 for _, offset in sampled_rows) == pytest.approx(
        49.5, abs=2
    )
