"""Tests for the models: accuracy on the sample's held-out days, data leakage and degenerate inputs."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from feedtally import schemas
from feedtally.functions.times import DAY
from feedtally.models.domain import predict_domain
from feedtally.models.hotspots import find_hotspots
from feedtally.models.language import predict_language
from feedtally.models.popularity import predict_popular
from feedtally.models.topics import word_topics
from feedtally.queries import geo, predictions
from feedtally.queries.common_sql import (
    ARCHIVE_POSTS,
    LATEST_POSTS,
    HAS_VALID_COORDINATES,
)
from tests.compare import collect_rows, collect_sql_rows
from tests.feed import post

LANGUAGE = "CASE WHEN lang NOT IN ('', 'und') THEN language END"
HAS_TEXT = "text IS NOT NULL"
HAS_OWN_METRICS = "public_metrics IS NOT NULL AND post_type <> 'retweet'"


def split_labels_by_time(data_dir, label_expr, condition):
    """Return training and holdout labels keyed by post ID, holding out the latest three days."""
    sql = f"""WITH {LATEST_POSTS}
    SELECT tweet_id, dense_rank() OVER (ORDER BY day DESC) <= 3, {label_expr} FROM posts WHERE {condition}"""
    train, holdout = {}, {}
    for tweet_id, is_holdout, label in collect_sql_rows(sql, data_dir):
        (holdout if is_holdout else train)[tweet_id] = label
    return train, holdout


def make_recent_posts(**fields):
    return [post(f"recent{day}", day * DAY, **fields) for day in (5, 7, 20)]


def test_language_model_beats_majority_class_baseline(spark, sample_dir):
    train, _ = split_labels_by_time(sample_dir(0.01), LANGUAGE, HAS_TEXT)
    [(majority_class, _)] = Counter(filter(None, train.values())).most_common(1)
    rows = [
        row
        for row in collect_rows(
            predictions.predict_post_language(spark, sample_dir(0.01))
        )
        if row[1]
    ]
    errors = sum(label != predicted for _, label, predicted in rows)
    assert errors * 3 <= sum(label != majority_class for _, label, _ in rows)


def test_language_is_predicted_for_holdout_and_unlabelled_posts(spark, awkward_dir):
    train, holdout = split_labels_by_time(awkward_dir, LANGUAGE, HAS_TEXT)
    to_predict = holdout | {
        tweet_id: None for tweet_id, label in train.items() if label is None
    }
    rows = collect_rows(predictions.predict_post_language(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(to_predict.items())
    assert {predicted for *_, predicted in rows} <= {"en", "in", "other"}


def test_language_model_does_not_train_on_holdout_posts(archived):
    holdout = make_recent_posts(text="selamat pagi", lang="en")
    train = [
        post("a", text="selamat pagi", lang="in"),
        post("b", text="good morning", lang="en"),
    ]
    assert (
        collect_rows(predict_language(archived(*train, *holdout)), "predicted")
        == [("in",)] * 3
    )
    assert (
        collect_rows(predict_language(archived(train[0], *holdout)), "predicted")
        == [("in",)] * 3
    )
    assert (
        collect_rows(predict_language(archived(*holdout)), "predicted")
        == [("other",)] * 3
    )


def test_domain_model_beats_majority_class_baseline(spark, sample_dir):
    train, holdout = split_labels_by_time(
        sample_dir(0.01), "coalesce(domains, [])", HAS_TEXT
    )
    [(majority_class, _)] = Counter(
        domain for domains in train.values() for domain in domains
    ).most_common(1)
    predicted = dict(
        collect_rows(
            predictions.predict_post_domain(spark, sample_dir(0.01)),
            "tweet_id",
            "predicted",
        )
    )
    hits = sum(predicted[tweet_id] in domains for tweet_id, domains in holdout.items())
    assert hits >= 2 * sum(majority_class in domains for domains in holdout.values())


def test_known_domain_is_predicted_for_holdout_and_unlabelled_posts(spark, awkward_dir):
    train, holdout = split_labels_by_time(
        awkward_dir, "coalesce(domains, [])", HAS_TEXT
    )
    to_predict = holdout | {
        tweet_id: domains for tweet_id, domains in train.items() if not domains
    }
    rows = collect_rows(predictions.predict_post_domain(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(
        (tweet_id, bool(domains)) for tweet_id, domains in to_predict.items()
    )
    assert {predicted for *_, predicted in rows} <= {
        domain for domains in train.values() for domain in domains
    }


def test_domain_model_does_not_train_on_holdout_posts(archived):
    holdout = make_recent_posts(text="late goal", domains=["Leaked"])
    train = [
        post("a", text="goal", domains=["Sport"]),
        *(post(name, text="vote", domains=["News"]) for name in "bc"),
    ]
    assert (
        collect_rows(predict_domain(archived(*train, *holdout)), "predicted")
        == [("sport",)] * 3
    )
    assert (
        collect_rows(predict_domain(archived(*holdout)), "predicted") == [(None,)] * 3
    )


@pytest.mark.parametrize(("scale", "least_share"), [(0.01, 0.62), (0.1, 0.75)])
def test_popularity_model_meets_minimum_auc(spark, sample_dir, scale, least_share):
    rows = collect_rows(predictions.predict_popular_posts(spark, sample_dir(scale)))
    positives, negatives = (
        [score for _, label, score in rows if label is target]
        for target in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(positives, negatives)).mean() + 1
    ) / 2 >= least_share


def test_every_holdout_post_is_scored(spark, awkward_dir):
    _, holdout = split_labels_by_time(awkward_dir, "popularity >= 10", HAS_OWN_METRICS)
    rows = collect_rows(predictions.predict_popular_posts(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(holdout.items())
    assert all(0 <= score <= 1 for *_, score in rows)


def test_scores_do_not_depend_on_holdout_metrics(archived):
    train = [
        post(f"p{i}", author_id=f"a{i % 2}", counts=[i % 2 * 50]) for i in range(20)
    ]

    def predict_scores(likes):
        holdout = make_recent_posts(author_id="a1", tags=["sun"], counts=[likes])
        return [
            score
            for *_, score in collect_rows(predict_popular(archived(*train, *holdout)))
        ]

    baseline_scores = predict_scores(0)
    assert predict_scores(1_000) == pytest.approx(baseline_scores)
    assert min(baseline_scores) > 0.5


def unit_vectors(lat_long):
    lat, long = np.radians(lat_long).T
    return np.column_stack(
        [np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)]
    )


@pytest.mark.parametrize("scale", [0.001, 0.01, 0.1])
def test_twelve_hotspots_explain_nearly_all_variance(spark, sample_dir, scale):
    sql = f"WITH {ARCHIVE_POSTS} SELECT lat, long FROM posts WHERE {HAS_VALID_COORDINATES}"
    positions = collect_sql_rows(sql, sample_dir(scale))
    points = unit_vectors(positions)
    hotspots = np.array(collect_rows(geo.geo_hotspots(spark, sample_dir(scale))))
    squared_distances = ((points[:, None] - unit_vectors(hotspots[:, 1:3])) ** 2).sum(
        axis=2
    )
    global_centroid = points.sum(axis=0) / np.linalg.norm(points.sum(axis=0))
    assert hotspots[:, 0].tolist() == list(range(1, min(len(set(positions)), 12) + 1))
    assert (
        hotspots[:, 3].tolist()
        == np.bincount(squared_distances.argmin(axis=1)).tolist()
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.06 * ((points - global_centroid) ** 2).sum()
    )


def test_hotspot_can_span_the_antimeridian(archived):
    posts = archived(*(post(point=[long, 0]) for long in (179, -179, 9, 10, 11)))
    actual = {
        points: abs(long)
        for long, points in collect_rows(
            find_hotspots(posts, count=2), "long", "points"
        )
    }
    assert actual == pytest.approx({2: 180, 3: 10})


def test_hotspot_count_drops_only_with_too_few_distinct_positions(archived):
    edge_cases = [[0, 90], [50, 90], [180, 0], [-180, 0], [10, 95]]
    assert collect_rows(
        find_hotspots(archived(*(post(point=point) for point in edge_cases))), "points"
    ) == [(2,), (2,)]
    nearby = [[10 + step / 10_000, 50] for step in range(4)]
    assert (
        find_hotspots(
            archived(*(post(point=point) for point in [*nearby, [-70, -30]])), count=4
        ).count()
        == 4
    )


def test_topic_model_recovers_synthetic_topics_per_rule(spark, archived):
    rng = Random(0)
    words_by_rule = {
        rule: [f"{rule}{i}" for i in range(8)] for rule in ("sport", "music", "food")
    }
    posts = [
        post(rules=[rule], lang="en", text=" ".join(["the", *rng.sample(words, 5)]))
        for rule, words in words_by_rule.items()
        for _ in range(200)
    ]
    stop_words = spark.createDataFrame([("the", "en")], schemas.STOP_WORDS)
    topics = word_topics(
        archived(*posts, post(lang="en", text="the")), stop_words, 5, leading_words=8
    )
    rows = collect_rows(topics.drop("posts"))
    assert {rule for _, _, rule, _ in rows} == set(words_by_rule)
    for rule, words in words_by_rule.items():
        shares = [
            (share, top_words)
            for _, top_words, rule_id, share in rows
            if rule_id == rule
        ]
        assert sum(share for share, _ in shares) == pytest.approx(1)
        assert sorted(max(shares)[1].split()) == words


def test_topic_model_finds_rare_word_topic_and_counts_every_post(spark, archived):
    common = [f"common{i}" for i in range(11_000)]
    rare = [f"rare{i}" for i in range(4)]
    common_posts = [
        post(rules=["loud"], lang="en", text=" ".join(common[start:]))
        for start in range(12)
    ]
    rare_posts = [
        post(rules=["quiet"], lang="en", text=" ".join(sorted(set(rare) - {word})))
        for word in rare
    ]
    outlier = post(rules=["lone"], lang="und", text="hapax")
    stop_words = spark.createDataFrame([], schemas.STOP_WORDS)
    rows = collect_rows(
        word_topics(archived(*common_posts, *rare_posts, outlier), stop_words, 3),
        "rule_id",
        "posts",
        "leading_words",
    )
    assert [row[:2] for row in rows] == [("lone", 1), ("loud", 12), ("quiet", 4)]
    assert rows[-1][2].split() == rare
