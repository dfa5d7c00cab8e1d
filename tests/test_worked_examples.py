"""Boundary tests for reports, using small synthetic datasets and hand-computed expected results."""

import math
from datetime import date

import pytest

from feedtally.functions.times import DAY, HOUR
from feedtally.queries.catalog import QUERIES
from tests import feed
from tests.compare import collect_rows
from tests.feed import T0, timestamp_at, post

PLACES = [
    {
        "place_id": "box",
        "full_name": "Box",
        "west": 100,
        "south": 10,
        "east": 110,
        "north": 20,
    },
    {
        "place_id": "wrap",
        "full_name": "Wrap",
        "west": 105,
        "south": 0,
        "east": -170,
        "north": 20,
    },
    {
        "place_id": "open",
        "full_name": "Open",
        "west": None,
        "south": 0,
        "east": 180,
        "north": 90,
    },
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes posts to both the topic and archive tables, then runs a query."""

    def run_query(query_name, posts, **tables):
        data_dir = feed.write_tables(
            tmp_path, [feed.records(*posts)], feed.archive_rows(posts), **tables
        )
        return collect_rows(QUERIES[query_name](spark, data_dir))

    return run_query


def test_keywords_match_on_word_boundaries_in_all_posts_for_rule(report):
    rule_text = '(Rain OR "New York City" OR #Wet) -(spam OR (ads x)) -"hot air" place:"a b" dry'
    posts = [
        post(text="RAIN!"),
        post(text="big\nrain in new  york, city"),
        post(text="rain", rules=[None, "8", "7", "7"]),
        post(text="rainbow over york: spam, ads and wet hot air"),
        post(tags=["WET"]),
        post(text="dry", rules=["8"]),
    ]
    assert report(
        "rule_keyword_hits", posts, rules=[{"rule_id": "7", "rule_text": rule_text}]
    ) == [
        ("7", "#wet", 1, 1),
        ("7", "dry", 0, 0),
        ("7", "new york city", 1, 0),
        ("7", "rain", 3, 2),
    ]


def test_point_is_classified_by_first_matching_quality_check(report):
    points = [[0, 0], [100, 20], [110, 10], [15, 105], [181, 15], [99.9, 15]]
    posts = [
        *(post(point=point, place="box") for point in points),
        post(point=[5, 5], place="open"),
        post(point=[5]),
    ]
    expected_counts = {
        "in_place": 2,
        "off_globe": 1,
        "outside_place": 1,
        "swapped": 1,
        "unchecked": 1,
        "zero": 1,
    }
    assert report("geo_point_quality", posts, places=PLACES) == [
        ("7", *item) for item in expected_counts.items()
    ]


def test_post_counts_in_all_containing_boxes_and_uses_place_id_only_without_point(
    report,
):
    point_posts = [
        post(point=point, place="open")
        for point in ([110, 20], [-170, 0], [-169.9, 0], [181, 5])
    ]
    rows = report(
        "place_post_counts",
        [*point_posts, post(place="box"), post(place="unknown")],
        places=PLACES,
    )
    assert [(row[0], *row[3:]) for row in rows] == [
        ("box", 1, 1),
        ("open", 0, 1),
        ("wrap", 2, 0),
    ]


def test_duplicates_inflate_rule_counts_and_deduplicate_to_latest_rule(report):
    posts = [
        post("a", 0, counts=[5]),
        post("a", 1, counts=[3]),
        post("b", 0, counts=[1]),
        post("", counts=[99]),
    ]
    posts.append(post("b", 1, counts=[2], rules=["8"]))
    assert report("repeat_inflation", posts) == [("7", 3, 1, 9, 3), ("8", 1, 1, 2, 2)]


def test_spike_must_exceed_three_stddevs_and_have_full_day_baseline(report):
    # Twelve hours with 4 posts and twelve with none give mean 2 and standard deviation 2, so the threshold is 8.
    baseline = [
        post(at=hour * HOUR, rules=[rule]) for rule in "89" for hour in range(12)
    ] * 4
    peaks = [
        post(at=24 * HOUR, rules=[str(size)])
        for size in (4, 5, 8, 9)
        for _ in range(size)
    ]
    early_peak = [post(at=23 * HOUR, rules=["early"])] * 50
    spikes = report("rule_volume_spikes", baseline + peaks + early_peak)
    assert spikes == [("5", T0 + DAY, 5, 0, 0), ("9", T0 + DAY, 9, 2, 2)]


def test_trending_hashtags_compare_with_previous_calendar_day(report):
    tags_by_day = {0: "aab", 1: "aaabcdd", 3: "a"}
    posts = [
        post(at=day * DAY, tags=[tag, tag.upper()])
        for day, tags in tags_by_day.items()
        for tag in tags
    ]
    assert report("trending_hashtags", posts) == [
        (date(2024, 3, 5), "7", "a", 2, 3, 2),
        (date(2024, 3, 5), "7", "c", 3, 1, 0),
        (date(2024, 3, 5), "7", "d", 1, 2, 0),
        (date(2024, 3, 7), "7", "a", 1, 1, 0),
    ]


def test_stop_word_candidate_thresholds_are_inclusive(report):
    empty_posts = [post(rules=[str(i % 8)], lang="en", text="") for i in range(240)]
    cross_rule_posts = [
        post(rules=[str(i % 2)], lang="en", text="filler the " + "few " * i)
        for i in range(5)
    ]
    posts = (
        empty_posts
        + cross_rule_posts
        + [post(rules=["0"], lang="en", text="narrow")] * 5
    )
    candidates = report(
        "stop_word_candidates", posts, stop_words=[{"word": "the", "lang": "en"}]
    )
    assert candidates == [("en", "filler", 5, 2, 0.02)]


def test_distinctive_words_exclude_words_common_to_all_rules(report):
    texts = [
        ("1", "all own two"),
        ("1", "two"),
        ("1", "two"),
        ("2", "all two"),
        ("3", "all"),
        ("4", "x"),
    ]
    assert report(
        "rule_distinctive_words",
        [post(rules=[rule], lang="en", text=text) for rule, text in texts],
    ) == [
        ("1", "own", 2, 1, 1, pytest.approx(math.log(3))),
        ("1", "two", 1, 3, 2, pytest.approx(3 * math.log(1.5))),
        ("2", "two", 1, 1, 2, pytest.approx(math.log(1.5))),
    ]


def test_campaign_requires_three_authors_and_twenty_characters(report):
    copied_text = "twenty characters ok"
    copies = [
        ("a", copied_text),
        ("b", " Twenty\tcharacters\n OK"),
        ("c", copied_text),
        (None, copied_text),
    ]
    copies += [(author, copied_text[1:]) for author in "abc"] + [
        (author, f"{copied_text}!") for author in "aab"
    ]
    posts = [
        post(str(i), i, author_id=author, text=text)
        for i, (author, text) in enumerate(copies)
    ]
    posts.append(
        post(
            "rt", 50, author_id="c", text=f"{copied_text}!", refers=[("retweeted", "7")]
        )
    )
    assert report("copied_text_campaigns", posts) == [
        (copied_text, 4, 3, 1, timestamp_at(0), timestamp_at(3))
    ]


def test_row_limit_and_pipe_in_name_both_cause_undercounts(report):
    tags = [f"t{i:03}" for i in range(101)]
    posts = [post(tags=["a|b", *tags]), post(tags=["a|b"]), post(at=10, tags=["t100"])]
    assert report("batch_cap_undercount", posts) == [
        ("hashtag", "7", 104, 100, 102, 100)
    ]


def test_post_is_late_only_when_delay_exceeds_ten_minutes(report):
    posts = [
        post(at=600, written=0),
        post(at=659.000001, written=59),
        post(at=59.9995, written=60),
        post(at=125),
    ]
    expected = [
        ("7", T0, 1, 1, 600_000),
        ("7", T0 + 60, 1, 0, -1),
        ("7", T0 + 120, 1, 0, 0),
    ]
    assert report("stream_event_time_counts", posts) == expected


def test_sliding_window_includes_start_and_excludes_end(report):
    posts = [
        post(tags=["b"]),
        post(at=299.999999, tags=["a"]),
        post(at=300, tags=["a"]),
    ]
    rows = report("stream_sliding_hashtags", posts)
    assert [(start - T0, *rest) for start, *rest in rows] == [
        *((start, "b", 1, 1) for start in (-240, -180, -120, -60)),
        (0, "a", 1, 1),
        (0, "b", 2, 1),
        *((start, "a", 1, 2) for start in (60, 120, 180, 240)),
        (300, "a", 1, 1),
    ]
