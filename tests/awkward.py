"""A small synthetic feed in which every edge case is frequent and every limit is reached.

The data is skewed: a third of the posts share one rule, and likewise one batch, hashtag, author and referenced
post. Half of the topic records are read late, so each micro-batch updates some earlier batches but not others.
"""

from itertools import pairwise
from pathlib import Path
from random import Random

from feedtally.functions.times import DAY, HOUR
from tests import feed
from tests.feed import post

_TOPIC_FILES = 3

# The last two sort differently by code point than by UTF-16 code unit.
_ODD_NAMES = [
    None,
    "",
    "a|b",
    "Sun ",
    "Sun",
    "SUN",
    "É",
    "e\N{COMBINING ACUTE ACCENT}",
    "Жук",
    "ｚ",
    "🙂",
]
_NAMES = _ODD_NAMES * 3 + [f"N{i}" for i in range(60)]
_ODD_TOKENS = [
    "RT",
    "rt:",
    "@Bob:",
    "(@amy)",
    "x@y",
    "&amp;",
    "",
    "x",
    "🙂",
    "🙂🙂",
    "a|b",
    "...",
    "the",
]
_ODD_TOKENS += [
    "The.",
    "dan",
    "le",
    "Foo,.",
    "foo.,",
    "bar;:",
    "bar:;",
    "a\tb",
    "end.\n",
    "no break",
]
_TOKENS = _ODD_TOKENS * 2 + [f"w{i}" for i in range(50)]
_COPIED_TEXTS = [
    "Vote for the blue lantern today",
    " vote for\tthe BLUE  lantern today\r\n",
    "too short",
    None,
    "",
]
_RULES = ["7"] * 4 + ["10", "9", "123", "44", "45", "46", None]
_RULE_TEXT = "(foo OR #Жук OR #Hot OR FOO OR unheard) -w3 lang:en"
_LANGUAGES = ["en", "en", "in", "in", "EN", "fr", "und", "", None]
_CLIENTS = [
    "Twitter Web App",
    "Twitter for iPhone",
    "Twitter for Android",
    "twitter web app",
    "",
    None,
]
_REACTIONS = ["retweeted", "quoted", "replied_to", "replied_to", "Retweeted", None]
_ODD_POINTS = [
    [],
    [1.5],
    [None, 2],
    [0, 0],
    [180, 90],
    [-180, -90],
    [10, 95],
    [179.5, 1, 9],
    [-179.5, -1],
]
_BOXES = [
    (-180, -90, 180, 90),
    (0, 0, 0, 0),
    (-3, -3, 3, 3),
    (0.25, 0.25, 1, 1),
    (179, -5, -179, 5),
    (1, -90, -1, 90),
    (None, 0, 5, 5),
    (0, 5, 5, 0),
]

# Intentionally malformed synthetic records.
_INVALID_RECORD_VALUES = [
    None,
    "\r\n",
    '{"data":1}',
    " " * 12,
    "<html>bad gateway</html>",
    "123456789012",
    '[{"data":{"id":"1"}}]',
    '{"data":{"id":"1","te',
    '{"errors":[{"title":"slow down"}]}',
    '{"data":{}}',
    '{"data":null,"matching_rules":[{"id":"7"}]}',
    '{"data":[],"matching_rules":[{"id":"7"}]}',
    '{"data":{},"matching_rules":{"id":"7"}}',
    '{"data":{"public_metrics":{"like_count":1.5}},"matching_rules":[{"id":"7"}]}',
    '{"data":{"geo":{"coordinates":[1,2]}},"matching_rules":[{"id":"7"}]}',
    '{"data":{"created_at":"yesterday"},"matching_rules":[{"id":123}]}',
]


def _random_post(rng: Random, arrival: float) -> dict:
    def random_list(values: list, max_size: int) -> list | None:
        return (
            None
            if rng.random() < 0.15
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def skewed_choice(hot_key: str, values: list) -> str | None:
        return hot_key if rng.random() < 1 / 3 else rng.choice(values)

    ids = [None, ""] * 10 + [str(i) for i in range(900)]
    tags = random_list(_NAMES, 5)
    rare_token = f"rare{int(arrival) % 150}"
    valid_point = [rng.randint(-16, 16) / 4, rng.randint(-16, 16) / 4]
    return post(
        rng.choice(ids),
        arrival,
        rules=(
            rng.choices(_RULES, k=rng.randint(1, 3))
            if rng.random() < 0.95
            else random_list([None], 1)
        ),
        written=rng.choice(
            [None, *(arrival - delay for delay in (-2.0005, 1, 600, 601, 2 * HOUR))]
        ),
        refers=random_list(
            [(rng.choice(_REACTIONS), skewed_choice("0", ids)) for _ in range(2)], 2
        ),
        counts=random_list([None, -1, 0, 0, 1, 2, 9, 500], 4),
        point=rng.choice([None, rng.choice(_ODD_POINTS), *[valid_point] * 3]),
        place=rng.choice([None, "p1", "p2", "p5", "p6", "gone"]),
        domains=random_list(_NAMES, 4),
        tags=[*(tags or []), "Hot"] if rng.random() < 1 / 3 else tags,
        things=random_list(_NAMES, 4),
        author_id=skewed_choice("a0", [None, "", *(f"a{i}" for i in range(40))]),
        text=(
            rng.choice(_COPIED_TEXTS)
            if rng.random() < 0.2
            else " ".join([*rng.choices(_TOKENS, k=9), rare_token])
        ),
        lang=rng.choice(_LANGUAGES),
        source=rng.choice(_CLIENTS),
    )


def _edge_case_posts(arrival: float) -> list[dict]:
    """Build posts with a deep thread, reply cycles, a hashtag chain, long hashtag lists and null array elements."""
    many_tags = [f"long{i}" for i in range(70)]
    return [
        *(
            post(f"deep{depth}", arrival, refers=[("replied_to", f"deep{depth - 1}")])
            for depth in range(1, 12)
        ),
        post("self", arrival, refers=[("replied_to", "self")]),
        post("ping", arrival, refers=[("replied_to", "pong")]),
        post("pong", arrival + 600, refers=[("replied_to", "ping")]),
        post("tail", arrival + 600.000001, refers=[("replied_to", "ping")]),
        *(
            post(None, arrival, tags=[f"chain{i}", f"chain{i + 1}"])
            for i in [*range(9), *range(9)]
        ),
        post("long", arrival, tags=many_tags),
        post("longer", arrival + 300, tags=[*many_tags, "once"]),
        post(
            "holes",
            arrival,
            referenced_tweets=[None],
            context_annotations=[None, {"domain": None}],
        ),
        post("holes", arrival, entities={"hashtags": [None], "annotations": [None]}),
        post("uncredited", arrival, matching_rules=[None, {"id": "7"}]),
    ]


def _generate_posts(rng: Random, count: int, start: float, end: float) -> list[dict]:
    hot_batch_start = (start + end) // 20 * 10
    arrivals = [
        (
            hot_batch_start + rng.randrange(20) / 2
            if i % 3 == 0
            else round(rng.uniform(start, end), 6)
        )
        for i in range(count)
    ]
    return [_random_post(rng, arrival) for arrival in arrivals] + _edge_case_posts(
        start
    )


def _generate_topic_files(rng: Random) -> list[list[dict]]:
    values = [
        (feed.message(delivery), delivery["arrived_at"])
        for delivery in _generate_posts(rng, 700, -HOUR, HOUR)
    ]
    values += [
        (value, feed.timestamp_at(rng.uniform(-HOUR, HOUR)))
        for value in _INVALID_RECORD_VALUES * 2
    ]
    rng.shuffle(values)
    offsets, rows = [0, 2**26 - 300, 2**40], []
    for value, arrived_at in values:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 8 + [2, 5, 130])
        rows.append(
            {
                **feed.make_record(value, offsets[partition], partition=partition),
                "arrived_at": arrived_at,
            }
        )
    rows.sort(
        key=lambda row: row["arrived_at"].timestamp()
        + rng.choice([0, 0, HOUR / 4, HOUR])
    )
    bounds = [len(rows) * i // _TOPIC_FILES for i in range(_TOPIC_FILES + 1)]
    return [rows[start:end] for start, end in pairwise(bounds)]


def write_tables(data_dir: Path) -> str:
    """Write the edge-case feed's tables to a data directory and return its path."""
    rng = Random(1)
    archive = feed.archive_rows(_generate_posts(rng, 900, -9 * DAY, 0))
    stop_words = [
        ("the", "en"),
        ("the", "en"),
        ("W1", "en"),
        ("w2 ", "en"),
        ("dan", "in"),
        ("le", "fr"),
    ]
    bbox_columns = ("west", "south", "east", "north")
    return feed.write_tables(
        data_dir,
        _generate_topic_files(rng),
        archive + rng.sample(archive, 90),
        rules=[
            {"rule_id": rule_id, "rule_text": _RULE_TEXT, "rule_tag": "weather"}
            for rule_id in ("7", "07", "10")
        ],
        stop_words=[{"word": word, "lang": lang} for word, lang in stop_words],
        places=[
            {
                "place_id": f"p{i}",
                "full_name": "Springfield",
                **dict(zip(bbox_columns, bbox, strict=True)),
            }
            for i, bbox in enumerate(_BOXES)
        ],
    )
