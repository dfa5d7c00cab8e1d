"""Synthetic documents for the corpus operator tests. No address, number or passage here is real."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "vé", "ßu", "an", "or"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sentence of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
        )
        + "."
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


BENCHMARK = [
    (2, generate_text(900, 30)),
    (10, generate_text(900, 14)),
    (3, "Who wrote it?"),
    (4, "wrote it"),
    (5, "?!"),
    (6, None),
    (7, "la " * 12),
    (7, "la " * 12),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n",
    "one",
    "ONE ",
    "Two  words",
    "two\twords\n",
    "É é İ K no\u00a0break\u2003 space \u00a0 \u3000x \u0085y \x00nul\x00 \x1c\x1f 😀👍🏽 漢字かな。 ▁under",
    "it's 'll  don't.\n\n Next,,  a.b 3.14 x<|endoftext|>y <|endoftext|> <s> <0x41>  ",
    "x" * 70 + " " + "x" * 71 + " " + "x" * 64 + " " + "x" * 65,
    "la " * 3000,
    "9" * 20_000 + " " + "a" * 20_000,
    generate_text(1, 20_000),
    *[generate_text(2, 80)] * 3,
    generate_text(2, 80).replace("a", "A"),
    replace_words(generate_text(2, 80), 40),
    replace_words(generate_text(2, 80), 10, 40, 70),
    replace_words(generate_text(2, 80), 10, 25, 40, 55, 70),
    *(
        f"{generate_text(20 + n, 60)}\n{' ' * n}Shared FOOTER.\r\nshared footer.\n\nNine times."
        for n in range(9)
    ),
    "\tshared footer.",
    "SHARED\u00a0FOOTER.",
    f"{generate_text(3, 60)} {generate_text(900, 30).upper()} And WHO, wrote... it? {generate_text(4, 9)}",
    " ".join(generate_text(900, 30).split()[3:12]) + " but no more",
    "MIT-license, apache\nLicense; GNU general  public license mit mit license mit licensed general license",
    "Licensed under the Apache License, Version 2.0. All rights reserved. MİT license, mit licenseé",
    "😀 a@b.cc+d@e.ff x@y a.b@c..d 10.0.0.1.2 256.1.1.1 000000000000000000001.2.3.255 1.2.3 1234.5.6.7.8.9.1.2",
    "4111 1111-1111 1111, 4111111111111112; 4111  1111 1111 1111",
    "+1 (555) 010-0000. +12 3 +4111111111111111 +1.22.33.144",
    " | ".join(generate_text(5, 60).split()),
    "a b c d a b c\nsame\nsame\n same\n \n \n#$%",
]

URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "http://example.com/en",
    "HTTP://M.Example.COM/en/a?b=c://d",
    "https://www.example.com/en/#x",
    "https://a.www.example.com/en/1",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://example.com:8080/en/",
    "https://x.net/es/",
    "https://x.net?/fr/",
    "https://net/fr/1",
    "https://É.org/a\nb",
    "://",
]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write the ``documents``, ``benchmark`` and ``pages`` tables, populated with edge cases."""
    tables = {
        "documents": {
            "doc_id": range(-3, len(EDGE_CASE_TEXTS) - 3),
            "text": EDGE_CASE_TEXTS,
        },
        "benchmark": dict(
            zip(["item_id", "text"], zip(*BENCHMARK, strict=True), strict=True)
        ),
        "pages": {
            "page_id": range(len(URLS)),
            "url": URLS,
            "html": pa.nulls(len(URLS), pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in a data directory as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
