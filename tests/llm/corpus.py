"""Small test corpora. All text, including the low-quality and toxic samples, is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.workspace import create_local_df
from tests.llm.brute_force import Documents

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "vé",
    "nu",
    "tha",
    "ßo",
    "pel",
    "dri",
    "an",
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "a", "in", "is"]

# Names for extra input columns that collide with the operators' internal or result columns.
INTERNAL_COLUMN_NAMES = "fields findings address column_0 identity row label bin count lines dropped salt odd.`name".split()
RESULT_COLUMN_NAMES = [
    "n_words",
    "SPANS",
    "Score",
    "kept",
    "kept_text",
    "n_tokens",
    "fingerprint",
    "length",
    "offset",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003or\u3000wide\x1cspace\x00nul",
    "İstanbul ΟΔΥΣΣΕΥΣ straße 日本語のテキスト 🙂👍🏽 e\u0301 \u1100\u1161\u11a8",
    "it's 'll 'r 're!'s we'VE 1234 ½ ## <|endoftext|>x<|startoftext|>  <|ENDOFTEXT|>",
    "same line\nsame line\n \n \nsame line\r\n\nother # line | <b>",
    "a" * 300,
    "a" * 200,
    "ab " * 150,
    "ab " * 90,
]


def prose(rng: random.Random, length: int) -> str:
    words = []
    for position in range(length):
        is_function_word = rng.random() < 0.35
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        separator = (
            "."
            if position == length - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [84, 7, 7, 2])[0]
        )
        words.append(
            (word.title() if not words or "." in words[-1] else word) + separator
        )
    return "".join(words)


def junk(rng: random.Random, length: int) -> str:
    words = prose(rng, length).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%") * 3 for word in words),
            " | ".join(word.strip(".,") for word in words if len(word) > 4) + " |",
            " ".join(word.upper() + "!!" for word in words),
            " ".join(
                word.strip(".,") for word in words[: length // 10] for _ in range(10)
            ),
        ]
    )


def make_overlapping_documents(seed: int = 1, size: int = 60) -> Documents:
    """Generate exact and near duplicates, shared passages and edge cases, with some null, duplicate and negative ids."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(size // 3)]
    boilerplate = prose(rng, 70)
    while len(texts) < size:
        words = rng.choice(texts).split(" ")
        start = rng.randrange(len(words))
        texts.append(
            rng.choice(
                [
                    " ".join(words),
                    " \t".join(words),
                    " ".join([*words[:start], "edited", *words[start + 1 :]]),
                    f"{prose(rng, 15)} {' '.join(words[start : start + 80])} {prose(rng, 9)}",
                    f"{prose(rng, 12)} {boilerplate} {prose(rng, 3)} {boilerplate}",
                ]
            )
        )
    unshared_passage = prose(rng, 80)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{unshared_passage} {unshared_passage}",
    ]
    rows = list(zip(rng.sample(range(-20, 10 * len(texts)), len(texts)), texts))
    duplicate_text = prose(rng, 70)
    null_id_text = prose(rng, 70)
    id_edge_cases = [
        (2**40, duplicate_text),
        (2**40, duplicate_text),
        (2**40, f"{duplicate_text} more"),
        (None, null_id_text),
        (2**41, null_id_text),
        (None, boilerplate),
    ]
    return [*rows, *rows[:3], *id_edge_cases, (None, None)]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, schema)


def write_corpus(spark, output_dir, documents, labels, benchmark) -> str:
    tables = {
        "documents": table(spark, documents).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
