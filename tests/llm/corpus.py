"""Small synthetic test corpora that cover edge cases."""

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the operators' intermediate and output columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "tag",
        "address",
        "windows",
        "Fields",
        "spans",
        "node",
        "root",
        "size",
        "digest",
        "group",
        "lot",
    ),
    *(
        "n_removed",
        "score",
        "slot",
        "shard",
        "class_id",
        "ids",
        "offset",
        "p_toxic",
        "a.b",
    ),
)
PYTHON_NODES = ("Python", "Pandas", "Arrow")


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test for name collisions."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(rows, schema).coalesce(3).select("*", *extra_columns)


def count_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text in which every fourth word is an English stop word."""
    return " ".join(
        (
            rng.choice(["the", "is", "of"])
            if i % 4 == 0
            else "".join(rng.choices("bcdfgké", k=rng.randint(3, 11)))
        )
        for i in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build duplicates, near-duplicates and shared passages with normal, duplicate, extreme and null ids."""
    rng = random.Random(3)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    duplicate = generate_text(rng, 50)
    repeated = generate_text(rng, 40)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "one",
            "one",
            "ONE",
            "12 + 3",
            "𝄞" * 120,
            "\0" * 500,
            "a " * 400,
            "ab" * 130,
        ),
        *(
            original,
            original,
            original.upper(),
            original.replace(" ", "\n"),
            original[:900],
            original[700:],
        ),
        *(
            replace_random_words(rng, original, n_edits)
            for n_edits in (1, 1, 2, 3, 5, 8, 13, 40)
        ),
        *(
            f"{generate_text(rng, n)} {passage}\r\n{generate_text(rng, 30)}"
            for n in (0, 1, 20, 80)
        ),
        *(
            f"{repeated} {generate_text(rng, 9)} {repeated}",
            f"{generate_text(rng, 30_000)} {passage}",
            "x" * 3000,
        ),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(20)),
    ]
    rows = [(10 + 3 * i, text) for i, text in enumerate(texts)]
    rows += [
        (5, duplicate),
        (5, duplicate),
        (5, generate_text(rng, 30)),
        (None, None),
        (None, passage),
        (None, generate_text(rng, 20)),
    ]
    rows += [(-(2**63), original[1500:]), (2**62 + 1, original)]
    rng.shuffle(rows)
    return rows


def make_repetitive_rows(
    seed: int, alphabet: Sequence[str], count: int, max_length: int
) -> list[tuple[int, str]]:
    """Build texts over a small alphabet, spliced from one another to create repeats of many lengths."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(count):
        symbols = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            length = rng.randint(1, max_length)
            start = rng.randint(0, len(source))
            pattern = rng.choices(alphabet, k=rng.randint(1, 70))
            symbols += rng.choice(
                [
                    source[start:],
                    source,
                    pattern * length,
                    rng.choices(alphabet, k=length),
                ]
            )[:length]
        texts.append(symbols)
    return list(zip(rng.sample(range(10 * count), count + 1), map("".join, texts)))
