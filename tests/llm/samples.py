"""A small synthetic test corpus covering all kinds of duplicates and edge-case rows."""

import random
import re
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Extra columns whose names collide with the operators' internal or output columns.
COLLIDING_COLUMNS = (
    *(
        "row",
        "count",
        "size",
        "key",
        "start",
        "removed",
        "fingerprint",
        "node",
        "kept",
        "stratum",
    ),
    *(
        "origin",
        "parts",
        "taken",
        "length",
        "offset",
        "sequence_id",
        "_rank",
        "_key_hash",
        "a.b",
    ),
)
SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
    + ", ".join(f"`{name}` STRING" for name in COLLIDING_COLUMNS)
)

_SYLLABLES = ("ka", "lo", "mi", "né", "Tu", "ra", "so", "vi", "ße", "字")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, length: int) -> list[str]:
    """Generate ``length`` random words. Short words recur often and long words rarely."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


@cache
def awkward_texts() -> dict[int, str | None]:
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "\n\n",
        "one",
        "ONE two",
        "one TWO",
        "a\xa0b\x1cc\x85d\0e",
    ]
    texts += [
        "<|endoftext|> It's 12,5 İΣ e\u0301 😀.",
        "x" * 3000,
        "la " * 300,
        "la di " * 150,
    ]
    texts += [
        "la " * 7 + "di " * 13,
        "la " * 9 + "di " * 30,
        "# a | b\n# a | b\n\n\n# a | b ",
    ]
    passage = prose(rng, 80)
    template = prose(rng, 120)
    for _ in range(30):
        lines = [prose(rng, rng.choice([1, 4, 5, 9, 20, 45, 130])) for _ in range(5)]
        start = rng.randrange(40)
        lines.insert(
            rng.randrange(6), passage[start : start + rng.choice([19, 20, 21, 28, 40])]
        )
        for num_edits in rng.sample([0, 0, 0, 1, 2, 5], rng.randint(1, 3)):
            texts.append(
                "\n".join(
                    " ".join(apply_random_edits(rng, line, num_edits)) for line in lines
                )
            )
    texts += [
        " ".join(apply_random_edits(rng, template, rng.choice([0, 1, 2, 12, 20])))
        for _ in range(45)
    ]
    book = prose(rng, 150_000)
    texts += [
        " ".join(book),
        "\t".join(book[131_000:131_200]),
        " ".join(book[20_000:22_000]),
    ]
    rng.shuffle(texts)
    return dict(
        zip([-(2**62), 2**62, *rng.sample(range(-50, 5000), len(texts))], texts)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""

    def build_row(doc_id: int | None, text: str | None) -> tuple:
        lang = ("en", "en", None)[(doc_id or 0) % 3]
        source = get_source(doc_id)
        return (
            doc_id,
            text,
            lang,
            source,
            None if text is None else len(text),
            *COLLIDING_COLUMNS,
        )

    return create_df(spark, SCHEMA, [build_row(*row) for row in rows]).repartition(3)


def get_source(doc_id: int | None) -> str | None:
    return ("web", "web", "web", "books", "Éssais", None, "")[(doc_id or 0) % 7]


def build_docs_with_noise(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a DataFrame of ``texts`` plus ignorable duplicate, superseded and null-ID rows."""
    rows = list(texts.items())
    return table(
        spark, [*rows, *rows[:5], (rows[6][0], None), (None, "no id"), (None, None)]
    )
