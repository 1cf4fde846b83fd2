from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, document int, kept boolean"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: plain ones, exact and near copies, shared passages, and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    plain = [" ".join(rng.choices(words, k=n)) + "." for n in (3, 7, 8, 30, 60, 90, 120, 200, 400, 5000)]
    passage = " ".join(rng.choices(words, k=40))
    near = plain[6].split(" ")
    near[50] = "Changed"
    return [*plain, None, "", " \n\t ", None, plain[4], plain[4].replace(" ", "\n ", 3), " ".join(near), plain[5].upper(),
            f"Before {passage} after", f"{passage}\nand <|endoftext|> more", "a " * 500, "x" * 20_000, "one line\n" * 9,
            "$$ ## " * 30, "中文 and ASCII, «quotes» 𝄞", "don't  we'll   'S   　 end", plain[5]]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with null ids, a repeated row, and columns that share names with those of the operators."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", "r", i, False) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[5], None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
