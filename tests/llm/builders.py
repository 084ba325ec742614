"""Small document tables with odd rows. All texts, names and credentials are made up for the tests."""

import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, row string, certain int, "
          "likely int, key int, node int, score double, bytes string, shard int, words string")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, ids=None):
    """One row per text, with extra columns whose names operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None if n % 3 else "en", None if n % 4 else "web", len(t or ""), "r", 1, None, 2, 3, 0.5, "b", 4, "w")
            for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    long = sentence(rng, 30_000)
    same = sentence(rng, 60)
    return [None, "", "   ", "\n", "one", "x" * 50_000, "1" * 20_000, "😀 é ß", same, same, same, long,
            long.replace("a", "A"), sentence(rng, 4), " ".join(["again"] * 500), "<|endoftext|> a<|endoftext|>"]
