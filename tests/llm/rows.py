"""Small made-up documents for the tests of corpus operators."""

import random

SYLLABLES = ["ba", "den", "for", "gil", "hok", "lim", "nor", "pas", "rut", "sev", "tor", "wen", "é", "zü"]


def words(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(n)]


def prose(n: int, seed: int) -> str:
    """Sentences of about eight words each."""
    w = words(n, seed)
    return " ".join(x.capitalize() if i % 8 == 0 else f"{x}." if i % 8 == 7 else x for i, x in enumerate(w))


ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two", "a" * 70_000, "<|endoftext|> \x00 \x1c 中文 😀\r\n"]


def documents(spark, texts, first_id=0):
    """Documents as a pipeline has them, with columns whose names operators might use themselves."""
    rows = [(first_id + i, t, "en", "web", len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words bigint, node string")
