"""Small document tables made up for the tests, with odd rows."""

import random

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, token long"


def words(random_: random.Random, n: int) -> str:
    return " ".join("".join(random_.choice("abcdeinorst") for _ in range(random_.randint(1, 7))) for _ in range(n))


def documents(spark, seed: int = 3, n: int = 60):
    """Texts with exact and near copies, nulls, blanks, repeated texts and one very long text."""
    r = random.Random(seed)
    texts = [words(r, r.randint(3, 300)) for _ in range(n)]
    for i in range(0, n, 4):  # near copies: one word changed
        w = texts[i].split(" ")
        w[r.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [texts[1]] * 5 + [texts[2].upper()] + [None, "", "  \n\t ", "one", "one", "a b c d", "A  B\nc d"]
    texts += [words(r, 30_000), "é <|endoftext|> ß x, it's 12\x1e!"]
    rows = [(i * 3, t, r.choice(["en", "de", None]), r.choice(["s0", "s0", "s0", "s1", "s2", None]), len(t or ""), 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def none(spark):
    return spark.createDataFrame([], SCHEMA)
