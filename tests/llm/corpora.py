"""Small corpora for the text jobs, and plain Python versions of what they compute.

All texts are made up for the tests.
"""

import hashlib
import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, name string, count bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts, sources=None, first=0):
    """Documents with the given texts; `name` and `count` are extra columns that jobs must leave alone."""
    rows = [(first + i, t, "en", sources[i] if sources else "web", None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=7):
    """Texts with copies, near copies, shared passages and lines, empty and null ones, and one long one."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeßéüñ漢😀", k=rng.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = prose(60), "A line that many documents have in common."
    base = prose(300).split(" ")
    near = []
    for _ in range(12):
        words = list(base)
        for _ in range(3):
            words[rng.randrange(300)] = rng.choice(vocabulary)
        near.append(" ".join(words))
    own = [prose(rng.choice([1, 3, 19, 20, 21, 150, 400])) for _ in range(25)]
    shared = [f"{prose(30)} {passage[rng.randint(0, 80):]} {prose(30)}" for _ in range(6)] + [f"{passage} {prose(9)} {passage}"]
    lined = [f"{prose(20)}\n {line.upper() if i % 2 else line}\t\n{prose(5)}\n\n{line}" for i in range(5)]
    texts = own + near + shared + lined + own[:6] + [own[3]] * 4 + [None, "", "", " \n\t ", None, "one", "One", " a b \x1c c", "x " * 50, prose(6_000)]
    rng.shuffle(texts)
    return texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall(text or "")


def rows_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found
