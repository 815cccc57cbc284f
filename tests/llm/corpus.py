"""Small made-up documents for the corpus operators, with the odd rows that real tables hold."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, kept string, id string, hash long, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = ["ka", "lo", "mi", "ru", "té", "ño", "sta", "pre", "x", "日"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def rows(seed=1, n=60):
    """Invented texts: distinct ones, copies, edited copies, shared passages, repeated lines, and odd rows."""
    rng = random.Random(seed)
    shared = sentence(rng, 45)
    texts = []
    for i in range(n):
        kind = i % 6
        if kind == 1:
            texts.append(texts[-1].replace(" ", "\t ", 3))
        elif kind == 2:
            words = texts[-1].split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 3:
            texts.append(sentence(rng, 20) + "\n" + shared + "\r\n" + sentence(rng, 9))
        elif kind == 4:
            lines = [sentence(rng, 4) for _ in range(5)]
            texts.append("\n".join(lines + ["", "  "] + lines[:4] + [sentence(rng, 3)]))
        else:
            texts.append("\n".join(sentence(rng, rng.randint(1, 60)) for _ in range(rng.randint(1, 4))))
    texts += [None, None, "", " \t\n", "a", "a", "a a a", "Wörd, don't <|endoftext|> 12#5%", "one " * 90, " 　x"]
    texts.append(" ".join(sentence(rng, 2000).split() * 3))
    out = [
        (i, t, [None, "xx", "yy"][i % 3], [None, "b", "a", "é"][i % 4], "clash", "clash", 7, "clash")
        for i, t in enumerate(texts)
    ]
    return out + [out[0], out[3], out[-1]]


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)
