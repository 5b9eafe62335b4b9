import os
import random

import pytest

#: Texts made up for the tests: odd spaces, marks, scripts, copies and a long one.
ODD_TEXTS = [None, "", " ", "one", "Two words", "a  b \n c", "don't  stop,now…  ok", "<|endoftext|> İ é́ 日本語 ß", "x" * 9000, "7 " * 3000]


def made_up_documents(rows: int = 120, seed: int = 4) -> list[tuple]:
    random.seed(seed)
    words = ["".join(random.choices("aeioubdklmnrst", k=random.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(random.choices(words, k=random.randint(3, 260))) for _ in range(rows)]
    passage = " ".join(random.choices(words, k=40))
    for k in range(0, rows, 6):
        near = texts[k].split(" ")
        near[len(near) // 2] = "changed"
        texts[(k + 1) % rows] = " ".join(near)
        texts[(k + 2) % rows] = texts[k]
        texts[(k + 3) % rows] += " " + passage + " " + texts[(k + 3) % rows][:50]
    texts += ODD_TEXTS + ODD_TEXTS
    return [(i * 3 % 1000 + i // 1000, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, len(t or ""), "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with odd rows and columns whose names operators use themselves."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    return spark.createDataFrame(made_up_documents(), schema).repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
