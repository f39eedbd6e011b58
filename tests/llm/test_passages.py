import random
from collections import Counter

import pytest

from payrecon.llm import repeated_passages
from payrecon.llm.repeated_passages import remove_repeats

LENGTH = 130


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    """Texts made up for the test: copies, near copies and shared passages."""
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(n))
    shared, template = words(30), words(90)
    texts = [words(rng.randint(1, 150)) for _ in range(60)]
    texts += [words(9) + shared + words(9) for _ in range(20)] + [template] * 15
    for _ in range(30):
        at = rng.randrange(len(template))
        texts.append(template[:at] + "#" + template[at + 1:])
    # Around the length exactly, one letter over and over, and a passage that
    # occurs twice in one text only.
    edge = words(80)
    texts += [edge[:LENGTH], edge[:LENGTH] + "x", "y" + edge[:LENGTH - 1], edge[1:LENGTH]]
    twice = words(40)
    return texts + ["a" * 700, "b" * LENGTH, "b" * (LENGTH + 1), twice + "-" + twice, "", None, None, "a"]


@pytest.mark.parametrize("sizes", [(4 << 20, 32 << 20), (3000, 5000)])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, sizes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", sizes[0])
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", sizes[1])
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, key int")
    found = remove_repeats(docs.repartition(4), LENGTH).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == expected(texts, LENGTH)


def test_rows_with_equal_or_missing_ids_are_documents_of_their_own(spark):
    text = "0123456789" * 30
    rows = [(1, text), (1, text), (None, "short"), (None, "short"), (None, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 5, 0), (0, 5, 0), (1, 300, 300), (1, 300, 300)]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], "doc_id long, text string"), length=50)
