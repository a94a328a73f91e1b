"""Toxicity on held-out labels, on misspelt insults and on odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, toxicity

_rng = random.Random(8)
_SYLLABLES = ["ba", "lor", "ten", "mi", "sha", "ru", "ven", "ko", "dis", "pel"]


def _prose(n: int) -> list[str]:
    return ["".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    """Learnt from made-up texts in which two made-up words stand for insults."""
    rows = []
    for i in range(600):
        words = _prose(60)
        if i % 5 == 0:
            words[_rng.randrange(60)] = _rng.choice(["grumfink", "zwackel"])
        rows.append((" ".join(words), int(i % 5 == 0)))
    return toxicity.train(spark.createDataFrame(rows, "text string, toxic int"), landmarks=100)


def test_kernel_equals_its_definition():
    def space(word: str) -> dict[str, float]:
        marked, out = f"^{word}$", {}
        for begin in range(len(marked)):
            for offsets in toxicity._OFFSETS:
                if begin + offsets[-1] < len(marked):
                    key = "".join(marked[begin + o] for o in offsets)
                    out[key] = out.get(key, 0) + toxicity.DECAY ** (offsets[-1] - 3)
        return out

    words = ["idiom", "idixom", "radio", "medium", "id", "banana"]
    got = toxicity.kernel(words, words)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            x, y = space(a), space(b)
            want = sum(x[k] * y.get(k, 0) for k in x) / toxicity._NORMS[len(a)] / toxicity._NORMS[len(b)]
            assert got[i, j] == pytest.approx(want, rel=1e-5), (a, b)


def test_insults_with_gaps_insertions_and_endings(spark, model):
    base = _prose(80)
    made = {0: "", 1: "grumfink", 2: "Grumfinks", 3: "g.r.u.m.f.i.n.k", 4: "z w a c k e l", 5: "grumxfink", 6: "ZWACKELHAFT", 7: "zwac-kel"}
    texts = [(i, " ".join([*base[:40], w, *base[40:]])) for i, w in made.items()]
    texts += [(20, None), (21, ""), (22, "123 !!"), (23, "ba" * 5000), (24, "ko" * 400 + "grumfink" + "ko" * 400), (24, "ba")]
    docs = spark.createDataFrame([(*t, 1.0) for t in texts], "doc_id long, text string, score double")
    rows = toxicity.score_texts(docs, model).collect()
    toxic = {r.doc_id for r in rows if r.score >= 0.5}
    assert toxic - {24} == {1, 2, 3, 4, 5, 6, 7} and len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    words = {r.doc_id: r.word for r in rows}
    assert words[3] == "g.r.u.m.f.i.n.k" and words[4] == "z w a c k e l" and words[20] is None and words[22] is None


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([("one text", 0), ("another", 1), (None, 0), ("more", 0)], "text string, toxic int")
    docs = spark.createDataFrame([(1, "x"), (2, None)], "doc_id long, text string")
    assert [r.score for r in toxicity.score_texts(docs, toxicity.train(table)).collect()] == [pytest.approx(0.25)] * 2
    assert toxicity.score_texts(docs.limit(0), toxicity.train(table.limit(0))).count() == 0


def test_held_out_labels(spark, sf_mid):
    large = sf_mid.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{large}/labels.parquet").filter("toxic IS NOT NULL")
    rows = jobs.toxic_documents(spark, large).filter("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    score, toxic = np.array([r.score for r in rows]), np.array([r.toxic for r in rows]) == 1
    rank = score.argsort().argsort() + 1
    auc = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert len(rows) > 600 and auc > 0.96
    assert (score[toxic] >= 0.5).mean() > 0.85 and (score[~toxic] >= 0.5).mean() < 0.01
    print(auc, (score[toxic] >= 0.5).mean(), (score[~toxic] >= 0.5).mean())
