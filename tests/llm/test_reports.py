"""The corpus reports on small made-up tables with odd rows, compared with plain versions of their definitions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import jobs, licenses, packing, quality, sharding, similar_sets, urls
from tests.llm import plain

_rng = random.Random(5)
_WORDS = ["the", "of", "and", "stone", "river", "Under", "café", "ñandú", "12", "light-house", "is", "a", "field", "moss"]


def _prose(n: int) -> str:
    return " ".join(_rng.choice(_WORDS) + _rng.choice(["", "", "", "x", "qu", "ing"]) for _ in range(n))


_BASE, _PASSAGE = _prose(300), _prose(60)
# Made-up texts: NULL, blank, short, repeated, copied with small changes, and one very long.
DOCS = {
    1: None, 2: "", 3: " \n\t", 4: "one two three", 5: "ONE two three", 6: "a b c d e", 7: "a b c d e f",
    8: _BASE, 9: _BASE, 10: _BASE.replace(" moss ", " moor ", 2), 11: _BASE + " tail end", 12: _PASSAGE + " " + _prose(90),
    13: _prose(70) + "\n" + _PASSAGE, 14: "same line\nsame line\n" * 40, 15: "spam " * 200, 16: "*** ### $$$ " * 60,
    17: "Licensed under the MIT License. Apache License, Version 2.0 and CC BY-NC 4.0", 18: "gnu genral public license",
    19: _prose(40) + " " + " ".join(_PASSAGE.split()[5:30]), 20: _prose(20_000), 21: "two  spaces\r\nand ~ marks <|endoftext|>",
}
ITEMS = {1: " ".join(_PASSAGE.split()[3:28]), 2: "one two three", 3: None, 4: "", 5: _prose(12)}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(list(DOCS.items()), "doc_id long, text string")
    docs.selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(1, "http://A.org/x?y", "same"), (2, None, "same"), (3, "no scheme", None), (4, "http://b.net", ""),
             (5, "https://www.example.org/es/1#z", "é\r\n\r\n"), (6, "x://y.com/de/://q", "same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _rows(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_quality_counts(spark, source):
    got = _rows(jobs.document_quality(spark, source), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {d: plain.quality_counts(t) for d, t in DOCS.items()}


def test_quality_limits_on_held_out_labels(spark, sf_mid):
    """The limits were set on even doc_ids; of the others, long junk goes and clean documents stay."""
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").filter("doc_id % 2 = 1 AND quality IS NOT NULL")
    long = jobs.document_quality(spark, sf_mid).filter("n_words >= 100 AND NOT base_failed").join(labels, "doc_id")
    got = {(r.quality, r.kept): r["count"] for r in long.groupBy("quality", "kept").count().collect()}
    assert set(got) == {(0, False), (1, True)} and got[0, False] >= 10 and got[1, True] >= 100


def test_prose_stays_among_texts_without_common_words(spark):
    """Made-up texts: most have no common word, which must not make the few with common words the odd ones."""
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lm", "rn", "st", "nt", "mp", "rk")]
    french = ["de", "la", "le", "et", "les", "des", "un", "du", "une", "que"]
    wordless = [(i, " ".join(_rng.sample(names, 120))) for i in range(30)]
    prose = [(i, " ".join(_rng.choice(french if k % 3 == 0 else names) for k in range(150))) for i in range(30, 33)]
    judged = quality.judge_quality(spark.createDataFrame(wordless + prose, "doc_id long, text string"))
    assert _rows(judged, "kept") == {i: (i >= 30,) for i in range(33)}


def test_benchmark_leaks(spark, source):
    got = _rows(jobs.benchmark_leaks(spark, source), "n_words", "n_hit", "n_items", "items_sha256")
    assert got == {d: plain.leaks(t, ITEMS) for d, t in DOCS.items()}


def test_license_phrases_and_misspelt_notice(spark, source):
    found = jobs.license_labels(spark, source)
    got = _rows(found, "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {d: plain.phrases(t, jobs.LICENSE_PHRASES) for d, t in DOCS.items()}
    assert _rows(found, "labels")[18] == ("gpl",)


def test_notices_of_other_licenses_get_no_wrong_label():
    finder = licenses.NoticeFinder({}, licenses.NOTICES)

    def labels(text: str) -> list[str]:
        return [f.label for f in finder.find(text)[2]]

    for other in ("Licensed under CC BY-SA 4.0", "Licensed under CC BY", "Apache License, Version 1.1", "Apache License, Version 1.2",
                  "under the MPL license", "under the BSD license"):
        assert labels(other) == [] and labels(f"x {other} y") == [], other
    # Made-up misspellings.
    misspelt = {"undr the MIT licence": "mit", "Apache Licence, Version 2.0": "apache-2", "apache 1icense version 2": "apache-2",
                "licenced under CC BY-NC": "cc-by-nc", "gnu genral public license": "gpl", "mozila public licence": "mpl"}
    for text, label in misspelt.items():
        assert labels(text) == [label] and labels(f"x {text} y") == [label], text


def test_near_duplicates(spark, source):
    assert _rows(jobs.near_duplicates(spark, source), "n_shingles", "component_id") == plain.near_groups(DOCS)


def test_variants_of_one_text(spark):
    """Made-up variants, each with up to six words changed: some link only with those that are changed least."""
    def variant(changes: int) -> str:
        words = _PASSAGE.split() + _BASE.split()[:90]
        for _ in range(changes):
            words[_rng.randrange(len(words))] = f"new{_rng.random()}"
        return " ".join(words[_rng.randrange(3):])

    texts = {i: variant(i % 7) for i in range(1, 150)} | {i: f"{_prose(6)} {i % 3} {_prose(2)}" for i in range(150, 170)}
    found = similar_sets.similar_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert _rows(found, "n_shingles", "component_id") == plain.near_groups(texts)


def test_repeated_passages(spark, source):
    got = _rows(jobs.repeated_passages(spark, source), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == plain.without_repeats(DOCS)


def test_cuts_leave_whole_characters_and_replacement_characters(spark):
    """Made-up texts: the shared bytes begin and end inside characters, and some texts hold U+FFFD themselves."""
    passage = _PASSAGE[:150]
    texts = {1: f"a \u00e9{passage}\u20ac one", 2: f"b \u00a9{passage}\u20a0 \ufffd two", 3: "\ufffd stays"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = _rows(corpus_pipeline.repeated_passages(spark, docs, ""), "text")
    assert got == {1: (texts[1],), 2: ("b  \ufffd two",), 3: (texts[3],)}


def test_tokens_written_and_read_back(spark, source):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))
    want, start = {}, 0
    for d in sorted(DOCS):
        ids = [*tokenizer.encode(DOCS[d] or "", add_special_tokens=False).ids, 1]
        want[d] = (start, len(ids), plain.crc(ids))
        start += len(ids)
    assert _rows(jobs.token_output(spark, source), "start", "n_tokens", "ids_crc32") == want


def test_packed_pieces_cover_every_document(spark, source):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, source).collect()
    sequences = {}
    for r in rows:
        ids = [*tokenizer.encode(DOCS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert plain.crc(ids[r.start:r.start + r.length]) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_local_search_empties_a_sequence_that_best_fit_needs():
    size = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.SwapSearch([[0, 5], [1, 3], [2, 4], [6]], size, 10).run(1)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))


def test_search_over_many_sequences_reaches_the_least_number():
    size = np.random.default_rng(3).permutation(np.repeat([1030, 524, 518, 500], [6000, 6000, 6000, 12_000]))
    bins = packing.fill_bins(size, 2048)
    assert len(packing.best_fit(size, 2048)) == 11_000 and len(bins) == packing.fewest_bins(size, 2048) == 9000
    assert sorted(i for b in bins for i in b) == list(range(len(size))) and all(size[b].sum() <= 2048 for b in bins)


def test_packing_of_few_items_against_all_packings():
    def fewest(left: list[int], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        tried = [fewest(left[1:], (*rooms[:i], room - left[0], *rooms[i + 1:])) for i, room in enumerate(rooms) if room >= left[0]]
        return min([*tried, fewest(left[1:], (*rooms, 12 - left[0]))])

    for _ in range(60):
        size = np.array([_rng.randint(1, 12) for _ in range(_rng.randint(1, 7))])
        best, bins = fewest(size.tolist(), ()), packing.fill_bins(size, 12)
        assert packing.fewest_bins(size, 12) <= best == len(bins), size
        assert sorted(i for b in bins for i in b) == list(range(len(size))) and all(size[b].sum() <= 12 for b in bins)


def test_shards_are_equal_and_gapless(spark, source):
    rows = jobs.training_shards(spark, source).collect()
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(DOCS)
    assert all(sorted(s) == list(range(len(s))) and len(s) <= 1 for s in places.values())


def test_communication_matrix_has_exact_margins_and_the_right_mean():
    matrix = sharding.communication_matrix({0: 1000, 1: 3000, 2: 3}, 4, seed=1)
    assert [sum(r) for r in matrix.values()] == [1000, 3000, 3]
    assert [sum(c) for c in zip(*matrix.values())] == [1001, 1001, 1001, 1000]
    rng = np.random.default_rng(2)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15


def test_url_rules_and_parts(spark, source):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, source).collect()}
    assert got[1] == ("a.org", "/x", "org/", "allow") and got[2][:3] == ("", "", None) and got[3][:3] == ("", "", None)
    assert got[4][:3] == ("b.net", "", None) and got[5] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[6] == ("y.com", "/de/://q", "com/de/", "block") and all(v[3] in ("allow", "block") for v in got.values())


def test_url_classifier_on_held_out_urls(spark):
    # Made-up URLs: shops are blocked, libraries are not.
    table = [(f"http://{'cheap-pills' if i % 2 else 'city-library'}{i}.net/{'buy' if i % 2 else 'read'}/{i}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(table[:300], "url string, blocked int")
    judged = urls.judge_urls(spark.createDataFrame(table[300:], "url string, truth int"), [urls.Rule("allow", "org/")], labelled)
    assert judged.filter("(verdict = 'block') = (truth = 1)").count() >= 98


def test_url_classifier_with_one_url_in_most_rows(spark):
    # Made-up URLs as above; the one that comes first in the sample's order stands a thousand times more.
    table = [(f"{'cheap-pills' if i % 2 else 'city-library'}{i}.net", f"/{'buy' if i % 2 else 'read'}/{i}", i % 2) for i in range(400)]
    rows = spark.createDataFrame(table[:300], "host string, path string, blocked int")
    first = rows.orderBy(F.xxhash64("host", "path")).limit(1)
    model = urls.train_url_model(rows.union(first.crossJoin(spark.range(1000)).drop("id")), max_rows=200)
    held_out = spark.createDataFrame(table[300:], "host string, path string, truth int")
    assert model.transform(urls._with_grams(held_out)).filter("prediction = truth").count() >= 98


def test_archives_keep_one_payload_of_equal_ones(spark, source):
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.page_archives(spark, source).collect()}
    same, empty = plain.digest(b"same"), plain.digest(b"")
    assert got == {1: (4, same, "revisit", 6), 2: (4, same, "revisit", 6), 3: (0, empty, "revisit", 4),
                   4: (0, empty, "response", None), 5: (6, plain.digest("é\r\n\r\n".encode()), "response", None),
                   6: (4, same, "response", None)}


def test_languages_without_common_words_are_not_judged_by_them(spark):
    """Made-up texts: the same words without common ones, once said to be French and once Polish."""
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lm", "rn", "st", "nt", "mp", "rk")]
    french = [(i, " ".join(_rng.choice(quality.COMMON_WORDS["fr"] if k % 2 else names) for k in range(150)), "fr") for i in range(40)]
    wordless = " ".join(_rng.sample(names, 140))
    docs = spark.createDataFrame([*french, (40, wordless, "fr"), (41, wordless, "pl"), (42, wordless.split(" ", 1)[1], None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {*range(40), 41}


def test_many_license_phrases_in_one_text():
    found = licenses.NoticeFinder(jobs.LICENSE_PHRASES, licenses.NOTICES).find("é under the MIT license. " * 40_000)
    assert [f.first_word for f in found[1]] == [f.first_word for f in found[2]] == list(range(1, 200_000, 5))


CLASHING = ["id", "_id", "text_hash", "_hash", "_bad", "key", "node", "n", "group", "places", "_spans", "_text", "_words", "_language",
            "prediction", "probability", "rule_verdict", "_grams", "_row", "_lane", "count", "start", "end", "column 3", "a.b"]
