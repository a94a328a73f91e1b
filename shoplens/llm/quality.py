"""Quality rules: counts that catch junk, and how far a text's make-up is from its language's.

Each document's shares of character classes and of common words are compared
with those of its language over the whole corpus, by Jensen-Shannon distance.
Texts too short for stable shares pass that test. All of it is DataFrame
expressions: one pass over the texts keeps a small row of counts per document,
and the references are sums of those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import with_any_columns
from shoplens.llm.storage import written

# Frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that", "is", "was", "for", "on", "with", "as", "it", "be", "at"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
}
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shares of fewer characters or words say little about a text; such documents are not judged by them.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 100
# Both limits were set on one half of a set of labelled documents, so that no clean one exceeds them.
MAX_CLASS_DISTANCE = 0.3
# For texts with fewer common words than usual: part of the distance that a text without any would have.
MAX_PART_OF_WORDLESS = 0.75
# For texts with more common words than usual.
MAX_COMMON_DISTANCE = 0.5

_SPACE = r"[\x20\x09-\x0D]+"


def _chars(text: Column, kind: str) -> Column:
    """Number of characters of a class given as a regular expression."""
    return F.length(text) - F.length(F.regexp_replace(text, kind, ""))


def _repeated_words() -> Column:
    """Words inside 5-word windows that stand twice or more in the document, first ones included.

    Only documents in which some window repeats sort their windows, to find the equal ones.
    """
    order = F.col("_order")
    equal = F.filter(F.transform(order, lambda x, k: F.when(
        (x["hash"] == F.get(order, k - 1)["hash"]) | (x["hash"] == F.get(order, k + 1)["hash"]), x["at"])),
        lambda at: at.isNotNull())
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(equal), start, lambda acc, at: F.struct(
        (at + WINDOW).alias("end"), (acc["n"] + F.least(F.lit(WINDOW), at + WINDOW - acc["end"])).alias("n")),
        lambda acc: acc["n"])


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by counts: words, characters by class, repeats, common words by language."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    out = df.withColumn("_text", body).drop(*([text] if text in df.columns else []))
    out = out.withColumn("_words", F.array_remove(F.split("_text", _SPACE), ""))
    out = out.withColumn("n_words", F.size("_words").cast("bigint"))
    words = F.col("_words")
    windows = F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    out = out.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    out = out.withColumn("_order", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ordered))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumn("_lines", lines)
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    out = out.withColumn("_common", F.filter(F.transform(words, F.lower), lambda w: w.isin(every)))
    out = out.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": _chars(F.col("_text"), r"[#*$%&|<>]+").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": F.coalesce(_repeated_words(), F.lit(0)).cast("bigint"),
        "_digits": _chars(F.col("_text"), r"[0-9]+"),
        "_capitals": _chars(F.col("_text"), r"[A-Z]+"),
        "_marks": _chars(F.col("_text"), r"""[.,;:!?'"()/_=+@\[\]{}\\^`~-]+"""),
        "_spaces": F.length("_text") - F.length(F.array_join("_words", "")),
    })
    counted = {}
    for lang, common in COMMON_WORDS.items():
        counted[f"_{lang}"] = F.size(F.filter("_common", lambda w: w.isin(common)))
    out = out.withColumns(counted)
    best = F.greatest(*[F.struct(F.col(f"_{lang}").alias("n"), F.lit(lang).alias("lang")) for lang in COMMON_WORDS])
    out = out.withColumn("_language", best["lang"])
    own = F.coalesce(*[F.when(F.col("_language") == lang, F.array(*map(F.lit, words)))
                       for lang, words in COMMON_WORDS.items()])
    out = out.withColumn("_own", own)
    common = F.col("_common")
    hits = F.transform("_own", lambda w: F.size(F.filter(common, lambda c: c == w)).cast("double"))
    out = out.withColumn("_hits", hits)
    letters = F.col("word_chars") - F.col("n_symbols") - F.col("_digits") - F.col("_capitals") - F.col("_marks")
    classes = [letters, F.col("_spaces"), F.col("_capitals"), F.col("_digits"), F.col("_marks"), F.col("n_symbols")]
    rest = F.col("n_words") - F.aggregate("_hits", F.lit(0.0), lambda a, b: a + b)
    out = out.withColumns({
        "_class_counts": F.array(*[c.cast("double") for c in classes]),
        "_common_counts": F.concat("_hits", F.array(rest.cast("double"))),
    })
    kept = [c for c in df.columns if c != text]
    return out.select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "_language", "_class_counts", "_common_counts")


def _references(counts: DataFrame) -> DataFrame:
    """The corpus's own counts for each language, summed over every document: one row per language.

    Also the share of other words, and the distance of a text that has only such.
    """
    def total(column: str, n: int) -> Column:
        return F.array(*[F.sum(F.col(column)[i]) for i in range(n)])

    common = len(COMMON_WORDS["en"])
    sums = counts.groupBy("_language").agg(
        total("_class_counts", 6).alias("_class_reference"),
        total("_common_counts", 1 + common).alias("_common_reference"),
        F.sum("n_words").alias("_all_words"))
    sums = sums.withColumn("_wordless", F.array(*[F.lit(0.0)] * common, F.lit(1.0)))
    return sums.select(
        "_language", "_class_reference", "_common_reference",
        F.when(F.col("_all_words") > 0, F.col("_common_reference")[common] / F.col("_all_words")).alias("_usual_rest"),
        jensen_shannon("_wordless", "_common_reference").alias("_wordless_distance"))


def jensen_shannon(left: str, right: str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two columns of counts; NULL when either has no counts."""
    def share(column: str) -> Column:
        sum_ = F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
        return F.when(sum_ > 0, F.transform(column, lambda x: x / sum_))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(share(left), share(right), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_quality(df: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """Counts, distances and the verdict `kept` for every row, with its other columns but not the text.

    `base_failed` holds below 10 words or where over 20 percent of the words
    stand in repeated windows. `kept` is false for those and for documents of
    enough length whose class or common-word shares lie too far from their
    language's. NULL and empty texts have no words and so fail. The result has
    a row for each input row; input columns with names of added ones are replaced.
    `language` may name a column of language codes: texts said to be in a language
    without a list of common words are neither judged by them nor part of the references.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "class_distance", "common_distance", "kept"]
    read = [text, *([language] if language else [])]
    return with_any_columns(df.drop(*[c for c in added if c not in read]), read, lambda own: _judged(own, text, language, added))


def _judged(df: DataFrame, text: str, language: str | None, added: list[str]) -> DataFrame:
    counts = written(text_counts(df, text), "text-counts")
    has_list = F.coalesce(F.lower(language).isin(*COMMON_WORDS), F.lit(True)) if language else F.lit(True)
    # One row for each language of COMMON_WORDS at most.
    judged = counts.join(F.broadcast(_references(counts.filter(has_list))), "_language", "left")
    judged = judged.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "class_distance": jensen_shannon("_class_counts", "_class_reference"),
        "common_distance": jensen_shannon("_common_counts", "_common_reference"),
    })
    rest = F.element_at("_common_counts", -1)
    limit = F.when(rest > F.col("_usual_rest") * F.col("n_words"), MAX_PART_OF_WORDLESS * F.col("_wordless_distance"))
    odd = (((F.col("word_chars") >= MIN_CHARS_FOR_CLASSES) & (F.col("class_distance") > MAX_CLASS_DISTANCE))
           | (has_list & (F.col("n_words") >= MIN_WORDS_FOR_COMMON)
              & (F.col("common_distance") > F.coalesce(limit, F.lit(MAX_COMMON_DISTANCE)))))
    judged = judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
    return judged.select(*[c for c in counts.columns if c not in added and not c.startswith("_")], *added)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) that pass the quality rules, unchanged.

    A column `lang`, if there is one, says which language a text is in.
    """
    return with_any_columns(docs, ["doc_id", "text", "lang"], _keep_good)


def _keep_good(docs: DataFrame) -> DataFrame:
    lang = "lang" if "lang" in docs.columns else None
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", *([lang] if lang else []))
    judged = judge_quality(named, language=lang)
    bad = judged.filter(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_bad")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_bad")), "left_anti")
