"""Cleaning of the legacy contact export and matching to shop customers.

Steps, in order:
  1. strip white space from every text cell; '' and 'nan' become NULL
  2. drop rows whose five fields are all NULL
  3. drop likely test accounts: name or email containing 'test' (any case)
  4. normalise: title-case name and city, lower-case email, parse the signup date
  5. among rows sharing an email keep the lowest row_id; rows without email all stay

Deduplication is a minimum over a struct keyed by row_id per email: a partial
aggregate, so an email repeated across a third of the file is still reduced
map-side rather than gathered into one task.

Near-duplicate names (rows without email) are found by a similarity join:
what two names have in common turns "similar enough" into equi-join keys, without
loss, and only the candidate pairs that these produce are scored exactly. Keys are
names without one or two characters or, for long names, segments (Li et al.,
Pass-Join, PVLDB 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_date
from shoplens.functions.similarity import lcs_length
from shoplens.functions.text import (
    contains_token,
    norm_email,
    sql_strip,
    sql_title_case,
    strip_to_null,
    title_case,
)
from shoplens.operators.ranking import attach_globals, materialize

FIELDS = ("customer_name", "email_addr", "signup_dt", "home_city", "marketing_segment")
TEST_TOKEN = "test"
NEAR_DUPLICATE_THRESHOLD = 92
CLEAN_COLUMNS = ("row_id", "name", "email", "signup_date", "city", "marketing_segment")
# Email texts that stand for a missing address once lower-cased ("NaN" and "None" as exported).
MISSING_EMAIL_TEXTS = ("none", "nan")


def strip_cells(legacy: DataFrame) -> DataFrame:
    """Step 1: strip every text cell; '' and 'nan' become NULL."""
    return legacy.select("row_id", *[strip_to_null(c).alias(c) for c in FIELDS])


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Step 2: drop rows whose five fields are all NULL."""
    return df.filter(~reduce(lambda a, b: a & b, [F.col(c).isNull() for c in FIELDS]))


def test_match(df: DataFrame, token: str = TEST_TOKEN) -> tuple[F.Column, F.Column]:
    return contains_token("customer_name", token), contains_token("email_addr", token)


def drop_test_accounts(df: DataFrame, token: str = TEST_TOKEN) -> DataFrame:
    """Step 3: drop rows whose name or email contains the token, ignoring case; NULL never matches."""
    by_name, by_email = test_match(df, token)
    return df.filter(~(by_name | by_email))


def test_accounts(legacy: DataFrame, token: str = TEST_TOKEN) -> DataFrame:
    """Rows that step 3 drops, as stripped, with what matched: 'email', 'name' or 'both'."""
    kept = drop_blank_rows(strip_cells(legacy))
    by_name, by_email = test_match(kept, token)
    matched_on = F.when(by_name & by_email, "both").when(by_email, "email").when(by_name, "name")
    return kept.filter(by_name | by_email).select(
        "row_id", F.col("customer_name").alias("name"), F.col("email_addr").alias("email"),
        matched_on.alias("matched_on"),
    )


def normalize_contacts(df: DataFrame) -> DataFrame:
    """Step 4: title-case name and city, lower-case email (a missing-address text becomes NULL), parse the date."""
    email = F.lower("email_addr")
    city = title_case("home_city")
    return df.select(
        "row_id",
        title_case("customer_name").alias("name"),
        F.when(~email.isin(*MISSING_EMAIL_TEXTS), email).alias("email"),
        parse_date("signup_dt").alias("signup_date"),
        F.when(~city.isin("Nan", "None"), city).alias("city"),
        "marketing_segment",
        F.col("signup_dt").alias("_date_text"),
    )


def prepared_contacts(legacy: DataFrame) -> DataFrame:
    """Steps 1 to 4, before deduplication."""
    return normalize_contacts(drop_test_accounts(drop_blank_rows(strip_cells(legacy))))


def dedupe_keep_first(df: DataFrame, key: str = "email", order: str = "row_id") -> DataFrame:
    """Step 5: one row per non-NULL key, the one with the lowest `order`; NULL-key rows all stay."""
    others = [c for c in df.columns if c not in (key, order)]
    firsts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(order, *others)).alias("_w"))
        .select(F.col(f"_w.{order}").alias(order), key, *[F.col(f"_w.{c}").alias(c) for c in others])
    )
    return firsts.unionByName(df.filter(F.col(key).isNull()).select(order, key, *others))


def clean_contacts(legacy: DataFrame) -> DataFrame:
    """The cleaned contacts: steps 1 to 5."""
    return dedupe_keep_first(prepared_contacts(legacy)).select(*CLEAN_COLUMNS)


def unparsed_dates(legacy: DataFrame) -> DataFrame:
    """Rows kept by steps 1 to 3 whose date text is present but matches no accepted format."""
    return prepared_contacts(legacy).filter(
        F.col("_date_text").isNotNull() & F.col("signup_date").isNull()
    ).select("row_id", F.col("_date_text").alias("raw_text"))


def customer_match(cleaned: DataFrame, customers: DataFrame) -> DataFrame:
    """Whether each cleaned contact's email is a shop customer's trimmed, lower-cased email."""
    known = customers.filter(F.col("email").isNotNull()).groupBy(norm_email("email").alias("email")).agg(
        F.count(F.lit(1)).alias("customers_with_email"))
    return cleaned.select("row_id", "email").join(known, "email", "left").select(
        "row_id", "email",
        F.col("customers_with_email").isNotNull().alias("matched"),
        F.coalesce(F.col("customers_with_email"), F.lit(0)).cast("bigint").alias("customers_with_email"),
    )


# ------------------------------------------------------------------ near-duplicate names
#
# For a threshold t and lengths la <= lb, score >= t needs lb <= la*(200-t)/t, and
# then the pair is at most tau = floor((100-t)*(la+lb)/100) insertions and
# deletions apart (for t = 92: lb <= la*27/23 and tau = floor(2*(la+lb)/25)).
# Cut the shorter name into tau+1 segments; at least one survives the edits
# unchanged and appears in the longer name within tau positions of where it
# started. Keys pair each segment with every such substring of a possible partner.
#
# Many names share a segment, so names of up to MOST_LETTERS characters are met
# otherwise where they can be: a score >= t needs ceil(t*(la+lb)/200) common
# characters in order. If that leaves at most two of the longer name, the keys are
# what remains of either name without any so many characters.

MOST_LETTERS = 28
NAMES_AT_A_TIME = 5000
# Names of either side that one task compares; more are dealt over several tasks.
NAMES_IN_CELL = 30_000


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))


@lru_cache(maxsize=256)
def _weights(n: int, common: int) -> np.ndarray:
    """A column for every choice of `common` out of n letters: what each letter counts in the key of the chosen ones."""
    chosen = np.array(list(combinations(range(n), common))).T
    weights = np.zeros((n, chosen.shape[1]), np.uint64)
    np.put_along_axis(weights, chosen, _powers(common)[:, None], axis=0)
    return weights


def _name_keys(names: list[str], t: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of names for every length of a partner that they could match, as the longer of both or as the shorter.

    Returns positions in `names` and keys. A key is a hash of letters, both lengths
    and the segment; the longer name looks for segments wherever edits could have moved them.
    """
    lengths = np.array([len(s) for s in names], int)
    rows, keys = [np.zeros(0, int)], [np.zeros(0, np.int64)]

    def add(at: np.ndarray, found: np.ndarray, number: int) -> None:
        rows.append(np.repeat(at, found.shape[1]))
        keys.append((found + np.uint64(number) * np.uint64(0xC2B2AE3D27D4EB4F)).ravel().view(np.int64))

    with np.errstate(over="ignore"):
        for n in np.unique(lengths[lengths > 0]).tolist():
            at = np.flatnonzero(lengths == n)
            letters = np.array([names[i] for i in at], f"U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64)
            powers = _powers(n)
            for m in range((n * t + 199 - t) // (200 - t), n + 1) if longer else range(n, n * (200 - t) // t + 1):
                la, lb = (m, n) if longer else (n, m)
                pair = (la << 40) + (lb << 16)
                common, tau = (t * (la + lb) + 199) // 200, (100 - t) * (la + lb) // 100
                if lb <= MOST_LETTERS and lb - common <= 2:
                    add(at, letters @ _weights(n, common), pair)
                    continue
                short, long_ones = divmod(la, tau + 1)
                start = 0
                for i in range(tau + 1):
                    size = short + (i >= tau + 1 - long_ones)
                    first, last = (max(0, start - tau), min(n - size, start + tau)) if longer else (start, start)
                    found = np.zeros((len(at), max(0, last + 1 - first)), np.uint64)
                    for k in range(size):
                        found += letters[:, first + k:last + 1 + k] * powers[k]
                    add(at, found, pair + i + 1)
                    start += size
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(names: DataFrame, t: int, longer: bool, side: str) -> DataFrame:
    """The column `s` of `names`, called `side` then, with one row for each key `k`."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), NAMES_AT_A_TIME):
                part = batch["s"].slice(start, NAMES_AT_A_TIME)
                rows, keys = _name_keys(part.to_pylist(), t, longer)
                yield pa.record_batch([part.take(pa.array(rows)), pa.array(keys)], names=[side, "k"])

    return names.select("s").mapInArrow(run, f"{side} string, k bigint")


def _same_keys(names: list[str], places: np.ndarray, others: list[str], other_places: np.ndarray,
               t: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in `names` and in `others` of those that share a key and a place, the latter as the longer ones."""
    def in_place(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        return keys ^ (places.astype(np.int64) << 40)

    rows, keys = _name_keys(names, t, False)
    keys = in_place(keys, places[rows])
    order = np.argsort(keys)
    rows, keys = rows[order], keys[order]
    for start in range(0, len(others), NAMES_AT_A_TIME):
        probes, wanted = _name_keys(others[start:start + NAMES_AT_A_TIME], t, True)
        wanted = in_place(wanted, other_places[start + probes])
        first = np.searchsorted(keys, wanted)
        hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == wanted) if len(keys) else []
        first, count = first[hit], np.searchsorted(keys, wanted[hit], "right") - first[hit]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield rows[np.repeat(first, count) + within], start + np.repeat(probes[hit], count)


def _score(candidates: DataFrame, threshold: int) -> DataFrame:
    """Those pairs (a, b) that reach the threshold, with their score; a bound on their edit distance goes first.

    Equal names share all their keys, so they come up most often: these need no comparison.
    """
    la, lb = F.length("a"), F.length("b")
    tau = F.floor(F.lit(100 - threshold) * (la + lb) / 100).cast("int")
    scored = candidates.filter(F.levenshtein("a", "b") <= tau).withColumn(
        "lcs", F.when(F.col("a") == F.col("b"), la).otherwise(lcs_length("a", "b")))
    return scored.filter(F.col("lcs") * 200 >= F.lit(threshold) * (la + lb)).withColumn(
        "score", F.col("lcs") * 200.0 / (la + lb))


def similar_name_pairs(names: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of distinct names (a <= b as text) with 200*LCS/(len a + len b) >= threshold.

    `names` has one column `s`; duplicates are removed first. A name is paired
    with itself (score 100). The keys are lossless for any threshold
    from 1 to 100; candidates pass a Levenshtein bound, then are scored exactly.
    """
    distinct = names.select("s").filter(F.col("s").isNotNull()).distinct()
    index, probe = _keyed(distinct, threshold, False, "s_a"), _keyed(distinct, threshold, True, "s_b")
    # A name has many keys, which size estimates don't know: neither side is small enough to broadcast.
    cand = (
        index.hint("merge").join(probe, "k")
        .select(F.least("s_a", "s_b").alias("a"), F.greatest("s_a", "s_b").alias("b"))
        .distinct()
    )
    return _score(cand, threshold).select("a", "b", "score")


def similar_names_between(left: DataFrame, right: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Names `a` of `left` and `b` of `right` that share a place and score >= threshold, with both and the score.

    Both tables hold different (place, s); rows with a NULL or an empty name
    match nothing. Names are dealt over the tasks by place, and their keys, of which there
    are a hundred and more for each name, stay in the task. Either name may be the shorter one.
    """
    def compare(cell: pa.Table) -> pa.Table:
        place = cell["place"].combine_chunks().dictionary_encode().indices.to_numpy()
        of_left = cell["_left"].to_numpy()
        sides = [np.flatnonzero(of_left), np.flatnonzero(~of_left)]
        texts = [cell["s"].take(pa.array(at)).to_pylist() for at in sides]
        pairs = [np.zeros((0, 2), int)]
        for i, j in ((0, 1), (1, 0)):
            for x, y in _same_keys(texts[i], place[sides[i]], texts[j], place[sides[j]], threshold):
                met = np.stack([sides[i][x], sides[j][y]][::1 - 2 * i], axis=1)
                pairs.append(np.unique(met[place[met[:, 0]] == place[met[:, 1]]], axis=0))
        a, b = (pa.array(at) for at in np.unique(np.concatenate(pairs), axis=0).T)
        return pa.table({"place": cell["place"].take(a), "a": cell["s"].take(a), "b": cell["s"].take(b)})

    names = materialize(left.select("place", "s", F.lit(True).alias("_left")).union(
        right.select("place", "s", F.lit(False))).filter("place IS NOT NULL AND s <> ''"))
    groups = 1 + names.count() // NAMES_IN_CELL
    names = names.withColumn("_group", F.pmod(F.xxhash64("place"), F.lit(groups)))
    # Every block of the left names of a group meets every block of its right ones.
    blocks = names.groupBy("_group").agg(F.ceil(F.count_if("_left") / NAMES_IN_CELL).alias("_rows"),
                                         F.ceil(F.count_if(~F.col("_left")) / NAMES_IN_CELL).alias("_columns"))
    own, others = F.when(F.col("_left"), F.col("_rows")).otherwise(F.col("_columns")), F.when(F.col("_left"), F.col("_columns")).otherwise(F.col("_rows"))
    dealt = names.join(F.broadcast(blocks.filter("_rows > 0 AND _columns > 0")), "_group").select(
        "place", "s", "_left", "_group", F.pmod(F.xxhash64("s"), own).alias("_own"), F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)).alias("_other"))
    cells = dealt.groupBy("_group", F.when(F.col("_left"), F.col("_own")).otherwise(F.col("_other")).alias("_row"),
                          F.when(F.col("_left"), F.col("_other")).otherwise(F.col("_own")).alias("_column"))
    cand = cells.applyInArrow(compare, "place string, a string, b string")
    return _score(cand, threshold).select("place", "a", "b", "score")


def near_duplicate_names(cleaned: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of cleaned contacts without email whose lower-cased names score >= threshold."""
    cands = cleaned.filter(F.col("email").isNull() & F.col("name").isNotNull()).select(
        "row_id", "name", F.lower("name").alias("s"))
    pairs = similar_name_pairs(cands.select("s"), threshold)
    left = cands.select(F.col("row_id").alias("r1"), F.col("name").alias("n1"), F.col("s").alias("a"))
    right = cands.select(F.col("row_id").alias("r2"), F.col("name").alias("n2"), F.col("s").alias("b"))
    rows = pairs.join(left, "a").join(right, "b").filter(F.col("r1") != F.col("r2"))
    # A pair of different names meets each row pair once; equal names meet it twice, keep r1 < r2.
    rows = rows.filter((F.col("a") != F.col("b")) | (F.col("r1") < F.col("r2")))
    first = F.col("r1") < F.col("r2")
    return rows.select(
        F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("row_id_a"),
        F.when(first, F.col("r2")).otherwise(F.col("r1")).alias("row_id_b"),
        F.when(first, F.col("n1")).otherwise(F.col("n2")).alias("name_a"),
        F.when(first, F.col("n2")).otherwise(F.col("n1")).alias("name_b"),
        "score",
    )


def cleaning_funnel(legacy: DataFrame, customers: DataFrame, threshold: int = NEAR_DUPLICATE_THRESHOLD,
                    cleaned: DataFrame | None = None, pairs: DataFrame | None = None,
                    matched: DataFrame | None = None) -> DataFrame:
    """Row counts through the cleaning steps, with near-duplicate pairs and the customer match.

    Already computed (for instance written and read back) cleaned contacts,
    near-duplicate pairs and customer matches can be passed in; missing ones
    are derived from `legacy`.
    """
    stripped = strip_cells(legacy)
    after_blank = drop_blank_rows(stripped)
    prepared = normalize_contacts(drop_test_accounts(after_blank))
    if cleaned is None:
        cleaned = dedupe_keep_first(prepared).select(*CLEAN_COLUMNS)
    if pairs is None:
        pairs = near_duplicate_names(cleaned, threshold)
    if matched is None:
        matched = customer_match(cleaned, customers)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    prep = prepared.agg(
        F.count(F.lit(1)).alias("_after_test"),
        F.count_if(F.col("email").isNull()).alias("rows_missing_email"),
        F.count_if(F.col("_date_text").isNotNull() & F.col("signup_date").isNull()).alias("unparseable_dates"),
    )
    out = count(stripped, "rows_raw")
    for part in (
        count(after_blank, "rows_after_blank"),
        prep,
        count(pairs, "near_duplicate_pairs"),
        count(cleaned, "rows_after_cleaning"),
        matched.agg(F.count_if("matched").alias("matched"), F.count_if(~F.col("matched")).alias("unmatched")),
    ):
        out = attach_globals(out, part)
    return out.select(
        "rows_raw",
        "rows_after_blank",
        (F.col("rows_raw") - F.col("rows_after_blank")).alias("blank_rows_dropped"),
        (F.col("rows_after_blank") - F.col("_after_test")).alias("test_rows_dropped"),
        "rows_missing_email",
        "unparseable_dates",
        (F.col("_after_test") - F.col("rows_after_cleaning")).alias("duplicate_emails_dropped"),
        "near_duplicate_pairs",
        "rows_after_cleaning",
        "matched",
        "unmatched",
    )


# DuckDB forms over the stored tables, used to test the jobs: the steps of the cleaning as CTEs.
def _sql_cell(col: str) -> str:
    return f"CASE WHEN {sql_strip(col)} IN ('', 'nan') THEN NULL ELSE {sql_strip(col)} END"


LEGACY_STEPS_SQL = f"""
stripped AS (
  SELECT row_id, {_sql_cell('customer_name')} AS customer_name, {_sql_cell('email_addr')} AS email_addr,
         {_sql_cell('signup_dt')} AS signup_dt, {_sql_cell('home_city')} AS home_city,
         {_sql_cell('marketing_segment')} AS marketing_segment
  FROM legacy_contacts
),
nonblank AS (
  SELECT *, COALESCE(contains(lower(customer_name), 'test'), false) AS by_name,
            COALESCE(contains(lower(email_addr), 'test'), false) AS by_email
  FROM stripped
  WHERE NOT (customer_name IS NULL AND email_addr IS NULL AND signup_dt IS NULL AND home_city IS NULL
             AND marketing_segment IS NULL)
),
typed AS (
  SELECT row_id, {sql_title_case('customer_name')} AS name,
         CASE WHEN lower(email_addr) NOT IN ('none', 'nan') THEN lower(email_addr) END AS email,
         CAST(COALESCE(try_strptime(signup_dt, '%Y-%m-%d'), try_strptime(signup_dt, '%B %d, %Y'),
                       try_strptime(signup_dt, '%m/%d/%Y'), try_strptime(signup_dt, '%d-%b-%Y')) AS DATE)
           AS signup_date,
         CASE WHEN {sql_title_case('home_city')} NOT IN ('Nan', 'None') THEN {sql_title_case('home_city')} END AS city,
         marketing_segment, signup_dt AS date_text
  FROM nonblank WHERE NOT by_name AND NOT by_email
),
cleaned AS (
  SELECT * FROM typed QUALIFY email IS NULL OR ROW_NUMBER() OVER (PARTITION BY email ORDER BY row_id) = 1
)"""

LEGACY_CONTACT_CLEANING_SQL = f"""
WITH {LEGACY_STEPS_SQL}
SELECT row_id, name, email, signup_date, city, marketing_segment FROM cleaned
"""

LEGACY_TEST_ACCOUNTS_SQL = f"""
WITH {LEGACY_STEPS_SQL}
SELECT row_id, customer_name AS name, email_addr AS email,
       CASE WHEN by_name AND by_email THEN 'both' WHEN by_email THEN 'email' ELSE 'name' END AS matched_on
FROM nonblank WHERE by_name OR by_email
"""

LEGACY_UNPARSED_DATES_SQL = f"""
WITH {LEGACY_STEPS_SQL}
SELECT row_id, date_text AS raw_text FROM typed WHERE date_text IS NOT NULL AND signup_date IS NULL
"""

LEGACY_CUSTOMER_MATCH_SQL = f"""
WITH {LEGACY_STEPS_SQL},
known AS (SELECT lower(trim(email)) AS email, COUNT(*) AS n FROM shop_customers WHERE email IS NOT NULL GROUP BY 1)
SELECT c.row_id, c.email, k.n IS NOT NULL AS matched, COALESCE(k.n, 0) AS customers_with_email
FROM cleaned c LEFT JOIN known k ON c.email = k.email
"""


def sql_lcs(a: str, b: str) -> str:
    """LCS length in DuckDB: fold the characters of a, building each row of the table from the last."""
    return (f"list_reduce(string_split({a}, ''), lambda prev, ch: list_reduce(range(1, length({b}) + 1), "
            f"lambda acc, j: list_append(acc, CASE WHEN substring({b}, j, 1) = ch THEN prev[j] + 1 "
            f"ELSE greatest(prev[j + 1], acc[j]) END), [0]), "
            f"list_transform(range(0, length({b}) + 1), lambda k: 0))[length({b}) + 1]")


# Every pair of candidates is scored here: the plain definition, for testing the segment join.
_NEAR_DUPLICATE_CTES = f"""
cand AS (SELECT row_id, name, lower(name) AS s FROM cleaned WHERE email IS NULL AND name IS NOT NULL),
scored AS (
  SELECT x.row_id AS row_id_a, y.row_id AS row_id_b, x.name AS name_a, y.name AS name_b,
         length(x.s) + length(y.s) AS total, {sql_lcs('x.s', 'y.s')} AS lcs
  FROM cand x JOIN cand y ON x.row_id < y.row_id
),
near AS (SELECT row_id_a, row_id_b, name_a, name_b, lcs * 200.0::DOUBLE / total AS score
         FROM scored WHERE lcs * 200 >= {NEAR_DUPLICATE_THRESHOLD} * total)"""

NEAR_DUPLICATE_NAMES_SQL = f"""
WITH {LEGACY_STEPS_SQL},{_NEAR_DUPLICATE_CTES}
SELECT * FROM near
"""

CLEANING_FUNNEL_SQL = f"""
WITH {LEGACY_STEPS_SQL},{_NEAR_DUPLICATE_CTES},
known AS (SELECT DISTINCT lower(trim(email)) AS email FROM shop_customers WHERE email IS NOT NULL),
counts AS (
  SELECT (SELECT COUNT(*) FROM legacy_contacts) AS rows_raw,
         (SELECT COUNT(*) FROM nonblank) AS rows_after_blank,
         (SELECT COUNT(*) FROM nonblank WHERE by_name OR by_email) AS test_rows_dropped,
         (SELECT COUNT(*) FROM typed WHERE email IS NULL) AS rows_missing_email,
         (SELECT COUNT(*) FROM typed WHERE date_text IS NOT NULL AND signup_date IS NULL) AS unparseable_dates,
         (SELECT COUNT(*) FROM typed) AS rows_typed,
         (SELECT COUNT(*) FROM near) AS near_duplicate_pairs,
         (SELECT COUNT(*) FROM cleaned) AS rows_after_cleaning,
         (SELECT COUNT(*) FROM cleaned c JOIN known k ON c.email = k.email) AS matched
)
SELECT rows_raw, rows_after_blank, rows_raw - rows_after_blank AS blank_rows_dropped, test_rows_dropped,
       rows_missing_email, unparseable_dates, rows_typed - rows_after_cleaning AS duplicate_emails_dropped,
       near_duplicate_pairs, rows_after_cleaning, matched, rows_after_cleaning - matched AS unmatched
FROM counts
"""
