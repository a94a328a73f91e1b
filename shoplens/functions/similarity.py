"""Name similarity: longest common subsequence and the insert/delete similarity score.

score(a, b) = 100 * 2 * LCS(a, b) / (len(a) + len(b)), lengths in code points.

LCS of names of up to MOST_BITS characters is found with one number per row of
the classic table, whose zero bits mark where the length grows (Hyyrö, 2004).
Longer ones take the table itself, written as two nested `aggregate`
calls over Spark arrays: the outer fold walks the characters of `a` carrying
the previous row of the table, the inner fold builds the next row left to
right. Either runs inside the JVM on pairs that an equi-join has already narrowed
down; it is never applied to all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of two such numbers still fit a BIGINT.
MOST_BITS = 62


def _lcs_in_bits(a: Column, b: Column) -> Column:
    """LCS length of two strings that aren't empty, the first of at most MOST_BITS characters."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def places(j: Column) -> Column:
        ch = F.substring(b, j, 1)
        return F.aggregate(F.sequence(F.lit(1), F.length(a)), none, lambda bits, i: bits.bitwiseOR(
            F.when(F.substring(a, i, 1) == ch, F.call_function("shiftleft", one, i - 1)).otherwise(none)))

    full = F.call_function("shiftleft", one, F.length(a)) - one
    rows = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(b)), places), full, lambda row, at: (
        (row + row.bitwiseAND(at)).bitwiseOR(row - row.bitwiseAND(at)).bitwiseAND(full)))
    return F.length(a) - F.bit_count(rows)


def lcs_length(a: Column | str, b: Column | str) -> Column:
    """Length of the longest common subsequence of two string columns (NULL if either is NULL)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    la, lb = F.length(a), F.length(b)

    def next_row(prev: Column, i: Column) -> Column:
        ch = F.substring(a, i, 1)

        def cell(acc: Column, j: Column) -> Column:
            match = F.substring(b, j, 1) == ch
            value = F.when(match, F.element_at(prev, j) + 1).otherwise(
                F.greatest(F.element_at(prev, j + 1), F.element_at(acc, j)))
            return F.concat(acc, F.array(value))

        return F.aggregate(F.sequence(F.lit(1), lb), F.array(F.lit(0)), cell)

    first = F.array_repeat(F.lit(0), lb + 1)
    rows = F.aggregate(F.sequence(F.lit(1), la), first, next_row)
    return F.when((la == 0) | (lb == 0), F.lit(0)).when(la <= MOST_BITS, _lcs_in_bits(a, b)).otherwise(F.element_at(rows, lb + 1)).cast("int")
