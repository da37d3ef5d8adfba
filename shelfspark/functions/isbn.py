"""ISBN check-digit validation as column expressions.

* ISBN-13: 13 ASCII digits whose weighted sum, weights 1, 3, 1, 3, ... from
  the left, is divisible by 10.
* ISBN-10: 9 ASCII digits then a digit or ``X``/``x`` (worth 10), whose sum of
  value times weight, weights 10 down to 1, is divisible by 11.

Keys are classified as they are: hyphens, spaces or other characters make a
key invalid.  The sums are ``aggregate`` over the characters, so they run in
the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit_values(key: Column) -> Column:
    """Numeric value of each character, ``X``/``x`` as 10."""
    return F.transform(
        F.split(key, ""),
        lambda c: F.when(F.upper(c) == "X", F.lit(10)).otherwise(c.try_cast("int")),
    )


def _weighted_sum(values: Column, weight) -> Column:
    indexed = F.transform(values, lambda v, i: v * weight(i))
    return F.aggregate(indexed, F.lit(0), lambda acc, x: acc + x)


def isbn_form(key: Column) -> Column:
    """``'isbn13'``, ``'isbn10'`` or ``'invalid'`` for a list key."""
    values = _digit_values(key)
    sum13 = _weighted_sum(values, lambda i: F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3)))
    sum10 = _weighted_sum(values, lambda i: F.lit(10) - i)
    return (
        F.when(F.regexp_like(key, F.lit(r"\A[0-9]{13}\z")) & (sum13 % 10 == 0), F.lit("isbn13"))
        .when(F.regexp_like(key, F.lit(r"\A[0-9]{9}[0-9Xx]\z")) & (sum10 % 11 == 0), F.lit("isbn10"))
        .otherwise(F.lit("invalid"))
    )


def isbn13_of(key: Column) -> Column:
    """The valid ISBN-13 that a key spells, as it stands or as an ISBN-10; NULL for other keys.

    Only ASCII letters and digits count, so hyphens and invisible characters make no difference.
    """
    bare = F.regexp_replace(key, "[^A-Za-z0-9]+", "")
    form = isbn_form(bare)
    first = F.concat(F.lit("978"), F.substring(bare, 1, 9))
    total = _weighted_sum(_digit_values(first), lambda i: F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3)))
    longer = F.concat(first, F.pmod(-total, F.lit(10)).cast("string"))
    return F.when(form == "isbn13", bare).when(form == "isbn10", longer)


# DuckDB SQL over the isbn_lines table: every distinct key, its line count and its ISBN form.
ISBN_FORMS_SQL = r"""
WITH keys AS (
    SELECT regexp_replace(line, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS isbn
    FROM isbn_lines
),
per_key AS (
    SELECT isbn, count(*) AS n_lines FROM keys WHERE isbn <> '' GROUP BY isbn
)
SELECT isbn, n_lines,
       CASE
           WHEN regexp_full_match(isbn, '[0-9]{13}')
                AND list_sum([(ascii(isbn[i]) - 48) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END
                              FOR i IN range(1, 14)]) % 10 = 0
               THEN 'isbn13'
           WHEN regexp_full_match(isbn, '[0-9]{9}[0-9Xx]')
                AND list_sum([CASE WHEN isbn[i] IN ('X', 'x') THEN 10 ELSE ascii(isbn[i]) - 48 END * (11 - i)
                              FOR i IN range(1, 11)]) % 11 = 0
               THEN 'isbn10'
           ELSE 'invalid'
       END AS form
FROM per_key
"""
