"""JSON column expressions built on Spark's VARIANT type.

Book payloads are dynamic JSON, so they are parsed once into a VARIANT and
read member by member with an explicit type test.  ``try_variant_get`` alone
is not enough: it casts, turning the number 7 into the string ``"7"`` and the
string ``"true"`` into a boolean, so every reader checks
``schema_of_variant`` first.

Parsing follows the usual JSON reader rule that a member name given twice
keeps its last value.  Spark only accepts such objects when
``spark.sql.variant.allowDuplicateKeys`` is on while the plan is analysed;
:func:`last_member_wins` switches it on around the code that builds the
DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"
_JSON_SPACE_CHARS = " \t\n\r"
END_MARK = "end of the text"


@contextmanager
def last_member_wins(spark: SparkSession) -> Iterator[None]:
    """Analyse the DataFrames built inside with duplicate members allowed."""
    previous = spark.conf.get(_DUPLICATE_KEYS)
    spark.conf.set(_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_DUPLICATE_KEYS, previous)


def looks_like_object(text: Column) -> Column:
    """True when the text starts with ``{`` and ends with ``}`` (JSON spacing allowed)."""
    space = F.lit(_JSON_SPACE_CHARS)
    return F.startswith(F.ltrim(text, space), F.lit("{")) & F.endswith(F.rtrim(text, space), F.lit("}"))


def parse_object(text: Column) -> Column:
    """Parse text that holds exactly one JSON object; anything else gives NULL.

    The VARIANT parser stops after the first complete value.  So the text is
    parsed as the first element of an array that ends with a mark: only when the
    mark is the second of two elements was the whole text one value.
    """
    whole = F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))
    elements = F.try_variant_get(F.try_parse_json(F.when(looks_like_object(text), whole)), "$", "array<variant>")
    ends = lambda e: (F.size(e) == 2) & (F.try_variant_get(F.get(e, 1), "$", "string") == END_MARK)
    # The lambda reads the parsed elements, so the text is parsed once.
    return F.get(F.transform(F.array(elements), lambda e: F.when(ends(e), F.get(e, 0))), 0)


def value_type(v: Column) -> Column:
    """Type name of a VARIANT: STRING, BIGINT, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return value_type(v) == "STRING"


def is_object(v: Column) -> Column:
    return value_type(v).startswith("OBJECT<")


def is_array(v: Column) -> Column:
    return value_type(v).startswith("ARRAY<")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def member(v: Column, name: str) -> Column:
    """A member of an object as a VARIANT; SQL NULL when absent or not an object."""
    return F.try_variant_get(v, _path(name), "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def integer_value(v: Column) -> Column:
    """The value when it is a JSON integer that fits a BIGINT, else NULL."""
    return F.when(value_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def is_integer(v: Column) -> Column:
    """True for a JSON integer, also one too large for a BIGINT."""
    return value_type(v).rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$")


def is_true(v: Column) -> Column:
    """True only for the JSON literal ``true`` (not ``"true"`` or ``1``)."""
    return (value_type(v) == "BOOLEAN") & F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))


def array_elements(v: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def object_members(v: Column) -> Column:
    """Members of a JSON object as MAP<STRING, VARIANT>; NULL when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def object_size(v: Column) -> Column:
    """Number of members of a JSON object; NULL when the value is not an object.

    Cheaper than a type test on large objects: it reads only the top level.
    """
    members = object_members(v)
    return F.when(members.isNotNull(), F.size(members))


def json_text(v: Column) -> Column:
    """Compact JSON text of a VARIANT with object members in name order; JSON null gives NULL."""
    return F.when(~is_json_null(v), F.to_json(v))


def canonical_json(text: Column) -> Column:
    """Text that compares equal exactly when two JSON texts hold equal values.

    Member order and spacing do not matter.  SQL NULL and JSON ``null`` map to
    the same value; text that does not parse is compared as it is, marked so it
    can never equal a parsed value.
    """
    parsed = F.try_parse_json(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parsed.isNotNull(), F.to_json(parsed))
        .otherwise(F.concat(F.lit("\u0000raw:"), text))
    )


def canonical_json_sql(source: str, keys: tuple[str, ...], text: str) -> str:
    """DuckDB SQL: the ``keys`` columns and a canonical form ``canon`` of the JSON text column ``text``.

    The form lists every node of the value by path, type and scalar, sorted by
    path, so it ignores member order and spacing.  SQL NULL and JSON ``null``
    share the form ``null``; text that does not parse is kept as it is, marked
    so it never equals a parsed value.
    """
    kept = ", ".join(f"s.{k}" for k in keys)
    return f"""
SELECT {kept},
       CASE WHEN s.{text} IS NULL OR (json_valid(s.{text}) AND json_type(s.{text}) = 'NULL') THEN 'null'
            WHEN NOT json_valid(s.{text}) THEN 'raw:' || s.{text}
            ELSE string_agg(t.fullkey || ' ' || t.type || ' ' || coalesce(CAST(t.atom AS VARCHAR), ''), chr(10)
                            ORDER BY t.fullkey)
       END AS canon
FROM (SELECT row_number() OVER () AS _row, * FROM {source}) s
LEFT JOIN LATERAL json_tree(CASE WHEN json_valid(s.{text}) THEN s.{text} END) t ON true
GROUP BY s._row, {kept}, s.{text}
"""
