"""Text column expressions shared by the catalog jobs.

Everything here returns a Spark ``Column`` built from JVM-side functions, so it
runs inside whole-stage codegen and never leaves the executor JVM.

Two character classes drive all of the text rules.  Java's plain ``\\w`` and
``\\s`` are ASCII-only, which would turn ``español`` into ``espaol``, so the
classes are spelled out with Unicode properties:

* ``WORD_CHARS``: letters and numbers of any Unicode L or N category, plus the
  underscore.  Combining marks are not word characters.
* ``SPACE_CHARS``: every Unicode white-space character (tab through carriage
  return, the information separators, next-line and the Z categories, which
  hold no-break and ideographic spaces).  Zero-width characters are not white
  space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARS = r"\p{L}\p{N}_"
SPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"

_EDGE_SPACE = rf"\A[{SPACE_CHARS}]+|[{SPACE_CHARS}]+\z"
_SPACE_RUN = rf"[{SPACE_CHARS}]+"

# Company words removed from publisher names before they are compared.  The
# dotted abbreviations only count when a word character follows the dot, so
# "Ace Books, Inc." keeps its final dot.
PUBLISHER_STOP_WORDS = (
    "publisher",
    "publishers",
    "pub",
    "limited",
    "ltd",
    "press",
    "inc.",
    "inc",
    "corp.",
    "corp",
    "co.",
    "co",
    "s",
)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def collapse_space(col: Column) -> Column:
    """Replace inner runs of white space by one space and strip the ends."""
    return strip_space(F.regexp_replace(col, _SPACE_RUN, " "))


def _stop_word_pattern(words: Sequence[str]) -> str:
    dotted = [w[:-1] for w in words if w.endswith(".")]
    plain = [w for w in words if not w.endswith(".")]
    # Longest first so that "publishers" is tried before "publisher".
    plain_alt = "|".join(sorted((_quote(w) for w in plain), key=len, reverse=True))
    parts = []
    if dotted:
        dotted_alt = "|".join(_quote(w) for w in dotted)
        parts.append(rf"(?:{dotted_alt})\.(?=[{WORD_CHARS}])")
    if plain:
        parts.append(rf"(?:{plain_alt})(?![{WORD_CHARS}])")
    return rf"(?<![{WORD_CHARS}])(?:{'|'.join(parts)})"


def _quote(word: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in word)


def clean_publisher(col: Column, stop_words: Sequence[str] = PUBLISHER_STOP_WORDS) -> Column:
    """Lowercase a publisher name, delete whole company words, tidy white space.

    ``'St. Martin's Press'`` becomes ``"st. martin'"`` and ``'Press'`` becomes
    ``''``.  Spelling variants are left apart on purpose.
    """
    removed = F.regexp_replace(F.lower(col), _stop_word_pattern(stop_words), "")
    return collapse_space(removed)


def title_form(col: Column) -> Column:
    """Case- and spacing-insensitive form of a title (accents are kept)."""
    return F.lower(collapse_space(col))


def text_words(col: Column) -> Column:
    """Split catalog text into words after the punctuation rules.

    The text is lowercased, each ASCII hyphen becomes a space and every other
    character that is neither a word character nor white space is deleted, so
    ``storm—tossed`` fuses into ``stormtossed``.  Words are the maximal runs of
    non-white-space characters; empty text gives an empty array.
    """
    lowered = F.lower(col)
    spaced = F.translate(lowered, "-", " ")
    kept = F.regexp_replace(spaced, rf"[^{WORD_CHARS}{SPACE_CHARS}]+", "")
    return F.regexp_extract_all(kept, F.lit(rf"[^{SPACE_CHARS}]+"), 0)


def edition_text(description: Column, first_sentence: Column) -> Column:
    """Description and first sentence joined by one space, NULLs as empty."""
    return F.concat(F.coalesce(description, F.lit("")), F.lit(" "), F.coalesce(first_sentence, F.lit("")))


# DuckDB (RE2) forms of the two character classes.
_WORD_CHARS_SQL = r"\p{L}\p{N}_"
_SPACE_CHARS_SQL = r"\t-\r\x1c-\x1f\x{85}\p{Z}"


def collapse_space_sql(expr: str) -> str:
    """DuckDB SQL for :func:`collapse_space` of the SQL expression ``expr``."""
    runs = f"regexp_replace({expr}, '[{_SPACE_CHARS_SQL}]+', ' ', 'g')"
    return f"regexp_replace({runs}, '^[{_SPACE_CHARS_SQL}]+|[{_SPACE_CHARS_SQL}]+$', '', 'g')"


def title_form_sql(expr: str) -> str:
    """DuckDB SQL for :func:`title_form` of the SQL expression ``expr``."""
    return f"lower({collapse_space_sql(expr)})"


def clean_publisher_sql(expr: str, stop_words: Sequence[str] = PUBLISHER_STOP_WORDS) -> str:
    """DuckDB SQL for :func:`clean_publisher` of the SQL expression ``expr``.

    RE2 has no look-around, so the lowercased name is split into alternating
    runs of word and non-word characters.  A word run that is a plain stop
    word is deleted; a word run that is a dotted stop word is deleted with the
    lone ``.`` run after it when a word run follows that dot.
    """
    plain = ", ".join(f"'{w}'" for w in stop_words if not w.endswith("."))
    dotted = ", ".join(f"'{w[:-1]}'" for w in stop_words if w.endswith("."))
    runs = f"regexp_extract_all(lower({expr}), '[{_WORD_CHARS_SQL}]+|[^{_WORD_CHARS_SQL}]+')"
    kept = (
        f"array_to_string(list_transform({runs}, lambda run, i: CASE "
        f"WHEN run IN ({plain}) THEN '' "
        f"WHEN run IN ({dotted}) AND i + 2 <= len({runs}) AND {runs}[i + 1] = '.' THEN '' "
        f"WHEN run = '.' AND i > 1 AND i < len({runs}) AND {runs}[i - 1] IN ({dotted}) THEN '' "
        f"ELSE run END), '')"
    )
    return collapse_space_sql(kept)


def text_words_sql(expr: str) -> str:
    """DuckDB SQL for :func:`text_words` of the SQL expression ``expr``."""
    spaced = f"replace(lower({expr}), '-', ' ')"
    kept = f"regexp_replace({spaced}, '[^{_WORD_CHARS_SQL}{_SPACE_CHARS_SQL}]+', '', 'g')"
    return f"regexp_extract_all({kept}, '[^{_SPACE_CHARS_SQL}]+')"
