"""Schema checks on stored payloads.

Flattening tolerates malformed members by falling back to defaults; this job
lists what it tolerated so the data team can see it.  A payload that is not
one JSON object reports ``not_object`` and nothing else.  Otherwise each
member that is present (an explicit JSON ``null`` included) and has the wrong
type reports one problem.  Absent members are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import json as J


def payload_problems(spark: SparkSession, store: DataFrame) -> DataFrame:
    """``(isbn, problem)`` for every problem of every non-NULL stored payload."""
    with J.last_member_wins(spark):
        parsed = store.filter(F.col("payload").isNotNull()).select("isbn", J.parse_object(F.col("payload")).alias("v"))

        def present(name: str):
            return J.member(F.col("v"), name).isNotNull()

        def m(name: str):
            return J.member(F.col("v"), name)

        checks = [
            ("authors_not_array", present("authors") & ~J.is_array(m("authors"))),
            ("publishers_not_array", present("publishers") & ~J.is_array(m("publishers"))),
            ("excerpts_not_array", present("excerpts") & ~J.is_array(m("excerpts"))),
            ("identifiers_not_object", present("identifiers") & ~J.is_object(m("identifiers"))),
            ("last_modified_not_object", present("last_modified") & ~J.is_object(m("last_modified"))),
            ("description_bad_type", present("description") & ~(J.is_string(m("description")) | J.is_object(m("description")))),
            (
                "pages_not_integer",
                present("number_of_pages")
                & ~(J.is_integer(m("number_of_pages")) | J.is_json_null(m("number_of_pages"))),
            ),
        ]
        problems = F.when(
            F.col("v").isNull(), F.array(F.lit("not_object"))
        ).otherwise(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()))
        out = parsed.select("isbn", F.explode(problems).alias("problem"))
    return out


# DuckDB SQL over book_cache: the problems of every non-NULL stored payload.
PAYLOAD_PROBLEMS_SQL = r"""
WITH parsed AS (
    SELECT isbn, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS v
    FROM book_cache WHERE payload IS NOT NULL
)
SELECT isbn, 'not_object' AS problem FROM parsed WHERE v IS NULL
UNION ALL SELECT isbn, 'authors_not_array' FROM parsed WHERE json_type(v, '$.authors') <> 'ARRAY'
UNION ALL SELECT isbn, 'publishers_not_array' FROM parsed WHERE json_type(v, '$.publishers') <> 'ARRAY'
UNION ALL SELECT isbn, 'excerpts_not_array' FROM parsed WHERE json_type(v, '$.excerpts') <> 'ARRAY'
UNION ALL SELECT isbn, 'identifiers_not_object' FROM parsed WHERE json_type(v, '$.identifiers') <> 'OBJECT'
UNION ALL SELECT isbn, 'last_modified_not_object' FROM parsed WHERE json_type(v, '$.last_modified') <> 'OBJECT'
UNION ALL SELECT isbn, 'description_bad_type' FROM parsed WHERE json_type(v, '$.description') NOT IN ('VARCHAR', 'OBJECT')
UNION ALL SELECT isbn, 'pages_not_integer' FROM parsed
    WHERE json_type(v, '$.number_of_pages') <> 'NULL'
      AND NOT regexp_full_match(json_extract(v, '$.number_of_pages')::VARCHAR, '-?[0-9]+')
"""
