"""Text cleaning expressions.

Each builder returns Spark SQL text for an expression over another SQL
expression, so a whole projection can be sent to the planner as one
statement; the ``*_col`` wrappers give the same expression as a Column.
Braces are doubled because the text goes through ``spark.sql``'s formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not white space as Python's str.split() understands
# it: ASCII white space, the information separators, NEL and every Unicode space
# or line/paragraph separator.
NON_WHITESPACE_RUN = r"[^\s\x0b\x1c-\x1f\x85\p{Z}]+"


def _unbrace(sql: str) -> str:
    return sql.replace("{{", "{").replace("}}", "}")


def title_case_sql(e: str) -> str:
    """Upper-cases the first character of every run of letters and digits and lower-cases the rest.

    Unlike ``initcap`` this starts a new word after any non-alphanumeric
    character, so ``mary-JANE o'neil`` becomes ``Mary-Jane O'Neil``.
    """
    return (
        f"array_join(transform(regexp_extract_all({e}, r'[\\p{{{{L}}}}\\p{{{{N}}}}]+|[^\\p{{{{L}}}}\\p{{{{N}}}}]+', 0), "
        f"r -> CASE WHEN r RLIKE r'^[\\p{{{{L}}}}\\p{{{{N}}}}]' THEN concat(upper(substring(r, 1, 1)), lower(substring(r, 2))) "
        f"ELSE r END), '')"
    ).replace("{{{{", "{{").replace("}}}}", "}}")


def title_case(c: str) -> Column:
    return F.expr(_unbrace(title_case_sql(c)))


def parse_iso_date_sql(e: str) -> str:
    """A date only for text shaped exactly YYYY-MM-DD that names a real calendar day.

    The shape guard matters: Spark's own cast also accepts ``1996-5-30``.
    Year 0000 is not a calendar year.
    """
    return (
        f"CASE WHEN {e} RLIKE r'^[0-9]{{{{4}}}}-[0-9]{{{{2}}}}-[0-9]{{{{2}}}}\\z' AND substring({e}, 1, 4) <> '0000' "
        f"THEN try_to_date({e}, 'yyyy-MM-dd') END"
    ).replace("{{{{", "{{").replace("}}}}", "}}")


def parse_iso_date(c: str) -> Column:
    return F.expr(_unbrace(parse_iso_date_sql(c)))


def keep_phone_chars_sql(e: str) -> str:
    """Drops every character other than ASCII digits and '+'."""
    return f"regexp_replace({e}, r'[^0-9+]', '')"


def ascii_digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")
