"""Text expressions for values and names typed by people."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


@cache
def _accented_letters() -> tuple[str, str]:
    """Every letter that Unicode takes apart into one letter and marks, and those letters without their marks."""
    parts = {chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0xC0, 0xD800)}
    marked = {letter: p[0] for letter, p in parts.items() if len(p) > 1 and all(unicodedata.category(m)[0] == "M" for m in p[1:])}
    return "".join(marked), "".join(marked.values())


def plain_letters(c: Column | str) -> Column:
    """The text in lower case and without accents, whether they are part of a letter or marks of their own."""
    return F.regexp_replace(F.lower(F.translate(c, *_accented_letters())), r"\p{M}+", "")
