"""Text clean-up for labelled headers, unit names and dictionary labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyscope.functions.measures import col_of

# White space as Unicode defines it, which Java's \s alone does not cover:
# separators (no-break space included), next line and the file/group/record/
# unit separators.
_SPACE = r"\s\p{Z}\x{85}\x{1c}-\x{1f}"
_BOM = r"\x{feff}"


def strip_indent(c: str | Column) -> Column:
    """Header text without a leading byte-order mark and leading white space; the rest is kept."""
    return F.regexp_replace(col_of(c), rf"^[{_BOM}{_SPACE}]+", "")


def header_key(c: str | Column) -> Column:
    """A bare key: byte-order marks, all white space, ``:`` and ``;`` removed; case kept."""
    return F.regexp_replace(col_of(c), rf"[{_BOM}{_SPACE}:;]", "")


def trim_space(c: str | Column) -> Column:
    """Text with white space (no-break space included) trimmed at both ends."""
    return F.regexp_replace(col_of(c), rf"^[{_SPACE}]+|[{_SPACE}]+$", "")


def area_of_label(c: str | Column) -> Column:
    """The area name ending a unit label: the text after its last comma, trimmed."""
    return trim_space(F.regexp_extract(col_of(c), r"([^,]*)$", 1))


def folded_name(c: str | Column) -> Column:
    """A name for comparison: lower case, each run of white space (no-break space included) one space, trimmed."""
    return F.lower(F.btrim(F.regexp_replace(col_of(c), rf"[{_SPACE}]+", " ")))
