"""Column expressions that read the one-page-per-line wiki markup.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the parsing runs inside whole-stage code generation on the
executors and never goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a Java-style trim() removes from
# both ends of a title or link target. Spark's plain trim() only removes
# spaces, so titles padded with tabs would keep them.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The tags around a page title.
TITLE_OPEN = "<title>"
TITLE_CLOSE = "</title>"

# One wiki link: the shortest "[[" ... "]]" span that crosses no line
# terminator (LF, CR, NEL U+0085, LINE SEPARATOR U+2028, PARAGRAPH
# SEPARATOR U+2029). Java regex syntax, as used by Spark.
LINK_PATTERN = r"\[\[[^\n\r\u0085\u2028\u2029]*?\]\]"

LINK_OPEN = "[["
LINK_CLOSE = "]]"


def strip_control(text: Column) -> Column:
    """Removes U+0000..U+0020 from both ends, like Java's ``String.trim``."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def _title_open_at(value: Column) -> Column:
    # 1-based position of the first "<title>", 0 when absent.
    return F.locate(TITLE_OPEN, value)


def _title_close_at(value: Column) -> Column:
    # Position of the first "</title>" after the first "<title>".
    start = _title_open_at(value) + F.lit(len(TITLE_OPEN))
    return F.call_function("locate", F.lit(TITLE_CLOSE), value, start)


def has_title_tags(value: Column) -> Column:
    """True when the text holds ``<title>`` followed later by ``</title>``."""
    return (_title_open_at(value) > 0) & (_title_close_at(value) > 0)


def raw_title(value: Column) -> Column:
    """Text between the first ``<title>`` and the next ``</title>``, unstripped.

    Null when the tags are missing, so callers can tell "no tags" from
    "blank title".
    """
    start = _title_open_at(value) + F.lit(len(TITLE_OPEN))
    length = _title_close_at(value) - start
    return F.when(has_title_tags(value), value.substr(start, length))


def title_of(value: Column) -> Column:
    """Stripped page title of a line; null when the line has no title tags."""
    return strip_control(raw_title(value))


def checked_title_of(value: Column, where: Column | None = None) -> Column:
    """Stripped title of a non-empty line; fails the job if its tags are missing.

    A line without both tags cannot be placed in the graph, so it is an input
    error rather than something to skip silently. ``where`` adds context such
    as a line id to the error message.
    """
    context = where if where is not None else F.lit("?")
    message = F.concat(
        F.lit("corpus line without <title>...</title> tags (at "),
        context.cast("string"),
        F.lit("): "),
        F.substring(value, 1, 120),
    )
    return F.when(has_title_tags(value), title_of(value)).otherwise(F.raise_error(message))


def has_extra_title(value: Column) -> Column:
    """True when another ``<title>`` follows the first ``</title>``."""
    after_close = _title_close_at(value) + F.lit(len(TITLE_CLOSE))
    return has_title_tags(value) & (F.call_function("locate", F.lit(TITLE_OPEN), value, after_close) > 0)


def link_targets(value: Column) -> Column:
    """All wiki link targets on a line, left to right, as literal strings.

    Each match has every ``[[`` and then every ``]]`` removed and is stripped
    of U+0000..U+0020; empty targets are dropped. Labels, sections, case and
    namespaces are kept, so ``[[A|x]]`` does not point at page ``A``.
    """
    spans = F.regexp_extract_all(value, F.lit(LINK_PATTERN), F.lit(0))
    cleaned = F.transform(
        spans,
        lambda span: strip_control(
            F.replace(F.replace(span, F.lit(LINK_OPEN), F.lit("")), F.lit(LINK_CLOSE), F.lit(""))
        ),
    )
    return F.filter(cleaned, lambda target: F.length(target) > 0)


def literal_miss_base(target: Column) -> Column:
    """The part of a link target before its first ``|`` or ``#``, stripped.

    A labelled or sectioned link misses its page literally; this is the page
    it was meant for.
    """
    return strip_control(F.regexp_extract(target, r"^([^|#]*)", 1))


def namespace_prefix(title: Column) -> Column:
    """Text before a title's first ``:``; null when the title has no colon."""
    return F.when(F.instr(title, ":") > 0, F.substring_index(title, ":", 1))


def significant12(x: Column) -> Column:
    """A double rounded to 12 significant digits, for tie-aware ordering.

    Ranks that agree to 12 significant digits are treated as equal when
    pages are ordered, so floating-point summation order cannot reorder
    pages that are tied in exact arithmetic.
    """
    return F.format_string("%.11e", x).cast("double")


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(text).cast("long")
