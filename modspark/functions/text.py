"""Text rules as Spark column expressions.

The rule patterns are written with Python regex semantics, where ``\\s``,
``\\d``, ``\\w`` and ``\\b`` are Unicode-aware. Java regexes are ASCII-only for
these classes, so :func:`jvm_pattern` spells them out with explicit Unicode
classes before the pattern reaches ``rlike``. Everything stays inside the JVM
and whole-stage codegen; no Python UDF touches the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it.
WHITESPACE_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS = f"[{WHITESPACE_CLASS}]"
NOT_WS = f"[^{WHITESPACE_CLASS}]"
# Word characters: letters of any script, digits and underscore.
WORD_CLASS = r"\p{L}\p{N}_"
WORD_BOUNDARY = (f"(?:(?<=[{WORD_CLASS}])(?![{WORD_CLASS}])"
                 f"|(?<![{WORD_CLASS}])(?=[{WORD_CLASS}]))")


NOT_WORD_BEFORE = f"(?<![{WORD_CLASS}])"
NOT_WORD_AFTER = f"(?![{WORD_CLASS}])"


def _alternatives(body: str) -> list[str]:
    """Top-level alternatives of a group body (escapes and nesting respected)."""
    out, depth, start, i = [], 0, 0, 0
    while i < len(body):
        ch = body[i]
        if ch == "\\":
            i += 2
            continue
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "|" and depth == 0:
            out.append(body[start:i])
            start = i + 1
        i += 1
    out.append(body[start:])
    return out


def _group_end(pattern: str, open_at: int) -> int:
    """Index of the parenthesis closing the group opened at ``open_at``."""
    depth, i = 0, open_at
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        depth += ch == "("
        depth -= ch == ")"
        if depth == 0:
            return i
        i += 1
    return -1


def _starts_with_word(expr: str) -> bool:
    """Every match of ``expr`` begins with a literal letter or digit."""
    if expr[:1].isascii() and expr[:1].isalnum():
        return True
    if expr.startswith("(?:"):
        end = _group_end(expr, 0)
        return end > 0 and all(a and _starts_with_word(a) for a in _alternatives(expr[3:end]))
    return False


def _ends_with_word(expr: str) -> bool:
    """Every match of ``expr`` ends with a literal letter or digit (no trailing quantifier)."""
    if expr[-1:].isascii() and expr[-1:].isalnum():
        return expr[-2:-1] != "\\"
    if expr.endswith(")") and expr[-2:-1] != "\\":
        depth, i = 0, len(expr) - 1
        while i >= 0:
            depth += expr[i] == ")"
            depth -= expr[i] == "(" and expr[i - 1:i] != "\\"
            if depth == 0:
                break
            i -= 1
        group = expr[i:]
        return (group.startswith("(?:")
                and all(a and _ends_with_word(a) for a in _alternatives(group[3:-1])))
    return False


def _one_sided_boundaries(pattern: str) -> str:
    """Replace ``\\b`` by a one-sided test where a neighbour is surely a word character.

    Before a letter, ``\\b`` holds exactly when the previous character is not
    a word character (and symmetrically after one), which the regex engine
    checks far faster than the two-sided boundary.
    """
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith("\\b", i) and (i == 0 or pattern[i - 1] != "\\"):
            before, after = "".join(out), pattern[i + 2:]
            if _starts_with_word(after):
                out.append(NOT_WORD_BEFORE)
            elif before and _ends_with_word(before):
                out.append(NOT_WORD_AFTER)
            else:
                out.append("\\b")
            i += 2
            continue
        if pattern[i] == "\\":
            out.append(pattern[i:i + 2])
            i += 2
            continue
        out.append(pattern[i])
        i += 1
    return "".join(out)


def jvm_pattern(pattern: str) -> str:
    """Rewrite a Python-semantics pattern for the JVM regex engine."""
    out = pattern.replace("(?i)", "(?iu)")
    out = _one_sided_boundaries(out)
    out = re.sub(r"\\b", lambda _: WORD_BOUNDARY, out)
    out = re.sub(r"\\s", lambda _: WS, out)
    out = re.sub(r"\\d", lambda _: r"\p{Nd}", out)
    out = re.sub(r"\\w", lambda _: f"[{WORD_CLASS}]", out)
    return out


def is_ascii(text: Column) -> Column:
    """True when every character is ASCII (character and byte lengths agree)."""
    return F.length(text) == F.octet_length(text)


def matches_hinted(text: Column, pattern: str, hints: Iterable[str], case_sensitive: bool = False) -> Column:
    """:func:`matches`, skipped when no required literal is present.

    ``hints`` are literals one of which every match must contain (lower-case
    unless ``case_sensitive``). For ASCII text a case-insensitive match holds
    only if the lower-cased text contains a hint, so the cheap ``contains``
    test decides most rows and the regex runs only on candidates. Non-ASCII
    text (where Unicode case folding can map other characters onto ASCII
    letters) always runs the regex, so the result equals :func:`matches`.
    """
    haystack = text if case_sensitive else F.lower(text)
    candidate = None
    for h in hints:
        c = haystack.contains(h)
        candidate = c if candidate is None else candidate | c
    if not case_sensitive:
        candidate = candidate | ~is_ascii(text)
    return F.when(candidate, matches(text, pattern)).otherwise(F.lit(False))


def text_or_empty(col: str | Column) -> Column:
    """Null text is moderated as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """True when the Python-semantics ``pattern`` is found in ``text``."""
    return text.rlike(jvm_pattern(pattern))


def count_terms(lower_text: Column, terms: Iterable[str]) -> Column:
    """Number of distinct ``terms`` found as substrings (each counted once)."""
    hits = [lower_text.contains(t).cast("int") for t in terms]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def any_term(lower_text: Column, terms: Iterable[str]) -> Column:
    out = None
    for t in terms:
        c = lower_text.contains(t)
        out = c if out is None else (out | c)
    return out


def count_substring(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal ``needle``."""
    return F.regexp_count(text, F.lit(re.escape(needle)))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode, as str.strip())."""
    return F.regexp_replace(text, f"^{WS}+|{WS}+$", "")


def upper_count(text: Column) -> Column:
    """Number of upper-case characters (Unicode Uppercase property)."""
    return F.regexp_count(text, F.lit(r"\p{IsUppercase}"))


def has_run(text: Column, length: int) -> Column:
    """Some character repeats ``length`` or more times in a row."""
    return text.rlike(f"(?s)(.)\\1{{{length - 1}}}")


def hex_prefix_md5(text: Column, digits: int = 16) -> Column:
    return F.substring(F.md5(text), 1, digits)
