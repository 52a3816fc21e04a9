"""Text expressions: name cleaning, pattern matching, code recoding, durations."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Polish capital letters and the ASCII letters they fold to, in the same order.
POLISH_CAPITALS = "ĄĆĘŁŃÓŚŹŻ"
POLISH_ASCII = "ACELNOSZZ"


def clean_name(text, style: str = "column") -> Column:
    """Clean a header text into an identifier.

    ``column``: upper-case, fold Polish capitals to ASCII, then every character outside
    A-Z and 0-9 becomes ``_``. ``header``: upper-case with spaces as ``_`` only.
    ``table``: characters outside A-Z, a-z, 0-9 become ``_`` (case kept).
    """
    c = _col(text)
    if style == "header":
        return F.replace(F.upper(c), F.lit(" "), F.lit("_"))
    if style == "table":
        return F.regexp_replace(c, r"[^A-Za-z0-9]", "_")
    folded = F.translate(F.upper(c), POLISH_CAPITALS, POLISH_ASCII)
    return F.regexp_replace(folded, r"[^A-Z0-9]", "_")


def like_to_regex(pattern: str) -> str:
    """Translate a T-SQL ``LIKE`` pattern (``%``, ``_``, ``[a-z]``, ``[1,3]``, ``[_]``)
    into an anchored Java regular expression. Inside brackets every character is a
    member, so ``[1,3]`` also matches a comma."""
    out = ["^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append("(?s:.*)")
        elif ch == "_":
            out.append("(?s:.)")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                members = []
                j = 0
                while j < len(body):
                    if j + 2 < len(body) and body[j + 1] == "-":
                        members.append(f"{re.escape(body[j])}-{re.escape(body[j + 2])}")
                        j += 3
                    else:
                        members.append(re.escape(body[j]))
                        j += 1
                out.append("[" + ("^" if negate else "") + "".join(members) + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    out.append(r"(?![\s\S])")  # the very end, also where the text ends with a line feed
    return "".join(out)


def like_any(col, patterns: Sequence[str]) -> Column:
    """True when ``col`` matches any T-SQL ``LIKE`` pattern (character classes included)."""
    c = _col(col)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | c.rlike(like_to_regex(p))
    return cond


def full_match(col, pattern: str) -> Column:
    """``RLIKE`` against the whole string (Spark's ``rlike`` matches a substring)."""
    return _col(col).rlike(rf"^(?:{pattern})\z")


def recode(col, mapping: Mapping | None = None, rules: Sequence[tuple[Column, object]] = (),
           default=None, keep_unmatched: bool = False) -> Column:
    """``CASE`` recoding: the first matching rule wins. ``mapping`` gives simple
    ``WHEN value THEN code`` pairs; ``rules`` gives searched ``(condition, code)`` pairs
    tried first. Unmatched values give ``default`` (or the input when
    ``keep_unmatched``); NULL input never matches a simple pair."""
    c = _col(col)
    expr = None
    for cond, code in list(rules) + [(c == F.lit(k), v) for k, v in (mapping or {}).items()]:
        value = code if isinstance(code, Column) else F.lit(code)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = c if keep_unmatched else (default if isinstance(default, Column) else F.lit(default))
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def elapsed_seconds(start, end) -> Column:
    """Whole seconds between two timestamps, both truncated to the second first."""
    s = F.date_trunc("second", _col(start))
    e = F.date_trunc("second", _col(end))
    return F.timestamp_diff("SECOND", s, e)


def elapsed_hms(seconds) -> Column:
    """Seconds as ``H:MM:SS`` with unbounded, unpadded hours (90000 -> ``25:00:00``)."""
    s = _col(seconds)
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(s)
    return F.concat(sign, F.format_string("%d:%02d:%02d", F.floor(a / 3600).cast("long"),
                                          F.floor(F.pmod(a, F.lit(3600)) / 60).cast("long"),
                                          F.pmod(a, F.lit(60)).cast("long")))


def optional_eq(col, value, all_value=-1) -> Column:
    """Filter ``col == value`` unless ``value`` is ``None`` or the "all" sentinel."""
    if value is None or value == all_value:
        return F.lit(True)
    return _col(col) == F.lit(value)


def concat_skip_nulls(*cols) -> Column:
    """Concatenation that treats NULL parts as empty (T-SQL ``CONCAT``); Spark's
    ``concat`` and ``||`` return NULL when any part is NULL."""
    return F.concat_ws("", *[_col(c) for c in cols])
