"""Text expressions, all native Spark column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# "$" would also match before a line break at the end.
DIGITS = r"^[0-9]+\z"
DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_first(c: Column | str, pattern: str, replacement: str) -> Column:
    """Replace the first occurrence of a literal ``pattern``; null stays null."""
    c = _col(c)
    pos = F.instr(c, pattern)
    return F.when(
        pos > 0, F.overlay(c, F.lit(replacement), pos, F.lit(len(pattern)))
    ).otherwise(c)


def remove_first(c: Column | str, pattern: str) -> Column:
    """Remove the first occurrence of a literal ``pattern``."""
    return replace_first(c, pattern, "")


def apply_edits(c: Column | str, edits: Iterable[tuple[str, str]]) -> Column:
    """Chain first-occurrence replacements; each edit sees the previous output.

    For a handful of edits the nested expression stays small; long rule lists
    should use :func:`fold_replacements`, which does not grow with the list.
    """
    out = _col(c)
    for pattern, replacement in edits:
        out = replace_first(out, pattern, replacement)
    return out


def fold_replacements(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered first-occurrence replacements as one ``aggregate`` fold.

    The rule list becomes an array literal, and each step references the
    accumulator inside a lambda, so the plan size is linear in the rules.
    """
    if not rules:
        return _col(c)
    arr = F.array(
        *[
            F.struct(F.lit(p).alias("pattern"), F.lit(r).alias("value"))
            for p, r in rules
        ]
    )

    def step(acc: Column, rule: Column) -> Column:
        pos = F.instr(acc, rule["pattern"])
        return F.when(
            pos > 0, F.overlay(acc, rule["value"], pos, F.length(rule["pattern"]))
        ).otherwise(acc)

    return F.aggregate(arr, _col(c), step)


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Words are split at spaces and at hyphens; spacing is kept as it is, so the
    result does not depend on the case of the input.
    """
    pieces = F.split(F.lower(_col(c)), "-", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "-")


def before_first(c: Column | str, delimiter: str) -> Column:
    """Text before the first ``delimiter`` (the whole text if it does not occur)."""
    return F.substring_index(_col(c), delimiter, 1)


def digits_only(c: Column | str) -> Column:
    """True if the text is one or more ASCII digits (no sign, separator or space)."""
    return _col(c).rlike(DIGITS)


def parse_count(c: Column | str) -> Column:
    """A count cell as bigint: digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def parse_decimal(c: Column | str, token: str = "< 10") -> Column:
    """A count cell as double: the suppression token and junk become null."""
    c = _col(c)
    return F.when((c != F.lit(token)) & c.rlike(DECIMAL), c.try_cast("double"))


def folded(c: Column | str, case_sensitive: bool = False) -> Column:
    """The text with A-Z as a-z, other characters as they are; unchanged if ``case_sensitive``."""
    return _col(c) if case_sensitive else F.translate(_col(c), ascii_uppercase, ascii_lowercase)


def _any_of(tests: list[Column]) -> Column:
    return reduce(or_, tests) if tests else F.lit(False)


def contains_any(c: Column | str, needles: Iterable[str], case_sensitive: bool = True) -> Column:
    """OR of substring tests (case-sensitive unless asked otherwise); null text gives null."""
    return _any_of([folded(c, case_sensitive).contains(folded(F.lit(n), case_sensitive)) for n in needles])


def starts_with_any(c: Column | str, prefixes: Iterable[str], case_sensitive: bool = True) -> Column:
    """OR of prefix tests (case-sensitive unless asked otherwise); null text gives null."""
    return _any_of([folded(c, case_sensitive).startswith(folded(F.lit(p), case_sensitive)) for p in prefixes])


def equals_any(c: Column | str, values: Iterable[str], case_sensitive: bool = True) -> Column:
    """OR of equality tests (case-sensitive unless asked otherwise); null text gives null."""
    return folded(c, case_sensitive).isin(*[folded(F.lit(v), case_sensitive) for v in values])


def exact_map(c: Column | str, mapping: Iterable[tuple[str, str]]) -> Column:
    """Map exact values through a literal lookup; unmapped values pass through."""
    c = _col(c)
    pairs = list(mapping)
    if not pairs:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)
