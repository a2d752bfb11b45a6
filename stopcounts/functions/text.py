"""Text cleaning of agency labels: trimming, Unicode NFC, stop-name keys,
IDs written inside labels, and snake-case column names.

Everything is a Spark column expression.  Unicode normalisation, which Spark
SQL lacks as a function, calls the ICU library bundled with Spark through
``java_method``, so it runs inside the JVM like the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: every character below U+3001 that Python's
# str.isspace accepts (ASCII and Unicode spaces, line and record separators).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
# A run of white space, as a Java regex character class.
SPACE_RUN = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "]+"
# White space other than the plain space; text without it and without double
# spaces needs no collapsing.
_NON_SPACE_WHITESPACE = WHITESPACE.replace(" ", "")
# Characters that become "_" and characters that are dropped in column names.
SNAKE_TO_UNDERSCORE = " &().-/"
SNAKE_DROPPED = "\"'"


# Spark 4 ships ICU4J (it backs string collations); its static composer gives
# Unicode NFC, called through ``java_method`` so normalisation stays in the JVM.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def is_ascii(col: Column) -> Column:
    """Whether the text is pure ASCII (one byte per character), a cheap compiled test."""
    return F.octet_length(col) == F.length(col)


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column (composed accents); null stays null.

    ASCII text is already in NFC, so only other text reaches the ICU call.
    """
    composed = F.call_function("java_method", F.lit(_ICU_NORMALIZER), F.lit("compose"), col, F.lit(False))
    return F.when(col.isNull() | is_ascii(col), col).otherwise(composed)


def trim_space(col: Column) -> Column:
    """``col`` without leading and trailing white space."""
    return F.trim(col, F.lit(WHITESPACE))


def filled(col: Column) -> Column:
    """``col`` with empty text as null.

    Spark computes the argument of ``nullif`` for every row, also of one inside a ``when``;
    this one is computed only where it is asked for.
    """
    return F.when(col != "", col)


def _ends_visibly(col: Column) -> Column:
    """Whether the text begins and ends with a visible ASCII character, as most labels do."""
    return col.between("!", "~") & F.substring(col, -1, 1).between("!", "~")


def clean_text(col: Column) -> Column:
    """Trimmed, NFC text; empty text becomes null."""
    return F.when(_ends_visibly(col), nfc(col)).otherwise(filled(trim_space(nfc(col))))


def name_key(col: Column) -> Column:
    """Normalised stop name: NFC, trimmed, lower-case, white-space runs as one space.

    Apply to text that is already NFC to avoid normalising twice.
    """
    t = trim_space(F.lower(col))
    only_single_spaces = (F.instr(t, "  ") == 0) & (F.length(F.translate(t, _NON_SPACE_WHITESPACE, "")) == F.length(t))
    return F.when(only_single_spaces, t).otherwise(F.regexp_replace(t, SPACE_RUN, " "))


def _after_bracket(t: Column) -> Column:
    """What follows the last ``[``."""
    return F.substring_index(t, "[", -1)


def trimmed_has_bracket_id(t: Column) -> Column:
    """Whether already-trimmed text ends in ``[ID]``, the ID without brackets."""
    return F.when(t.endswith("]") & t.contains("["), F.instr(_after_bracket(t), "]") == F.length(_after_bracket(t))).otherwise(F.lit(False))


def _bracket_id(t: Column) -> Column:
    return trim_space(F.substring_index(_after_bracket(t), "]", 1))


def _bracket_base(t: Column) -> Column:
    return trim_space(F.left(t, F.length(t) - F.length(_after_bracket(t)) - 1))


def bracket_id_of_trimmed(t: Column) -> Column:
    return F.when(trimmed_has_bracket_id(t), filled(_bracket_id(t)))


def bracket_base_of_trimmed(t: Column) -> Column:
    return F.when(trimmed_has_bracket_id(t), _bracket_base(t)).otherwise(t)


def bracket_parts_of_trimmed(t: Column) -> Column:
    """``id`` and ``base`` of already-trimmed text that ends in ``[ID]``, empty ones as null; null for other text."""
    return F.when(trimmed_has_bracket_id(t), F.struct(filled(_bracket_id(t)).alias("id"), filled(_bracket_base(t)).alias("base")))


def bracket_id(label: Column) -> Column:
    """The trimmed ID inside a trailing ``[ID]`` of the trimmed label, else null."""
    return bracket_id_of_trimmed(trim_space(label))


def bracket_base(label: Column) -> Column:
    """The trimmed label without a trailing ``[ID]``."""
    return bracket_base_of_trimmed(trim_space(label))


def has_bracket_id(label: Column) -> Column:
    return trimmed_has_bracket_id(trim_space(label))


def snake_case(col: Column) -> Column:
    """Snake-case form of a raw header, as a column expression.

    Lower-cases; turns each of `` &().-/`` into ``_``; drops double quotes and
    apostrophes; puts ``_`` in front of a leading digit.  Nothing is trimmed or
    collapsed.
    """
    s = F.lower(col)
    s = F.regexp_replace(s, "[" + re.escape(SNAKE_TO_UNDERSCORE) + "]", "_")
    s = F.regexp_replace(s, "[" + re.escape(SNAKE_DROPPED) + "]", "")
    return F.when(s.rlike(r"^\p{Nd}"), F.concat(F.lit("_"), s)).otherwise(s)


def snake_case_name(name: str) -> str:
    """Python form of :func:`snake_case`, for renaming DataFrame columns."""
    if not name:
        raise ValueError("an empty column name cannot be snake-cased")
    s = name.lower()
    for ch in SNAKE_TO_UNDERSCORE:
        s = s.replace(ch, "_")
    for ch in SNAKE_DROPPED:
        s = s.replace(ch, "")
    if s and s[0].isdigit():
        s = "_" + s
    return s
