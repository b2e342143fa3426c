"""Text expressions that follow Unicode, where ``trim`` and ``initcap`` only know the ASCII space."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def column_named(name: str) -> Column:
    """The column with exactly this name, which may hold dots or backticks when it comes from a file's header."""
    return col("`" + name.replace("`", "``") + "`")


def has_char_at(text: Column, place: int, characters: str) -> Column:
    """Whether a text that is long enough has one of ``characters`` at ``place``, counted from 1 or back from -1."""
    return lit(characters).contains(substring(text, place, 1))


def trim_key(value: Column) -> Column:
    """The value as text without outer white space. Null stays null and a blank becomes empty."""
    text = value.cast("string")
    # Trimming a set of characters is slow, and most keys begin and end with a visible ASCII one.
    unpadded = text.between("!", "~") & has_char_at(
        text, -1, string.digits + string.ascii_letters
    )
    return when(unpadded, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_padded(text: Column) -> Column:
    """Whether the text begins or ends with white space."""
    return trim_key(text) != text


def normalize_token(value: Column) -> Column:
    """Trimmed and lower-cased text, for comparing flags and statuses however they were typed."""
    return lower(trim_key(value))


def spelling_key(text: Column) -> Column:
    """What the spellings of one label share: case and the amount of white space are ignored."""
    return regexp_replace(normalize_token(text), r"\p{IsWhite_Space}+", " ")


def name_key(name: Column) -> Column:
    """A company name reduced to its lower-cased letters and digits. Accents stay."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


def title_case(value: Column) -> Column:
    """Capitalise every run of cased letters: ``o'neil-WEST 4x4`` becomes ``O'Neil-West 4X4``.

    ``initcap`` starts a word only after a space, so each run gets a space in front while it is applied.
    """
    spaced = regexp_replace(value.cast("string"), f"({_CASED_LETTER}+)", " $1")
    return regexp_replace(initcap(spaced), f" (?={_CASED_LETTER})", "")
