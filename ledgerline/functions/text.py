"""Comment clean-up as column expressions.

``normalize_text`` lower-cases a comment, folds it to ASCII, splits it on runs
of Unicode white space, replaces whole chat words and joins the words with
single spaces.  Everything is a native expression except part of the fold: Spark has no
Unicode NFKD normalisation.  Accented Latin letters fold natively through a
``translate`` table generated from the fold rule; an Arrow-batched pandas UDF
receives only the rows still holding a non-ASCII character (other rows are
passed as null, which costs almost nothing to transfer).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Chat words replaced as whole words, and their replacements.
CHAT_WORDS: dict[str, str] = {
    "x": "por",
    "q": "que",
    "xq": "porque",
    "atencioa": "atencion",
    "rralidad": "realidad",
}

#: Letters that NFKD does not decompose but that fold to ASCII by convention.
EXTRA_FOLDS: dict[str, str] = {
    "ß": "ss",
    "æ": "ae",
    "ø": "o",
    "œ": "oe",
    "¿": "?",
    "¡": "!",
}

#: Unicode white space as Python's ``str.split`` knows it: tab, LF, VT, FF, CR,
#: the separators U+001C-U+001F, space, NEL, no-break space, Ogham space, the
#: U+2000-U+200A spaces, line and paragraph separators, narrow no-break,
#: medium mathematical and ideographic space.  Java's ``\s`` misses several.
WHITESPACE_RUN = (
    "[\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)

NON_ASCII = "[^\\x00-\\x7F]"


def fold_string(text: str) -> str:
    """NFKD decomposition without combining marks, plus the extra folds; other characters stay."""
    decomposed = unicodedata.normalize("NFKD", text)
    out = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    for src, dst in EXTRA_FOLDS.items():
        out = out.replace(src, dst)
    return out


@pandas_udf(StringType())
def _fold_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else fold_string(t))


def _native_folds(first: int = 0x80, last: int = 0x24F) -> dict[str, str]:
    """Characters of the Latin blocks whose fold is one ASCII character, by the fold rule itself."""
    table = {}
    for code in range(first, last + 1):
        ch = chr(code)
        folded = fold_string(ch)
        if len(folded) == 1 and folded.isascii():
            table[ch] = folded
    return table


_NATIVE_FOLDS = _native_folds()
_FOLD_FROM = "".join(_NATIVE_FOLDS)
_FOLD_TO = "".join(_NATIVE_FOLDS.values())


def fold_to_ascii(col: Column) -> Column:
    """Fold text to ASCII.

    Accented Latin letters and the multi-letter extras are folded natively
    (``translate`` with a table built from the fold rule, then ``replace``);
    only rows that still hold a non-ASCII character (other scripts, emoji,
    ligatures, combining marks) reach Python, which folds their whole text.
    """
    native = _native_fold(col)
    needs = F.when(native.rlike(NON_ASCII), col)
    return F.coalesce(_fold_batch(needs), native)


def _native_fold(col: Column) -> Column:
    """The fold of the Latin characters that Spark can do itself; other characters stay."""
    native = F.translate(col, _FOLD_FROM, _FOLD_TO)
    for src, dst in EXTRA_FOLDS.items():
        if len(dst) > 1:
            native = F.replace(native, F.lit(src), F.lit(dst))
    return native


def lowercase_text(col: Column) -> Column:
    """Missing text becomes ''; any other value is cast to text and lower-cased."""
    return F.coalesce(F.lower(col.cast("string")), F.lit(""))


def split_words(col: Column) -> Column:
    """Split on runs of Unicode white space, leaving no empty words."""
    return F.filter(F.split(col, WHITESPACE_RUN), lambda w: w != F.lit(""))


def _map_literal(mapping: Mapping[str, object]) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def replace_words(words: Column, mapping: Mapping[str, str] = CHAT_WORDS) -> Column:
    """Replace whole words found in ``mapping`` in one pass; other words stay."""
    lookup = _map_literal(mapping)
    return F.transform(words, lambda w: F.coalesce(F.try_element_at(lookup, w), w))


def normalize_words(col: Column, mapping: Mapping[str, str] = CHAT_WORDS) -> Column:
    """The cleaned words of a comment, as an array."""
    return replace_words(split_words(fold_to_ascii(lowercase_text(col))), mapping)


def normalize_text(col: Column, mapping: Mapping[str, str] = CHAT_WORDS) -> Column:
    """Lower-case, fold to ASCII, split on white space, replace chat words, join with single spaces."""
    return F.array_join(normalize_words(col, mapping), " ")


# ---------------------------------------------------------------- full transliteration

def unidecode_text() -> Callable[[str], str]:
    """The ``unidecode`` package's function; an error where the package is not installed."""
    try:
        from unidecode import unidecode
    except ImportError as exc:
        raise ImportError("complete transliteration needs the package 'unidecode' on the driver and the executors") from exc
    return unidecode


def transliterate_text(col: Column, to_ascii: Callable[[str], str] | None = None,
                       mapping: Mapping[str, str] = CHAT_WORDS) -> Column:
    """Clean-up with complete transliteration: every script ends as ASCII words.

    ``to_ascii`` turns any text into ASCII; by default it is ``unidecode``.  Only
    texts that the native fold leaves non-ASCII are sent to it, in Arrow batches.
    """
    convert = to_ascii or unidecode_text()

    @pandas_udf(StringType())
    def batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else convert(t).lower())

    lowered = lowercase_text(col)
    native = F.lower(_native_fold(lowered))
    ascii_text = F.coalesce(batch(F.when(native.rlike(NON_ASCII), lowered)), native)
    return F.array_join(replace_words(split_words(ascii_text), mapping), " ")


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def canonical_text(col: Column) -> Column:
    """Blank-stripped and upper-cased, for matching spelling variants of codes and names."""
    return F.upper(strip_blanks(col))
