"""Text matching that ignores case and accents, evaluated inside the JVM.

The business rule for names, cities, statuses and search terms is: compare
both sides after canonical decomposition (NFD), removal of marks (Unicode
category M) and full case folding.  Spark has no Unicode normalisation
function, so the fold is expressed with built-ins: one ``translate`` whose
mapping table is derived at import time from Python's Unicode database.  Two
kinds of characters need more than that, and only values that hold one are put
through it: the few that fold to several characters (such as 'ß' or 'ŉ') are
replaced first, and Korean syllables are taken apart by their place in the
alphabet.  Everything stays in whole-stage codegen; no Python runs per row.
Search terms and other literals are folded in Python (``fold_text``).
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_text(s: str) -> str:
    """The fold of a Python string: NFD, drop marks, casefold."""
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(c for c in decomposed if unicodedata.category(c)[0] != "M").casefold()


# Korean syllables stand in the order of their leading consonant, vowel and final consonant.
_SYLLABLES = ("\uac00", "\ud7a3")
_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def _build_tables() -> tuple[str, str, list[tuple[str, str]]]:
    src, dst, dropped, multi = [], [], [], []
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.category(c) in ("Cs", "Cn", "Co") or _SYLLABLES[0] <= c <= _SYLLABLES[1]:
            continue
        t = fold_text(c)
        if t == c:
            continue
        if len(t) == 1:
            src.append(c)
            dst.append(t)
        elif not t:
            dropped.append(c)
        else:
            multi.append((c, t))
    # translate() deletes characters of `from` that have no partner in `to`
    return "".join(src + dropped), "".join(dst), multi


_FROM, _TO, _MULTI = _build_tables()
_MULTI_CLASS = "[" + "".join(ch for ch, _ in _MULTI) + "]"


def _letters(syllable: Column) -> Column:
    """The two or three letters of a Korean syllable; any other character as it is."""
    place = F.ascii(syllable) - ord(_SYLLABLES[0])
    tails = len(_TAILS) + 1
    letter = lambda letters, at: F.substr(F.lit(letters), at.cast("int") + 1, F.lit(1))
    tail = place % tails
    return F.when(
        syllable.between(*_SYLLABLES),
        F.concat(
            letter(_LEADS, F.floor(place / (len(_VOWELS) * tails))),
            letter(_VOWELS, F.floor(place / tails) % len(_VOWELS)),
            F.when(tail > 0, letter(_TAILS, tail - 1)).otherwise(""),
        ),
    ).otherwise(syllable)


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive key of a string column (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    expanded = c
    for ch, repl in _MULTI:
        expanded = F.replace(expanded, F.lit(ch), F.lit(repl))
    plain = F.when(c.rlike(_MULTI_CLASS), expanded).otherwise(c)
    spelled = F.when(c.rlike(f"[{'-'.join(_SYLLABLES)}]"), F.array_join(F.transform(F.split(plain, ""), _letters), ""))
    return F.translate(F.coalesce(spelled, plain), _FROM, _TO)


def folded_equals(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and accents; spaces count."""
    return fold(col) == F.lit(fold_text(value))


def folded_in(col: Column | str, values: list[str]) -> Column:
    """``col`` equals one of ``values`` ignoring case and accents."""
    return fold(col).isin([fold_text(v) for v in values])


def folded_contains(col: Column | str, text: str) -> Column:
    """``col`` contains ``text`` literally, ignoring case and accents."""
    return F.contains(fold(col), F.lit(fold_text(text)))


def folded_startswith(col: Column | str, prefix: str) -> Column:
    """``col`` starts with ``prefix`` literally, ignoring case and accents."""
    return F.startswith(fold(col), F.lit(fold_text(prefix)))


# Whole-word search rules: query words shorter than three characters and
# these English stopwords are ignored.
MIN_WORD_LENGTH = 3
STOPWORDS = frozenset(
    "a about an are as at be by com de en for from how i in is it la of on or "
    "that the this to was what when where who will with und www".split()
)

# A word is a maximal run of letters, digits and underscores.
_WORD_CHAR = r"\p{L}\p{N}_"


def words_of(col: Column | str) -> Column:
    """Folded words of a text, with repeats, without those that searches ignore; null for null."""
    words = F.regexp_extract_all(fold(col), F.lit(f"[{_WORD_CHAR}]+"), F.lit(0))
    ignored = sorted(w for w in STOPWORDS if len(w) >= MIN_WORD_LENGTH)
    return F.filter(words, lambda w: (F.char_length(w) >= MIN_WORD_LENGTH) & ~w.isin(ignored))


def query_words(query: str) -> list[str]:
    """Folded search words of a full-text query, in order, without repeats."""
    words = re.split(r"[^\w]+", fold_text(query))
    out: list[str] = []
    for w in words:
        if len(w) >= MIN_WORD_LENGTH and w not in STOPWORDS and w not in out:
            out.append(w)
    return out


def word_match(col: Column | str, query: str) -> Column:
    """True when any query word equals a whole word of ``col``.

    A query left with no words matches nothing.  The test is a single regular
    expression over the folded text with word-boundary look-arounds, so no
    word array is built per row.
    """
    words = query_words(query)
    if not words:
        return F.lit(False)
    alternatives = "|".join(re.escape(w) for w in words)
    pattern = f"(?<![{_WORD_CHAR}])(?:{alternatives})(?![{_WORD_CHAR}])"
    return F.coalesce(fold(col).rlike(pattern), F.lit(False))
