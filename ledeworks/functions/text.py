"""Column functions for page text: body lines, links, newlines, lengths,
normalization, tokens and token filters.

They are built-in Spark expressions (regular expressions, array higher-order
functions, ``java_method`` for Unicode decomposition), so they run in the JVM
next to the scan.  Only the lemma filter is an Arrow UDF: it follows the lemma
lookup, which already has the tokens in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledeworks.functions.markup import only_when

HEADING_MARKER = "\n=="
NUMBER_TOKEN = "<NUMBER>"

# A body line stays if it has an ASCII letter, one of . : * | and does not
# start with "File:".  Lines are split on \n only.
_KEPT_LINE = "(?md)^(?!File:)(?=[^\\n]*[A-Za-z])(?=[^\\n]*[.:*|])[^\\n]++"

# [[target]] made only of ASCII word characters and ASCII whitespace.
INTERNAL_LINK = "\\[\\[([A-Za-z0-9_ \\t\\n\\x0B\\f\\r]+)\\]\\]"

# Characters U+0000..U+0020, removed at either end (as Java's String.trim).
_EDGE_CHARS = "".join(chr(c) for c in range(0x21))
# Combining marks, modifier letters and modifier symbols.
_MARKS = "[\\p{M}\\p{Lm}\\p{Sk}]++"

# Runs of letters and digits; a sign and period may lead a number, and
# "." or "," groups that start with a digit may follow one.  Each optional part
# starts with its rarest character, so most tokens skip it at once.
TOKEN = (
    "(?:(?=[+\\-.])(?<![\\p{L}\\p{N}])[+-]?\\.?(?=[0-9]))?[\\p{L}\\p{N}]++"
    "(?:[.,](?<=[0-9][.,])[0-9][\\p{L}\\p{N}]*+)*+"
)
# Three or more code points, all Unicode letters.
WORD = "\\A\\p{L}{3,}\\z"
# A whole number: integer with optional exponent and long suffix, or a
# decimal with optional exponent and float suffix (ASCII digits only).
NUMBER = "\\A[+-]?(?:\\d+(?:e\\d+)?[lL]|(?:\\d+(?:\\.\\d*)?|\\.\\d+)(?:e\\d+)?[fF]?)\\z"

# Replacements after accents are removed, in this order; the symbols are not ASCII.
_POSSESSIVE = ("'s", "")
_SYMBOLS = (("ß", "ss"), ("㎝", "cm"), ("ø", "o"), ("₣", "f"), ("₳", "a"), ("‒", "-"))


def filter_body_lines(col: Column) -> Column:
    """Keep the lines that look like prose: an ASCII letter, one of
    ``. : * |``, and no ``File:`` at the start; rejoin them with ``\\n``.
    Null text gives ''."""
    return F.array_join(F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(_KEPT_LINE), 0), "\n")


def replace_newlines(col: Column, replacement: str) -> Column:
    """Replace each ``\\n`` by ``replacement`` taken literally."""
    return F.replace(col, F.lit("\n"), F.lit(replacement))


def internal_links(col: Column) -> Column:
    """Distinct ``[[target]]`` targets of ASCII word characters and
    whitespace, untrimmed, sorted by code point."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(col, F.lit(INTERNAL_LINK), 1)))


def has_heading_marker(col: Column) -> Column:
    return F.instr(col, HEADING_MARKER) > 0


def lead_of(col: Column) -> Column:
    """Text before the first newline that is followed by ``==``."""
    p = F.instr(col, HEADING_MARKER)
    return F.substring(col, F.lit(1), p - 1)


def rest_of(col: Column) -> Column:
    """Text from the first ``\\n==`` on, starting with that newline."""
    return F.substr(col, F.instr(col, HEADING_MARKER))


def sentence_count(col: Column) -> Column:
    """Pieces of a split on ``.`` with trailing empty pieces dropped; an empty
    string counts as one sentence."""
    stripped = F.regexp_replace(col, "\\.+\\z", "")
    dots = F.length(stripped) - F.length(F.replace(stripped, F.lit("."), F.lit("")))
    return (
        F.when(col == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(dots + 1)
        .cast("int")
    )


def _replace_each(col: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    for old, new in pairs:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def normalize(col: Column) -> Column:
    """Trim, lower-case, decompose (NFD), delete marks and modifiers, delete
    every ``'s``, then map a few symbols to ASCII.  Null gives ''."""
    trimmed = F.lower(F.btrim(F.coalesce(col, F.lit("")), F.lit(_EDGE_CHARS)))
    # Decomposition only changes text beyond ASCII; in ASCII the only
    # modifier symbols are ^ and `.
    decomposed = lambda x: F.regexp_replace(
        F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), x, F.lit(False)), _MARKS, "")
    return only_when(
        trimmed,
        lambda x: ~x.rlike("\\A[\\x00-\\x7F]*+\\z"),
        lambda x: _replace_each(decomposed(x), [_POSSESSIVE, *_SYMBOLS]),
        lambda x: _replace_each(x, [("^", ""), ("`", ""), _POSSESSIVE]),
    )


def tokenize(col: Column) -> Column:
    """Ordered tokens of normalized text (see ``TOKEN``)."""
    return F.regexp_extract_all(col, F.lit(TOKEN), 0)


def is_word(col: Column) -> Column:
    return col.rlike(WORD)


def is_number(col: Column) -> Column:
    return col.rlike(NUMBER)


def drop_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Remove every element that is a stop word, keeping order and repeats."""
    stops = sorted(set(stop_words))
    return F.filter(tokens, lambda t: ~t.isin(stops))


def keep_words(tokens: Column) -> Column:
    return F.filter(tokens, is_word)


def mask_numbers(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.when(is_number(t), F.lit(NUMBER_TOKEN)).otherwise(t))


def without_nulls(lists: pa.ListArray, values: pa.Array, codes: pa.Array) -> pa.ListArray:
    """Lists of ``values[code]`` for each of ``codes``, one for each of
    ``lists.values``, without those that are null."""
    kept = values.is_valid().take(codes).fill_null(False)
    before = np.zeros(len(kept) + 1, np.int32)
    np.cumsum(kept.to_numpy(zero_copy_only=False), out=before[1:])
    offsets = pa.array(before[lists.offsets.to_numpy()])
    return pa.ListArray.from_arrays(offsets, values.take(codes.filter(kept)), mask=lists.is_null())


def filter_lemmas(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Keep letter-only lemmas of three or more code points that are not stop
    words, turn whole numbers into ``<NUMBER>``, drop everything else."""
    stops, number = frozenset(stop_words), re.compile(NUMBER.replace("\\z", "\\Z"), re.ASCII)

    def rated(lemma: str | None) -> str | None:
        if lemma is None:
            return None
        if len(lemma) >= 3 and lemma.isalpha() and lemma not in stops:
            return lemma
        return NUMBER_TOKEN if number.match(lemma) else None

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def filter_arrays(lemmas: pa.Array) -> pa.Array:
        coded = lemmas.values.dictionary_encode()
        found = pa.array([rated(t) for t in coded.dictionary.to_pylist()], coded.dictionary.type)
        return without_nulls(lemmas, found, coded.indices)

    return filter_arrays(tokens)


def join_tokens(tokens: Column) -> Column:
    return F.concat_ws(" ", tokens)
