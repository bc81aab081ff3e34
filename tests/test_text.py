"""Text and token functions against direct implementations of their rules."""

import re
import unicodedata

import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import one_column
from ledeworks.functions import text as T

_ALPHABET = (
    list("abcXYZ09 .,'-+\n\t^`") + list("éÉñÑüÜøØßẞŁłąĄçÇ") + list("αβΣσςΑ") + list("абвЖЁ")
    + ["́", "̈", "ʰ", "˘", "한", "中", "文", "㎝", "₣", "₳", "‒", "–", "’", "ﬁ"]
)


def ref_normalize(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    s = unicodedata.normalize("NFD", s[i:j].lower())
    s = "".join(c for c in s if not (unicodedata.category(c).startswith("M") or unicodedata.category(c) in ("Lm", "Sk")))
    s = s.replace("'s", "").replace("ß", "ss").replace("㎝", "cm")
    return s.translate(str.maketrans("ø₣₳‒", "ofa-"))


@given(st.lists(st.text(alphabet=_ALPHABET, max_size=30), min_size=1, max_size=10))
def test_normalize(spark, values):
    assert one_column(spark, values, T.normalize) == [ref_normalize(v) for v in values]


def test_normalize_examples(spark):
    vals = ["  Café MÜLLER\n", "Straße Søren", "The cat's toy", "O'Sullivan", "cat’s", "5㎝ ₣3 ₳4",
            "1‒2 1–2", "x^2 `q` ", "Łódź ﬁ", "中文"]
    out = ["cafe muller", "strasse soren", "the cat toy", "oullivan", "cat’s", "5cm f3 a4", "1-2 1–2",
           "x2 q", "łodz ﬁ", "中文"]
    assert one_column(spark, vals, T.normalize) == out
    assert [len(x) for x in one_column(spark, ["한"], T.normalize)] == [3]


@given(st.lists(st.text(alphabet=list("ab1209.,+-é٣ \n") , max_size=30), min_size=1, max_size=10))
def test_tokenize(spark, values):
    got = one_column(spark, values, T.tokenize)
    assert got == [regex.findall(T.TOKEN.replace("\\p{L}", "\\p{L}"), v) for v in values]


def test_tokenize_examples(spark):
    assert one_column(spark, ["well-known -3 1,000 1990s"], T.tokenize) == [["well", "known", "-3", "1,000", "1990s"]]


def test_number_and_word_rules(spark):
    masked = ["7", "-3", "+4", "3.14", ".5", "5.", "1e5", "1.5e3", "10l", "5f"]
    kept = ["1.5l", "1,000", "1e-5", "1990s", "3rd", "1/2", "٣"]
    df = spark.createDataFrame([(masked + kept,)], "t array<string>")
    out = df.select(T.mask_numbers(F.col("t"))).first()[0]
    assert out == ["<NUMBER>"] * len(masked) + kept
    words = spark.createDataFrame([(["cat", "also", "łodz", "km", "abc123", "1990s", "the"],)], "t array<string>")
    assert words.select(T.keep_words(F.col("t"))).first()[0] == ["cat", "also", "łodz", "the"]
    assert words.select(T.filter_lemmas(F.col("t"), ["the"])).first()[0] == ["cat", "also", "łodz"]


def ref_lines(s):
    keep = [l for l in s.split("\n") if re.search("[A-Za-z]", l) and re.search(r"[.:*|]", l) and not l.startswith("File:")]
    return "\n".join(keep)


@given(st.lists(st.text(alphabet=list("ab .:*|!\r\nFile:Пр"), max_size=40), min_size=1, max_size=10))
def test_body_lines(spark, values):
    assert one_column(spark, values, T.filter_body_lines) == [ref_lines(v) for v in values]


def test_body_line_examples(spark):
    text = "Plain sentence.\nSt. Louis\na|b\n* item\nfile:x.png\n\nHistory\nWow!\n1999.\nFile:x.png\nПривет."
    assert one_column(spark, [text], T.filter_body_lines) == ["Plain sentence.\nSt. Louis\na|b\n* item\nfile:x.png"]


def test_newline_replacement_is_literal(spark):
    assert one_column(spark, ["a\nb", "a\r\nb"], lambda c: T.replace_newlines(c, "$")) == ["a$b", "a\r$b"]
    assert one_column(spark, ["a\nb"], lambda c: T.replace_newlines(c, "\\1")) == ["a\\1b"]


def test_internal_links(spark):
    text = "[[Paris]] [[Paris]] [[paris]] [[New York]] [[a_1]] [[ pad ]] [[A|b]] [[Café]] [[St. Louis]] [[Category:X]]"
    assert one_column(spark, [text], T.internal_links) == [[" pad ", "New York", "Paris", "a_1", "paris"]]


def test_sentence_counts(spark):
    vals = ["", "a", "a.", "a.b.", "a..b", ".a", "...", "a.\n", "3.14 is pi."]
    assert one_column(spark, vals, T.sentence_count) == [1, 1, 1, 2, 3, 2, 0, 2, 2]
    assert one_column(spark, ["a😀"], F.length) == [2]


def test_lead_and_rest(spark):
    vals = ["a\n=== B ===\nc", "x\n== A ==\nb\n== C ==\nd"]
    assert one_column(spark, vals, T.lead_of) == ["a", "x"]
    assert one_column(spark, vals, T.rest_of) == ["\n=== B ===\nc", "\n== A ==\nb\n== C ==\nd"]
