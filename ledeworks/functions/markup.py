"""Column functions that turn wikitext into plain text.

Every function maps a string Column to a string Column and runs inside the
JVM (regular expressions, ``translate``, ``aggregate``), so a whole cleaning
chain stays in one narrow stage with no Python on the hot path.

Nested constructs (templates, tables, links) are removed innermost first in a
bounded number of rounds.  Paired delimiters such as ``{{`` and ``}}`` are
first swapped for single noncharacter sentinels, so a round is a possessive
character class (``S[^SE]*+E``) instead of a repeated alternation, which would
recurse once per character and overflow the stack on long templates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode noncharacters: never valid in interchange text, so safe as sentinels.
_OPEN = "\ufdd0"
_CLOSE = "\ufdd1"
_MARK_START = "\ufdd2"
_MARK_END = "\ufdd3"
# What markup is made of, and what stands for it while entities are decoded.
_SIGNS, _HIDDEN = "[]{}<", "\ufdd6\ufdd7\ufdd8\ufdd9\ufdda"

# Level-2 section names that start the footer of an article.
FOOTER_HEADINGS = ("See also", "References", "Notes", "Further reading", "External links")

DEFAULT_DEPTH = 8


def _lit(s: str) -> Column:
    return F.lit(s)


def _rounds(col: Column, depth: int, guard: str, one_round) -> Column:
    """Apply ``one_round`` up to ``depth`` times; a round is skipped once
    ``guard`` no longer occurs, which leaves the same result."""
    return F.aggregate(
        F.array(*[F.lit(i) for i in range(depth)]),
        col,
        lambda acc, _i: F.when(F.instr(acc, guard) > 0, one_round(acc)).otherwise(acc),
    )


def only_when(col: Column, test, fn, otherwise=None) -> Column:
    """``fn(col)`` where ``test(col)`` holds, else ``otherwise(col)`` (or
    ``col``), with ``col`` evaluated once (a lambda variable, unlike a plain
    ``when`` that would repeat the whole upstream expression)."""
    other = otherwise or (lambda x: x)
    return F.aggregate(
        F.array(F.lit(0)), col, lambda acc, _i: F.when(test(acc), fn(acc)).otherwise(other(acc))
    )


def _pair_sentinels(col: Column, open_char: str, close_char: str) -> Column:
    """Replace the doubled delimiter that opens an innermost construct by
    ``_OPEN`` and every doubled closing delimiter by ``_CLOSE``.

    In a run of k opening characters the innermost construct starts at the
    third-last one (k >= 3) or at the first (k = 2); this is where a leftmost
    regular-expression match of "open, no open/close pair, close" starts."""
    o = "\\" + open_char
    c = "\\" + close_char
    col = F.regexp_replace(col, f"({o}*?){o}{o}({o}?)(?!{o})", f"$1{_OPEN}$2")
    return F.replace(col, _lit(close_char * 2), _lit(_CLOSE))


def _restore_sentinels(col: Column, open_char: str, close_char: str) -> Column:
    col = F.replace(col, _lit(_OPEN), _lit(open_char * 2))
    return F.replace(col, _lit(_CLOSE), _lit(close_char * 2))


def strip_templates(col: Column, depth: int = DEFAULT_DEPTH) -> Column:
    """Delete ``{{...}}`` templates innermost first, at most ``depth`` levels.

    One round deletes every ``{{`` + text without ``{{`` or ``}}`` + ``}}``.
    Table markup ``{| ... |}`` is untouched."""

    def one_round(x: Column) -> Column:
        x = _pair_sentinels(x, "{", "}")
        x = F.regexp_replace(x, f"{_OPEN}[^{_OPEN}{_CLOSE}]*+{_CLOSE}", "")
        return _restore_sentinels(x, "{", "}")

    return _rounds(col, depth, "{{", one_round)


def strip_tables(col: Column, depth: int = DEFAULT_DEPTH) -> Column:
    """Delete wiki tables innermost first, at most ``depth`` levels.

    A start line begins with ``{|`` after spaces, an end line with ``|}``.
    An innermost table runs from a start line to the next end line with no
    start line between; its lines are removed with their newlines."""

    def one_round(x: Column) -> Column:
        x = F.regexp_replace(x, "(?md)^(?= *\\{\\|)", _MARK_START)
        x = F.regexp_replace(x, "(?md)^(?= *\\|\\})", _MARK_END)
        x = F.regexp_replace(
            x, f"{_MARK_START}[^{_MARK_START}{_MARK_END}]*+{_MARK_END}[^\\n]*+(?:\\n|\\z)", ""
        )
        return F.translate(x, _MARK_START + _MARK_END, "")

    return _rounds(col, depth, "{|", one_round)


# Comments: shortest match; an unclosed comment runs to the end of the text.
_COMMENT = "(?s)<!--.*?(?:-->|\\z)"
# Self-closing ref tags such as <ref name="a" />.
_REF_SELF_CLOSING = "(?i)<ref(?:\\s[^>]*)?/>"
# ref, math and gallery elements through the nearest closing tag.
_ELEMENTS = (
    "(?is)<(ref|math|gallery)(?:\\s[^>]*+)?(?<!/)>.*?</\\1>"
)


def strip_refs(col: Column) -> Column:
    """Delete comments and ``ref``, ``math`` and ``gallery`` elements with
    their content.  An opening tag without a closing tag stays."""
    col = F.regexp_replace(col, _COMMENT, "")
    col = F.regexp_replace(col, _REF_SELF_CLOSING, "")
    return F.regexp_replace(col, _ELEMENTS, "")


_MEDIA_LINK = f"{_OPEN} *+:?(?i:file|image|category):[^{_OPEN}{_CLOSE}]*+{_CLOSE}"
# [[target|label]] keeps the label (text after the first |), [[target]] the target.
_WIKI_LINK = f"{_OPEN}(?:[^{_OPEN}{_CLOSE}|]*+\\|)?([^{_OPEN}{_CLOSE}]*+){_CLOSE}"
# [url label] keeps the label; [url] vanishes.
_EXTERNAL_LINK = "\\[(?:https?:)?//[^\\s\\[\\]]*+(?:[ \\t]++([^\\]\\n]*+))?\\]"


def flatten_links(col: Column, depth: int = DEFAULT_DEPTH) -> Column:
    """Replace wiki links by their visible text, innermost first.

    ``[[target|label]]`` gives ``label``, ``[[target]]`` gives ``target``;
    file, image and category links are deleted whole (their captions are
    already flat because inner links go first).  ``[url label]`` gives
    ``label`` and a bare ``[url]`` is deleted."""

    def one_round(x: Column) -> Column:
        x = _pair_sentinels(x, "[", "]")
        x = F.regexp_replace(x, _MEDIA_LINK, "")
        x = F.regexp_replace(x, _WIKI_LINK, "$1")
        return _restore_sentinels(x, "[", "]")

    col = _rounds(col, depth, "[[", one_round)
    # Deeper links: each round resolves at least one pair, if any is left.
    pair = "(?s)\\[\\[.*\\]\\]"
    left = lambda x: F.size(F.split(x, "\\[\\[")) - 1
    col = only_when(col, lambda x: x.rlike(pair), lambda x: F.aggregate(
        F.sequence(F.lit(1), F.greatest(left(x), F.lit(1))), x,
        lambda acc, _i: F.when(acc.rlike(pair), one_round(acc)).otherwise(acc)))
    return F.regexp_replace(col, _EXTERNAL_LINK, "$1")


# Emphasis quote runs, magic words and tags, deleted in one pass.
_FORMAT_MARKUP = (
    "''+|__[A-Z]+__|<[A-Za-z][A-Za-z0-9]*+(?:\\s[^>]*+)?/?>|</[A-Za-z][A-Za-z0-9]*+\\s*+>"
)
# The label ends with a non-space, so long runs of spaces are read once.
_HEADING = "(?md)^ *+(=++) *+(?:([^\\n]*?[^\\n ]) *+)??(?<!=)\\1[ \\t]*+$"


def strip_format(col: Column) -> Column:
    """Strip emphasis quotes, magic words, tags and heading markers, keeping
    the text they wrap.  A lone apostrophe stays."""
    col = F.regexp_replace(col, _FORMAT_MARKUP, "")
    return F.regexp_replace(col, _HEADING, "$2")


# Numeric entities of no character: above U+10FFFF, which the decoder would
# reject, and surrogates.  They are kept as written by hiding their ampersand
# during decoding.
_NUMERIC_OUT_OF_RANGE = (
    "&(?=#(?:0*+(?:[1-9][0-9]{7,}|[2-9][0-9]{6}|1[2-9][0-9]{5}|11[2-9][0-9]{4}"
    "|111[5-9][0-9]{3}|1114[2-9][0-9]{2}|11141[2-9][0-9]|111411[2-9]"
    "|5529[6-9]|55[3-9][0-9]{2}|56[0-9]{3}|57[0-2][0-9]{2}|573[0-3][0-9]|5734[0-3]);"
    "|[xX]0*+(?:[1-9a-fA-F][0-9a-fA-F]{6,}|[2-9a-fA-F][0-9a-fA-F]{5}|1[1-9a-fA-F][0-9a-fA-F]{4}"
    "|[dD][89a-fA-F][0-9a-fA-F]{2});))"
)
_AMP_SENTINEL = "\ufdd4"


def decode_entities(col: Column) -> Column:
    """Decode HTML 4 named entities and decimal or hexadecimal numeric
    entities in one pass.  Unknown names, a missing ``;`` and out-of-range
    numbers stay as written; ``&amp;amp;`` gives ``&amp;``; null gives ''.
    The input is used once, so a long cleaning chain before it is evaluated
    once."""
    def decode(x: Column) -> Column:
        hidden = F.regexp_replace(x, _NUMERIC_OUT_OF_RANGE, _AMP_SENTINEL)
        decoded = F.java_method(
            F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), hidden
        )
        return F.replace(decoded, _lit(_AMP_SENTINEL), _lit("&"))

    return only_when(F.coalesce(col, F.lit("")), lambda x: F.instr(x, "&") > 0, decode)


def footer_pattern(headings=FOOTER_HEADINGS) -> str:
    """From the newline before the first footer heading line to the end."""
    names = "|".join(h.replace(" ", "\\ ") for h in headings)
    return f"(?mdi)(?:\\A|\\n)[ \\t]*==[ ]*+(?:{names})[ ]*+==[ \\t]*$[\\s\\S]*+"


def cut_footer(col: Column, headings=FOOTER_HEADINGS) -> Column:
    """Cut a text before its first footer heading line: a line that is
    ``==name==`` (exactly two ``=`` each side, spaces allowed) for a name in
    ``headings``, ignoring case.  The newline before the heading goes too."""
    return F.regexp_replace(col, footer_pattern(headings), "")


def collapse_blank_lines(col: Column) -> Column:
    """Trim trailing spaces of lines, collapse runs of blank lines and trim
    the text."""
    col = F.regexp_replace(col, "[ \\t]++(?=\\n|\\z)", "")
    col = F.regexp_replace(col, "\\n{3,}", "\n\n")
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def _drop_decoded_markup(col: Column) -> Column:
    """Delete markup that only appeared when entities were decoded.  A decoded
    pair of brackets also takes the older pair that closes or opens it."""
    col = F.regexp_replace(col, "(?is)<ref\\b[^>]*+(?:(?<=/)>|>(?:.*?</ref\\s*+>)?)|</ref\\s*+>", "")
    for k in (0, 2):
        (o, c), (old_o, old_c) = ("\\" + x for x in _SIGNS[k : k + 2]), _HIDDEN[k : k + 2]
        inner = f"([^{o}{c}{old_o}{old_c}]*+)"
        col = F.regexp_replace(col, f"{o}{o}++{inner}(?:{c}{c}++|{old_c}{old_c}++)", "$1")
        col = F.regexp_replace(col, f"{old_o}{old_o}++{inner}{c}{c}++", "$1")
        col = F.regexp_replace(col, f"{o}{o}++|{c}{c}++", "")
    return F.regexp_replace(col, _HEADING, "$2")


def clean_markup(col: Column, depth: int = DEFAULT_DEPTH) -> Column:
    """Wikitext to plain text: refs and comments, templates, tables, links,
    formatting, then entities; blank lines collapsed and the text trimmed."""
    col = strip_refs(col)
    col = strip_templates(col, depth)
    col = strip_tables(col, depth)
    col = flatten_links(col, depth)
    col = strip_format(col)
    # Signs that were there before stay as they are, whatever else is decoded.
    decoded = lambda x: F.translate(_drop_decoded_markup(decode_entities(F.translate(x, _SIGNS, _HIDDEN))), _HIDDEN, _SIGNS)
    col = only_when(F.coalesce(col, F.lit("")), lambda x: F.instr(x, "&") > 0, decoded)
    return collapse_blank_lines(col)
