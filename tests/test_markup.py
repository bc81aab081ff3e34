"""Markup functions against direct implementations of their rules."""

import html.entities
import re

from hypothesis import given
from hypothesis import strategies as st

from conftest import one_column
from ledeworks.functions import markup as M


def ref_templates(s, depth=8):
    inner = re.compile(r"\{\{(?:(?!\{\{|\}\}).)*\}\}", re.S)
    for _ in range(depth):
        s2 = inner.sub("", s)
        if s2 == s:
            break
        s = s2
    return s


def ref_tables(s, depth=8):
    for _ in range(depth):
        lines = s.split("\n")
        ends = [i < len(lines) - 1 for i in range(len(lines))]
        keep = [True] * len(lines)
        start = None
        removed = False
        for i, line in enumerate(lines):
            t = line.lstrip(" ")
            if t.startswith("{|"):
                start = i
            elif t.startswith("|}") and start is not None:
                for j in range(start, i + 1):
                    keep[j] = False
                start = None
                removed = True
        if not removed:
            break
        out = []
        for i, line in enumerate(lines):
            if keep[i]:
                out.append(line + ("\n" if ends[i] else ""))
        s = "".join(out)
    return s


def ref_refs(s):
    s = re.sub(r"<!--.*?(?:-->|\Z)", "", s, flags=re.S)
    s = re.sub(r"<ref(?:\s[^>]*)?/>", "", s, flags=re.I)
    return re.sub(r"<(ref|math|gallery)(?:\s[^>]*)?(?<!/)>.*?</\1>", "", s, flags=re.I | re.S)


def ref_links(s, depth=8):
    inner = re.compile(r"\[\[((?:(?!\[\[|\]\]).)*)\]\]", re.S)

    def resolve(m):
        body = m.group(1)
        if re.match(r" *:?(?:file|image|category):", body, re.I):
            return ""
        return body.split("|", 1)[1] if "|" in body else body

    for _ in range(depth):
        s2 = inner.sub(resolve, s)
        if s2 == s:
            break
        s = s2
    return re.sub(r"\[(?:https?:)?//[^\s\[\]]*(?:[ \t]+([^\]\n]*))?\]", lambda m: m.group(1) or "", s)


def ref_footer(s, names=M.FOOTER_HEADINGS):
    lines = s.split("\n")
    pos = 0
    wanted = {n.lower() for n in names}
    for i, line in enumerate(lines):
        t = line.strip(" \t")
        if t.startswith("==") and t.endswith("==") and len(t) >= 4:
            name = t[2:-2]
            if not name.startswith("=") and not name.endswith("=") and name.strip(" ").lower() in wanted:
                return "\n".join(lines[:i]) if i > 0 else ""
        pos += len(line) + 1
    return s


def ref_entities(s):
    def one(m):
        body = m.group(1)
        if body.startswith("#"):
            n = int(body[2:], 16) if body[1:2] in ("x", "X") else int(body[1:])
            return chr(n) if n <= 0x10FFFF and not 0xD800 <= n <= 0xDFFF else m.group(0)
        cp = html.entities.name2codepoint.get(body)
        return chr(cp) if cp is not None else m.group(0)

    return re.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);", one, s)


def ref_format(s):
    s = re.sub(r"''+", "", s)
    s = re.sub(r"__[A-Z]+__", "", s)
    s = re.sub(r"<[A-Za-z][A-Za-z0-9]*(?:\s[^>]*)?/?>|</[A-Za-z][A-Za-z0-9]*\s*>", "", s)
    return re.sub(r"(?m)^ *(=+) *([^\n]*?) *(?<!=)\1 *$", r"\2", s)


markup_text = st.text(alphabet=list("{}|[]ab =\n:'<>/!-&;#x0123FileCtgoryrf_sm"), max_size=60)
brace_text = st.text(alphabet=list("{}|ab\n "), max_size=40)
line_text = st.text(alphabet=list("{}| ab\n"), max_size=50)


@given(st.lists(brace_text, min_size=1, max_size=8))
def test_template_strip_matches_rounds(spark, values):
    assert one_column(spark, values, M.strip_templates) == [ref_templates(v) for v in values]


def test_template_depth(spark):
    nine = "x" + "{{a" * 9 + "}}" * 9 + "y"
    eight = "x" + "{{a" * 8 + "}}" * 8 + "y"
    out = one_column(spark, [nine, eight, "{|a|}", "{{{{a}}"], M.strip_templates)
    assert out == ["x{{a}}y", "xy", "{|a|}", "{"]


@given(st.lists(line_text, min_size=1, max_size=8))
def test_table_strip_matches_lines(spark, values):
    assert one_column(spark, values, M.strip_tables) == [ref_tables(v) for v in values]


@given(st.lists(markup_text, min_size=1, max_size=8))
def test_ref_strip(spark, values):
    assert one_column(spark, values, M.strip_refs) == [ref_refs(v) for v in values]


def test_ref_strip_examples(spark):
    vals = ["a<ref name=\"x\"/>b", "a<REF>c</ref>b", "a<ref>open", "a<!--c-->b<!--open", "<math>x</math>y",
            "<references/>"]
    assert one_column(spark, vals, M.strip_refs) == ["ab", "ab", "a<ref>open", "ab", "y", "<references/>"]


@given(st.lists(markup_text, min_size=1, max_size=8))
def test_link_flatten(spark, values):
    assert one_column(spark, values, M.flatten_links) == [ref_links(v) for v in values]


def test_link_flatten_examples(spark):
    vals = ["[[File:a.png|thumb|A [[cat]] here]] x", "[[a|b|c]]", "[[Paris]]", "[https://x.org label] [http://y]",
            "[[ :Category:X]]", "[[#Sec]]"]
    assert one_column(spark, vals, M.flatten_links) == [" x", "b|c", "Paris", "label ", "", "#Sec"]


@given(st.lists(st.text(alphabet=list("= \tNotesReferncSalo\nx"), max_size=50), min_size=1, max_size=8))
def test_footer_cut(spark, values):
    assert one_column(spark, values, M.cut_footer) == [ref_footer(v) for v in values]


def test_footer_examples(spark):
    vals = ["\na\n== References ==\nb", "\na\n=== Notes ===\nb", "\na\n  ==see ALSO==  \nb", "== Notes ==\nx"]
    assert one_column(spark, vals, M.cut_footer) == ["\na", "\na\n=== Notes ===\nb", "\na", ""]


@given(st.lists(st.text(alphabet=list("&#;xX0129afnbspmpltAEligzq"), max_size=30), min_size=1, max_size=8))
def test_entity_decode(spark, values):
    assert one_column(spark, values, M.decode_entities) == [ref_entities(v) for v in values]


def test_entity_examples(spark):
    vals = ["a&nbsp;b", "&amp;amp;", "&#39;&#x27;", "&#39", "&bogus;", "&#99999999;", "&#x110000;", "&nbsp"]
    assert one_column(spark, vals, M.decode_entities) == [
        "a b", "&amp;", "''", "&#39", "&bogus;", "&#99999999;", "&#x110000;", "&nbsp"]


@given(st.lists(st.text(alphabet=list("'_ABa<>/=b \n1"), max_size=40), min_size=1, max_size=8))
def test_format_strip(spark, values):
    assert one_column(spark, values, M.strip_format) == [ref_format(v) for v in values]


def test_long_template_does_not_overflow(spark):
    big = "{{" + "x|" * 60000 + "}}" + "tail"
    assert one_column(spark, [big], M.clean_markup) == ["tail"]


def test_null_text_gives_empty_string(spark):
    from ledeworks.functions import text as T

    assert one_column(spark, [None], M.decode_entities) == [""]
    assert one_column(spark, [None], M.clean_markup) == [""]
    assert one_column(spark, [None], T.normalize) == [""]


def test_entities_at_the_edges_of_the_character_range(spark):
    kept = ["&#x200000;", "&#xFFFFFF;", "&#x110000;", "&#1114112;", "&#xD800;", "&#xDFFF;", "&#55296;", "&#57343;"]
    assert one_column(spark, kept, M.decode_entities) == kept
    known = {"&#1112064;": 0x10F800, "&#1114111;": 0x10FFFF, "&#x10FFFF;": 0x10FFFF, "&#55295;": 0xD7FF, "&#xE000;": 0xE000}
    assert one_column(spark, list(known), M.decode_entities) == [chr(c) for c in known.values()]


def test_long_runs_of_spaces_beside_heading_marks(spark):
    spaces = " " * 50_000
    texts = ["=" + spaces + "x", "== a" + spaces + "==", "== History ==\t"]
    assert one_column(spark, texts, M.strip_format) == [texts[0], "a", "History"]


def test_links_of_any_depth_are_resolved(spark):
    deep = "".join(f"[[t{i}|L{i} " for i in range(12)) + "]]" * 12
    assert one_column(spark, [deep], M.flatten_links) == ["".join(f"L{i} " for i in range(12))]


def test_encoded_markup_does_not_come_back(spark):
    texts = ["&lt;ref&gt;x&lt;/ref&gt; y", "&#91;&#91;a]] b", "&#61;&#61; H ==", "a &amp; b"]
    assert one_column(spark, texts, M.clean_markup) == ["y", "a b", "H", "a & b"]


def test_other_characters_do_not_change_the_cleaning(spark):
    texts = ["m[[1", "a {{b", "x ]] y", "a = b", "<ref>open", "== half", "a [[b]] c"]
    plain = one_column(spark, texts, M.clean_markup)
    assert one_column(spark, [t + " & co" for t in texts], M.clean_markup) == [t + " & co" for t in plain]
    assert one_column(spark, ["a &lt;ref&gt;x&lt;/ref&gt; b", "&#91;&#91;c&#93;&#93;"], M.clean_markup) == ["a  b", "c"]
