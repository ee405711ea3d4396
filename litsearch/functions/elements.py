"""Repairing and reading delivered XML text, a text at a time, inside Arrow functions.

Elements are cut out by the same rules as in ``functions.xml``, and each is parsed once for all its
values. A value is the text inside the first element of that name in document order, markup removed,
or None without such an element.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The functions below travel to the executors whole, which thus need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entities XML defines without a DTD, and numeric character references.
BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
# Sections in which text can look like a tag.
OPAQUE = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"
# What '<' and '>' are in such sections while elements are cut; repaired text never holds these.
HIDDEN = "\u0002\u0003"
# Characters XML 1.0 does not allow anywhere in a document (TAB, LF and CR are allowed).
FORBIDDEN_CONTROLS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# How many texts are Python objects at a time.
TEXTS_AT_ONCE = 32

AUTHOR_PARTS = ["first_name", "last_name", "person_id", "affiliation"]
#: Values of an article record and the elements that hold them.
ARTICLE_ELEMENTS = {
    "article_id": "article_id", "url": "url", "doi": "doi_number", "title": "title", "subtitle": "subtitle",
    "page_from": "page_from", "page_to": "page_to", "pages": "pages", "abstract": "abstract",
}
_VALUES = pa.list_(pa.list_(pa.string()))
_AUTHORS = pa.list_(pa.struct([(part, pa.string()) for part in AUTHOR_PARTS]))
_RECORD = pa.struct([
    ("valid", pa.bool_()), *[(name, pa.string()) for name in ARTICLE_ELEMENTS], ("article_type", pa.string()),
    ("keywords", pa.list_(pa.string())), ("authors", _AUTHORS), ("has_fulltext", pa.bool_()), ("body", pa.string())])
_RECORD_TYPE = ("struct<valid:boolean," + "".join(f"{name}:string," for name in ARTICLE_ELEMENTS)
                + "article_type:string,keywords:array<string>,authors:array<struct<"
                + ",".join(f"{part}:string" for part in AUTHOR_PARTS) + ">>,has_fulltext:boolean,body:string>")

_CONTROLS = re.compile(FORBIDDEN_CONTROLS)
# The sections once more, without a step for each character.
_CDATA = r"(?s)<!\[CDATA\[[^\]]*+(?:\](?!\]>)[^\]]*+)*+\]\]>"
_BARE_AMPERSAND = re.compile(BARE_AMPERSAND)
_OPAQUE = re.compile(_CDATA + r"|<!--.*?-->|<\?.*?\?>")
_PURE_BODY = re.compile(r"(?s)<ft_body(?:\s[^>]*)?>\s*<!\[CDATA\[(.*)\]\]>\s*</ft_body\s*>", re.ASCII)


def _escaped(text: str) -> str:
    """Stray ampersands escaped. Sections are found by plain search, which is faster than a regex over all text."""
    parts, done = [], 0
    while (start := text.find("<![CDATA[", done)) >= 0 and (end := text.find("]]>", start)) >= 0:
        parts += [_BARE_AMPERSAND.sub("&amp;", text[done:start]), text[start:end + 3]]
        done = end + 3
    return "".join([*parts, _BARE_AMPERSAND.sub("&amp;", text[done:])])


def _repaired(text: str) -> str:
    return _escaped(_CONTROLS.sub("", text.replace("\ufffd", "").replace("\r\n", "\n").replace("\r", "\n")))


def element_pattern(tag: str) -> str:
    """Regex for one ``tag`` element: an empty-element tag, or start tag to first end tag.
    Quoted attribute values may hold '>'."""
    attributes = r"""\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
    return rf"(?s)<{tag}(?:{attributes}|/)?>(?:(?<=/>)|.*?</{tag}\s*>)"


def _element(tag: str) -> str:
    """``element_pattern`` without a step for each character between the tags."""
    start = element_pattern(tag).partition(".*?")[0]
    return rf"{start}[^<]*+(?:<(?!/{tag}\s*>)[^<]*+)*+</{tag}\s*>)"


def _with_opaque_hidden(text: str) -> str:
    def hide(found: re.Match) -> str:
        return found[0].replace("<", HIDDEN[0]).replace(">", HIDDEN[1])

    return _OPAQUE.sub(hide, text) if "<!" in text or "<?" in text else text


def _slices(text: str, tag: str) -> list[str]:
    return [text[m.start():m.end()] for m in re.finditer(_element(tag), _with_opaque_hidden(text), re.ASCII)]


def _parsed(xml: str) -> ET.Element | None:
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def _text(element: ET.Element | None) -> str | None:
    if element is None:
        return None
    return "".join(element.itertext()) if len(element) else element.text or ""


def _value(element: ET.Element, path: str) -> str | None:
    """Text of the first element of the last name in ``path`` inside the first one of the name before."""
    outer, _, inner = path.rpartition("/")
    box = next(element.iter(outer), None) if outer else element
    return None if box is None else _text(next(box.iter(inner), None))


def _values(text: str, tag: str, paths: list[str]) -> list[list[str | None]]:
    return [[_value(e, path) for path in paths] for e in map(_parsed, _slices(text, tag)) if e is not None]


def _without_body(record: str) -> tuple[str, str | None]:
    """The record as the parser shall read it, and the text of its first ft_body.

    A body that is one CDATA section is taken as it stands and cut out, so it is never parsed.
    """
    found = re.search(_element("ft_body"), _with_opaque_hidden(record), re.ASCII)
    if found is None:
        return record, None
    body = record[found.start():found.end()]
    pure = _PURE_BODY.fullmatch(body)
    if pure and "]]>" not in pure[1]:
        return f"{record[:found.start()]}<ft_body/>{record[found.end():]}", pure[1]
    return record, _text(_parsed(body))


def _article(record: str) -> dict:
    markup, body = _without_body(record)
    root = _parsed(markup)
    if root is None:
        return {"valid": False}
    first: dict[str, ET.Element] = {}
    keywords, authors, article_type = [], [], None
    for element in root.iter():
        first.setdefault(element.tag, element)
        if element.tag == "kw":
            keywords.append(_text(element))
        elif element.tag == "au":
            authors.append({part: _value(element, part) for part in AUTHOR_PARTS})
        elif element.tag == "article_type":
            article_type = element.get("art_type") or None
    return {"valid": True, **{name: _text(first.get(tag)) for name, tag in ARTICLE_ELEMENTS.items()},
            "article_type": article_type, "keywords": keywords, "authors": authors,
            "has_fulltext": "fulltext" in first, "body": body and body.strip()}


def _mapped(texts: pa.Array, read: Callable[[str], object], kind: pa.DataType) -> pa.Array:
    """What ``read`` makes of each text. Only a few texts at a time are Python objects, which take
    several times the memory of Arrow's."""
    parts = [pa.array([], kind)]
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts.slice(first, TEXTS_AT_ONCE).to_pylist()
        parts.append(pa.array([None if text is None else read(text) for text in some], kind))
    return pa.concat_arrays(parts)


def escaped(text: Column) -> Column:
    """``text`` with stray ampersands escaped (see ``functions.xml.escape_bare_ampersands``)."""
    @F.arrow_udf("string")
    def escape(texts: pa.Array) -> pa.Array:
        return _mapped(texts, _escaped, pa.string())

    return escape(text)


def repaired(text: Column) -> Column:
    """Valid UTF-8 ``text`` made parseable (see ``functions.xml.repaired_text``)."""
    @F.arrow_udf("string")
    def repair(texts: pa.Array) -> pa.Array:
        return _mapped(texts, _repaired, pa.string())

    return repair(text)


def slices(text: Column, tag: str) -> Column:
    """Array of every ``tag`` element's markup in ``text``, as ``functions.xml.element_slices`` cuts it."""
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return _mapped(texts, lambda t: _slices(t, tag), pa.list_(pa.string()))

    return cut(text)


def values(text: Column, tag: str, paths: list[str]) -> Column:
    """For every well-formed ``tag`` element in ``text``, an array with its value for each of ``paths``:
    an element name, or ``outer/inner`` for the first ``inner`` within the first ``outer``."""
    @F.arrow_udf("array<array<string>>")
    def find(texts: pa.Array) -> pa.Array:
        return _mapped(texts, lambda t: _values(t, tag, paths), _VALUES)

    return find(text)


def parts(text: Column, headers: dict[str, list[str]], record: str) -> Column:
    """What a file holds: for each name in ``headers`` a field with its ``values`` for the paths given
    there, and in ``records`` the ``slices`` of ``record``.

    The text thus goes to Python once. Declared as not deterministic, so that Spark does not repeat this
    for each column that reads a field.
    """
    kind = pa.struct([*[(tag, _VALUES) for tag in headers], ("records", pa.list_(pa.string()))])

    def read(t: str) -> dict:
        return {**{tag: _values(t, tag, paths) for tag, paths in headers.items()}, "records": _slices(t, record)}

    @F.arrow_udf("struct<" + "".join(f"{tag}:array<array<string>>," for tag in headers) + "records:array<string>>")
    def take_apart(texts: pa.Array) -> pa.Array:
        return _mapped(texts, read, kind)

    return take_apart.asNondeterministic()(text)


def article(record: Column) -> Column:
    """What an article record says: ``valid``, and unless that is false, the record's values, as
    delivered but for ``body``, which has no white space at its ends.

    Declared as not deterministic, so that Spark neither repeats the parse for a filter on its values
    nor for each column that reads them.
    """
    @F.arrow_udf(_RECORD_TYPE)
    def read(records: pa.Array) -> pa.Array:
        return _mapped(records, _article, _RECORD)

    return read.asNondeterministic()(record)
