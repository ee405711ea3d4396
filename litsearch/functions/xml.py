"""XML access for delivered archive files.

Records are cut out of a file's text with a regular expression, so one broken record
cannot hide the others, and each slice is checked for well-formedness before its values
are read. The text of an element is all text inside it, markup removed, entities decoded,
CDATA kept verbatim, white space untrimmed.

Whole files and records are read by ``functions.elements``, once each. The functions here
that cut and check elements as column expressions serve the few broken records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from litsearch.functions import elements
from litsearch.functions.elements import HIDDEN, OPAQUE, element_pattern

def _rewritten(text: Column, sections: str, outside: Callable[[Column], Column], inside: Callable[[Column], Column]) -> Column:
    """``text`` with its parts that match the regex ``sections`` changed by ``inside`` and all else by ``outside``."""
    between = F.transform(F.split(text, sections, -1), outside)
    found = F.transform(F.regexp_extract_all(text, F.lit(sections), F.lit(0)), inside)
    return F.array_join(F.zip_with(between, found, lambda t, s: F.concat(t, F.coalesce(s, F.lit("")))), "")


def _with_opaque_hidden(text: Column) -> Column:
    """``text`` in which CDATA sections, comments and processing instructions hold no '<' or '>'."""
    hidden = _rewritten(text, OPAQUE, lambda t: t, lambda s: F.translate(s, "<>", HIDDEN))
    return F.when(may_hide_markup(text), hidden).otherwise(text)


def element_slices(text: Column, tag: str) -> Column:
    """Array of every ``tag`` element's markup in ``text``, in document order.

    Assumes the tag does not nest within itself; a start tag without an end tag runs to
    the next end tag, so the slice is not well-formed and fails ``is_well_formed``. What stands
    in CDATA sections, comments and processing instructions is no element.
    """
    found = F.regexp_extract_all(_with_opaque_hidden(text), F.lit(element_pattern(tag)), F.lit(0))
    return F.transform(found, lambda s: F.translate(s, HIDDEN, "<>"))


def first_element(text: Column, tag: str) -> Column:
    """Markup of the first ``tag`` element in ``text``, or '' when there is none."""
    return F.translate(F.regexp_extract(_with_opaque_hidden(text), element_pattern(tag), 0), HIDDEN, "<>")


def is_well_formed(xml: Column) -> Column:
    """True when ``xml`` parses as one XML element, so that ``xpath_*`` reads it.

    The parser behind ``from_xml`` lets the two noncharacters pass that ``xpath_*`` refuses.
    """
    parsed = F.from_xml(xml, "x string, _corrupt_record string", {"mode": "PERMISSIVE"})
    allowed = (F.instr(xml, "\ufffe") == 0) & (F.instr(xml, "\uffff") == 0)
    return xml.isNotNull() & allowed & parsed["_corrupt_record"].isNull()


def may_hide_markup(xml: Column) -> Column:
    """True when ``xml`` holds CDATA, comments or processing instructions.

    Only inside those can text look like a tag, so slices of a well-formed element
    without them are themselves well-formed and need no check of their own.
    """
    return (F.instr(xml, "<![CDATA[") > 0) | (F.instr(xml, "<!--") > 0) | (F.instr(xml, "<?") > 0)


def escape_bare_ampersands(text: Column) -> Column:
    """Turn every '&' outside CDATA that starts no XML entity into '&amp;'.

    A CDATA section reaches from a start to the first ']]>' after it, whatever stands between,
    further starts included. A start without an end is ordinary text.
    """
    return elements.escaped(text)


def repaired_text(content: Column) -> Column:
    """Decode delivered bytes into parseable XML text without losing readable content.

    Invalid UTF-8 sequences and U+FFFD are deleted, CR LF and lone CR become LF, the
    control characters XML 1.0 forbids are deleted, and stray ampersands are escaped.
    A valid file comes out unchanged apart from its line ends.
    """
    return elements.repaired(F.make_valid_utf8(content.cast("string")))
