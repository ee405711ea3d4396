"""Hand-derived cases: a small proceedings file and a small journal issue.

The XML below is made up for the tests. It exercises nested records, subtitles, CDATA
bodies, blank authors, missing ids, roman page numbers, several sponsors and the
issue year read from the last copyright record.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from litsearch.functions import flat
from litsearch.operators import ingest as ing
from litsearch.operators import keywords as kw
from litsearch.operators import search as srch
from litsearch.sources.deliveries import repair

PROCEEDINGS_XML = """<proceeding>
  <proceeding_rec>
    <acronym>CHI '19</acronym>
    <proc_desc>Proceedings of the 2019 Conference</proc_desc>
    <proc_title>Human Factors</proc_title>
    <copyright_year>2019</copyright_year>
    <publisher><publisher_name>Example Press</publisher_name></publisher>
    <sponsor_rec>
      <sponsor><sponsor_name>SIG One</sponsor_name></sponsor>
      <sponsor><sponsor_name>SIG Two</sponsor_name></sponsor>
    </sponsor_rec>
  </proceeding_rec>
  <section>
    <article_rec>
      <article_id>101</article_id><title>Sculpture Apps</title><subtitle>A Study</subtitle>
      <url>https://example.org/101</url><doi_number>10.0/101</doi_number>
      <page_from>10</page_from><page_to>19</page_to>
      <article_type art_type="regular_article"/>
      <abstract><par>Tracking <i>migration</i> at home.</par></abstract>
      <keywords><kw>museum</kw><kw>telescope</kw></keywords>
      <authors>
        <au><first_name>Ann</first_name><last_name>Lee</last_name><person_id>P1</person_id><affiliation>North College</affiliation></au>
        <au><first_name>Bo</first_name><last_name>Kim</last_name><person_id>P2</person_id><affiliation>South College</affiliation></au>
      </authors>
      <fulltext><ft_body><![CDATA[  Front matter INTRODUCTION River records matter.  ]]></ft_body></fulltext>
    </article_rec>
    <article_rec>
      <article_id>102</article_id><title>Menus</title>
      <url>https://example.org/102</url><doi_number>10.0/102</doi_number>
      <authors>
        <au><first_name>Ann</first_name><last_name>Lee</last_name><person_id>P1</person_id><affiliation>North College</affiliation></au>
        <au><first_name/><last_name/><affiliation>XY</affiliation></au>
        <au><first_name>Cy</first_name><last_name>Roe</last_name><person_id>P3</person_id><affiliation>West College</affiliation></au>
      </authors>
    </article_rec>
  </section>
  <article_rec>
    <article_id>103</article_id><title>Pens</title>
    <url>https://example.org/103</url><doi_number>10.0/103</doi_number>
    <page_from>xi</page_from><page_to>xiv</page_to>
    <abstract>Ink.</abstract><authors/>
    <fulltext><ft_body>Pens Ink. A misimpression.</ft_body></fulltext>
  </article_rec>
</proceeding>
"""

PERIODICAL_XML = """<periodical>
  <journal_rec>
    <journal_name>Journal of Data (JOD)</journal_name>
    <journal_abbr>J. Data</journal_abbr>
    <publisher><publisher_name>Example Press</publisher_name></publisher>
  </journal_rec>
  <article_rec>
    <article_id>0201</article_id><title>Tables</title><subtitle/>
    <url>https://example.org/201</url><doi_number>10.0/201</doi_number>
    <page_from>1</page_from><page_to>30</page_to><pages>12</pages><authors/>
    <ccc><copyright_holder><copyright_holder_year>2017</copyright_holder_year></copyright_holder></ccc>
  </article_rec>
  <ccc><copyright_holder><copyright_holder_year>2018</copyright_holder_year></copyright_holder></ccc>
</periodical>
"""

TERMS = ["Migration", "River", "Impression", "Sculpture", "Telescope"]


def files_of(spark, path: str, xml: str | bytes):
    content = xml.encode("utf-8") if isinstance(xml, str) else xml
    return spark.createDataFrame([(path, bytearray(content))], "path string, content binary")


def ingest_one(spark, xml, kind=ing.PROCEEDINGS, carry=False, path="/landing/proceedings/v1/v1.xml"):
    return ing.ingest(repair(files_of(spark, path, xml)), kind, carry)


def by_id(df, id_col):
    return {r[id_col]: r.asDict() for r in df.collect()}


def test_proceedings_header_reaches_every_article(spark):
    rows = by_id(ingest_one(spark, PROCEEDINGS_XML), "article_id")
    assert sorted(rows) == ["101", "102", "103"]
    for r in rows.values():
        assert r["venue"] == "Proceedings of the 2019 Conference on Human Factors"
        assert r["acronym"] == "CHI '19"
        assert r["year_text"] == "2019" and r["year"] == 2019
        assert r["publisher"] == "Example Press"
        assert r["sponsor"] == "SIG One"


def test_article_positions_follow_document_order(spark):
    rows = ingest_one(spark, PROCEEDINGS_XML).select("article_pos", "article_id").orderBy("article_pos").collect()
    assert [(r.article_pos, r.article_id) for r in rows] == [(0, "101"), (1, "102"), (2, "103")]


def test_typed_fields(spark):
    rows = by_id(ingest_one(spark, PROCEEDINGS_XML), "article_id")
    a, b, c = rows["101"], rows["102"], rows["103"]
    assert a["title"] == "Sculpture Apps: A Study"
    assert a["article_type"] == "regular_article"
    assert a["keywords"] == ["museum", "telescope"]
    assert a["abstract"] == "Tracking migration at home."
    assert (a["page_count"], a["page_start"], a["page_end"]) == ("9", "10", "19")
    assert a["full_text"] == "INTRODUCTION River records matter."
    assert [au["person_id"] for au in a["authors"]] == ["P1", "P2"]
    # Without carry-forward, an article lacking pages and body has none.
    assert (b["page_count"], b["page_start"], b["page_end"], b["full_text"]) == (None, None, None, None)
    assert b["article_type"] is None and b["keywords"] == [] and b["abstract"] is None
    assert b["authors"][1]["first_name"] == "" and b["authors"][1]["person_id"] is None
    assert (c["page_count"], c["page_start"], c["page_end"]) == (None, "xi", "xiv")
    assert c["full_text"] == ". A misimpression."
    assert c["authors"] == []


def test_flat_rendering_with_carry_forward(spark):
    flat_rows = by_id(flat.to_flat(ingest_one(spark, PROCEEDINGS_XML, carry=True)), "article_ids")
    expected = {
        "title": ("Sculpture Apps: A Study", "Menus", "Pens"),
        "article_type": ("regular_article", "N/A", "N/A"),
        "keywords": ("museum; telescope", "N/A", "N/A"),
        "abstracts": ("Tracking migration at home.", "N/A", "Ink."),
        "authors": ("Ann Lee; Bo Kim", "Ann LeeN/A; Cy Roe", ""),
        "author_instituions": ("North College; South College; ", "N/AWest College; ", ""),
        "author_ids": ("P1; P2; ", "N/AP3; ", ""),
        "page_nums": ("9", "9", "N/A"),
        "page_starts": ("10", "10", "xi"),
        "page_ends": ("19", "19", "xiv"),
        "full_text": (
            "INTRODUCTION River records matter.",
            "INTRODUCTION River records matter.",
            ". A misimpression.",
        ),
    }
    for column, values in expected.items():
        assert tuple(flat_rows[i][column] for i in ("101", "102", "103")) == values, column


def test_flat_rendering_without_carry_forward_uses_sentinels(spark):
    row = by_id(flat.to_flat(ingest_one(spark, PROCEEDINGS_XML)), "article_ids")["102"]
    assert (row["page_nums"], row["page_starts"], row["page_ends"], row["full_text"]) == ("N/A",) * 4


def test_search_annotations_on_flat_table(spark):
    table = flat.to_flat(ingest_one(spark, PROCEEDINGS_XML, carry=True))
    out = srch.search(table, keywords=TERMS).select("article_ids", *srch.text_annotations())
    rows = by_id(out, "article_ids")
    assert rows["101"]["score"] == "5.0"
    assert rows["101"]["included_keywords"] == "Migration, River, Sculpture, Telescope, "
    assert rows["101"]["fields_with_key"] == (
        "Migration: abstract, River: full_text, Sculpture: title, Telescope: keywords, "
    )
    assert rows["101"]["empty_fields"] == "N/A"
    assert (rows["102"]["score"], rows["102"]["included_keywords"]) == ("1.5", "River, ")
    assert rows["102"]["fields_with_key"] == "River: full_text, "
    assert rows["102"]["empty_fields"] == "abstract, "
    assert (rows["103"]["score"], rows["103"]["included_keywords"]) == ("1.5", "Impression, ")
    assert rows["103"]["empty_fields"] == "abstract, "


def test_typed_search_treats_missing_values_as_empty(spark):
    typed = ingest_one(spark, PROCEEDINGS_XML)
    out = kw.annotate(typed, TERMS, kw.typed_fields(typed),
                      empty=kw.empty_fields(F.col("abstract"), F.col("full_text"), F.array_join("keywords", "; ")))
    rows = by_id(out, "article_id")
    assert sorted(rows) == ["101", "103"]
    assert rows["103"]["empty_fields"] == ["abstract", "keywords"]


def test_periodical_issue(spark):
    path = "/landing/periodicals/issue1.xml"
    rows = ingest_one(spark, PERIODICAL_XML, ing.PERIODICALS, path=path).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.article_id == "0201"
    assert r.title == "Tables: "
    assert r.page_count == "12"
    assert r.year_text == "2018" and r.year == 2018
    assert r.venue == "Journal of Data (JOD)" and r.acronym == "J. Data"
    assert r.publisher == "Example Press" and r.sponsor is None


def test_repair_drops_invalid_bytes(spark):
    from litsearch.functions.xml import repaired_text

    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "content binary")
    assert df.select(repaired_text(F.col("content"))).first()[0] == "ab"


def test_broken_record_is_rejected_and_others_kept(spark):
    broken = PROCEEDINGS_XML.replace("<title>Menus</title>", "<title>Menus")
    files = repair(files_of(spark, "/landing/proceedings/v1/v1.xml", broken))
    ids = sorted(r.article_id for r in ing.ingest(files, ing.PROCEEDINGS).collect())
    rejected = ing.rejects(files).collect()
    assert ids == ["101", "103"]
    assert [r.article_pos for r in rejected] == [1]


@pytest.mark.parametrize(
    "kws, expected",
    [("<kw></kw>", "N/A"), ("<kw></kw><kw></kw>", "; "), ("<kw>a</kw><kw>a</kw>", "a; a")],
)
def test_keyword_text(spark, kws, expected):
    xml = PROCEEDINGS_XML.replace("<kw>museum</kw><kw>telescope</kw>", kws)
    rows = by_id(flat.to_flat(ingest_one(spark, xml)), "article_ids")
    assert rows["101"]["keywords"] == expected


@pytest.mark.parametrize("start, end, expected", [("19", "10", "-9"), ("5", "5", "0"), ("xi", "3", None)])
def test_page_count_has_no_plus_one(spark, start, end, expected):
    xml = PROCEEDINGS_XML.replace("<page_from>10</page_from><page_to>19</page_to>",
                                  f"<page_from>{start}</page_from><page_to>{end}</page_to>")
    assert by_id(ingest_one(spark, xml), "article_id")["101"]["page_count"] == expected


def test_short_body_is_kept_whole(spark):
    xml = PROCEEDINGS_XML.replace("<title>Pens</title>", "<title>A twenty char title!</title>").replace(
        "<ft_body>Pens Ink. A misimpression.</ft_body>", "<ft_body>short</ft_body>")
    assert by_id(ingest_one(spark, xml), "article_id")["103"]["full_text"] == "short"


def test_broken_record_is_salvaged(spark):
    # Record 102 loses its end tag, so its slice runs on through record 103.
    broken = PROCEEDINGS_XML.replace("</authors>\n    </article_rec>\n  </section>", "</authors>\n  </section>")
    files = repair(files_of(spark, "/landing/proceedings/v1/v1.xml", broken))
    assert sorted(r.article_id for r in ing.ingest(files, ing.PROCEEDINGS).collect()) == ["101"]
    rows = {(r.article_pos, r.piece_pos): r for r in ing.recover_broken(files, ing.PROCEEDINGS).collect()}
    assert sorted(rows) == [(1, 0), (1, 1)]
    menus, pens = rows[(1, 0)], rows[(1, 1)]
    assert (menus.article_id, menus.title, menus.url) == ("102", "Menus", "https://example.org/102")
    assert [a.person_id for a in menus.authors] == ["P1", None, "P3"]
    assert menus.venue == "Proceedings of the 2019 Conference on Human Factors"
    assert (pens.article_id, pens.page_start, pens.full_text) == ("103", "xi", ". A misimpression.")


def test_salvage_keeps_text_of_a_broken_field(spark):
    broken = PROCEEDINGS_XML.replace("<title>Menus</title>", "<title>Me<i>nus</title>")
    files = repair(files_of(spark, "/landing/proceedings/v1/v1.xml", broken))
    rows = ing.recover_broken(files, ing.PROCEEDINGS).collect()
    assert [(r.article_id, r.title) for r in rows] == [("102", "Menus")]


def test_one_pass_quarantine_agrees_with_ingest_and_rejects(spark):
    broken = PROCEEDINGS_XML.replace("<title>Menus</title>", "<title>Menus")
    files = repair(files_of(spark, "/landing/proceedings/v1/v1.xml", broken))
    both = ing.ingest_quarantined(files, ing.PROCEEDINGS)
    assert sorted(map(tuple, ing.accepted(both).collect())) == sorted(map(tuple, ing.ingest(files, ing.PROCEEDINGS).collect()))
    quarantined = ing.quarantined_records(both).collect()
    assert [(r.article_pos, r.error) for r in quarantined] == [(r.article_pos, r.error) for r in ing.rejects(files).collect()]
    assert quarantined[0].record.startswith("<article_rec>") and "Menus" in quarantined[0].record


def test_one_ingest_serves_both_carry_forward_readings(spark):
    files = repair(files_of(spark, "/landing/proceedings/v1/v1.xml", PROCEEDINGS_XML))
    both = ing.ingest(files, ing.PROCEEDINGS, both=True)
    for carry in (False, True):
        got = sorted(map(tuple, ing.choose_inherited(both, carry).collect()))
        assert got == sorted(map(tuple, ing.ingest(files, ing.PROCEEDINGS, carry=carry).collect()))
