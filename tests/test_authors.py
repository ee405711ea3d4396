"""Figures per author id, on small made-up articles."""

from litsearch.operators.authors import coauthor_pairs, publication_counts


def test_publication_counts(spark):
    rows = [
        ("f", 0, "1", "V", 2001, ["p", "p", " ", None]),
        ("g", 0, "1", "W", 2003, ["p"]),  # the same article again
        ("g", 1, None, None, 0, ["p", "q "]),
        ("g", 2, " ", "V", None, ["p", "q"]),
        ("g", 3, "2", "V", 2001, None),
    ]
    df = spark.createDataFrame(
        [(*r[:5], None if r[5] is None else [(i,) for i in r[5]]) for r in rows],
        "source_file string, article_pos int, article_id string, venue string, year int, authors array<struct<person_id: string>>")
    assert sorted(map(tuple, publication_counts(df).collect())) == [
        ("p", 3, 2, 2, 2001, 2003), ("q", 1, 1, 0, None, None), ("q ", 1, 0, 0, None, None)]
    assert publication_counts(df.limit(0)).count() == 0


def test_coauthor_pairs(spark):
    rows = [
        ("f", 0, "1", 2001, ["q", "p", "p", " ", None]),
        ("g", 0, "1", 2003, ["p", "q"]),  # the same article again
        ("g", 1, None, 0, ["p", "q", "r"]),
        ("g", 2, " ", None, ["r", "p"]),
        ("g", 3, "2", 2005, ["Z", "p"]),
        ("g", 4, "2", 2005, None),
        ("g", 5, "3", 2005, ["p"]),
    ]
    df = spark.createDataFrame(
        [(*r[:4], None if r[4] is None else [(i,) for i in r[4]]) for r in rows],
        "source_file string, article_pos int, article_id string, year int, authors array<struct<person_id: string>>")
    assert sorted(map(tuple, coauthor_pairs(df).collect())) == [
        ("Z", "p", 1, 2005, 2005), ("p", "q", 2, 2001, 2003), ("p", "r", 2, None, None), ("q", "r", 1, None, None)]
    assert coauthor_pairs(df.limit(0)).count() == 0
