"""Page text from long, deep and badly written pages, made up for the tests."""

from fleetlens.llm import wrapper
from tests.conftest import rows_of


def test_long_and_deep_pages_with_extra_columns(spark):
    long = [[f"{word} {i}" for i in range(2500)] for word in ("first", "second")]
    pages = ["<body><p>Home</p>" + "".join(f"<p>{t}</p>" for t in texts) for texts in long]
    pages += ["<body>" + "<form>" * 1500 + f"<article><p>deep {i}" for i in range(2)] + [None, ""]
    rows = [(i, "https://example.org/a", page, "own", 1) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, layout int")
    got = {r["page_id"]: r["text"] for r in rows_of(wrapper.extract(table))}
    assert [got[i] for i in range(2)] == ["\n".join(["Home", *texts]) for texts in long]
    assert [got[i] for i in range(2, 6)] == ["deep 0", "deep 1", "", ""]


def test_tags_end_where_browsers_end_them():
    page = wrapper.Page("<body><p class=\"a\"\">He said <p title='x > y' id=z>more <a href = \"q>\">here</a> and on")
    assert [text for _, text in page.blocks] == ["He said", "more here and on"]
