from __future__ import annotations

from clicktrail.llm.page_text import Page, extract_text, host, templates


def texts(spark, rows):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id bigint, url string, html string, text string")
    return [r.text for r in extract_text(table.repartition(3)).orderBy("page_id").collect()]


def page(body, menu="Home"):
    return (
        f'<!DOCTYPE html><html><head><title>T</title><script>"</p>"; a < b</script></head><body><nav><ul><li>{menu}<li>More</ul></nav>'
        f'<div class="ad top">Buy</div>{body}<footer>&copy; us</footer></body></html>'
    )


def test_article_with_side_matter(spark):
    article = (
        "<article class='post'><header><h1>A &lt;b&gt; &amp;amp; c</h1></header><p><b>First\n  line<br>goes on.<p>Second&nbsp; <i>one</i>s."
        '<div class="ad">No</div><form>No</form><!-- no <p>no --><section id="comments"><p>No</p></section><p title="a>b">Third</article>'
    )
    expected = "A <b> &amp; c\n\nFirst line goes on.\n\nSecond ones.\n\nThird"
    assert texts(spark, [("http://a.org/1", page(article)), ("http://a.org/2", page(article))]) == [expected] * 2


def test_text_element_without_a_name_is_found_in_the_template(spark):
    body = '<div class="x7"><p>{}</p></div><div class="y2">All rights reserved</div>'
    long = [f"Story {n} " + "with many words " * 20 for n in range(4)]
    out = texts(spark, [(f"https://user@B.org:80/{n}", page(body.format(story))) for n, story in enumerate(long)])
    assert out == [story.strip() for story in long]


def test_text_that_other_pages_show_as_an_advert_stays(spark):
    rows = [("http://a.org/1", page("<article><p>Buy</p></article>")), ("http://a.org/2", page("<article><p>Other</p></article>"))]
    assert texts(spark, rows) == ["Buy", "Other"]


def test_odd_pages(spark):
    rows = [
        (None, None),
        ("", ""),
        ("no address", "plain text &amp; no markup"),
        ("http://c.org", "<article></article><nav>menu</nav>"),
        ("http://c.org", "<article><p>cut <b"),
        ("http://d.org", "<div>" * 3000 + "deep"),
        ("http://e.org", page("<article><p>" + "long " * 200_000 + "</p></article>")),
    ]
    assert texts(spark, rows) == ["", "", "plain text & no markup", "", "cut", "deep", ("long " * 200_000).strip()]


def test_empty_table_and_repeated_rows(spark):
    assert texts(spark, []) == []
    table = spark.createDataFrame([(1, "http://a.org", page("<article>Same</article>"))] * 3, "page_id bigint, url string, html string")
    assert [r.text for r in extract_text(table).collect()] == ["Same"] * 3


def test_template_leaves_out_what_few_pages_have(spark):
    rows = [(n, "http://a.org/", page(f"<article><p>{n}</p></article>" + "<aside>rare</aside>" * (n == 0))) for n in range(5)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", host("url"))
    found = templates(table).first()
    parsed = Page(rows[0][2])
    tokens = dict(zip(parsed.names, parsed.tokens))
    assert found["main"] == tokens["article"]
    assert tokens["nav"] in found["tokens"] and tokens["aside"] not in found["tokens"]
