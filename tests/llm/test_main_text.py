"""Main text of composed pages: furniture, site templates and broken markup."""

from __future__ import annotations

from pricelens.llm.main_text import main_text


def texts(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, text string")
    return [r["text"] for r in main_text(table).orderBy("page_id").collect()]


def test_article_without_furniture(spark):
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header>Site</header>"
        "<nav><ul><li>Home</li></ul></nav><!-- no --><div class='ad'>Buy</div><article><h1>Head&amp;line</h1><p>One <b>tw</b>o\n\n three<br>four"
        "<p>five &lt;six&gt;<form>Name</form><div class='share-buttons'>Like</div></p><section id=comments><p>First!</p></section></article>"
        "<aside>More</aside><footer>&copy; us</footer></body></html>"
    )
    assert texts(spark, [("https://a.example/x", page)]) == ["Head&line One two three four five <six>"]


def test_names_do_not_discard_the_article(spark):
    story = "A long story about the harbour and its boats."
    comments = "<div id=comments><article>Nice one!</article><article>I liked it.</article></div>"
    pages = [
        f"<article class='post has-sidebar'><p>{story}</p></article><div class=sidebar>More</div>",
        f"<div class='content with-sidebar'><p>{story}</p><div class=share>Like</div></div>",
        f"<div class='content sidebar-right'><article><p>{story}</p></article>{comments}</div>",
        f"<div id=page-header-2><p>{story}</p></div><p>More.</p>",
        f"<article><p>{story}</p></article><article class=no-comments><p>Another one.</p></article>{comments}",
        f"<main><p>{story}</p><article>Teaser</article></main>",
    ]
    expected = [story, story, story, f"{story} More.", f"{story} Another one.", f"{story} Teaser"]
    assert texts(spark, [(f"http://{i}.example/", p) for i, p in enumerate(pages)]) == expected


def test_recurring_elements_go_and_repeated_articles_stay(spark):
    page = lambda i: f"<body><div>Welcome to our site</div><div><p>Story {i}</p></div><div>All rights reserved</div>"
    same = "<article><h1>Same</h1><p>story</p><div>Read us daily</div></article>"
    pages = [("http://b.example/", page(i)) for i in range(8)] + [("http://c.example/", page(0))] + [("http://d.example/", f"<p>Visit {i}</p>{same}") for i in range(6)]
    assert texts(spark, pages) == [f"Story {i}" for i in range(8)] + ["Welcome to our site Story 0 All rights reserved"] + ["Same story"] * 6


def test_templates_of_large_hosts_go_and_copies_count_once(spark):
    notice = "<div>Closed on Monday</div>"
    pages = [("http://e.example/", f"{notice if i < 6 else ''}<p>Story {i}</p>") for i in range(100)]
    pages += [("http://f.example/", "<div>Only text</div>")] * 6
    assert texts(spark, pages) == [f"Story {i}" for i in range(100)] + ["Only text"] * 6


def test_odd_pages(spark):
    pages = [(None, None), ("", ""), ("x", "plain  text"), ("x", "<nav>menu<article>kept"), ("x", "<p>a<b>b" * 2000), ("x", "a &am < b")]
    assert texts(spark, pages) == ["", "", "plain text", "kept", " ".join(["ab"] * 2000), "a &am < b"]
    assert texts(spark, []) == []
