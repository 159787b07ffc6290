from threadsieve.llm.html_text import decide, extract_main_text, fit_tree, labelled_blocks, main_text
from threadsieve.llm.url_filter import UrlModel, example_addresses, host_of, judge_urls, path_of
from pyspark.sql import functions as F

#: A made-up page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><div id="cookie-notice">We use cookies to make this site work for you and for all others.</div>
<nav><a href=/>Home</a></nav><main><article><h1>Title &amp; more</h1><p>First   para&nbsp;x <a href=x>link</a> text.<p>Second<br>line <b>bold</b>.
<script>var t = "</p>";</script><ul><li>one<li>two</ul><form>Your mail<input></form><aside>Also read this long text about many other things</aside>
<p>Last &lt;b&gt; one</p><div class="share">Share this</div></article>
<section id="comments"><article class="comment"><p>Great article, I really liked it a lot, thank you for the work</p></article></section></main>
<div class="sidebar"><p>Popular posts of this week are here for you to read, all of them</p></div><footer>&copy; me</footer></body></html>"""


def test_article_only(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>unclosed <b"), (4, "u", "<article><p>a<span class=ad>buy</span>b</article>")]
    got = [tuple(r) for r in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()]
    article = ["Title & more", "First para x link text.", "Second line bold.", "one", "two", "Last <b> one"]
    assert got[0] == (1, "u", "\n\n".join(article))
    assert got[1:3] == [(2, None, ""), (3, "u", "")]
    assert got[4] == (4, "u", "a\n\nb")


def test_wrappers_around_the_article(spark):
    opened, closed = PAGE.index("<header>"), PAGE.index("</body>")
    teaser = "<div class=related><article><p>Another story that you may want to read on this site today</p></article></div>"
    plain = "<h1>Title</h1><p>This page has no article element but it has a text of its own, with some more words.</p>"
    wrapped = [(before + PAGE[opened:closed] + after) for before, after in (
        ("", ""), ("<form id=aspnetForm>", "</form>"), ("<p>Skip</p><form>", "</form>"), ('<div class="layout sidebar-right">', teaser + "</div>"),
        ('<main><h1></h1><div class="layout sidebar-right">', "</div></main>"))]
    pages = [*wrapped, f"<form action=x>{plain}<footer>Some words about us</footer></form>", plain]
    frame = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id int, url string, html string")
    got = [r["text"] for r in extract_main_text(frame).orderBy("page_id").collect()]
    assert got[0].startswith("Title & more") and [text.removeprefix("Skip\n\n") for text in got[:5]] == [got[0]] * 5
    assert "text of its own" in got[6] and got[5] == got[6]


#: Parts of articles that look like their surroundings by one word or by their links, with the text that must stay.
OWN_PARTS = {
    '<h2 id="discussion">Discussion</h2>': ["Discussion"],
    '<section id="discussion"><h2>Talk</h2><p>Some findings are discussed here at length.</p></section>': ["Talk", "Some findings are discussed here at length."],
    '<section id="related-work"><p>Others did it before us.</p></section>': ["Others did it before us."],
    '<div id="search-algorithms"><p>Binary search halves.</p></div>': ["Binary search halves."],
    '<p class="social-history">In 1900 people met.</p>': ["In 1900 people met."],
    '<p>Word <span class="legal">habeas corpus</span> here</p>': ["Word habeas corpus here"],
    "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>": ["so x=2 holds"],
    "<h2>References</h2><ul><li><a href=x>Smith, A study of many long things, 2001</a></li><li><a href=y>Jones, Another study of other things, 2003</a></li></ul>":
        ["References", "Smith, A study of many long things, 2001", "Jones, Another study of other things, 2003"],
    "<p><a href=x>A whole paragraph that is one link to somewhere else</a></p>": ["A whole paragraph that is one link to somewhere else"],
}
NOT_OWN_PARTS = [
    '<div class="ad">Buy now cheap</div>', '<div class="share-buttons">Tweet this</div>', '<div id="comments"><p>I liked this a lot, thank you.</p></div>',
    '<div class="related-posts"><a>One</a> <a>Two</a></div>', '<ul class="comment-list"><li>Nice words by a reader here.</li></ul>', "<aside>More on this</aside>",
    '<div class="newsletter">Sign up now</div>', "<nav><a>Home</a></nav>", '<div class="notice">We use cookies to do things</div>',
]


def test_parts_of_an_article_stay_and_others_go():
    tree = fit_tree(*labelled_blocks())
    around = ["First paragraph with quite a few words that say something.", "Last paragraph that ends the article with words."]
    for part, own in {**OWN_PARTS, **dict.fromkeys(NOT_OWN_PARTS, [])}.items():
        page = f"<article><p>{around[0]}</p>{part}<p>{around[1]}</p></article>"
        assert main_text(page, tree).split("\n\n") == [around[0], *own, around[1]], part


def test_tree_fits_held_out_blocks():
    features, labels = labelled_blocks()
    right = 0
    for k in range(5):
        tree = fit_tree(features[[i % 5 != k for i in range(len(labels))]], labels[[i % 5 != k for i in range(len(labels))]])
        right += sum(decide(tree, features[i]) == bool(labels[i]) for i in range(k, len(labels), 5))
    assert right >= 0.8 * len(labels)


#: Written by hand for this test, apart from the rule that makes the training examples; none is a real address.
ORDINARY = """https://www.dailyharbour.example/politics/2023/05/14/council-votes-on-new-tram-line
https://en.openlexicon.example/wiki/Baltic_amber
http://cs.northvale.example/courses/compilers/lecture3.html
https://recipes.greta.example/soups/lentil-soup-with-lemon
https://forum.woodturners.example/viewtopic.php?t=48213
https://docs.quickmesh.example/en/stable/tutorial/install.html
http://www.villagechoir.example/concerts/
https://shop.paperlane.example/notebooks/a5-dotted
https://journal.example/articles/vol12/issue3/tidal-energy
https://museum.example/collection/item/20871
https://radio.example/programmes/evening-jazz
https://www.stadtbuecherei.example/aktuelles/lesung-im-herbst""".split()
UNWANTED = """http://free-casino-bonus-777.example/go/ab83kd02lsk39dk2
http://x7f3k9q2.win-prize-now.example/claim.php?id=9f8a7b6c5d4e3f2a1b0c&clickid=8837261
http://185.23.4.99/hot/update.exe
https://cheap-pills-deal.example/?aff=a8d7f6a8d7f6a8d7f6a8&subid=99182
http://qk3j5h2g8f7d9s.example/r.php?u=8a7sd6f8a7s6df87as6df&k=9s8d7f9s8d7f&t=12
http://loan-crypto-rich.example/7d8f7s8d7f8s/
javascript:void(0)
http://jackpot-slots-win-2291.example/""".split()


def test_addresses_rules_and_model(spark):
    model = UrlModel(spark.createDataFrame(example_addresses(), "url string, bad int"))
    unseen = spark.createDataFrame([(u, 0) for u in ORDINARY] + [(u, 1) for u in UNWANTED], "url string, truth int")
    marked = model.mark(unseen.select("url", "truth", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    wrong = marked.where("bad <> truth").select("url").collect()
    assert len(wrong) <= 2, wrong
    rules = [("allow", "com/"), ("block", "a.com/en/"), ("allow", "www.a.com/en/")]
    urls = ["http://A.com/en/x?y#z", "http://www.a.com/en/", "http://b.www.a.com/en/1", "https://xa.com/en/", "http://a.com", None, "a.com/en/", "x://h?://q"]
    got = [tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, model).orderBy("page_id").collect()]
    assert got[:4] == [("a.com", "/en/x", "a.com/en/", "block"), ("www.a.com", "/en/", "www.a.com/en/", "allow"),
                       ("b.www.a.com", "/en/1", "www.a.com/en/", "allow"), ("xa.com", "/en/", "com/", "allow")]
    assert [g[:3] for g in got[4:]] == [("a.com", "", None), ("", "", None), ("", "", None), ("h", "", None)]
    assert got[5][3] == got[6][3] == "block"
