"""Main text of pages that are made up for the tests."""

from recordweave.llm.page_text import Page, page_texts

KINDS = "page_id bigint, url string, html string, host string"


def test_blocks_of_an_article():
    html = """<!DOCTYPE html><title>T</title><body class="with-sidebar"><nav>menu</nav><header>top</header>
    <div class=page><article><header><h1>Fish &amp;  chips</h1></header><p>One<b> two<br>three <a href='/a>b'>four</a>
    <p>five &lt;six&gt;&nbsp;seven</p><script>if (a < b) "</p>"</script><!-- <p>no</p> --><ul><li>a<li>b</ul>
    <table><tr><td>1<td>2<tr><td>3</table>last <em>words</em>
    <div class="share-buttons">share</div><form>mail</form><section id="comments"><p>first!</section></article>
    <article class=comment>reader</article><aside>more</aside></div><footer>(c)</footer>"""
    assert Page(html).main_text(set()).split("\n\n") == ["Fish & chips", "One two three four", "five <six> seven", "a", "b", "1 2", "3", "last words"]


def test_pages_cut_off_anywhere_are_read():
    html = "<body><main><p class='x'>One &amp; two</p><!-- c --><p>three</main>"
    assert Page(html[:28]).main_text(set()) == "One"
    assert all(Page(html[:n]).main_text(set()) is not None for n in range(len(html)))
    assert Page("<p>a</p>" * 50_000).main_text(set()) == "\n\n".join("a" * 50_000)
    assert Page("<div>" * 50_000 + "deep" + "<!--" * 50_000).main_text(set()) == "deep"


def _site(n, body):
    return [(i, f"https://a.example/{i}", f"<title>Page {i}</title><body>" + body.format(i=i), "x") for i in range(n)]


def test_recurring_subtrees_of_a_host_are_deleted(spark):
    body = "<div><p>Read our app <b>now</b></p></div><div><h2>Story {i}</h2><p>Text of {i}.</p></div><p>All rights reserved</p>"
    rows = _site(8, body)
    # Another host with too few pages, and rows without a host, id or text.
    small = [(100 + i, f"https://b.example/{i}", html, "x") for i, _, html, _ in rows[:3]]
    odd = [(200, None, rows[0][2], "x"), (None, "no host", None, "x"), (3, "https://a.example/3", "", "x")]
    pages = spark.createDataFrame(rows + small + odd, KINDS)
    found = page_texts(pages).collect()
    texts = {(r.page_id, r.url): r.text for r in found}
    assert len(found) == len(rows + small + odd)
    assert texts[5, "https://a.example/5"] == "Story 5\n\nText of 5."
    assert texts[101, "https://b.example/1"] == texts[200, None].replace("0", "1") == "Read our app now\n\nStory 1\n\nText of 1.\n\nAll rights reserved"
    assert texts[None, "no host"] == "" and all(r.n_chars == len(r.text) for r in found)
    assert page_texts(pages.where("false")).count() == 0


def test_passages_that_articles_share_stay(spark):
    quoted = "<article><h1>Story {i}</h1><p>A well known quotation.</p><div>Follow us</div></article><p>Imprint</p>"
    # Copies of one page are no template either.
    copies = [(50 + i, f"https://c.example/{i}", "<title>Same</title><p>Only text</p>", "x") for i in range(20)]
    found = {r.page_id: r.text for r in page_texts(spark.createDataFrame(_site(9, quoted) + copies, KINDS)).collect()}
    assert found[4] == "Story 4\n\nA well known quotation."
    assert found[60] == "Only text"
