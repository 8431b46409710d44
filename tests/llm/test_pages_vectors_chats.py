"""Operators on pages, vectors and chats against brute force and exact round trips, on made-up rows."""

import random

import numpy as np
import pytest

from lotstats.llm import chat_format, embedding_duplicates, html_text, url_filter

RULES = [("org", "/", "allow"), ("bad.org", "/x", "block"), ("com", "/spam/", "block"), ("good.com", "/spam/ok", "allow")]


def test_rules_and_aliases(spark):
    pages = [(1, "https://A.Bad.org/x1?q=1", None), (2, "http://bad.org/y", ""), (3, "http://notbad.org/x", None), (4, "http://s.com/spam/1#top", None),
             (5, "http://good.com/spam/ok/2", None), (6, None, None), (7, "no address", "<link rel=canonical href='http://s.com/spam/1'>"),
             (8, "http://net.net/a/b", '<LINK href="http://s.com/spam/1" rel="canonical">'),
             (9, "http://net.net/a/c", '<meta http-equiv="refresh" content="0; url=b">'),
             (10, "http://good.com/spam/ok/3", '<link rel="canonical" href="//s.com/spam/2">'), (11, "http://t.net/", '<link rel="canonical" href="http://s.com/spam/2">'),
             (8, "http://net.net/a/b", None)]
    frame = spark.createDataFrame([(*p, "own", "own") for p in pages], "page_id long, url string, html string, VERDICT string, ruling string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_filter.judge_urls(frame, rules, url_filter.page_links(frame)).select("page_id", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(pages)
    found = {r.page_id: tuple(r)[1:] for r in got}
    assert found[1] == ("a.bad.org", "/x1", "bad.org/x", "block") and found[2] == ("bad.org", "/y", "org/", "allow")
    assert found[3][2:] == ("org/", "allow") and found[4][1:] == ("/spam/1", "com/spam/", "block") and found[5][3] == "allow"
    assert found[6] == found[7] == ("", "", None, "allow")
    assert found[8][2:] == found[9][2:] == (None, "block")  # aliases of a blocked page, one through the other
    assert found[10][2:] == ("good.com/spam/ok", "allow") and found[11][2:] == (None, "allow")  # an allowed member frees the group


def test_articles_are_cut_by_their_markup():
    page = ("<html><head><title>T</title></head><body><nav>Menu</nav><div class='cookie-notice'>We use <b>cookies</b></div><article><h1>A &amp; B</h1>"
            "<p>One <b>t</b>wo\n three<br>four<script>var a='</p>'</script><p>Fi&#118;e<aside>Side</aside><div class=ad><div>Buy</div></div><ul><li>six</ul>"
            "<section id='comments'>First!</section></article><p>after</p><footer>&copy;</footer></body>")
    assert html_text.text_blocks(page) == (["A & B", "One two three four", "Five", "six"], True)
    for odd in (None, "", "<", "<p", "<article><nav>x", "<!-- <p>no</p>"):
        assert html_text.text_blocks(odd)[0] in ([], ["<"])
    assert html_text.text_blocks("<article><p>cut off in the mid")[0] == ["cut off in the mid"]


def test_tags_end_where_browsers_end_them():
    for page, text in {"<p title=it's>Hello</p><p>We don't know</p>": ["Hello", "We don't know"], '<a href="x"">link</a>': ["link"], "<p>a</p><svg/><p>b</p>": ["a", "b"],
                       "<p><svg><svg/><title>t</title>x</svg>c": ["c"], "<p title='a > b'>d": ["d"], '<p title = "a > b" id=x>e': ["e"], '<p title="open>f': ["f"],
                       "<p>1 < 2 = 2</p>": ["1 < 2 = 2"], "<script type='x'>a = '>'</script>g": ["g"]}.items():
        assert html_text.text_blocks(page)[0] == text, page


def test_names_of_asides_never_hide_the_article():
    article = "<h1>Life</h1><h2 id='social-history'>Social history</h2><p class='related-work'>Text</p>"
    for page in (f"<article class='post no-comments'>{article}</article>", f"<article class='comments'>{article}</article>",
                 f"<div class='content-sidebar-wrap'><main>{article}</main><div class='sidebar'>Side</div></div>",
                 f"<form id=f><div class=widget><nav>Menu</nav><article>{article}</article></div></form>",
                 f"<main><article>{article}</article><div id='comments'><article>First!</article><article>Second!</article></div></main>",
                 f"<article>{article}<div class='social-share'>Share</div></article><aside><article>Teaser</article></aside>"):
        assert html_text.text_blocks(page) == (["Life", "Social history", "Text"], True)
    assert html_text.text_blocks(f"<div class='no-sidebar'>{article}</div>") == (["Life", "Social history", "Text"], False)


def test_host_template_is_removed_and_unique_text_stays(spark):
    template = "all pages of this host say these very same ten words"
    pages = [(i, f"http://h.org/{i}", f"<div>{template}</div><p>{i} is the page with text number {i * 7}</p>", "own") for i in range(6)]
    pages += [(10, "http://other.org/", f"<p>{template}</p>", "own"), (11, None, None, "own"), (12, "http://h.org/a", f"<article>{template}</article>", "own")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, main_text string")
    found = {r.page_id: r.main_text for r in html_text.extract_text(frame).collect()}
    assert found == {**{i: f"{i} is the page with text number {i * 7}" for i in range(6)}, 10: template, 11: "", 12: template}


@pytest.mark.parametrize("host_pages", [html_text.HOST_PAGES, 1])
def test_copies_keep_their_text_and_rare_templates_go(spark, host_pages):
    notice = "only two pages of this large host show this notice"
    own = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(40)]
    pages = [(i, f"http://h.org/{i}", f"<p>{own[i]}</p>" + f"<div>{notice}</div>" * (i in (3, 31))) for i in range(40)]
    pages += [(100 + i, f"http://h.org/copy/{i}", pages[3][2]) for i in range(30)] + [(200, "http://h.org/script", f"<script>1</script><p>{own[5]}</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in html_text.extract_text(frame, host_pages=host_pages).collect()}
    assert found == {**dict(enumerate(own)), **{100 + i: own[3] for i in range(30)}, 200: own[5]}


@pytest.mark.parametrize("host_pages", [html_text.HOST_PAGES, 7])
def test_marked_articles_lose_what_most_of_their_host_share(spark, host_pages):
    call, quote = "sign up here and get all our news by mail", "a line that many but not most articles of a host quote"
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(40)]
    texts = [[own[i], *[quote] * (i % 2), *[call] * (i % 8 > 0)] for i in range(40)]
    pages = [(i, f"http://h.org/{i}", "<article>" + "".join(f"<p>{b}</p>" for b in t) + "</article>") for i, t in enumerate(texts)]
    pages += [(100 + i, f"http://h.org/copy/{i}", pages[0][2]) for i in range(60)]  # copies of an article without the call count once
    pages += [(200 + i, f"http://small.org/{i}", pages[i][2]) for i in range(1, 8)]
    pages += [(300 + i, f"http://versions.org/{i}", f"<article><p>{own[0]}</p><p>version {i}</p></article>") for i in range(20)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in html_text.extract_text(frame, host_pages=host_pages).collect()}
    assert found == {**{i: "\n".join(b for b in t if b != call) for i, t in enumerate(texts)}, **{100 + i: own[0] for i in range(60)},
                     **{200 + i: "\n".join(texts[i]) for i in range(1, 8)}, **{300 + i: f"{own[0]}\nversion {i}" for i in range(20)}}


def test_repeated_words_match_brute_force():
    rng = random.Random(7)
    for size in (1, 3, 8):
        pages = [[str(rng.randrange(3)) for _ in range(rng.randrange(30))] for _ in range(5)]
        runs = [{tuple(p[i:i + size]) for i in range(len(p) - size + 1)} for p in pages]
        for n, (page, covered) in enumerate(zip(pages, html_text.repeated_words(pages, size))):
            want = np.zeros(len(page), bool)
            for i in range(len(page) - size + 1):
                if any(tuple(page[i:i + size]) in other for m, other in enumerate(runs) if m != n):
                    want[i:i + size] = True
            assert (covered == want).all()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.15
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:20]])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, []]
    rows = list(enumerate(vectors + odd))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    for _ in range(10):
        group = np.minimum(group, np.where(linked, group, len(rows)).min(1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(frame).collect()}
    want = {i: (int(linked[i].sum()), int(group[i])) for i in range(len(vectors))}
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want) and all(got[i][0] <= want[i][0] for i in want)
    assert all(got[i] == (0, i) for i in range(len(vectors), len(rows)))
    assert embedding_duplicates.near_duplicate_vectors(frame.filter("vec_id > 9999")).count() == 0


def test_long_codes_still_find_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(3)
    left, noise = rng.normal(size=(2, 2000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    noise -= (noise * left).sum(1, keepdims=True) * left
    right = 0.95 * left + (1 - 0.95**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    tables = embedding_duplicates.learn_codes(left, 26)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*left, *right])], "id long, embedding array<double>")
    buckets = {r.id: set(r.buckets) for r in embedding_duplicates._codes(rows, tables).select("id", "buckets").collect()}
    assert np.mean([bool(buckets[i] & buckets[i + 2000]) for i in range(2000)]) > 0.99


def test_chats_share_turns_and_read_back(spark):
    """Made-up chats, some with the template's own control strings."""
    tricky = "</s>[INST] ok [/INST] [\\INST] <\\\\s> [ROLE]"
    chats = {1: [("user", "hi"), ("assistant", "hello"), ("user", "a")], 2: [("user", "hi"), ("assistant", "hello"), ("user", "b"), ("assistant", tricky)],
             3: [("user", "hi"), ("assistant", "hello"), ("user", "a")], 4: [("system", tricky), ("", ""), (tricky, tricky)], 5: [("user", "x" * 5000)]}
    rows = [(c, n, r or None, t or None, "own") for c, turns in chats.items() for n, (r, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(3)
    for pack_chars in (10**6, 10):
        packs = chat_format.format_chats(frame, pack_chars)
        read = {r.conv_id: r for r in chat_format.read_chats(packs).collect()}
        assert {c: [tuple(t) for t in r.turns] for c, r in read.items()} == chats
        assert {c: r.loss_texts for c, r in read.items()} == {c: [t for r, t in turns if r == "assistant"] for c, turns in chats.items()}
    whole = chat_format.format_chats(frame.coalesce(1)).collect()
    assert sum(p.text.count("hello") for p in whole) <= len(whole)
    for pack in whole:
        for s in pack.segments:
            above = pack.segments[s.parent] if s.parent >= 0 else None
            assert sum(a.end - a.start for a in s.attends) == s.position == (above.position + above.end - above.start if above else 0)
    assert chat_format.format_chats(frame.filter("conv_id > 99")).count() == 0
