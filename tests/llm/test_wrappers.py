from __future__ import annotations

import pytest

from cinerank.llm.wrappers import content_nodes, extract_main_text, match_trees


def page(number, body, after=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<header>Site</header><nav><ul><li><a href=/>Menu {number}</a></ul></nav><div class='ad'>Buy {number}</div>"
            f"{body}<footer>&copy; {number}</footer>{after}</body></html>")


def texts(spark, rows):
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert len(found) == len(rows)
    return {r["page_id"]: r["text"] for r in found}


def test_article_is_kept_whole(spark):
    rows = [(i, f"http://h.example/{i}", page(i, f"<article><h1>Same title</h1><p><b>One &amp; {i}.<br><p>  Two\n lines</p>"
                                                 f"<div class=comments>No</div><ul><li>a<li>b</ul></article>"))
            for i in range(4)]
    assert texts(spark, rows) == {i: f"Same title\nOne & {i}.\nTwo lines\na\nb" for i in range(4)}


def test_template_is_learned_where_nothing_names_the_article(spark):
    rows = [(i, "http://d.example/", page(i, f"<div><p>Welcome to this site</p></div><div><section><p>Story {i} {'x' * i}</p>"
                                             f"<p>More</p></section></div>")) for i in range(1, 5)]
    found = texts(spark, rows)
    assert found[2].endswith("Story 2 xx\nMore") and found[3].endswith("Story 3 xxx\nMore")
    assert found == {i: f"Story {i} {'x' * i}\nMore" for i in range(1, 5)}


def test_headline_and_lead_beside_a_long_story_stay(spark):
    rows = [(i, "http://d.example/", page(i, f"<div><h1>Headline {i}</h1><p>Lead {i}</p><div><p>{f'Long story {i} ' * 50}</p></div></div>"))
            for i in range(4)]
    assert texts(spark, rows) == {i: f"Headline {i}\nLead {i}\n{(f'Long story {i} ' * 50).strip()}" for i in range(4)}


def test_names_of_asides_around_the_article_lose_nothing(spark):
    bodies = ["<div class=has-sidebar><article><p>Story {0}</p></article><div class=sidebar><p>More {0}</p></div></div>",
              "<div class='content no-sidebar'><h1>Head {0}</h1><p>Story {0} is long enough</p></div>",
              "<main><div class=elementor-widget><p>Story {0} is long enough</p></div><div id=comments><p>No {0}</p></div></main>"]
    wanted = ["Story {0}", "Head {0}\nStory {0} is long enough", "Story {0} is long enough"]
    rows = [(10 * k + i, f"http://h{k}.example/", page(i, body.format(i))) for k, body in enumerate(bodies) for i in range(3)]
    rows.append((99, "http://single.example/", page(9, bodies[1].format(9))))
    assert texts(spark, rows) == {10 * k + i: text.format(i) for k, text in enumerate(wanted) for i in range(3)} \
        | {99: wanted[1].format(9)}


def test_template_inside_the_article_is_left_out(spark):
    rows = [(i, "http://t.example/", page(i, f"<main><ol><li>Home<li>News</ol><article><h1>Title {i}</h1><p>Story {i}</p>"
                                             f"<section><p>All rights reserved</p></section></article></main>")) for i in range(6)]
    assert texts(spark, rows) == {i: f"Title {i}\nStory {i}" for i in range(6)}


@pytest.mark.parametrize("count", [2, 4, 5, 50])
def test_rules_are_the_same_for_any_number_of_pages(spark, count):
    deep, end = "<div>" * 62, "</div>" * 62
    bodies = [("<div>Menu Home About</div><div>Story {0}</div><div>Copyright ACME</div>", "Story {0}"),
              (f"<div><ul><li>Menu {{0}}</ul></div>{deep}<article><p>Long story {{0}}</p></article>{end}", "Long story {0}"),
              ("<article><h1>Same title</h1><p>Story {0}</p></article>", "Same title\nStory {0}"),
              ("<div><div>Story {0}</div><div>Follow us</div><div>End {0}</div></div>", "Story {0}\nEnd {0}")]
    rows = [(100 * k + i, f"http://h{k}.example/", f"<html><body>{body.format(i)}</body></html>")
            for k, (body, _) in enumerate(bodies) for i in range(count)]
    assert texts(spark, rows) == {100 * k + i: text.format(i) for k, (_, text) in enumerate(bodies) for i in range(count)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "http://one.example", "plain &lt;text&gt;"), (4, "http://one.example", "<div>" * 3000 + "deep"),
            (5, "http://two.example", "<article><p>same</p></article>"), (6, "http://two.example", "<article><p>same</p></article>"),
            (7, "http://x", "<p>a</b></i></p></div>b<!-- c --><![CDATA[d]]>")]
    found = texts(spark, rows)
    assert found[1] == found[2] == "" and found[3] == "plain <text>" and found[4] == "deep" and found[5] == found[6] == "same"
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0


def test_tree_matching_skips_extra_nodes():
    one = [(-1, ""), (0, "div"), (1, "p"), (0, "article"), (3, "p")]
    other = [(-1, ""), (0, "article"), (1, "h1"), (1, "p")]
    assert match_trees(one, other) == {0: 0, 3: 1, 4: 3}
    assert content_nodes(one, {2: 50, 4: 10}) == [3, 4]
