"""Main text of pages with markup as it occurs; all texts are made up for the tests."""

import random

import pytest

from quarry.llm import page_text

TREE = page_text.train_block_classifier()


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


TEXT = prose(40, 1)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>All news</a><li><a href=/c>About us</a></ul>"

MARKUP = {
    "named anchor": (f'<a name="x"><p>{TEXT}</p><p>{prose(30, 2)}</p>', f"{TEXT} {prose(30, 2)}"),
    "empty anchor": (f'<a id="top"/><p>{TEXT}</p>', TEXT),
    "link never closed": (f"<p>{TEXT} <a href=x>more<p>{prose(30, 2)}<p>{prose(25, 3)}",
                          f"{TEXT} more {prose(30, 2)} {prose(25, 3)}"),
    "link around blocks": (f"<article><p>{TEXT}</p></article><a href=/x><div>{prose(9, 2)}</div></a>", TEXT),
    "open comments": (f'<article class="post comments-open"><p>{TEXT}</p></article>', TEXT),
    "open comments on a wrapper": (f'<div class="comments-open"><article>{TEXT}</article></div>', TEXT),
    "comment articles": (f'<article>{TEXT}</article><article class="comment depth-1">{prose(30, 2)}</article>', TEXT),
    "button never closed": (f"<article><button>Share<p>{TEXT}</p></article>", TEXT),
    "button": (f"<article><p>{TEXT} <button>Copy <b>this</b></button> end</p></article>", f"{TEXT} end"),
    "title in a named header": (f'<article><div class="post-header"><h1>Title</h1></div><p>{TEXT}</p></article>',
                                f"Title {TEXT}"),
    "named header of the site": (f'<div class="header"><p>{prose(20, 2)}</p></div><article>{TEXT}</article>', TEXT),
    "advert in a paragraph": (f'<article><p>{TEXT} <span class="ad">Buy <span>now</span> more</span> end</p></article>',
                              f"{TEXT} end"),
    "inline advert never closed": (f'<article><p>{TEXT} <span class="ad">Buy now<p>after</p></article>', f"{TEXT} after"),
    "names in program code": ('<article><pre><span class="comment"># how</span> x = 1</pre></article>', "# how x = 1"),
    "hidden by style": (f'<article><p>{TEXT}</p><div style="color:red; display: none">{TEXT}</div></article>', TEXT),
    "hidden inline": (f'<article><p>{TEXT} <i hidden>secret</i> end</p></article>', f"{TEXT} end"),
    "nested lists": (f"<article><ul><li>one<ul><li>two<li>three</ul><li>four</ul>{TEXT}</article>",
                     f"one two three four {TEXT}"),
    "articles in list items": (f"<ul><li><article>{TEXT}</article><li><article>{prose(9, 2)}</article></ul>",
                               f"{TEXT} {prose(9, 2)}"),
}


@pytest.mark.parametrize("name", MARKUP)
def test_markup(name):
    html, main = MARKUP[name]
    for page in (html, f"<html><head><title>T</title></head><body><nav>{MENU}</nav>{html}<footer>end</footer>"):
        assert page_text.main_text(page, TREE) == main


def unmarked_page(seed):
    """Blocks of a page without any telling markup: html, words, links, whether it is main text."""
    draw = random.Random(seed)
    linked = lambda n, k: (" ".join(f"<a href=/{j}>{w}</a>" for j, w in enumerate(prose(n, k).split())), n, 0)
    blocks = [linked(draw.randint(1, 3), f"{seed} menu {k}") for k in range(draw.randint(3, 7))]
    blocks.append((prose(draw.randint(4, 9), f"{seed} title"), 1, 1))
    for k in range(draw.randint(3, 9)):
        n = draw.choice([draw.randint(25, 120), draw.randint(25, 120), draw.randint(8, 20)])
        text = prose(n, f"{seed} {k}")
        if draw.random() < 0.3:
            text = f"{text} <a href=/r>{prose(2, k)}</a> {prose(4, k)}"
        blocks.append((text, n, 1))
    return blocks + [linked(draw.randint(3, 9), f"{seed} related {k}") for k in range(draw.randint(2, 5))]


def test_words_and_links_decide_without_telling_markup():
    """Pages that the tree was not trained on, made of plain blocks alone."""
    right = total = 0
    for seed in range(300):
        blocks = unmarked_page(seed)
        _, features = page_text.text_blocks("".join(f"<div>{html}</div>" for html, _, _ in blocks))
        assert len(features) == len(blocks) and (features[:, -1] == page_text.PLAIN).all()
        right += sum(page_text.is_main(TREE, row) == main for row, (_, _, main) in zip(features, blocks))
        total += len(blocks)
    assert right / total > 0.95


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert page_text.extract_main_text(none).collect() == []
