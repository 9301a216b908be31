"""Labelled web pages to learn text extraction from, built by rule from common ways of marking up a page."""

from __future__ import annotations

import random

#: Containers of the main text; of what surrounds it; of what interrupts it.
MAIN = ["<article>", "<article>", "<main>", '<main role="main">', '<div class="article-body">', '<div class="post-content">', '<div id="content">', '<section class="story">', '<div class="entry">', "<main><article>"]
BEFORE = ["<nav>", "<header>", '<div class="menu">', '<ul class="navigation">', '<div id="header">', '<div class="breadcrumb">', '<div role="navigation">', '<div class="cookie-notice">', '<div class="banner">', '<div role="banner">', '<form class="search">', '<div class="consent">', '<div class="notice">', "<dialog>"]
AFTER = ["<footer>", "<aside>", '<div class="sidebar">', '<div id="footer">', '<section class="comments">', '<div id="comments">', '<div class="related">', '<div role="complementary">', '<form class="newsletter">', '<div class="comment-list">', '<div role="contentinfo">', '<div class="widget">']
WITHIN = ['<div class="ad">', '<div class="advert">', '<aside class="ad">', '<div class="share">', '<div class="social">', '<div class="promo">', '<form class="subscribe">', "<aside>", '<div class="sponsored">', '<ins class="ads">']


def closing(opening: str) -> str:
    """The end tags for a run of start tags."""
    return "".join(f"</{part.split()[0].rstrip('>')}>" for part in reversed(opening.split("<")[1:]))


def labelled_pages(count: int = 400, seed: int = 11) -> list[tuple[str, list[str]]]:
    """Pages with the blocks of their main text, in order; the words are invented."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeiounrtslmdkß é"[:14], k=draw.randrange(2, 10)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randrange(low, high)))
    sentence = lambda: words(2, 18).capitalize() + draw.choice([".", ".", ".", "!", "?", ":"])
    prose = lambda most: " ".join(sentence() for _ in range(draw.randrange(1, most)))
    linked = lambda: f'<a href="/{word()}">{words(1, 4)}</a>'

    def surrounding(opening: str) -> str:
        kind = draw.randrange(4)
        if kind == 0:
            inside = "<ul>" + "".join(f"<li>{linked()}</li>" for _ in range(draw.randrange(2, 9))) + "</ul>"
        elif kind == 1:
            inside = f"<p>{prose(5)}</p>" * draw.choice([1, 1, 2])
        elif kind == 2:
            inside = f"<h3>{words(1, 5)}</h3><p>{prose(4)}</p><button>{words(1, 3)}</button>"
        else:
            inside = prose(4)
        return opening + inside + closing(opening)

    pages = []
    for _ in range(count):
        title = words(2, 9).capitalize()
        opening, body, main = draw.choice(MAIN), [f"<h1>{title}</h1>"], [title]
        for _ in range(draw.choice([1, 2, 3, 5, 8, 15, 30])):
            text, kind = prose(7), draw.randrange(12)
            if kind == 0:
                body.append(surrounding(draw.choice(WITHIN)))
                continue
            tag = {1: "h2", 2: "li", 3: "blockquote", 4: "td", 5: "pre", 6: "div"}.get(kind, "p")
            text = words(1, 4) if tag in ("h2", "td") or kind == 7 else text
            body.append(f"<{tag}>{text}</{tag}>" if kind != 8 else f"<{tag}><b>{text}<br>")
            main.append(text)
        before = [surrounding(part) for part in draw.sample(BEFORE, draw.randrange(1, 4))]
        after = [surrounding(part) for part in draw.sample(AFTER, draw.randrange(1, 4))]
        if draw.random() < 0.15:
            body.append(surrounding(draw.choice(['<section class="comments">', '<div id="comments">'])))
        pages.append(("<html><body>" + "".join(before) + opening + "".join(body) + closing(opening) + "".join(after) + "</body></html>", main))
    return pages
