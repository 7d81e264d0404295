"""Generated web pages with known main text, to train and test the block labeller.

All words, names and page texts here are invented.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

_SYLLABLES = "an be co da el fi ge ha in jo ka lu me no or pa re si ta un ver wi zo th er ing ly st tion ou ch".split()
_MAIN = ('<article>', '<article class="{r}">', '<main>', '<main id="{r}"><article>', '<div class="content">', '<div id="content">',
         '<div class="article-body">', '<div class="post-content">', '<div class="entry">', '<section class="story">', '<div id="main" class="{r}">',
         '<div class="post"><div class="{r}">', '<div role="main">', '<div class="text">', '<div itemprop="articleBody" class="body-copy">')
_BOXES = {
    "menu": ('<nav>', '<div class="nav">', '<div id="menu">', '<ul class="menu-items">', '<div class="breadcrumbs">', '<div role="navigation">', '<div class="navbar">'),
    "header": ('<header>', '<div class="header">', '<div id="masthead">', '<header class="site-header">', '<div class="topbar">'),
    "footer": ('<footer>', '<div class="footer">', '<div id="footer">', '<footer class="{r}">', '<div class="copyright">', '<div role="contentinfo">'),
    "side": ('<aside>', '<div class="sidebar">', '<div id="sidebar">', '<aside class="related">', '<div class="widget">', '<div class="related-posts">', '<section class="more-stories">'),
    "notice": ('<div class="cookie-notice">', '<div class="notice">', '<div class="alert">', '<div id="cookie-banner">', '<div class="consent">', '<div role="alert">', '<div class="message">', '<div class="gdpr popup">'),
    "advert": ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div id="banner">', '<div class="sponsored">', '<div class="promo">', '<aside class="ad">', '<div class="ad-slot">'),
    "form": ('<form>', '<form class="search">', '<form id="subscribe">', '<div class="newsletter"><form>', '<div class="login-form">', '<form action="/s">'),
    "comments": ('<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div id="disqus">', '<section class="comments">', '<div class="comment">', '<div class="replies">', '<ul class="reader-comments">'),
    "share": ('<div class="share">', '<div class="social">', '<ul class="tags">', '<div class="byline-links">'),
}
_CUES = {"menu": "home about contact menu", "header": "search login menu", "footer": "© copyright rights reserved privacy terms imprint", "side": "related popular latest more",
         "notice": "cookies accept consent we use this site", "advert": "advertisement sponsored buy now offer", "form": "subscribe email name send search password",
         "comments": "reply comment says posted ago", "share": "share tweet tags print"}


def labelled_pages(n: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """``n`` pages, each with the set of the texts of its main blocks."""
    rng = Random(seed)
    pick = rng.choice
    vocabulary = ["".join(pick(_SYLLABLES) for _ in range(rng.randrange(1, 5))) for _ in range(20_000)]

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randrange(low, high)))

    def opened(tag: str) -> tuple[str, str]:
        tag = tag.replace("{r}", words(1, 2))
        names = [t.split()[0].strip("<>") for t in tag.split("<")[1:]]
        return tag, "".join(f"</{t}>" for t in reversed(names))

    def box(kind: str) -> str:
        start, end = opened(pick(_BOXES[kind]))
        cues, parts = _CUES[kind].split(), []
        if rng.random() < 0.4 and kind in ("header", "footer", "side", "notice", "advert", "comments"):  # text without elements of its own
            return start + f"{pick(cues) if rng.random() < 0.5 else ''} {words(1, 40)}" + end
        for _ in range(rng.randrange(1, 7)):
            text = words(1, 5) if kind in ("menu", "share", "form") else words(1, 40)
            if rng.random() < 0.4:
                text = f"{pick(cues)} {text}"
            if start.startswith(("<ul", "<ol")) or kind in ("menu", "share") and rng.random() < 0.7:
                parts.append(f'<li><a href="/{words(1, 2)}">{text}</a></li>' if kind in ("menu", "share") else f"<li>{text}</li>")
            elif kind == "form":
                parts.append(pick((f"<label>{text}</label><input name=q>", f"<button>{text}</button>", f"<p>{text}</p>")))
            elif kind == "comments":
                parts.append(pick((f"<p>{text}</p>", f'<div class="comment"><b>{words(1, 3)}</b><p>{text}</p></div>', f'<article class="comment"><p>{text}</p></article>')))
            else:
                parts.append(pick((f"<p>{text}</p>", f"<div>{text}</div>", text, f'<h3>{text}</h3>', f'<p><a href="#">{text}</a></p>')))
        inner = "".join(parts)
        if kind == "menu" and "<li>" in inner and not start.startswith("<ul"):
            inner = f"<ul>{inner}</ul>"
        return start + inner + end

    for _ in range(n):
        marks: set[str] = set()

        def main(text: str, marks: set[str] = marks) -> str:
            marks.add(text)
            return text

        start, end = opened(pick(_MAIN))
        body = [f"<{t}>{main(words(2, 12))}</{t}>" for t in [pick(("h1", "h1", "h2"))] if rng.random() < 0.85]
        for _ in range(rng.randrange(1, 14) if rng.random() < 0.97 else rng.randrange(50, 150)):
            text = words(1, 5) if rng.random() < 0.15 else words(5, 70)
            kind = rng.random()
            if kind < 0.6:
                body.append(f"<p>{main(text)}" + "</p>" * (rng.random() < 0.9))
            elif kind < 0.7:
                first, last = words(2, 9), words(2, 9)
                body.append(f'<p>{first} <a href="/x">{text}</a> {last}</p>')
                main(f"{first} {text} {last}")
            elif kind < 0.76:
                body.append(f"<p><b>{main(text)}<br>")
            elif kind < 0.82:
                body.append("<ul>" + "".join(f"<li>{main(words(2, 15))}</li>" for _ in range(rng.randrange(1, 5))) + "</ul>")
            elif kind < 0.88:
                body.append(f"<{pick(('h2', 'h3'))}>{main(words(1, 8))}</h2>")
            elif kind < 0.92:
                body.append(f"<{'blockquote'}>{main(text)}</blockquote>")
            elif kind < 0.95:
                body.append(f"<div>{main(text)}</div>")
            else:
                body.append(box(pick(("advert", "side", "share", "notice", "form"))))
        if rng.random() < 0.15:
            body.append(box("comments"))
        before = [box(k) for k in ("menu", "header", "notice", "advert", "form", "side", "menu") if rng.random() < 0.35]
        after = [box(k) for k in ("advert", "share", "comments", "side", "form", "notice", "footer", "footer") if rng.random() < 0.35]
        wrap = opened('<div class="{r}">') if rng.random() < 0.4 else ("", "")
        yield ("<html><head><title>x</title></head><body>" + "".join(before) + wrap[0] + start + "".join(body) + end
               + "".join(after) + wrap[1] + "</body></html>", marks)
