"""Made-up web pages with known main text, to train the extraction of main text on.

Pages are put together from the usual parts of a web page in random order, nesting and markup.
"""

from __future__ import annotations

import random

#: Names that pages give to the element around the article.
ARTICLE = """article content main post entry story body text page single news blog article-body
    post-content entry-content main-content story-body page-content""".split()
#: Names within an article, which say nothing about its end.
NEUTRAL = "intro lead wrap inner text-block columns read-more section-2 figure quote highlight box".split()
#: The other parts of a page: their own element, if HTML has one, and usual names.
PARTS = {
    "menu": ("nav", "menu nav navbar navigation main-menu breadcrumb breadcrumbs links topnav toc"),
    "header": ("header", "header masthead top site-header logo branding topbar"),
    "footer": ("footer", "footer bottom site-footer copyright legal colophon imprint"),
    "sidebar": ("aside", "sidebar aside related widget widgets recommended popular trending secondary"),
    "notice": ("div", "notice cookie cookies consent cookie-banner alert gdpr popup modal overlay banner"),
    "advert": ("div", "ad ads advert advertisement adverts sponsor sponsored promo promotion adbox"),
    "form": ("form", "form search newsletter subscribe signup login contact-form searchform"),
    "comments": ("section", "comments comment comment-list responses replies discussion disqus respond reply"),
    "share": ("div", "share social sharing tools pagination pager tags meta"),
}


def _words(r: random.Random, low: int, high: int) -> str:
    return " ".join("w" * r.randint(1, 9) + str(r.randrange(10 ** 6)) for _ in range(r.randint(low, high)))


def _open(r: random.Random, own: str, names: list[str]) -> tuple[str, str]:
    tag = own if r.random() < 0.5 else "div"
    # A section may be anything, so only its name tells what it is.
    name = "" if tag not in ("div", "section") and r.random() < 0.6 else f' {r.choice(("class", "id"))}="{r.choice(names)}"'
    return f"<{tag}{name}>", f"</{tag}>"


def _part(r: random.Random, kind: str) -> str:
    own, names = PARTS[kind]
    start, end = _open(r, own, names.split())
    if kind in ("menu", "share") or kind in ("header", "footer", "sidebar") and r.random() < 0.5:
        items = "".join(f'<li><a href="/x">{_words(r, 1, 5)}</a></li>' for _ in range(r.randint(2, 9)))
        return f"{start}<ul>{items}</ul>{end}"
    if kind == "form":
        return f"{start}<label>{_words(r, 1, 4)}</label><input><button>{_words(r, 1, 2)}</button>{end}"
    if kind == "comments":
        items = "".join(f"<div class=comment><p>{_words(r, 3, 60)}</p></div>" for _ in range(r.randint(1, 6)))
        return f"{start}<h3>{_words(r, 1, 3)}</h3>{items}{end}"
    text = _words(r, 2, 30)
    return start + (text if r.random() < 0.6 else f"<p>{text}</p>") + end


def labelled_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of the blocks that belong to its article."""
    r = random.Random(seed)
    content: set[str] = set()

    def block(tag: str, low: int, high: int) -> str:
        text = _words(r, low, high)
        content.add(text)
        return f"<{tag}>{text}</{tag.split()[0]}>"

    def link(tag: str) -> str:
        text = _words(r, 1, 12)
        content.add(text)
        return f"<{tag}><a href=/x>{text}</a></{tag}>"

    def piece() -> str:
        kind = r.random()
        if kind < 0.66:
            return block("p", 1, 150)
        if kind < 0.74:
            return block(r.choice(("h2", "h3")), 1, 9)
        if kind < 0.8:
            return "<ul>" + "".join(link("li") if r.random() < 0.15 else block("li", 1, 30)
                                    for _ in range(r.randint(2, 6))) + "</ul>"
        if kind < 0.86:
            rows = ("".join(block(r.choice(("td", "td", "th")), 1, 6) for _ in range(3)) for _ in range(r.randint(1, 5)))
            return "<table><tr>" + "<tr>".join(rows) + "</table>"
        if kind < 0.91:
            return link("p")
        if kind < 0.95:
            return block(r.choice(("div", f"div class={r.choice(NEUTRAL)}")), 1, 60)
        return block(r.choice(("blockquote", "pre", "figcaption", "dd")), 2, 50)

    def nested(depth: int) -> list[str]:
        """Some pieces, with groups of them in plain or neutrally named elements."""
        out = []
        for _ in range(r.randint(1, 12) if not depth else r.randint(1, 5)):
            if depth < 3 and r.random() < 0.12:
                tag = r.choice(("section", "div"))
                name = f" class={r.choice(NEUTRAL)}" if r.random() < 0.4 else ""
                out.append(f"<{tag}{name}>{''.join(nested(depth + 1))}</{tag}>")
            else:
                out.append(piece())
        return out

    inner = ([block("h1", 1, 14)] if r.random() < 0.8 else []) + nested(0)
    for kind in ("advert", "share", "form", "comments", "notice", "sidebar"):
        if r.random() < 0.15:
            inner.insert(r.randint(1, len(inner)), _part(r, kind))
    article, layout = "".join(inner), r.random()
    if layout < 0.6:
        start, end = _open(r, r.choice(("article", "main")), ARTICLE)
        article = start + article + end
    elif layout < 0.85:
        tags = r.choices(("div", "div", "section", "main"), k=r.randint(1, 4))
        article = "".join(f"<{t}>" for t in tags) + article + "".join(f"</{t}>" for t in reversed(tags))
    if r.random() < 0.3:
        start, end = _open(r, "main", ["container", "wrapper", "layout", "row"])
        article = start + article + (_part(r, "sidebar") if r.random() < 0.5 else "") + end
    before = [_part(r, k) for k in ("notice", "header", "menu", "advert", "form") if r.random() < 0.5]
    after = [_part(r, k) for k in ("share", "comments", "sidebar", "advert", "form", "notice", "footer")
             if r.random() < 0.4]
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>", content
