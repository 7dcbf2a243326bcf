"""Labelled pages on which the main-text extractor is fitted.

The pages are made up: layouts common on the web, filled with filler words.
Text that is not part of the article begins with ``ASIDE_MARK``.
"""

from __future__ import annotations

import random

# A private-use character, which no filler contains.
ASIDE_MARK = "\ue000"

FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore".split()

# What stands beside an article: its usual elements, and class or id names.
ASIDES = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "breadcrumb", "topnav"]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "branding"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "legal"]),
    "sidebar": (["aside", "div"], ["sidebar", "side", "related", "widget", "recommended"]),
    "notice": (["div", "section"], ["cookie", "notice", "consent", "banner", "popup", "newsletter"]),
    "advert": (["div", "aside"], ["ad", "ads", "advert", "sponsored", "promo"]),
    "comments": (["section", "div", "ol"], ["comments", "comment", "replies", "discussion"]),
    "share": (["div", "ul"], ["share", "social", "tags"]),
    "form": (["form"], ["search", "subscribe", "login", "contact"]),
}
ARTICLE_NAMES = ["content", "post", "entry", "article-body", "story", "main", "text"]


def _words(rng: random.Random, low: int, high: int, mark: str = "") -> str:
    sentence = " ".join(rng.choices(FILLER, k=rng.randint(low, high)))
    return mark + sentence.capitalize() + rng.choice([".", ".", ".", "", "!", "?"])


def _aside(rng: random.Random, role: str) -> str:
    tags, names = ASIDES[role]
    tag, name = rng.choice(tags), rng.choice(names)
    told_by_tag = tag in ("nav", "header", "footer", "aside", "form")
    mark = f' {rng.choice(["class", "class", "id"])}="{name}"' if not told_by_tag or rng.random() < 0.5 else ""
    say = lambda low, high: _words(rng, low, high, ASIDE_MARK)
    if role in ("menu", "share"):
        inner = "".join(f'<li><a href="/x">{say(1, 2)}</a></li>' for _ in range(rng.randint(3, 8)))
    elif role == "comments":
        inner = "".join(f"<p>{say(3, 60)}</p>" for _ in range(rng.randint(1, 6)))
    elif role == "form":
        inner = f"<label>{say(1, 4)}</label><input><p>{say(2, 12)}</p>"
    elif rng.random() < 0.5:
        inner = ("&copy; " if role == "footer" else "") + say(2, 25)
    else:
        inner = "".join(rng.choice([f"<p>{say(2, 40)}</p>", f"<h3>{say(1, 5)}</h3>"]) for _ in range(rng.randint(1, 4)))
    return f"<{tag}{mark}>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    tag = rng.choice(["article", "article", "main", "div"])
    mark = f' class="{rng.choice(ARTICLE_NAMES)}"' if tag == "div" or rng.random() < 0.4 else ""
    say = lambda low, high: _words(rng, low, high)
    body = [f"<h1>{say(1, 12)}</h1>"]
    for _ in range(rng.randint(1, 14)):
        body.append(rng.choice([
            f"<p>{say(1, 90)}</p>", f"<p>{say(8, 60)}</p>", f"<p>{say(1, 4)}</p>", f"<h2>{say(1, 7)}</h2>",
            f'<p>{say(5, 30)} <a href="/y">{say(1, 3)}</a> {say(5, 30)}</p>',
            f"<ul><li>{say(2, 20)}</li><li>{say(2, 20)}</li></ul>", f"<blockquote>{say(5, 40)}</blockquote>"]))
        if rng.random() < 0.1:
            body.append(_aside(rng, rng.choice(["advert", "share", "sidebar", "notice", "form"])))
    if rng.random() < 0.2:
        body.append(_aside(rng, "comments"))
    return f"<{tag}{mark}>{''.join(body)}</{tag}>"


def labelled_pages(count: int, seed: int = 5) -> list[str]:
    """Pages in which ``ASIDE_MARK`` begins every text that is not part of the article."""
    rng = random.Random(seed)
    some = lambda *roles: "".join(_aside(rng, role) for role in roles if rng.random() < 0.5)
    return ["<html><body>" + some("notice", "header", "menu", "advert", "form") + _article(rng)
            + some("share", "comments", "sidebar", "advert", "form", "footer") + "</body></html>" for _ in range(count)]
