"""Labelled web pages to learn from, made up from the parts and names that common sites use.

Each page has a main text among menus, notices, adverts, side columns, forms,
reader comments and a footer. Words are made up; only the layout, the names of
elements and the lengths and links of texts carry information.
"""

from __future__ import annotations

import random

# For each part: the elements it may be, and the names it may have as a class or id.
MAIN = ("article main div section td", "article post entry entry-content post-content content story article-body main text post-body blog-post page-content")
PARTS = {
    "menu": ("nav ul div header", "nav menu navbar navigation main-nav topnav breadcrumb breadcrumbs tabs pagination pager links"),
    "header": ("header div", "header masthead site-header top branding logo tagline"),
    "side": ("aside div section", "sidebar side widget related recommended read-more popular trending rail secondary about-author tags"),
    "notice": ("div section aside p", "notice cookie cookies consent banner alert message popup modal gdpr privacy subscribe newsletter paywall disclaimer warning"),
    "advert": ("div aside section ins p", "ad ads advert advertisement adsense sponsored promo promotion sponsor commercial partner"),
    "form": ("form", "search form login signup contact subscribe"),
    "share": ("div ul p", "share social sharing buttons follow like meta byline"),
    "comments": ("section div ol", "comments comment discussion replies reply respond disqus comment-list reader-comments responses feedback"),
    "footer": ("footer div", "footer foot copyright legal site-footer bottom colophon imprint"),
}
PLAIN = "div section td p ul ol"  # elements that say little about their part unless they have a name
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu an er in on un".split()


class _Maker:
    def __init__(self, seed: int):
        self.rng, self.main = random.Random(seed), []

    def words(self, least: int, most: int) -> str:
        pick = self.rng.choice
        n = int(least * (most / least) ** self.rng.random())
        return " ".join("".join(pick(SYLLABLES) for _ in range(self.rng.randint(1, 4))) for _ in range(n)).capitalize()

    def element(self, part: tuple[str, str], inside: str) -> str:
        tag = self.rng.choice(part[0].split())
        named = tag in PLAIN.split() or self.rng.random() < 0.6
        name = f' {self.rng.choice(["class", "class", "id"])}="{self.rng.choice(part[1].split())}"' if named else ""
        return f"<{tag}{name}>{inside}</{tag}>"

    def prose(self, least: int = 1, most: int = 5) -> str:
        tag = self.rng.choice(["p", "p", "div", "li", ""])
        ends = f"</{tag}>" if tag else "<br>"
        return "".join((f"<{tag}>" if tag else "") + self.words(2, 60) + self.rng.choice([".", ".", "!", ""]) + ends for _ in range(self.rng.randint(least, most)))

    def links(self) -> str:
        items = [f'<a href="#">{self.words(1, 5)}</a>' for _ in range(self.rng.randint(1, 8))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def other(self, kind: str) -> str:
        inside = self.links() if kind in ("menu", "share") else self.rng.choice([self.prose, self.prose, self.links])()
        if kind == "form":
            inside = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>" + self.rng.choice(["", inside])
        if kind == "comments":
            inside = f"<h3>{self.words(1, 4)}</h3>" + "".join(self.element(PARTS[kind], f"<b>{self.words(1, 2)}</b>{self.prose()}") for _ in range(self.rng.randint(1, 5)))
        if kind == "footer" and self.rng.random() < 0.6:
            inside = f"&copy; {self.words(1, 20)}. " + inside
        return self.element(PARTS[kind], inside)

    def text(self) -> str:
        """The main text; each of its blocks is noted in ``main``."""
        blocks = [("h1", self.words(2, 12))] * (self.rng.random() < 0.8)
        for _ in range(self.rng.randint(1, 14)):
            tag = self.rng.choice(["p"] * 12 + ["h2", "li", "blockquote", "pre", "div"])
            blocks.append((tag, self.words(1, 120) + ("" if tag == "h2" else ".")))
        self.main += [text for _, text in blocks]
        out = []
        for tag, text in blocks:
            if self.rng.random() < 0.1:
                words = text.split(" ")
                text = f'<a href="#">{words[0]}</a> ' + " ".join(words[1:]) if len(words) > 1 else text
            out.append(f"<{tag}>{text}" + (f"</{tag}>" if tag != "p" or self.rng.random() < 0.8 else ""))
            if self.rng.random() < 0.06:
                out.append(self.other(self.rng.choice(["advert", "side", "share", "notice"])))
        return "".join(out)

    def page(self) -> str:
        some = lambda kinds, chance: "".join(self.other(k) for k in kinds.split() if self.rng.random() < chance)
        inner = self.text() + some("share comments form", 0.15)
        main = some("menu share", 0.1) + self.element(MAIN, inner) + some("share side comments", 0.3)
        if self.rng.random() < 0.5:
            main = self.element(("div main section", "page wrapper container row layout content main site inner"), some("side advert", 0.2) + main + some("side form", 0.2))
        return "<html><head><title>x</title></head><body>" + some("header menu notice advert form", 0.5) + main + some("comments side notice advert menu footer", 0.45) + "</body></html>"


def labelled_pages(n: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """``n`` pages, each with the blocks of its main text; the same for equal arguments."""
    made = []
    for i in range(n):
        maker = _Maker(seed * 1_000_003 + i)
        made.append((maker.page(), maker.main))
    return made
