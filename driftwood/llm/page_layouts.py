"""Made-up pages with known main text, to train a block labeller on.

Sites differ in the elements and class names they use, in what surrounds an
article and in what stands inside it. Pages are drawn from the customary ones.
"""

from __future__ import annotations

import random

from driftwood.llm.page_blocks import Block, read_blocks

# Class names that sites give to the parts of a page, and words typical of them.
MAIN_NAMES = ["content", "main content", "post body", "entry content", "article body", "story", "text", "page body",
              "post", "article text", "body copy", "single post content", "prose", "markdown body", "wysiwyg", "detail"]
PARTS = {
    "menu": (["nav", "menu", "navbar", "main menu", "navigation", "breadcrumb", "topnav", "toc", "tabs", "links"],
             ["home", "about", "contact", "news", "next", "menu"]),
    "header": (["header", "masthead", "site header", "logo", "branding", "top bar", "banner"], ["welcome", "search", "login"]),
    "footer": (["footer", "site footer", "copyright", "legal", "bottom", "imprint"], ["©", "copyright", "rights", "privacy"]),
    "sidebar": (["sidebar", "aside", "widget", "related", "popular posts", "recommended", "side column", "archive", "tags"],
                ["related", "popular", "more", "latest", "tags"]),
    "notice": (["cookie notice", "consent", "cookie banner", "alert", "gdpr", "popup", "modal", "notice", "disclaimer", "paywall"],
               ["cookies", "accept", "consent", "policy"]),
    "advert": (["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad", "ad slot", "partner"],
               ["sponsored", "advertisement", "buy", "offer"]),
    "form": (["form", "newsletter", "subscribe", "signup", "login", "search form", "contact form"],
             ["subscribe", "email", "submit", "search", "password"]),
    "comments": (["comments", "comment list", "comment", "discussion", "replies", "reader comments", "respond", "disqus"],
                 ["reply", "comment", "says", "ago"]),
    "share": (["share", "social", "share buttons", "follow", "post meta", "pagination"], ["share", "tweet", "follow", "print"]),
}
TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div"],
        "advert": ["div", "aside", "section", "ins"], "form": ["form"], "comments": ["section", "div", "ol"]}
# Stands before each piece of main text and is taken out again.
MARK = "\ue000"


class PageMaker:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.words = ["".join(self.draw.choice("aeioulnrstdmé") for _ in range(self.draw.randrange(2, 9))) for _ in range(3000)]

    def text(self, least: int, most: int) -> str:
        return " ".join(self.draw.choices(self.words, k=self.draw.randint(least, most)))

    def element(self, tag: str, inside: str, names: list[str] | None = None) -> str:
        name = f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice(names)}"' if names else ""
        return f"<{tag}{name}>{inside}</{tag}>"

    def part(self, kind: str) -> str:
        """A part of the page that isn't main text."""
        names, typical = PARTS[kind]
        tag = self.draw.choice(TAGS.get(kind, ["div", "section"]))
        plain = tag in ("nav", "header", "footer", "aside", "form") and self.draw.random() < 0.6

        def words(most: int) -> str:
            said = self.text(1, most)
            return f"{self.draw.choice(typical)} {said}" if self.draw.random() < 0.3 else said

        if kind in ("menu", "share") or (kind in ("sidebar", "footer", "header") and self.draw.random() < 0.5):
            items = [f'<a href="/x">{words(3)}</a>' for _ in range(self.draw.randint(2, 9))]
            inside = self.element("ul", "".join(f"<li>{i}</li>" for i in items)) if self.draw.random() < 0.7 else "".join(
                f"<div>{i}</div>" for i in items)
        elif kind == "comments":
            inside = "".join(self.element("li" if tag == "ol" else "div", f"<span>{words(2)}</span><p>{words(60)}</p>", names)
                             for _ in range(self.draw.randint(1, 6)))
            if self.draw.random() < 0.5:
                inside = f"<h{self.draw.randint(2, 4)}>{words(3)}</h2>{inside}"
        elif kind == "form":
            inside = f"<label>{words(4)}</label><input><button>{words(2)}</button>"
        else:
            body = words(self.draw.choice([6, 15, 40]))
            title = f"<h{1 if kind == 'header' else 3}>{words(4)}</h3>"
            inside = self.draw.choice([body, f"<p>{body}</p>", f"{title}<p>{body}</p>", title])
        return self.element(tag, inside, None if plain else names)

    def article(self) -> str:
        """Main text, at times with other parts in between."""
        def main(least: int, most: int) -> str:
            return MARK + self.text(least, most)

        title = f"<h1>{main(2, 12)}</h1>"
        pieces = [f"<header>{title}</header>" if self.draw.random() < 0.15 else title] if self.draw.random() < 0.8 else []
        for _ in range(self.draw.choice([1, 2, 4, 8, 20])):
            kind = self.draw.random()
            if kind < 0.7:
                pieces.append(f"<p>{main(1, self.draw.choice([5, 30, 120]))}" + "</p>" * (self.draw.random() < 0.9))
            elif kind < 0.77:
                pieces.append(f"<h{self.draw.randint(2, 4)}>{main(1, 8)}</h2>")
            elif kind < 0.82:
                pieces.append("<ul>" + "".join(f"<li>{main(1, 20)}</li>" for _ in range(self.draw.randint(2, 6))) + "</ul>")
            elif kind < 0.85:
                pieces.append(self.element(self.draw.choice(["blockquote", "pre", "figcaption", "div"]), main(2, 40)))
            elif kind < 0.88:
                pieces.append("<table><tr>" + "".join(f"<td>{main(1, 3)}</td>" for _ in range(4)) + "</tr></table>")
            else:
                pieces.append(self.part(self.draw.choice(["advert", "share", "sidebar", "form", "notice"])))
        inside = "".join(pieces)
        kind = self.draw.random()
        if kind < 0.35:
            return f"<article>{inside}</article>"
        if kind < 0.5:
            return f"<main>{inside}</main>"
        wrapped = self.element(self.draw.choice(["div", "div", "section", "article"]), inside, MAIN_NAMES)
        return f"<main>{wrapped}</main>" if self.draw.random() < 0.3 else wrapped

    def page(self) -> tuple[list[Block], list[bool]]:
        """A page's blocks, and which of them are main text."""
        before = [self.part(k) for k in ("notice", "header", "menu", "advert", "sidebar", "share") if self.draw.random() < 0.5]
        after = [self.part(k) for k in ("comments", "share", "sidebar", "advert", "form", "notice", "footer")
                 if self.draw.random() < 0.45]
        body = "".join([*before, self.article(), *after])
        if self.draw.random() < 0.3:
            body = self.element("div", body, ["page", "wrapper", "container", "site", "layout"])
        blocks = read_blocks(f"<html><head><title>{self.text(1, 12)}</title></head><body>{body}</body></html>")
        return ([b._replace(text=b.text.replace(MARK, "")) for b in blocks], [MARK in b.text for b in blocks])
