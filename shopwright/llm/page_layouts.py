"""Generated page layouts with marked boilerplate, for learning what a page's main text looks like.

A layout is drawn from parts that most sites share: an article of headings,
paragraphs, lists, tables and quotes, and around or inside it menus, headers,
footers, sidebars, notices, adverts, forms and reader comments. Sites differ in
whether they use elements with a meaning or plain ones with telling names.
Text is made of random letters, so nothing depends on a language.
"""

from __future__ import annotations

import random

MARK = "data-boilerplate"
LAYOUTS = 400


class _Layout:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)
        self.telling = self.rng.random() < 0.5  # elements with a meaning instead of names

    def words(self, low: int, high: int) -> str:
        pick = self.rng
        return " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    def sentence(self, low: int, high: int) -> str:
        return self.words(low, high).capitalize() + self.rng.choice([".", ".", "", "###"])

    def part(self, tag: str, names: str, inner: str) -> str:
        """A marked part, as the element ``tag`` or as a plain one with one of ``names``."""
        name = self.rng.choice(names.split())
        if tag and self.telling:
            return f"<{tag} {MARK}>{inner}</{tag}>"
        return f'<div class="{name}" {MARK}>{inner}</div>'

    def links(self) -> str:
        items = [f'<li><a href="#">{self.words(1, 3)}</a></li>' for _ in range(self.rng.randint(2, 7))]
        return f"<ul>{''.join(items)}</ul>"

    def paragraphs(self, low: int, high: int) -> str:
        return "".join(f"<p>{self.sentence(1, 60)}</p>" for _ in range(self.rng.randint(low, high)))

    def furniture(self) -> list[str]:
        """One of each part found around an article."""
        texts = self.rng.choice([self.sentence(3, 25), self.paragraphs(1, 3), self.links()])
        return [
            self.part("nav", "nav menu navbar breadcrumbs", self.links()),
            self.part("header", "header masthead topbar banner", self.rng.choice([f"<h1>{self.words(1, 4)}</h1>", ""]) + f"<p>{self.words(2, 9)}</p>"),
            self.part("footer", "footer copyright legal", self.rng.choice(["© ", ""]) + self.sentence(2, 20)),
            self.part("aside", "sidebar related widget", f"<h3>{self.words(1, 3)}</h3>{texts}"),
            self.part("", "ad advert sponsored promo", texts),
            self.part("", "cookie-notice consent notice popup", f"<p>{self.sentence(5, 30)}</p><button>{self.words(1, 2)}</button>"),
            self.part("form", "newsletter login search", f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"),
        ]

    def comments(self) -> str:
        each = [f"<div><b>{self.words(1, 2)}</b><p>{self.sentence(3, 50)}</p></div>" for _ in range(self.rng.randint(1, 4))]
        tag = self.rng.choice(["section", "div", "ul"])
        return f'<{tag} id="{self.rng.choice(["comments", "discussion", "replies"])}" {MARK}><h2>{self.words(1, 2)}</h2>{"".join(each)}</{tag}>'

    def article(self) -> str:
        extra = [
            f"<ul>{''.join(f'<li>{self.sentence(1, 15)}</li>' for _ in range(3))}</ul>",
            f"<blockquote>{self.sentence(5, 30)}</blockquote>",
            f"<table><tr><td>{self.words(1, 3)}</td><td>{self.words(1, 3)}</td></tr></table>",
            f"<h2>{self.words(1, 6)}</h2>{self.paragraphs(1, 2)}",
            f'<p>{self.words(2, 9)} <a href="#">{self.words(1, 4)}</a> {self.sentence(1, 20)}</p>',
            f"<figure><figcaption>{self.words(2, 12)}</figcaption></figure>",
            f"<pre>{self.words(2, 20)}</pre>",
            f"<div>{self.sentence(1, 40)}</div>",
        ]
        body = [self.paragraphs(1, 5), *self.rng.sample(extra, self.rng.randint(0, 4))]
        if self.rng.random() < 0.25:  # verse or dialogue
            body[0] = "".join(f"<p>{self.sentence(1, 4)}</p>" for _ in range(self.rng.randint(5, 80)))
        if self.rng.random() < 0.3:
            body.insert(1, self.rng.choice(self.furniture()))
        if self.rng.random() < 0.2:
            body.append(self.comments())
        title = f"<h1>{self.words(1, 12)}</h1>" if self.rng.random() < 0.8 else ""
        if self.rng.random() < 0.2:  # a mere note
            tag = self.rng.choice(["article", "main"])
            return f"<{tag}>{title}<p>{self.sentence(1, 6)}</p></{tag}>"
        inner = title + "".join(body)
        name = self.rng.choice(["content", "post", "entry-content", "story", "", ""])
        plain = f'<div class="{name}">{inner}</div>' if name else f"<div>{inner}</div>"
        return self.rng.choice([f"<article>{inner}</article>", f"<main>{inner}</main>", plain, inner])

    def page(self) -> str:
        around = self.rng.sample(self.furniture(), self.rng.randint(0, 7))
        cut = self.rng.randint(0, len(around))
        comments = self.comments() if self.rng.random() < 0.3 else ""
        inner = "".join([*around[:cut], self.article(), comments, *around[cut:]])
        return f"<html><body>{f'<div>{inner}</div>' if self.rng.random() < 0.3 else inner}</body></html>"


def marked_pages(count: int = LAYOUTS) -> list[str]:
    """``count`` pages whose boilerplate elements carry the attribute ``data-boilerplate``."""
    return [_Layout(seed).page() for seed in range(count)]
