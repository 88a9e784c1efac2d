"""Synthetic training pages for the block labeller: crawled words in random layouts with known main text.

Layouts range from semantic HTML to tables and nested `div`s with meaningless class names, so the labeller learns to
use class names when they are informative and to fall back on block structure and order otherwise.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random
from string import ascii_lowercase

# Maps each page part to its semantic element, if any, and its typical class names, most common first.
_PARTS = {
    "frame": (
        "",
        "page wrapper container site layout row inner content content-sidebar-wrap",
    ),
    "main": ("main", "main content primary main-content column"),
    "article": ("article", "article post entry story blog-post news-item"),
    "title": ("header", "entry-header post-title headline article-header"),
    "body": ("section", "entry-content article-body post-body story-text text prose"),
    "header": ("header", "header site-header masthead topbar banner logo brand"),
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumb breadcrumbs pagination links",
    ),
    "sidebar": ("aside", "sidebar side aside widget rail complementary"),
    "related": (
        "aside",
        "related related-posts recommended more popular trending teaser",
    ),
    "share": ("footer", "share social sharing tags toolbar"),
    "notice": (
        "dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal disclaimer",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "form": ("form", "newsletter subscribe signup login search form"),
    "comments": ("", "comments comment-list discussion replies responses reviews"),
    "comment": ("article", "comment reply comment-body comment-content"),
    "footer": ("footer", "footer site-footer foot bottom legal copyright contentinfo"),
}

# Common boilerplate phrases by page part.
_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Skip to content",
        "Next",
        "Previous",
    ),
    "related": (
        "Related articles",
        "You may also like",
        "Most read",
        "Read more",
        "Recent posts",
    ),
    "share": ("Share this", "Follow us", "Print", "Tags"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Please enable JavaScript.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save!",
        "Click here for our best offers",
    ),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Sign up",
        "Submit",
    ),
    "comments": ("Comments", "Leave a reply", "Reply", "Great post, thanks!"),
    "footer": (
        "Copyright. All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Imprint",
    ),
}

_FALLBACK_WORDS = "the of and to in a is that for it was on with as by at from river town garden old new".split()


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a page from contiguous spans of `words` and return its HTML and main text."""
    generator = _LayoutGenerator(words or _FALLBACK_WORDS, Random(seed))
    return generator.page(), "\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self.main_text: list[str] = []
        self._words, self._random = words, rng
        self._semantic, self._named = rng.choice(
            ((1, 0.2), (1, 1), (0.5, 0.9), (0, 1), (0, 1), (0, 0), (0, 0))
        )
        self._marks_article = self._chance(0.4)
        self._tabular = not self._semantic and self._chance(0.25)
        self._paragraph = "div" if self._chance(0.1) else "p"

    def page(self) -> str:
        if self._chance(0.08):
            return self._some(0.5, self._headline) + self._paragraphs(
                self._random.randint(1, 4)
            )
        article = self._article() if self._chance(0.95) else ""
        column = self._some(0.3, self._advert, self._menu) + article
        column += self._some(0.25, self._share, self._related, self._advert, self._form)
        column += self._some(0.5, self._comments)
        middle = (
            self._some(0.2, self._sidebar)
            + self._perhaps("main", column)
            + self._some(0.4, self._sidebar)
        )
        top = self._some(0.25, self._notice) + self._some(0.7, self._header, self._menu)
        bottom = self._some(0.85, self._footer) + self._some(0.15, self._notice)
        html = self._perhaps("frame", top + self._perhaps("frame", middle) + bottom)
        return f"<html><body>{html}</body></html>" if self._chance(0.8) else html

    def _article(self) -> str:
        title = self._perhaps("title", self._some(0.85, self._headline))
        body = ""
        for _ in range(self._random.choice((1, 1, 2, 3))):
            body += self._paragraphs(self._random.choice((1, 1, 2, 3, 5, 12)))
            body += self._some(
                0.15 if self._named else 0,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
            )
        footer = self._some(
            0.15 if self._named else 0, self._share, self._comments, self._footer
        )
        content = title + self._perhaps("body", body) + footer
        if self._named and self._chance(0.2):
            return content
        article = self._part("article", content)
        # Prose outside an explicit <article> element is boilerplate, even without a descriptive class name.
        before, after = (
            self._some(0.35 * article.startswith("<article"), self._stray_text)
            for _ in range(2)
        )
        return before + article + after

    def _stray_text(self) -> str:
        tag = self._random.choice(("p", "p", "div", "td"))
        return _render_element("div", self._several(3, lambda: self._line(tag, 120)))

    def _headline(self) -> str:
        return self._main(self._random.choice(("h1", "h1", "h1", "h2")), 12)

    def _paragraphs(self, count: int) -> str:
        renderers = (
            lambda: self._main(self._paragraph, self._random.choice((4, 30, 80, 250))),
            lambda: self._main(self._random.choice(("h2", "h3", "h4")), 8)
            + self._main("p", 80),
            lambda: _render_element(
                self._random.choice(("ul", "ol")),
                self._several(5, lambda: self._main("li", 20)),
            ),
            lambda: _render_element("blockquote", self._main("p", 40)),
            lambda: self._main(
                self._random.choice(("pre", "blockquote", "div", "figcaption", "dd")),
                80,
            ),
            lambda: _render_element(
                "table",
                _render_element("tr", self._several(6, lambda: self._main("td", 6))),
            ),
        )
        return "".join(
            render()
            for render in self._random.choices(renderers, (24, 3, 2, 1, 2, 1), k=count)
        )

    def _main(self, tag: str, max_words: int) -> str:
        text = self._text(
            max_words, self._random.choice(list(_PHRASES)) if self._chance(0.1) else ""
        )
        self.main_text.append(text)
        first, space, rest = escape(text).partition(" ")
        if self._chance(0.15):
            return _render_element(
                tag,
                _render_element(
                    self._random.choice(("b", "em", "strong", "span")),
                    first + space + rest,
                ),
            )
        return _render_element(
            tag,
            (_render_element("a", first) if rest and self._chance(0.15) else first)
            + space
            + rest,
        )

    def _header(self) -> str:
        site_name = self._line(self._random.choice(("h1", "div", "a", "p")), 4)
        return self._part(
            "header",
            site_name
            + self._some(0.4, self._menu, self._form, lambda: self._line("p", 10)),
        )

    def _menu(self) -> str:
        return self._part(
            "menu",
            (
                self._links("menu", 2)
                if self._chance(0.9)
                else self._line("span", 5, "menu")
            ),
        )

    def _share(self) -> str:
        return self._part("share", self._links("share", 2))

    def _related(self) -> str:
        return self._part(
            "related", self._line("h3", 3, "related") + self._links("", 10)
        )

    def _sidebar(self) -> str:
        tag = self._random.choice(("p", "p", "td", ""))
        blurbs = self._some(0.5, lambda: self._line("h3", 3)) + self._several(
            2, lambda: self._line(tag, 80)
        )
        return self._part(
            "sidebar",
            self._some(0.5, self._related, self._advert, self._form, lambda: blurbs)
            or blurbs,
        )

    def _notice(self) -> str:
        buttons = self._some(0.5, lambda: self._line("button", 2, "notice"))
        return self._part(
            "notice",
            self._line(self._random.choice(("p", "span", "")), 40, "notice") + buttons,
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._line(self._random.choice(("", "", "a", "p", "td")), 30, "advert"),
        )

    def _form(self) -> str:
        prompt = self._line(self._random.choice(("label", "p", "h3")), 16, "form")
        return self._part("form", f"{prompt}<input>{self._line('button', 2, 'form')}")

    def _comments(self) -> str:
        author_tag = self._random.choice(("b", "div", "a", "h4", None))
        body_tag = self._random.choice(("p", "p", "div", "li"))

        def render_comment() -> str:
            byline = self._line(author_tag, 3) if author_tag else ""
            return self._part(
                "comment",
                byline
                + self._several(2, lambda: self._line(body_tag, 120, "comments")),
            )

        heading = self._some(
            0.7, lambda: self._line(self._random.choice(("h2", "h3")), 3, "comments")
        )
        return self._part("comments", heading + self._several(4, render_comment))

    def _footer(self) -> str:
        small_print = self._line(
            self._random.choice(("", "p", "small", "div")), 30, "footer"
        )
        return self._part(
            "footer", self._some(0.4, lambda: self._links("footer", 2)) + small_print
        )

    def _links(self, part: str, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(7, lambda: self._line("a", max_words, part) + " ")
        return _render_element(
            "ul",
            self._several(
                7, lambda: _render_element("li", self._line("a", max_words, part))
            ),
        )

    def _part(self, part: str, content: str) -> str:
        element, class_names = _PARTS[part]
        use_semantic_tag = element and self._chance(
            self._semantic * (0.4 if part in ("advert", "notice", "comment") else 1)
        )
        use_known_class = self._chance(self._named) or (
            self._named and not use_semantic_tag
        )
        candidates = class_names.split()[: 1 if self._chance(0.4) else None]
        class_name = (
            self._random.choice(candidates)
            if use_known_class
            else "".join(self._random.choices(ascii_lowercase, k=6))
        )
        if use_semantic_tag or (part == "article" and self._marks_article):
            return f'<{element} class="{class_name}">{content}</{element}>'
        if self._tabular:
            return f'<table><tr><td class="{class_name}">{content}</td></tr></table>'
        tag = "section" if self._chance(0.25) else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _perhaps(self, part: str, content: str) -> str:
        return self._part(part, content) if self._chance(0.4) else content

    def _line(self, tag: str, max_words: int, part: str = "") -> str:
        return _render_element(tag, escape(self._text(max_words, part)))

    def _text(self, max_words: int, part: str) -> str:
        if part and self._chance(0.4):
            return self._random.choice(_PHRASES[part])
        start = self._random.randrange(len(self._words))
        count = self._random.randint(1, max_words)
        return " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(probability))

    def _several(self, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>" if tag else content
