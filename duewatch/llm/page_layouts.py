"""Synthetic labelled training pages: filler text in common layouts, for use without real labels.

The extractor uses markup and text structure rather than vocabulary, so filler trains it as well as
real prose. Each page marks its parts with semantic tags, CSS classes or neither, so the model
learns to use these hints when present without depending on them.
"""

from random import Random

from duewatch.llm.html_blocks import PART_NAMES

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut".split()
_CONTAINER_TEMPLATES = (
    "<div>{}</div>",
    "<section>{}</section>",
    "<table><tr><td>{}</td></tr></table>",
)
_LANDMARK_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def labelled_page(seed: int) -> tuple[str, list[str]]:
    """Generate a page and return its HTML and the text of each main-content block."""
    generator = _PageGenerator(Random(seed))
    return generator.html(), generator.main_blocks


class _PageGenerator:
    def __init__(self, rng: Random):
        self.main_blocks: list[str] = []
        self._random = rng
        self._naming = rng.choices(["tags", "classes", "none"], [4, 4, 2])[0]
        self._box = rng.choices(_CONTAINER_TEMPLATES, [8, 1, 2])[0]
        self._texts = 0
        self._in_content = False

    def html(self) -> str:
        preamble = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        self._in_content = True
        content = self._article()
        self._in_content = is_wrapped = self._chance(0.4)
        content += self._some(self._comments, self._sidebar, self._advert, self._form)
        if is_wrapped:
            content = self._part("main", content)
        self._in_content = False
        body = (
            preamble + content + self._some(self._sidebar, self._footer, self._notice)
        )
        return f"<html><body>{f'<div>{body}</div>' if self._chance(0.3) else body}</body></html>"

    def _article(self) -> str:
        level = self._random.choice([None, 1, 1, 1, 1, 1, 2])
        title = f"<h{level}>{self._content(1, 12)}</h{level}>" if level else ""
        if level == 1 and self._chance(0.2):
            title = self._part("header", title)
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        max_words = self._random.choice(
            [8, 40, 80, 200] if self._naming != "none" else [80, 200]
        )
        body = ""
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12])):
            body += f"<{paragraph_tag}>{self._content(1, max_words)}</{paragraph_tag}>"
            if self._chance(0.25):
                body += self._article_detail()
            if self._chance(0.15):
                body += self._insert()
        if self._chance(0.3):
            body = self._box.format(body)
        if self._naming != "none" and self._chance(0.3):
            body += self._some(self._footer, self._comments)
        part = self._random.choice(["article", "article", "main"])
        if title.startswith("<h1>") and self._chance(0.15):
            return title + self._part(part, body)
        return self._part(part, title + body)

    def _insert(self) -> str:
        if self._naming == "none" or self._chance(0.15):
            teaser = f"<a>{self._text(2, 12)}</a>"
            return self._box.format(self._links(1, 6) if self._chance(0.5) else teaser)
        builders = [self._advert, self._sidebar, self._form, self._notice, self._menu]
        return self._random.choice(builders)()

    def _article_detail(self) -> str:
        outer, inner, count, max_words = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<pre>{}</pre>", 1, 30),
                ("{}", "<blockquote>{}</blockquote>", 1, 40),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 1, 40),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
                ("<ul>{}</ul>", "<li>{}</li>", 3, 20),
                ("<ol>{}</ol>", "<li>{}</li>", 3, 20),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 3, 8),
            ]
        )
        return outer.format(
            "".join(inner.format(self._content(1, max_words)) for _ in range(count))
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        template = self._random.choice(["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"])
        tagline = self._paragraphs(1, 15) if self._chance(0.4) else ""
        return self._part(
            "header",
            template.format(self._text(1, 4)) + tagline + self._some(self._menu),
        )

    def _footer(self) -> str:
        links = self._links(1, 3) if self._chance(0.4) else ""
        return self._part(
            "footer", links + self._paragraphs(1, 25, "&copy; " * self._chance(0.7))
        )

    def _sidebar(self) -> str:
        is_prose = self._naming != "none" and self._chance(0.5)
        body = self._paragraphs(2, 80) if is_prose else self._links(2, 9)
        return self._part(
            "sidebar", f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.5) + body
        )

    def _notice(self) -> str:
        button = f"<button>{self._text(1, 2)}</button>" * self._chance(0.5)
        return self._part("notice", self._paragraphs(1, 30) + button)

    def _advert(self) -> str:
        text = self._paragraphs(1, 15 if self._naming == "none" else 50)
        return self._part("advert", f"<a>{text}</a>" if self._chance(0.3) else text)

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 4)}</label><input><button>{self._text(1, 2)}</button>"
        return f"<form>{self._paragraphs(1, 25) * self._chance(0.5)}{fields}</form>"

    def _comments(self) -> str:
        comments, has_author = "", self._chance(0.6)
        tag = self._random.choice(
            ["div", "div", "li", "article"][: 3 + self._is_named_content()]
        )
        for _ in range(self._random.randint(1, 4)):
            author = f"<div><a>{self._text(1, 2)}</a></div>" * has_author
            max_words = self._random.choice([20, 20, 50, 150])
            comments += f"<{tag}>{author}{self._paragraphs(1, max_words)}</{tag}>"
        return self._part(
            "comments", f"<h2>{self._text(1, 2)}</h2>" * self._chance(0.5) + comments
        )

    def _is_named_content(self) -> bool:
        return self._in_content and self._naming != "none"

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self._text(min_words, max_words)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        if self._chance(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _paragraphs(self, max_paragraphs: int, max_words: int, prefix: str = "") -> str:
        if self._chance(0.4):
            return prefix + self._text(2, max_words)
        count = self._random.randint(1, max_paragraphs)
        return "".join(
            f"<p>{prefix}{self._text(2, max_words)}</p>" for _ in range(count)
        )

    def _part(self, part: str, inner_html: str) -> str:
        if self._naming == "tags" and part in _LANDMARK_TAGS:
            return f"<{_LANDMARK_TAGS[part]}>{inner_html}</{_LANDMARK_TAGS[part]}>"
        # Outside the main content, leave some parts unmarked to simulate unrecognised class names.
        if self._naming == "none" or (not self._in_content and self._chance(0.25)):
            return self._box.format(inner_html)
        return f'<div class="{PART_NAMES[part].split()[0]}">{inner_html}</div>'

    def _content(self, min_words: int, max_words: int) -> str:
        words = self._text(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        if self._chance(0.2):
            link_idx = self._random.randrange(len(words))
            words[link_idx] = f"<a>{words[link_idx]}</a>"
        return " ".join(words)

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a counter suffix that makes each block on a page unique."""
        self._texts += 1
        words = self._random.choices(
            _FILLER_WORDS, k=self._random.randint(min_words, max_words)
        )
        return f"{' '.join(words)}{self._texts}" + "." * self._chance(
            0.8 if max_words > 12 else 0.2
        )

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(0.55))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
