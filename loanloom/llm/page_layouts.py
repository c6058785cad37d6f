"""Synthetic training pages for the block labeller, covering layouts missing from its sample of real pages."""

from random import Random

# Common wrapper elements for each page section, given as a tag name followed by any attributes.
WRAPPERS = {
    "article": [
        "article",
        "article",
        "article class=post",
        "main",
        "div id=content",
        "div class=story",
        "section class=entry",
    ],
    "menu": ["nav", "div class=menu", "div class=breadcrumb", "nav class=main-nav"],
    "header": ["header", "div class=masthead"],
    "footer": ["footer", "div id=footer"],
    "sidebar": [
        "aside",
        "div class=sidebar",
        "section class=related",
        "div class=share",
    ],
    "notice": ["div class=cookie-notice", "dialog", "div role=alert"],
    "advert": ["div class=ad", "div class=sponsored-content", "section class=promo"],
    "form": ["form", "div class=newsletter"],
    "comments": ["section id=comments", "div class=comments"],
    "plain": [
        "div",
        "section",
        "div class=row",
        "div class=inner",
        "div class=wide-box",
        "center",
    ],
}
# Tag paths that enclose a text block, outermost tag first.
_TEXT_PATHS = [
    "p"
] * 8 + "h2,h3,h4,div,ul li,blockquote p,pre,table tr td,p b,p em,figure figcaption".split(
    ","
)


def generate_page(rng: Random) -> str:
    """Generate an HTML page of random, Pareto-distributed words, with markup that identifies the article."""
    word_prefix = rng.getrandbits(16)

    def make_words(max_words: int) -> str:
        count = 1 + int(max_words * rng.random() ** 2)
        return " ".join(
            f"{word_prefix:x}{int(rng.paretovariate(0.3)):x}" for _ in range(count)
        )

    def make_prose(max_words: int) -> str:
        link = f" <a>{make_words(3)}</a> {make_words(9)}" if rng.random() < 0.15 else ""
        return make_words(max_words) + link + rng.choice([".", ".", ".", ".", "?", ""])

    def wrap_in_tags(path: str, content: str) -> str:
        tags = path.split()
        return "".join(
            [
                *(f"<{tag}>" for tag in tags),
                content,
                *(f"</{tag}>" for tag in reversed(tags)),
            ]
        )

    def wrap_section(section: str, content: str) -> str:
        opening_tag = rng.choice(WRAPPERS[section])
        return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"

    def make_blocks(count: int, max_words: int) -> list[str]:
        paths = (
            rng.choices(_TEXT_PATHS, k=count) if rng.random() < 0.8 else ["div"] * count
        )
        return [
            wrap_in_tags(
                path, make_words(8) if path.startswith("h") else make_prose(max_words)
            )
            for path in paths
        ]

    def make_links(max_words: int) -> str:
        path = rng.choice(["ul li a", "ul li a", "div a", "a"])
        return " ".join(
            wrap_in_tags(path, make_words(max_words)) for _ in range(rng.randint(2, 6))
        )

    def make_boilerplate(section: str) -> str:
        if section == "comments":
            return wrap_section(
                section,
                "".join(
                    wrap_in_tags(rng.choice(["div", "article"]), block)
                    for block in make_blocks(3, 80)
                ),
            )
        has_links = (
            section == "menu"
            or section in ("header", "footer", "sidebar")
            and rng.random() < 0.6
        )
        title = (
            wrap_in_tags("h1", make_words(4))
            if section == "header" and rng.random() < 0.4
            else ""
        )
        blocks = make_blocks(
            rng.randint(0 if has_links else 1, 2), rng.choice([10, 20, 80])
        )
        return wrap_section(
            section,
            title
            + "".join(blocks)
            + (make_links(8 if section == "sidebar" else 2) if has_links else ""),
        )

    def sample_boilerplate(probability: float, *sections: str) -> list[str]:
        return [
            make_boilerplate(section)
            for section in sections
            if rng.random() < probability
        ]

    body = make_blocks(rng.randint(1, 12), rng.choice([20, 120, 120, 240]))
    for boilerplate in sample_boilerplate(
        0.15, "advert", "sidebar", "form", "notice", "menu"
    ):
        body.insert(rng.randint(0, len(body)), boilerplate)
    headline = (
        [wrap_in_tags(rng.choice(["h1", "h1", "header h1"]), make_words(12))]
        if rng.random() < 0.6
        else []
    )
    article = [
        wrap_section(
            "article",
            "".join(headline + body + sample_boilerplate(0.2, "footer", "comments")),
        )
    ]
    page = "".join(
        sample_boilerplate(0.6, "notice", "header", "menu", "advert")
        + [
            wrap_section(
                "plain",
                "".join(
                    sample_boilerplate(0.2, "sidebar")
                    + article
                    + sample_boilerplate(0.4, "comments", "sidebar")
                ),
            )
        ]
        + sample_boilerplate(0.3, "advert", "form")
        + sample_boilerplate(0.8, "footer")
    )
    return wrap_section("plain", page) if rng.random() < 0.3 else page
