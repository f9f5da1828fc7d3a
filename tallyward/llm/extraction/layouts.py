"""Generate labelled synthetic training pages by inserting text into randomized HTML layouts.

Crawl data is unlabelled, and few sites mark up their main content. Crawled text is therefore inserted into many common
layouts, as both the article and the surrounding boilerplate. The two then differ only in structure, naming and common
boilerplate phrases.
"""

import html
import random
import string

# Private-use character appended to every main-text block of a synthetic page.
MAIN_TEXT_MARK = "\ue000"

# Maps each page component to its possible HTML tags and the class names that sites commonly use for it.
PAGE_COMPONENTS = {
    "frame": (
        "div div div section form",
        "wrapper container page site layout row inner grid col wrap outer app root",
    ),
    "main": (
        "main",
        "main content main-content primary page-content site-content content-area center",
    ),
    "article": (
        "article",
        "article post entry story blog-post news-item hentry content article-wrap",
    ),
    "heading": (
        "header div",
        "entry-header article-header post-title headline title article-head",
    ),
    "body": (
        "div section",
        "article-body entry-content post-content story-body text body-text prose articleBody",
    ),
    "masthead": (
        "header",
        "header site-header masthead top topbar banner branding page-header logo head hd",
    ),
    "menu": (
        "nav",
        "nav navbar menu navigation main-menu site-nav topnav breadcrumb breadcrumbs crumbs tabs",
    ),
    "pager": (
        "nav",
        "pagination pager tags post-tags categories toc prev-next skip-link links",
    ),
    "notice": (
        "div dialog",
        "cookie cookies cookie-banner consent gdpr notice alert popup modal overlay paywall",
    ),
    "advert": (
        "div aside",
        "ad ads advert advertisement ad-slot adsbygoogle banner-ad sponsor sponsored promo",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary popular trending side-col",
    ),
    "related": (
        "aside div",
        "related related-posts recommended more-stories read-more teaser teasers see-also",
    ),
    "share": (
        "div footer",
        "share sharing social share-buttons social-links toolbar tools actions",
    ),
    "byline": ("div address", "byline meta post-meta author author-bio dateline"),
    "form": (
        "form",
        "newsletter subscribe signup search login form search-form respond cta",
    ),
    "comments": (
        "section",
        "comments comment-list comments-area discussion responses replies thread feedback reviews",
    ),
    "comment": (
        "article div",
        "comment comment-body comment-content reply user-comment response review",
    ),
    "footer": (
        "footer",
        "footer site-footer page-footer bottom colophon copyright legal contentinfo foot ft",
    ),
}
_MAIN_TEXT_CONTAINERS = ("frame", "main", "article", "heading", "body")
# Class names used only by boilerplate components.
BOILERPLATE_NAMES = frozenset(
    name
    for _, names in PAGE_COMPONENTS.values()
    for name in names.split()
    if name.isalpha()
).difference(
    *(
        PAGE_COMPONENTS[component][1].replace("-", " ").split()
        for component in _MAIN_TEXT_CONTAINERS
    )
)
AD_NAMES = frozenset(PAGE_COMPONENTS["advert"][1].split())
_GENERIC_NAMES = "box block item content text inner left right section".split()
# All class name tokens and tags that sites use to identify page components.
KNOWN_NAMES = frozenset(_GENERIC_NAMES).union(
    *(names.replace("-", " ").lower().split() for _, names in PAGE_COMPONENTS.values())
)
KNOWN_TAGS = frozenset(
    f"<{tag}>" for tags, _ in PAGE_COMPONENTS.values() for tag in tags.split()
)
# Common boilerplate phrases in English, German, French and Spanish.
BOILERPLATE_PHRASES = {
    "menu": "Home|About|Contact|News|Log in|Privacy|Terms|Next|Previous|Skip to content|Impressum|Accueil|Inicio",
    "notice": """We use cookies to improve your experience.|By using this site you agree to our privacy policy.|Accept
        |This website uses cookies.|Please enable JavaScript.|Wir verwenden Cookies.|Ce site utilise des cookies.
        |Este sitio usa cookies.|Subscribe to continue reading.""",
    "advert": "Advertisement|Sponsored|Buy now|Special offer|Click here|Anzeige|Publicité|Publicidad",
    "related": "Related articles|Read more|Most popular|You may also like|Recent posts|Mehr zum Thema|Lire aussi",
    "share": "Share|Share this article|Tweet|Email|Print|Follow us|Teilen|Partager|Compartir",
    "form": "Subscribe to our newsletter|Sign up|Search|Your email|Submit|Leave a reply|Anmelden|Envoyer|Buscar",
    "comments": "Comments|3 comments|Reader comments|Responses|Discussion|Kommentare|Commentaires|Comentarios",
    "comment": "Reply|says:|wrote:|Posted by|2 days ago|Antworten|Répondre|Responder",
    "footer": "© All rights reserved.|Copyright ©|Powered by|Alle Rechte vorbehalten.|Tous droits réservés.|©",
}
# Per-site probabilities of using (semantic tags, descriptive class names).
_MARKUP_STYLES = [
    (1, 0),
    (1, 0.5),
    (0.9, 0.9),
    (0, 1),
    (0.4, 0.8),
    (0, 0.6),
    (0.3, 0.3),
    (0, 0),
    (0, 0),
    (0, 0),
]


def generate_synthetic_page(corpus_words: list[str], seed: int) -> str:
    """Generate a page whose main-text blocks end in ``MAIN_TEXT_MARK``. ``corpus_words`` should be a long list."""
    return _LayoutGenerator(corpus_words, random.Random(seed)).page()


class _LayoutGenerator:
    """Generates the components of one page in a single, randomly chosen markup style."""

    def __init__(self, corpus_words: list[str], rng: random.Random) -> None:
        self._prose, self._chance = corpus_words, rng
        self._tagged, self._named = rng.choice(_MARKUP_STYLES)
        self._is_tabular = not self._tagged and self._is(0.25)
        self._paragraph = rng.choice(["p", "p", "p", "p", "div"])
        self._block_wrapper = self._own_name() if self._is(0.2) else None
        self._in_article = False

    def page(self) -> str:
        if self._is(0.06):
            return self._article() if self._is(0.8) else self._main_block()
        after_article = self._some(
            0.2, self._related, self._share, self._advert, self._form, self._pager
        )
        main_column = self._some(0.15, self._menu, self._advert) + self._some(
            0.97, self._article
        )
        main_column += after_article + self._some(0.55, self._comments)
        columns = [
            self._maybe(0.5, "main", main_column),
            self._some(0.6, self._sidebar),
            self._some(0.2, self._menu),
        ]
        self._chance.shuffle(columns)
        middle = self._maybe(0.4, "frame", "".join(columns))
        if self._is_tabular:
            middle = _render_element(
                "table",
                _render_element(
                    "tr", "".join(_render_element("td", column) for column in columns)
                ),
            )
        top = self._some(0.3, self._notice) + self._some(
            0.7, self._masthead, self._menu
        )
        bottom = self._some(0.1, self._comments, self._form, self._advert) + self._some(
            0.9, self._footer
        )
        body = (
            top
            + self._some(0.4, self._advert)
            + middle
            + bottom
            + self._some(0.15, self._notice, self._hidden)
        )
        body = _render_element("form", body) if self._is(0.06) else body
        return self._maybe(0.2, "frame", self._maybe(0.4, "frame", body))

    def _article(self) -> str:
        title = (
            self._main(self._chance.choice(["h1"] * 4 + ["h2"]), self._words(2, 12))
            if self._is(0.9)
            else ""
        )
        header = self._maybe(
            0.25, "heading", title + self._some(0.2 * self._named, self._byline)
        )
        blocks = [
            self._main_block()
            for _ in range(self._chance.choice([1, 1, 2, 3, 4, 6, 8, 12]))
        ]
        if self._block_wrapper:
            header = (
                self._wrapped(header, self._own_name()) if self._is(0.5) else header
            )
            blocks = [self._wrapped(block, self._block_wrapper) for block in blocks]
        if self._is(0.3):
            blocks += [self._chapter() for _ in self._few(1, 3)]
        self._in_article = True
        for make_boilerplate in (
            self._advert,
            self._advert,
            self._related,
            self._share,
            self._form,
            self._hidden,
        ):
            if self._is(0.2 * self._named + 0.04):
                blocks.insert(self._chance.randint(1, len(blocks)), make_boilerplate())
        if self._is(0.14):
            blocks = [
                "<br><br>".join(self._sentences() for _ in self._few(2, 6))
                + MAIN_TEXT_MARK
                + "<hr>"
            ]
        if len(blocks) > 3 and self._is(0.15):
            blocks = [
                self._part("body", "".join(blocks[start : start + 3]))
                for start in range(0, len(blocks), 3)
            ]
        body = self._maybe(0.4, "body", "".join(blocks)) + self._some(
            0.12, self._share, self._pager, self._related
        )
        body += self._some(0.05 + 0.15 * self._named, self._comments)
        self._in_article = False
        return (
            header + self._part("article", body)
            if self._is(0.08)
            else self._maybe(0.92, "article", header + body)
        )

    def _chapter(self) -> str:
        """Generate a section of main text, which may contain nested sections."""
        content = self._some(0.8, self._subheading) + "".join(
            self._main_block() for _ in self._few(1, 2)
        )
        tag = self._chance.choice(
            ["section", "section", "div"]
            if self._tagged or self._named
            else ["section"]
        )
        return _render_element(
            tag, content + self._some(0.2, self._chapter)
        ) + self._some(0.2, self._main_block)

    def _subheading(self) -> str:
        text = self._words(1, 8)
        return self._main(
            self._chance.choice(["h2", "h3", "h4"]),
            self._link(text) if self._is(0.1) else text,
        )

    def _main_block(self) -> str:
        match self._chance.randrange(22):
            case 0 | 1:
                return self._subheading() + self._some(0.9, self._main_paragraph)
            case 2 | 5:
                return (
                    self._chance.choice([self._main_paragraph, self._subheading])()
                    + self._main_list()
                )
            case 3:
                quote_blocks = [
                    self._main(tag, self._sentences()) for tag in ("blockquote", "pre")
                ]
                return self._chance.choice(
                    [
                        *quote_blocks,
                        _render_element("blockquote", self._main_paragraph()),
                    ]
                )
            case 4:
                rows = (
                    "".join(self._main(cell_tag, self._words(1, 5)) for _ in range(2))
                    for cell_tag in ("th", "td", "td")
                )
                table = _render_element(
                    "table", "".join(_render_element("tr", row) for row in rows)
                )
                figure = _render_element(
                    "figure", self._main("figcaption", self._words(3, 14))
                )
                definition_list = _render_element(
                    "dl",
                    self._main("dt", self._words(1, 3))
                    + self._main("dd", self._sentences()),
                )
                return self._main_paragraph() + self._chance.choice(
                    [table, figure, definition_list]
                )
        return self._main_paragraph()

    def _main_list(self) -> str:
        """Generate a list whose items are either short texts or paragraphs."""
        max_words = self._chance.choice([4, 20])
        has_paragraphs = self._is(0.35)
        items = "".join(
            (
                _render_element("li", self._main_paragraph())
                if has_paragraphs
                else self._main("li", self._words(1, max_words))
            )
            for _ in self._few(2, 5)
        )
        return self._wrapped(
            items, self._own_name() * self._is(0.3), self._chance.choice(["ul", "ol"])
        )

    def _main_paragraph(self) -> str:
        text = (
            self._phrase(self._chance.choice(["notice", "footer"]), 1, 4)
            if self._is(0.05)
            else self._sentences()
        )
        if self._is(0.25):
            text = f"{text} {self._link(self._words(1, 5))} {self._sentences()}"
        if self._is(0.1):
            opening_tag = self._chance.choice(
                ["b", "em", "strong", "i", "span", "font", "a href=/"]
            )
            text = (
                f"<{opening_tag}>{self._words(1, 4)}</{opening_tag.split()[0]}> {text}"
            )
        if self._is(0.04):
            attribute = self._chance.choice(
                ["hidden", f"class={self._chance.choice(sorted(AD_NAMES))}"]
            )
            inline_boilerplate = (
                f"{MAIN_TEXT_MARK}<span {attribute}>{self._sentences(40)}</span>"
            )
            return _render_element(
                self._paragraph,
                text
                + inline_boilerplate
                + (self._sentences() + MAIN_TEXT_MARK) * self._is(0.7),
            )
        return self._main(self._paragraph, text)

    def _main(self, tag: str, text: str) -> str:
        return _render_element(tag, text + MAIN_TEXT_MARK)

    def _masthead(self) -> str:
        site_name = (
            self._link(self._words(1, 3)) if self._is(0.6) else self._words(1, 3)
        )
        logo = _render_element(self._chance.choice(["div", "h1", "h2", "p"]), site_name)
        return self._part(
            "masthead",
            logo + self._some(0.4, lambda: self._line(3, 14), self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _pager(self) -> str:
        return self._part("pager", self._links("menu", 2))

    def _share(self) -> str:
        return self._part("share", self._links("share", 1))

    def _byline(self) -> str:
        return self._part(
            "byline", f"{self._link(self._words(2, 2))} {self._words(1, 4)}"
        )

    def _notice(self) -> str:
        text = " ".join(self._phrase("notice", 6, 40) for _ in self._few(1, 2))
        button = (
            _render_element(
                self._chance.choice(["button", "a"]), self._phrase("notice", 1, 2)
            )
            if self._is(0.6)
            else ""
        )
        return self._part(
            "notice", (_render_element("p", text) if self._is(0.5) else text) + button
        )

    def _advert(self) -> str:
        ad_text = self._sentences(80)
        variants = [
            ad_text,
            self._link(ad_text),
            _render_element("p", ad_text),
            f"{ad_text} {self._link(self._phrase('advert', 1, 3))}",
        ]
        return self._part(
            "advert",
            self._some(0.3, lambda: self._title("advert"))
            + self._chance.choice(variants),
        )

    def _hidden(self) -> str:
        return f"<{self._paragraph} hidden>{self._sentences()}</{self._paragraph}>"

    def _sidebar(self) -> str:
        about = "".join(
            _render_element(self._paragraph, self._sentences())
            for _ in self._few(1, 1 + 2 * self._is(0.4))
        )
        about = self._some(0.6, lambda: self._title("related")) + about
        widgets = self._some(
            0.4,
            self._related,
            self._advert,
            self._form,
            lambda: self._maybe(0.5, "sidebar", about),
        )
        return self._part(
            "sidebar", widgets or self._title("related") + self._links("menu", 6)
        )

    def _related(self) -> str:
        teasers = (
            _render_element("h3", self._link(self._words(3, 9))) + self._line(8, 60)
            for _ in self._few(1, 3)
        )
        items = "".join(self._maybe(0.7, "article", teaser) for teaser in teasers)
        return self._part(
            "related",
            self._title("related")
            + (items if self._is(0.4) else self._links("related", 9)),
        )

    def _form(self) -> str:
        controls = f"<label>{self._phrase('form', 1, 4)}</label><input><button>{self._phrase('form', 1, 2)}</button>"
        intro = self._some(0.4, lambda: self._title("form"), lambda: self._line(5, 50))
        return self._part(
            "form",
            intro + (controls if self._is(0.5) else _render_element("form", controls)),
        )

    def _comments(self) -> str:
        has_author = self._is(0.7)
        has_reply_link = self._is(0.4)
        is_list = self._is(0.3)
        has_wrapper = self._is(0.9)
        author_tag = self._chance.choice(
            ["div", "b", "span", "cite", "strong", "h4", "p", "a"]
        )
        comments = ""
        for _ in self._few(1, 5):
            author = f"{self._words(1, 2)} {self._phrase('comment', 1, 1)}"
            comment = (
                (
                    self._link(author)
                    if author_tag == "a"
                    else _render_element(author_tag, author)
                )
                if has_author
                else ""
            )
            comment += "".join(
                _render_element(self._paragraph, self._sentences())
                for _ in self._few(1, 1 + self._is(0.3))
            )
            comment += (
                self._link(self._phrase("comment", 1, 1)) if has_reply_link else ""
            )
            comment = self._part("comment", comment) if has_wrapper else comment
            comments += _render_element("li", comment) if is_list else comment
        title = self._some(0.7, lambda: self._title("comments"))
        return self._part(
            "comments",
            title + (_render_element("ol", comments) if is_list else comments),
        )

    def _footer(self) -> str:
        legal_text = f"{self._phrase('footer', 1, 3)} {self._sentences(80) if self._is(0.6) else self._words(1, 3)}"
        extras = self._some(
            0.35,
            lambda: self._links("menu", 2),
            lambda: _render_element("p", self._sentences(50)),
        )
        return self._part(
            "footer",
            extras
            + (legal_text if self._is(0.5) else _render_element("p", legal_text)),
        )

    def _part(self, component: str, content: str) -> str:
        tags, names = (choices.split() for choices in PAGE_COMPONENTS[component])
        tag = (
            self._chance.choice(tags)
            if self._is(self._tagged)
            else self._chance.choice(["div"] * 6 + ["section"])
        )
        # Inside an article, a <section> or <div> without a class denotes main text, so boilerplate needs a class.
        needs_class = (
            self._in_article
            and component not in _MAIN_TEXT_CONTAINERS
            and tag in ("div", "section")
        )
        has_descriptive_class = (
            needs_class
            or self._is(self._named)
            or (tag == "div" and self._is(self._tagged))
        )
        classes = [self._chance.choice(names)] if has_descriptive_class else []
        if self._is(0.3):
            classes.append(self._chance.choice([self._own_name(), *_GENERIC_NAMES]))
        if component in ("main", "article", "sidebar") and self._is(0.2):
            classes.append(self._chance.choice(PAGE_COMPONENTS["frame"][1].split()))
        if component in ("frame", "main", "article") and self._is(0.02):
            classes.append(self._chance.choice(sorted(BOILERPLATE_NAMES)))
        if self._is_tabular and self._is(0.6):
            return f'<table><tr><td class="{" ".join(classes)}">{content}</td></tr></table>'
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def _wrapped(self, content: str, class_name: str, tag: str = "div") -> str:
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _own_name(self) -> str:
        """Generate a random class name to simulate site-specific naming."""
        return "".join(self._chance.choices(string.ascii_lowercase, k=5))

    def _maybe(self, probability: float, component: str, content: str) -> str:
        return self._part(component, content) if self._is(probability) else content

    def _some(self, probability: float, *factories) -> str:
        return "".join(
            factory()
            for factory in self._chance.sample(factories, len(factories))
            if self._is(probability)
        )

    def _links(self, component: str, max_words: int) -> str:
        links = [
            self._link(self._phrase(component, 1, max_words)) for _ in self._few(2, 5)
        ]
        link_list = _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )
        return (
            link_list
            if self._is(0.55)
            else self._chance.choice([" ", " | ", " &gt; ", "<br>"]).join(links)
            + "<hr>"
        )

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _title(self, component: str) -> str:
        return _render_element(
            self._chance.choice(["h2", "h3", "h4", "div"]),
            self._phrase(component, 1, 3),
        )

    def _line(self, min_words: int, max_words: int) -> str:
        return _render_element(
            self._paragraph, self._words(min_words, max_words) + "." * self._is(0.6)
        )

    def _phrase(self, component: str, min_words: int, max_words: int) -> str:
        return (
            self._chance.choice(BOILERPLATE_PHRASES[component].split("|"))
            if self._is(0.4)
            else self._words(min_words, max_words)
        )

    def _sentences(self, max_words: int = 110) -> str:
        return self._words(
            1, self._chance.choice([max_words // 5, max_words // 2, max_words])
        ) + "." * self._is(0.85)

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(max(1, len(self._prose) - max_words))
        return html.escape(
            " ".join(
                self._prose[start : start + self._chance.randint(min_words, max_words)]
            )
        )

    def _few(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))

    def _is(self, probability: float) -> bool:
        return self._chance.random() < probability


def _render_element(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>"
