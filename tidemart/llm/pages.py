"""Main text of web pages, by scoring the containers of a page's tree.

Every paragraph passes points for its length and its commas to the elements around it, and
an element counts for less the more of its text lies in links. The best element is the
article; siblings that score nearly as well, or are plain paragraphs, belong to it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidemart.llm.text_batches import add_columns

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>", re.DOTALL
)
#: Elements whose content is not page text; it ends only at their own end tag.
OPAQUE = frozenset("script style title noscript template textarea iframe object svg annotation annotation-xml canvas audio video".split())
#: Those of them whose content reaches to the page's end if there is no end tag; of others, only the tag is skipped then.
UNENDING = frozenset("script style title noscript textarea iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "html body address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Never part of an article.
FURNITURE = frozenset("nav footer aside button select dialog menu head".split())
#: Part of an article only if they hold it whole, as on sites that wrap each page in a form.
WRAPPERS = frozenset(("form", "fieldset"))
#: A start tag of the first kind ends an open element of the second, unless one of the third lies between.
ENDS = {
    **{t: ({"p"}, {"button", "td", "th"}) for t in BLOCKS - {"html", "body", "td", "th", "tr", "tbody", "thead", "tfoot"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"table"}), "th": ({"td", "th", "p"}, {"table"}), "tr": ({"tr", "td", "th", "p"}, {"table"}),
    "body": ({"head"}, set()),
}
NAMED = re.compile(r"(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
#: Words in the class, id or role of elements that surround an article.
SURROUNDINGS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|consent|cookies?|disqus|footer|gdpr|"
    r"login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|paywall|popup|promo|promoted|related|replies|reply|"
    r"respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?![a-z])"
)
#: Those of them that stand for readers' comments, which can be longer than the article.
COMMENTS = re.compile(r"(?<![a-z])(?:comments?|commentlist|disqus|replies|reply|respond)(?![a-z])")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What the score of an element is multiplied by if it has such a name but holds the article.
NAMED_WORTH = 0.75
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 500
#: Paragraphs shorter than this earn no points.
LEAST_CHARS = 25


@dataclass
class Element:
    tag: str
    parent: int
    dropped: bool
    names: str = ""
    """Its class, id and role, if a word in them stands for what surrounds an article."""
    score: float = 0.0
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", -1, False)])
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)
    """Pieces of text by the block element that holds them, in page order."""

    def lineage(self, at: int) -> list[int]:
        """The element and those around it, from the inside."""
        found = []
        while at >= 0:
            found.append(at)
            at = self.elements[at].parent
        return found


def _hidden(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether the element is no part of an article, whatever it holds."""
    if tag in FURNITURE or (tag == "header" and not inside_article):
        return True
    if tag in ("html", "body", "article", "main") or not re.search("hidden|display", attributes, re.IGNORECASE):
        return False
    given = {m[1].lower(): "".join(m.groups("")[1:]) for m in ATTRIBUTE.finditer(attributes)}
    return "hidden" in given or given.get("aria-hidden", "").lower() == "true" or bool(UNSEEN.search(given.get("style", "")))


def _names(tag: str, attributes: str, inside_article: bool) -> str:
    """The names of an element that sound like an article's surroundings, else nothing."""
    if tag in WRAPPERS:
        return f"{tag} {attributes.lower()}"
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return ""
    topic = tag in HEADINGS or tag == "section" and inside_article  # its id tells what the text is about
    found = [(m[1].lower(), re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(m.groups("")[1:])).lower()) for m in NAMED.finditer(attributes)]
    names = " ".join(name for kind, name in found if not topic or kind != "id" or COMMENTS.search(name))
    return names if SURROUNDINGS.search(names) else ""


def _surroundings(page: Page, texts: list[tuple[int, str]]) -> list[bool]:
    """For each element, whether it lies in one that is named as surroundings and doesn't hold the article.

    It holds the article if the longest article or main element is in it or, on pages without one, most of the paragraph text; comments need all of that text.
    """
    elements = page.elements
    prose = [0] * len(elements)
    for holder, text in texts:
        if len(text) >= LEAST_CHARS and elements[holder].tag not in HEADINGS | {"li"}:
            for i in page.lineage(holder):
                prose[i] += len(text)
    filled = {i for holder, _ in texts for i in page.lineage(holder)}
    articles = [i for i in filled if elements[i].tag in ("article", "main") and not elements[i].names]
    around = set(page.lineage(max(articles, key=lambda i: (prose[i], i)))) if articles else set()
    gone = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        most = not articles and prose[i] and (prose[i] == prose[0] or 2 * prose[i] > prose[0] and not COMMENTS.search(e.names))
        gone[i] = gone[e.parent] or bool(e.names) and i not in around and not most
    return gone


def parse(source: str) -> Page:
    """The page's elements and text; missing end tags are added as browsers do."""
    page = Page()
    elements, stack = page.elements, [0]
    links = 0  # open links
    at, fresh = 0, True

    def put(text: str) -> None:
        nonlocal fresh
        if elements[stack[-1]].dropped or not text:
            return
        holder = next(i for i in reversed(stack) if elements[i].tag in BLOCKS or i == 0)
        if fresh or not page.blocks or page.blocks[-1][0] != holder:
            page.blocks.append((holder, []))
            fresh = False
        page.blocks[-1][1].append(text)
        if links:
            elements[holder].linked += len(text.strip())

    last = source.rfind(">")  # what follows it holds no tag
    while at <= last and (token := TOKEN.search(source, at, last + 1)):
        put(source[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["close"]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag), 0)
            if depth and not (tag not in BLOCKS and any(elements[i].tag in BLOCKS for i in stack[depth:])):
                links -= sum(elements[i].tag == "a" for i in stack[depth:])
                del stack[depth:]
            fresh |= tag in BLOCKS
            continue
        if tag in OPAQUE:
            if tag == "svg" and token["rest"].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(tag)}(?![a-z0-9-])[^>]*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source) if tag in UNENDING else at
            continue
        if tag in VOID:
            put(" ")
            continue
        if tag in ENDS:
            closed, walls = ENDS[tag]
            for depth in range(len(stack) - 1, 0, -1):
                inner = elements[stack[depth]].tag
                if inner in walls or inner in BLOCKS and inner not in closed and inner != "p":
                    break
                if inner in closed:
                    links -= sum(elements[i].tag == "a" for i in stack[depth:])
                    del stack[depth:]
        around = elements[stack[-1]]
        inside_article = any(elements[i].tag in ("article", "main") for i in stack)
        dropped = around.dropped or _hidden(tag, token["rest"], inside_article)
        names = "" if dropped else _names(tag, token["rest"], inside_article)
        if len(stack) > DEEPEST:
            links -= elements[stack.pop()].tag == "a"
        elements.append(Element(tag, stack[-1], dropped, names))
        stack.append(len(elements) - 1)
        links += tag == "a"
        fresh |= tag in BLOCKS
    put(source[at:])
    return page


def main_text(source: str) -> str:
    """The article of a page: its blocks in page order, white space inside and between them one space; empty where there is none."""
    page = parse(source)
    elements = page.elements
    texts = [(holder, " ".join(html.unescape("".join(pieces)).split())) for holder, pieces in page.blocks]
    texts = [(holder, text) for holder, text in texts if text]
    gone = _surroundings(page, texts) if any(e.names for e in elements) else [False] * len(elements)
    texts = [(holder, text) for holder, text in texts if not gone[holder]]
    if not texts:
        return ""
    for holder, text in texts:
        around = page.lineage(holder)
        for i in around:
            elements[i].chars += len(text)
        if len(text) >= LEAST_CHARS and elements[holder].tag not in ("li", "h1", "h2", "h3", "h4", "h5", "h6"):
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            for share, i in zip((1, 0.5, 0.33), around[1:4] or around):
                elements[i].score += points * share
    for i in range(len(elements) - 1, 0, -1):
        elements[elements[i].parent].linked += 0 if gone[i] else elements[i].linked
    worth = [e.score * (1 - min(e.linked / max(e.chars, 1), 1)) * (NAMED_WORTH if e.names else 1) for e in elements]
    best = max(range(len(elements)), key=lambda i: (worth[i], -i))
    if not worth[best]:
        best = next((i for i, e in enumerate(elements) if e.tag in ("article", "main") and e.chars and not e.dropped), 0)
    article = next((i for i in page.lineage(best) if elements[i].tag in ("article", "main")), best)
    kept = {article}
    if article == best and elements[best].tag not in ("article", "main", "body", "html", ""):
        for i, e in enumerate(elements):
            if e.parent == elements[best].parent and e.chars and e.linked <= 0.25 * e.chars:
                heading = e.tag in ("h1", "h2", "h3", "header")
                if worth[i] >= max(3, 0.2 * worth[best]) or heading or e.tag in ("p", "blockquote", "pre") and (e.chars >= 80 or not e.linked):
                    kept.add(i)
    return " ".join(text for holder, text in texts if not kept.isdisjoint(page.lineage(holder)))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of pages and `text`, the main text of each; a column of that name is replaced.

    Null and empty pages, and those without any text of their own, have an empty text.
    """
    return add_columns(pages, lambda sources: {"text": [main_text(s) for s in sources]}, "text string", html_col)
