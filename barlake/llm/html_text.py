"""Main text of web pages, as the best-scoring contiguous stretch of a page.

A page is read as a sequence of words and tags. Words score above zero, tags below, and
the stretch with the highest sum is the content; one pass over the sequence finds it. The
scores come from labelled pages, those that mark their content with ``article`` or
``main``: a word scores by how often text under its kind of block is content there, a tag
by how often it stands outside. Pages without such marks get the same scores.

Elements that declare themselves furniture (menus, footers, adverts, forms, reader
comments and so on, by tag, role or whole class name) are a kind of block of their own. Blocks
of kinds that are mostly furniture are left out of the text even inside the stretch. Within
an ``article`` or ``main`` they don't count against it, so a box of links doesn't part it.

White space inside a block becomes one space; blocks are joined by a newline. A null or
empty page, or one without content, has an empty text. Pages cut off in the middle of a
tag end there. A quote opens a value only after an equals sign; a tag whose quotes don't
close ends at the next ``>``. Repeated pages are read and returned each.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template iframe textarea title svg math object audio video canvas select button".split())
#: Those of them that go on to the page's end if nothing closes them. Of the others only the tag is left out then.
TO_THE_END = frozenset("script style iframe textarea title template".split())
#: Elements that can't hold one another: one that begins before the last is closed shows that its end tag is missing.
_NEVER_NESTED = frozenset("select button".split())
#: Elements that a slash at the end of their tag closes.
_SELF_CLOSING = frozenset("svg math".split())
#: Elements that hold menus, notices and the like.
FURNITURE = frozenset("nav footer aside form dialog menu".split())
#: Words in a class, id or role that say the same.
_FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget",
    re.I,
)
#: Words that may stand beside them and only tell place, look or part: "site-footer" is a footer, "social-history" isn't furniture.
_PLAIN_WORD = re.compile(
    r"area|articles?|bar|block|body|bottom|box|btn|buttons?|center|col|container|content|entry|fixed|form|global|group|header|home|icons?|"
    r"inner|items?|js|left|links?|lists?|main|media|mobile|outer|overlay|page|panel|policy|posts?|primary|right|row|secondary|section|"
    r"sidebar|site|slot|small|sticky|stories|story|text|thread|title|top|ui|unit|web|wrap|wrapper|[a-z]?\d*",
    re.I,
)
#: Elements that never hold an article: one that begins within shows that their end tag is missing.
_WITHOUT_ARTICLES = frozenset("nav menu header".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|=\s*[^\s"'>][^\s>]*|[^=>]+|=)*+)>""")
_UNCLOSED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: What a tag that always stands outside the content costs, in words.
TAG_COST = 20.0
#: What any tag costs at least.
LEAST_COST = 0.01


@dataclass(frozen=True)
class Piece:
    """A tag, or the text of a block up to the next tag."""

    kind: str
    inside: bool
    text: str | None = None
    block: int = 0


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role, taken as a whole, names page furniture."""
    others = [word for word in re.split(r"[_-]+", name) if not _FURNITURE_WORD.fullmatch(word)]
    return others != re.split(r"[_-]+", name) and all(_PLAIN_WORD.fullmatch(word) for word in others)


def _furniture(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in FURNITURE or tag == "header" and not in_content:
        return True
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if "=" in attributes else ""
    return tag not in ("html", "body", "main", "article") and (any(map(_names_furniture, names.split())) or bool(_HIDDEN.search(attributes)))


def read_page(page: str) -> Iterator[Piece]:
    """The tags and texts of a page in order; ``inside`` is true within its article or main element."""
    at, block, kind = 0, 0, "body"
    content = 0
    skipped: list[str] = []  # the furniture element that is open, and elements of its name within
    while at < len(page):
        found = _MARKUP.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at:
            yield Piece("furniture" if skipped else kind, content > 0, page[at:stop], block)
        if not found:
            return
        if page.startswith("<!--", stop):
            end = page.find("-->", stop + 2)
            at = end + 3 if end >= 0 else len(page)
            continue
        tag = _TAG.match(page, stop) or _UNCLOSED_TAG.match(page, stop)
        if not tag:
            end = page.find(">", stop) if page[stop + 1] in "!?/" else -1
            at = end + 1 if end >= 0 else len(page)
            continue
        closing, name, at = bool(tag[1]), tag[2].lower(), tag.end()
        if name in RAW and not closing:
            at = _end_of_raw(page, at, name, tag[3])
            continue
        if name in BLOCKS:
            block += 1
        if skipped and not closing and (name == "main" or name == "article" and skipped[0] in _WITHOUT_ARTICLES):
            skipped = []
        if skipped:
            if name == skipped[0]:
                skipped = skipped[:-1] if closing else [*skipped, name]
            elif closing and name in ("body", "article", "main"):
                skipped = []
        elif not closing and name not in _VOID and _furniture(name, tag[3], content > 0):
            skipped = [name]
        if name in ("article", "main"):
            content = max(0, content - 1) if closing else content + 1
        if name in BLOCKS and not closing:
            kind = name
        yield Piece("furniture" if skipped else name if name in BLOCKS else "inline", content > 0)
        if name == "br":
            yield Piece("furniture" if skipped else kind, content > 0, " ", block)


def _end_of_raw(page: str, at: int, name: str, attributes: str) -> int:
    """Where the page goes on after an element without text of the page, whose start tag ends here."""
    if name in _SELF_CLOSING and attributes.endswith("/"):
        return at
    end = re.compile(rf"<(/{'?' if name in _NEVER_NESTED else ''}){re.escape(name)}(?=[\s/>]|$)[^>]*>?", re.I).search(page, at)
    if end and end[1]:
        return end.end()
    return len(page) if name in TO_THE_END else at


@dataclass
class Scores:
    """How many words and tags of each kind stand inside and outside the content of labelled pages."""

    words: dict[str, tuple[int, int]] = field(default_factory=dict)
    tags: dict[str, tuple[int, int]] = field(default_factory=dict)

    def word(self, kind: str) -> float:
        """Between 0 and 1: the share of content among words under this kind of block."""
        inside, outside = self.words.get(kind, (0, 0))
        prior = 0 if kind == "furniture" else 1
        return (inside + prior + 0.01) / (inside + outside + 1.02)

    def tag(self, kind: str) -> float:
        """Below 0: what a tag of this kind takes from a stretch that holds it."""
        inside, outside = self.tags.get(kind, (0, 0))
        prior = 1 if kind == "furniture" else 0
        return -LEAST_COST - TAG_COST * (outside + prior) / (inside + outside + 1)

    def piece(self, piece: Piece) -> float:
        """What a piece adds to a stretch: nothing if it is furniture within marked content."""
        if piece.inside and piece.kind == "furniture":
            return 0.0
        return self.tag(piece.kind) if piece.text is None else len(piece.text.split()) * self.word(piece.kind)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end (exclusive) of the stretch with the highest sum; the first and shortest of equals, empty if none is above 0."""
    best, result = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, result = total, (start, i + 1)
    return result


def main_text(page: str, scores: Scores) -> str:
    """The text of the best stretch of a page."""
    pieces = list(read_page(page))
    values = [scores.piece(p) for p in pieces]
    first, last = best_stretch(values)
    blocks: dict[int, list[str]] = {}
    for piece in pieces[first:last]:
        if piece.text is not None and scores.word(piece.kind) >= 0.5:
            blocks.setdefault(piece.block, []).append(html.unescape(piece.text))
    return "\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags by kind, inside and outside the content of the pages that mark it."""
    counts: Counter[tuple[str, bool, bool]] = Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            pieces = list(read_page(page or ""))
            if any(p.inside for p in pieces):
                for p in pieces:
                    counts[p.kind, p.text is not None, p.inside and p.kind != "furniture"] += len(p.text.split()) if p.text is not None else 1
    rows = [{"kind": k, "word": w, "inside": i, "n": n} for (k, w, i), n in counts.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("kind", pa.string()), ("word", pa.bool_()), ("inside", pa.bool_()), ("n", pa.int64())]))


def learn_scores(pages: DataFrame, page: str = "html") -> Scores:
    """Scores from all pages that mark their content. There is one row per kind of block, whatever the number of pages."""
    counted = pages.select(page).mapInArrow(_count_batches, "kind string, word boolean, inside boolean, n bigint")
    scores = Scores()
    for kind, word, inside, outside in (
        counted.groupBy("kind", "word").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n")))).collect()
    ):
        (scores.words if word else scores.tags)[kind] = (inside, outside)
    return scores


def extract_text(page: Column, scores: Scores) -> Column:
    """The main text of each page."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p or "", scores) for p in pages.to_pylist()], pa.string()), "string")(page)
