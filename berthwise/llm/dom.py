"""Web pages as trees of block elements and text blocks, with a feature row for every node."""

from __future__ import annotations

import re

import numpy as np

from berthwise.functions.markup import TolerantParser

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style noscript template svg iframe object select textarea datalist".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split()
) | (_VOID - {"hr"})
# An opening tag of the first kind ends an open element of the second, up to the third.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_TAG_GROUPS = (
    {"article", "main"},
    {"nav", "menu"},
    {"header"},
    {"footer"},
    {"aside"},
    {"form", "button", "fieldset", "dialog"},
    {"h1", "h2", "h3", "h4", "h5", "h6"},
    {"p", "blockquote", "pre"},
    {"li", "ul", "ol"},
    {"#text"},
)
_FURNITURE_TAGS = frozenset().union(*_TAG_GROUPS[1:6])
#: Words in class, id and role attributes that name page furniture, and those that name content.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice alert popup modal overlay sidebar side rail widget menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead topbar footer copyright legal comment comments commentlist reply replies respond discussion "
    "disqus share sharing social follow related recommended trending newsletter subscribe signup login search form "
    "pagination pager tags toolbar skip complementary contentinfo".split()
)
CONTENT = frozenset("article content main post entry story text body prose page".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = len(_TAG_GROUPS) + 15


class Page(TolerantParser):
    """A parsed page: parallel lists with one entry per block element or text block, parents first.

    Unclosed and wrongly nested tags end where a browser would roughly end them. Text blocks have
    the tag ``#text`` and white space turned into single spaces. ``keep`` is the value of the
    attribute ``data-keep``, by which made-up training pages mark their main text.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.texts = ["#page"], [-1], [()], [""]
        self.links, self.inner, self.keep = [0], [0], [False]
        self._open: list[tuple[str, int]] = [("#page", 0)]
        self._buffer: list[str] = []
        self._link_chars = self._in_link = self._hidden = 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._buffer).split())
        if text:
            node = self._add("#text", (), False)
            self.texts[node], self.links[node] = text, min(self._link_chars, len(text))
        self._buffer, self._link_chars = [], 0

    def _add(self, tag: str, names: tuple[str, ...], keep: bool) -> int:
        parent = self._open[-1][1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.names.append(names)
        self.texts.append("")
        self.links.append(0)
        self.inner.append(0)
        self.keep.append(keep or self.keep[parent])
        return len(self.tags) - 1

    def _pop(self, down_to: int) -> None:
        if any(tag not in _INLINE for tag, _ in self._open[down_to:]):
            self._end_block()
        for tag, _ in self._open[down_to:]:
            self._in_link -= tag == "a"
            self._hidden -= tag in _HIDDEN
        del self._open[down_to:]

    def _close_open(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                self._pop(i)
                return
            if self._open[i][0] in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag == "wbr":
            self._buffer.append(" ")
        if tag in _VOID and tag != "hr":
            return
        if tag in _INLINE:
            self.inner[self._open[-1][1]] += 1
            self._in_link += tag == "a"
            self._open.append((tag, self._open[-1][1]))
            return
        if tag in _CLOSES:
            self._close_open(*_CLOSES[tag])
        elif tag not in _HIDDEN:
            self._close_open({"p"}, {"div", "article", "section", "td", "li", "body", "main", "aside", "form"})
        if tag == "body":
            self._close_open({"head"}, set())
        self._end_block()
        if tag == "hr":
            return
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
        # What the page calls itself as a whole says nothing about its parts.
        names = () if tag in ("html", "body") else tuple(w.lower() for w in _WORD.findall(words))
        self._hidden += tag in _HIDDEN
        self._open.append((tag, self._add(tag, names, any(k == "data-keep" for k, _ in attrs))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                if tag in _INLINE and any(t not in _INLINE for t, _ in self._open[i:]):
                    self._in_link -= tag == "a"
                    del self._open[i]
                else:
                    self._pop(i)
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._buffer.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def features(self) -> np.ndarray:
        """A row per node: tag, attribute words, depth, subtree density and standing among siblings."""
        n = len(self.tags)
        chars, links = [len(t) for t in self.texts], list(self.links)
        blocks = [int(bool(t)) for t in self.texts]
        stops = [sum(map(t.count, ".,;!?")) if t else 0 for t in self.texts]
        elements = [1 + x for x in self.inner]
        children: list[int] = [0] * n
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            for column in (chars, links, blocks, stops, elements):
                column[up] += column[i]
            children[up] += 1
        groups = {tag: g for g, tags in enumerate(_TAG_GROUPS) for tag in tags}
        out = np.zeros((n, FEATURES), np.float32)
        furniture, content, depth, place = [0] * n, [0] * n, [0] * n, [0] * n
        seen: list[int] = [0] * n
        before, kinds = 0, {}
        for i, (tag, up) in enumerate(zip(self.tags, self.parents, strict=True)):
            kinds[up, tag] = kinds.get((up, tag), 0) + 1
        at = len(_TAG_GROUPS)
        for i, (tag, up, names) in enumerate(zip(self.tags, self.parents, self.names, strict=True)):
            if tag in groups:
                out[i, groups[tag]] = 1
            bad = sum(w in FURNITURE for w in names) + (tag in _FURNITURE_TAGS)
            good = sum(w in CONTENT for w in names) + (tag in _TAG_GROUPS[0])
            if up >= 0:
                depth[i], place[i] = depth[up] + 1, seen[up]
                seen[up] += 1
                furniture[i] = furniture[up] + bad
                content[i] = content[up] + good
            size = chars[i] + 1
            out[i, at:] = (
                bad,
                good,
                furniture[up] if up >= 0 else 0,
                content[up] if up >= 0 else 0,
                depth[i],
                np.log1p(chars[i]),
                links[i] / size,
                chars[i] / max(blocks[i], 1),
                100 * stops[i] / size,
                100 * elements[i] / size,
                children[up] if up >= 0 else 1,
                kinds[up, tag],
                chars[i] / (chars[up] + 1) if up >= 0 else 1,
                before / (chars[0] + 1),
                place[i] / children[up] if up >= 0 else 0,
            )
            before += len(self.texts[i])
        return out
