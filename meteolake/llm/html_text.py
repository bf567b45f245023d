"""Main text of web pages by scoring the element tree.

Every block of text earns points for its length and commas and passes them to
the elements around it, in full to the nearest and less to each further one. An
element's points shrink with the share of its text that is link text. The best
element is the main container. What also scores well beside an article stays with
it. Where no article marks the text's borders, so do headings, paragraphs and
sections beside the container that are not mostly links.
Menus, page headers and footers, sidebars, notices, adverts, forms, comments and
hidden parts are never text, whatever they score.

Class names and ids tell such parts too, but layout wrappers bear the same words.
A name is therefore not believed where the elements that bear it hold most of
the text.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.wordhash import text_blocks

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_BOILERPLATE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "object", "svg", "canvas", "audio", "video", *_RAW}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "form"}
#: Names of parts that may be longer than the text itself, or all there is on an empty page.
_ADDED = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|comments?|commentlist|disqus|respond|replies|cookies?|consent)(?:$|[_-])", re.I)
#: Names of parts that are shorter than the text.
_AROUND = re.compile(
    r"(?:^|[_-])(?:promo\w*|banner|sidebar|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|notices?|notification|alert|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|share|sharing|social|related|recommended|pagination|pager|skip-?link)(?:$|[_-])|"
    r"^widget(?:$|[_-])|^(?:is-|visually-)?hidden$", re.I)
_HEADER = re.compile(r"(?:^|[_-])header(?:$|[_-])", re.I)
_COMMENT = re.compile(r"^comments?(?:$|[_-](?!open|closed))", re.I)
#: Names that tell what an element has, its state or its topic, and headers of the text itself.
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|with|without)[_-]|^(?:category|tag)-|[_-](?:open|enabled|disabled|accepted|free)$|"
                     r"(?:^|[_-])(?:entry|post|article|story|content|page|section)[_-]+header(?:$|[_-])", re.I)
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
_PROSE = {"p", "pre", "blockquote", "ul", "ol", "dl", "table", "figure", "details", "address"}
_SENTENCE = re.compile(r"[.!?…。！？؟।]")
#: Start tags that end an open element of the same kind, and the elements beyond which they don't reach.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_REACH = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
_CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
             "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
_P_REACH = {"article", "aside", "blockquote", "body", "button", "dd", "div", "footer", "form", "header", "li", "main", "section", "table", "td", "th"}


def _boilerplate(tag: str, attributes: str, in_main: bool) -> tuple[bool, list[str]]:
    """Whether an element is never text, and else those of its names that say so."""
    if tag in _BOILERPLATE or tag == "header" and not in_main:
        return True, []
    if not attributes.strip() or tag in ("html", "body"):
        return False, []
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", ""), re.I):
        return True, []
    if found.get("role", "").lower() in _ROLES:
        return True, []
    names = {*found.get("class", "").split(), *found.get("id", "").split()}
    if tag in _MAIN:  # a single comment is often marked up as an article
        return False, [x for x in names if _COMMENT.search(x)]
    return False, [x for x in names if (_ADDED.search(x) or _AROUND.search(x) or not in_main and _HEADER.search(x)) and not _LAYOUT.search(x)]


def _named_parts(names: dict[int, list[str]], tags: list[str], parents: list[int], text: list[int]) -> set[int]:
    """The elements of ``names`` that are what they are called; ``text`` is the length of each element's own text outside links."""
    size = len(tags)
    last, holds_main = list(range(size)), [tag in _MAIN and i not in names for i, tag in enumerate(tags)]
    for node in range(size - 1, 0, -1):  # children come after their parents
        last[parents[node]] = max(last[parents[node]], last[node])
        holds_main[parents[node]] |= holds_main[node]
    parts = {node for node, own in names.items() if not holds_main[node] and any(map(_ADDED.search, own))}
    # The text is what articles hold, or else main elements or the page, whichever is the innermost with half of the next one's.
    level, gone, sums = [0] * size, [False] * size, [0, 0, 0]
    for node in range(size):
        up = parents[node]
        gone[node] = gone[up] or node in parts
        level[node] = max(level[up], 0 if node in names else 2 * (tags[node] == "article") or int(tags[node] == "main"))
        for k in range(level[node] + 1):
            sums[k] += 0 if gone[node] else text[node]
    inner = 0
    for k in (1, 2):
        if sums[k] and 2 * sums[k] >= sums[inner]:
            inner = k
    total = [0 if gone[i] or level[i] < inner else text[i] for i in range(size)]
    for node in range(size - 1, 0, -1):
        total[parents[node]] += total[node]
    held: dict[str, int] = {}
    ends: dict[str, int] = {}
    for node in sorted(names):
        for name in names[node]:
            if node > ends.get(name, 0):  # not inside another one of that name
                held[name], ends[name] = held.get(name, 0) + total[node], last[node]
    return parts | {node for node, own in names.items() if any(2 * held[x] <= sums[inner] for x in own)}


def _with_neighbours(top: int, tags: list[str], parents: list[int], dropped: list[bool], blocks: list[int], chars: list[int], link_chars: list[int],
                     links: list[bool], runs: list[tuple[int, str]]) -> tuple[set[int], set[int]]:
    """The container ``top`` with the blocks of text beside it and beside the elements around it, and the elements around it whose own text stays."""
    size = len(tags)
    around, up = {top}, top
    while up:
        up = parents[up]
        around.add(up)
    beside = [0] * size  # the neighbour that an element belongs to
    for i in range(1, size):
        if i not in around:
            beside[i] = beside[parents[i]] or (i if parents[i] in around and parents[i] != top else 0)
    told: set[int] = set()  # blocks with a heading, a paragraph or the end of a sentence
    own = dict.fromkeys(around - {top}, 0)
    own_links = dict(own)
    for i, text in runs:
        if text == " " or dropped[i]:
            continue
        if blocks[i] in own:
            own[blocks[i]] += len(text.strip())
            own_links[blocks[i]] += len(text.strip()) * links[i]
        part = blocks[i] if blocks[i] in own else beside[i]
        if tags[blocks[i]] in _PROSE or tags[blocks[i]] in _HEADINGS or _SENTENCE.search(text):
            told.add(part)
    keep = {top}
    for i in range(1, size):
        if beside[i] == i and chars[i] and not dropped[i]:
            linked = link_chars[i] / chars[i]
            if tags[i] in _HEADINGS or linked < (1 / 2 if tags[i] in _PROSE else 1 / 4) and (chars[i] >= 80 or i in told):
                keep.add(i)
    return keep, {i for i, k in own.items() if own_links[i] < k / 4 and (k >= 80 or i in told)}


def main_text(html: str) -> str:
    """The main text of one page: blocks in page order, joined by single spaces; empty if there is none."""
    tags, parents, dropped, blocks = ["#page"], [0], [False], [0]  # for each element; blocks: the nearest block element
    mains, links = [False], [False]  # whether it is inside the main element, or a link
    names: dict[int, list[str]] = {}  # of elements that are no text if their names are right
    runs: list[tuple[int, str]] = []  # text with its element; block borders are a space
    stack = [0]

    def add(raw: str) -> None:
        if raw and not dropped[stack[-1]]:
            runs.append((stack[-1], unescape(raw) if "&" in raw else raw))

    def close(names: set[str], reach: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            tag = tags[stack[k]]
            if tag in names:
                if any(tags[x] not in _INLINE for x in stack[k:]):
                    runs.append((stack[k], " "))
                del stack[k:]
                return
            if tag in reach:
                return

    at, n = 0, len(html)
    while at < n:
        m = _MARKUP.search(html, at)
        if not m:
            add(html[at:])
            break
        add(html[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            close({tag}, {"table"} if tag not in ("table", "body", "html", "article", "main") else set())
            continue
        if tag in _CLOSES_P:
            close({"p"}, _P_REACH)
        if tag in _ENDS and tag != "p":
            close(_ENDS[tag], _REACH[tag])
        if tag in _VOID:
            if tag in ("br", "hr"):
                runs.append((stack[-1], " "))
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else n
            continue
        up = stack[-1]
        node = len(tags)
        tags.append(tag)
        parents.append(up)
        mains.append(mains[up] or tag in _MAIN)
        never, own = (True, []) if dropped[up] else _boilerplate(tag, m[3], mains[up])
        dropped.append(never)
        if own:
            names[node] = own
        links.append(links[up] or tag == "a")
        blocks.append(blocks[up] if tag in _INLINE else node)
        stack.append(node)
        if tag not in _INLINE:
            runs.append((node, " "))

    size = len(tags)
    if names:
        text_chars = [0] * size
        for node, text in runs:
            if not links[node]:
                text_chars[node] += len(text) - text.count(" ")
        parts = _named_parts(names, tags, parents, text_chars)
        for node in range(1, size):
            dropped[node] = dropped[node] or dropped[parents[node]] or node in parts

    # Points of each block's own text, then for the elements around it.
    chars, link_chars, commas, score = [0] * size, [0] * size, [0] * size, [0.0] * size
    for node, text in runs:
        if text != " " and not dropped[node]:
            k = len(text) - text.count(" ")
            block = blocks[node]
            chars[block] += k
            link_chars[block] += k * links[node]
            commas[block] += text.count(",")
    for block in range(size):
        if chars[block]:
            points, up, share = 1 + commas[block] + min(chars[block] / 100, 3), parents[block] if block else 0, 1
            while True:
                up = blocks[up]
                score[up] += points / share
                if not up or share > 4:
                    break
                up, share = parents[up], share * 2
    for node in range(size - 1, 0, -1):  # children come after their parents
        chars[parents[node]] += chars[node]
        link_chars[parents[node]] += link_chars[node]
    ranked = [s * (1 - link_chars[i] / chars[i]) + 25 * (tags[i] in _MAIN) if chars[i] and not dropped[i] else 0.0 for i, s in enumerate(score)]
    best = max(range(size), key=ranked.__getitem__)
    if not ranked[best]:
        return ""
    top, up = best, best
    while up:  # the whole article, not only its best section
        up = parents[up]
        if tags[up] in _MAIN:
            top = up
    loose: set[int] = set()
    if tags[top] in _MAIN:
        keep = {top} | {i for i in range(1, size) if parents[i] == parents[top] and not dropped[i] and ranked[i] >= ranked[best] / 5}
    else:
        keep, loose = _with_neighbours(top, tags, parents, dropped, blocks, chars, link_chars, links, runs)
    inside = [False] * size
    for i in range(size):
        inside[i] = i in keep or i > 0 and inside[parents[i]]
    return " ".join("".join(text if text == " " or inside[node] or blocks[node] in loose else "" for node, text in runs if not dropped[node] or text == " ").split())


def extract_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` but its html, plus text and n_chars (code points).

    A null or empty page, or one without any main text, gives an empty text.
    Own columns named text or n_chars are left out.
    """
    kept = [f for f in pages.schema.fields if f.name not in ("html", "text", "n_chars")]

    def run(batches):
        for batch in text_blocks(batches):
            texts = [main_text(h or "") for h in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=[f.name for f in kept] + ["text", "n_chars"])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    html = pages["html"].alias("text")
    return pages.select(*[f"`{f.name}`" for f in kept], html).mapInArrow(run, ", ".join([*types, "text string, n_chars long"]))
