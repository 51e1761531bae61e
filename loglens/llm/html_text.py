"""Main text of web pages, by boosted trees over the nodes of the page and a decoding that respects nesting.

Every element is described by the density of text and links in its subtree, the words of its
attributes, its depth and its siblings.  Gradient-boosted trees score whether it holds main text.  The decoding then
keeps or drops whole subtrees: a dropped element has no kept descendant, and among all such choices the one
that the scores make likeliest is taken.

No page comes with the right answer, so the trees learn from composed ones: sentences of sampled
pages, laid out with the usual kinds of article containers and surroundings.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pages whose words fill the composed training pages, and how many of those are made from each.
SAMPLED_PAGES, COMPOSED_EACH = 100, 4
SCORED_NODES = 20_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end an open paragraph, and those that end an open element of their own kind.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS_OWN_KIND = frozenset("li dt dd tr td th option p".split())
TAGS = "article main section div p h1 h2 h3 ul ol li table tbody tr td th caption blockquote pre figure figcaption nav header footer aside form head a".split()


@dataclass
class Page:
    """Elements in page order, and the runs of text with the element each is in and the number of its block."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Read markup as browsers do where it matters here: unclosed, misplaced and cut-off tags never fail."""
    page, stack, block, at = Page(), [0], 0, 0
    tags, parents, names, texts = page.tags, page.parents, page.names, page.texts
    #: How many open elements each tag has, so that end tags without one cost no search.
    opened = Counter()

    def close(depth: int) -> None:
        opened.subtract(tags[k] for k in stack[depth:])
        del stack[depth:]

    for match in _MARKUP.finditer(source):
        if match.start() > at:
            texts.append((stack[-1], block, source[at : match.start()]))
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            block += 1
        elif tag == "br":
            texts.append((stack[-1], block, " "))
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if tags[stack[depth]] == tag:
                    close(depth)
                    break
                if tag in INLINE and tags[stack[depth]] not in INLINE:
                    break
            continue
        if tag in ENDS_PARAGRAPH or tag in ENDS_OWN_KIND:
            # Unclosed inline elements go with the paragraph or item they are in.
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = tags[stack[depth]]
                if open_tag == "p" and tag in ENDS_PARAGRAPH or open_tag == tag and tag in ENDS_OWN_KIND:
                    close(depth)
                    break
                if open_tag not in INLINE:
                    break
        if tag == "html":
            continue
        named = " ".join(a or b or c for a, b, c in _NAMED.findall(match[4])) if "=" in match[4] else ""
        tags.append(tag)
        parents.append(stack[-1])
        names.append(named)
        if tag not in VOID:
            stack.append(len(tags) - 1)
            opened[tag] += 1
    if at < len(source):
        texts.append((stack[-1], block, source[at:]))
    return page


def describe_nodes(page: Page, evidence: dict[str, float]) -> np.ndarray:
    """One row of features for each element."""
    n = len(page.tags)
    own, links, elements = [0] * n, [0] * n, [1] * n
    depth, child, children, named = [0] * n, [0] * n, [0] * n, [0.0] * n
    in_link = [False] * n
    for k in range(n):
        up = page.parents[k]
        words = _WORDS.findall(page.names[k].lower()) if page.names[k] else []
        named[k] = sum(evidence.get(w, 0.0) for w in [page.tags[k], *words])
        in_link[k] = page.tags[k] == "a"
        if up >= 0:
            depth[k], child[k] = depth[up] + 1, children[up]
            children[up] += 1
            in_link[k] |= in_link[up]
    for node, _, text in page.texts:
        size = len(text) - text.count(" ") if len(text) > 1 else 0
        own[node] += size
        if in_link[node]:
            links[node] += size
    size = own.copy()
    for k in range(n - 1, 0, -1):
        up = page.parents[k]
        size[up] += size[k]
        links[up] += links[k]
        elements[up] += elements[k]
    around = [page.parents[k] if k else 0 for k in range(n)]
    size, links, elements, own = (np.array(x, float) for x in (size, links, elements, own))
    beside = np.array([children[k] for k in around], float)
    columns = [
        np.log1p(size),
        size / elements,
        links / np.maximum(size, 1),
        np.log1p(own),
        np.log1p(elements),
        size / max(size[0], 1),
        size / np.maximum(size[around], 1),
        np.array(depth, float),
        np.array(child, float),
        np.array(child) / np.maximum(beside, 1),
        beside,
        np.array(named),
        np.array(named)[around],
    ]
    kinds = np.array([TAGS.index(x) if x in TAGS else -1 for x in page.tags])
    return np.column_stack([*columns, *(kinds == k for k in range(len(TAGS))), *(kinds[around] == k for k in range(len(TAGS)))]).astype(float)


#: Attribute words of surroundings and of article containers, as publishing systems commonly name them.
SURROUNDINGS = {
    "nav": "nav menu navbar breadcrumb breadcrumbs navigation pagination toc",
    "header": "header masthead topbar banner site branding logo",
    "footer": "footer copyright legal bottom colophon",
    "aside": "sidebar aside widget related recommended popular trending rail tags",
    "notice": "cookie notice consent alert gdpr popup modal privacy disclaimer",
    "advert": "ad ads advert advertisement sponsored promo banner adsense sponsor",
    "form": "form newsletter subscribe signup search login contact",
    "comments": "comments comment reply respond discussion disqus replies",
    "share": "share social follow buttons",
}
CONTAINERS = "content article post entry main body text story page prose".split()
EVIDENCE = {w: 1.0 for w in CONTAINERS} | {w: -3.0 for words in SURROUNDINGS.values() for w in words.split()} | {"site": -0.5, "form": -2.0}


def compose_page(words: list[str], draw: random.Random) -> str:
    """A page whose main elements carry the attribute ``data-main``."""

    def say(least: int, most: int) -> str:
        at = draw.randrange(len(words))
        return html.escape(" ".join(words[at : at + draw.randint(least, most)] or words[:1]))

    def links() -> str:
        items = "".join(f'<li><a href="#">{say(1, 4)}</a></li>' for _ in range(draw.randint(2, 9)))
        return f"<ul>{items}</ul>"

    def name(kind: str) -> str:
        return f' {draw.choice(["class", "id"])}="{draw.choice(SURROUNDINGS[kind].split())}"'

    def around(kind: str) -> str:
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.6 else draw.choice(["div", "div", "section"])
        named = "" if tag == kind and draw.random() < 0.6 else name(kind)
        inside = {
            "nav": links,
            "header": lambda: f"<h1>{say(1, 4)}</h1>" + draw.choice(["", links()]),
            "form": lambda: f"<p>{say(2, 12)}</p><label>{say(1, 3)}</label><input><button>{say(1, 2)}</button>",
            "comments": lambda: f"<h3>{say(1, 3)}</h3>" + "".join(f"<div><b>{say(1, 2)}</b><p>{say(3, 60)}</p></div>" for _ in range(draw.randint(1, 6))),
        }.get(kind, lambda: draw.choice([say(2, 30), f"<p>{say(2, 40)}</p>", f"<h3>{say(1, 4)}</h3>{links()}", f"<p>{say(2, 20)}</p>{links()}"]))
        return f"<{tag}{named}>{inside()}</{tag}>"

    def table() -> str:
        main, columns = " data-main", draw.randint(2, 5)
        row = lambda cell: f"<tr{main}>" + "".join(f"<{cell}{main}>{say(1, 6)}</{cell}>" for _ in range(columns)) + "</tr>"
        head = draw.choice(["", f"<caption{main}>{say(2, 12)}</caption>"]) + draw.choice(["", row("th")])
        rows = "".join(row("td") for _ in range(draw.randint(1, 8)))
        return f"<table{main}>{head}{rows}</table>" if draw.random() < 0.5 else f"<table{main}>{head}<tbody{main}>{rows}</tbody></table>"

    def paragraph() -> str:
        kind, main = draw.random(), " data-main"
        if kind < 0.08:
            return f"<h2{main}>{say(1, 8)}</h2>"
        if kind < 0.14:
            return f"<ul{main}>" + "".join(f"<li{main}>{say(2, 25)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>"
        if kind < 0.18:
            return f"<blockquote{main}><p{main}>{say(3, 60)}</p></blockquote>"
        if kind < 0.23:
            return table()
        if kind < 0.27:
            return f"<figure{main}><img src='#'{main}><figcaption{main}>{say(2, 25)}</figcaption></figure>"
        if kind < 0.29:
            return f"<pre{main}>{say(3, 60)}</pre>"
        inner = say(1, 120)
        return f"<p{main}><b{main}>{inner}</b>" if kind < 0.4 else f"<p{main}>{inner}</p>"

    tag = draw.choice(["article", "article", "main", "div", "div", "section"])
    named = f' class="{draw.choice(CONTAINERS)}"' if draw.random() < (0.6 if tag in ("div", "section") else 0.3) else ""
    inside = [f"<h1 data-main>{say(1, 12)}</h1>"] * (draw.random() < 0.8) + [paragraph() for _ in range(min(40, int(draw.expovariate(0.2)) + 1))]
    for kind in draw.sample(["share", "advert", "aside", "comments", "form", "notice"], draw.choice([0, 0, 0, 1, 2])):
        inside.insert(draw.randint(1, len(inside)), around(kind))
    before = [around(k) for k in ("notice", "header", "nav", "advert", "aside") if draw.random() < 0.5]
    after = [around(k) for k in ("aside", "comments", "advert", "form", "footer") if draw.random() < 0.5]
    main = f"<{tag}{named} data-main>{''.join(inside)}</{tag}>"
    if draw.random() < 0.3:
        outer = draw.choice(["", ' class="wrapper"', ' class="container"', ' class="layout"', ' class="row"'])
        main = f'<div{outer} data-main>{main}{after.pop(0) if after else ""}</div>'
    return f"<html><head><title>{say(1, 12)}</title></head><body data-main>{''.join(before)}{main}{''.join(after)}</body></html>"


def sample_pages(pages: DataFrame) -> DataFrame:
    """``SAMPLED_PAGES`` different pages, those with the least hashes: ``html`` and ``hash``.  Copies count once."""
    hashed = pages.where("length(html) > 0").select("html", F.xxhash64("html").alias("hash"))
    least = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLED_PAGES).collect()]
    return hashed.where(F.col("hash").isin(least)).dropDuplicates(["hash"]).orderBy("hash").limit(SAMPLED_PAGES)


def _train(pages: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Fit the trees; each comes as arrays of feature, threshold, left, right and value by node number."""
    def compose(batches):
        for batch in batches:
            rows, labels = [], []
            for source, seed in zip(batch["html"].to_pylist(), batch["hash"].to_pylist(), strict=True):
                words = " ".join(text for _, _, text in parse_page(source).texts).split() or ["text"]
                draw = random.Random(str(seed))
                for _ in range(COMPOSED_EACH):
                    composed = compose_page(words, draw)
                    marks = [True] + ["data-main" in m[4] for m in _MARKUP.finditer(composed) if m[3] and not m[2] and m[3] != "html"]
                    rows.extend(describe_nodes(parse_page(composed), EVIDENCE).tolist())
                    labels.extend(map(float, marks))
            yield pa.RecordBatch.from_pydict({"values": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.float64())})

    nodes = sample_pages(pages).mapInArrow(compose, "values array<double>, label double").select(array_to_vector("values").alias("features"), "label").persist()
    if nodes.select("label").distinct().count() < 2:
        nodes.unpersist()
        return []
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7, maxBins=32).fit(nodes)
    nodes.unpersist()
    return [_flat(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]


def _flat(root, weight: float) -> tuple[np.ndarray, ...]:
    rows = []

    def visit(node) -> int:
        at = len(rows)
        rows.append([0, np.inf, at, at, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2:4] = visit(node.leftChild()), visit(node.rightChild())
        return at

    visit(root)
    return tuple(np.array(x) for x in zip(*rows, strict=True))


def _log_odds(trees: list[tuple[np.ndarray, ...]], features: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(features), int)
        for _ in range(4):
            at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 2 * total


def keep_nodes(page: Page, odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which no dropped element has a kept descendant."""
    # Relative to dropping everything, keeping an element gains its log-odds.
    gain = odds.tolist()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[page.parents[k]] += gain[k]
    kept = [True] * len(gain)
    for k in range(1, len(gain)):
        kept[k] = kept[page.parents[k]] and gain[k] > 0
    return kept


def main_text(page: Page, kept: list[bool]) -> str:
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``main_text`` to ``pages``: the article's blocks in page order, one to a line.

    Character references are decoded, white space inside a block becomes one space, and blank blocks go.
    Null and empty pages, and pages without main text, have an empty string.  A column named
    ``main_text`` is replaced; all others stay.
    """
    pages = pages.drop("main_text")
    trees = pages.sparkSession.sparkContext.broadcast(_train(pages.select(F.col(html_column).alias("html"))))
    schema = T.StructType([*pages.schema, T.StructField("main_text", T.StringType())])

    def texts(parsed, features):
        odds, at = _log_odds(trees.value, np.concatenate(features)), 0
        for page in parsed:
            yield main_text(page, keep_nodes(page, odds[at : at + len(page.tags)]))
            at += len(page.tags)

    def extract(batches):
        for batch in batches:
            out, parsed, features, size = [], [], [], 0
            for source in batch[html_column]:
                parsed.append(parse_page(source.as_py() or ""))
                features.append(describe_nodes(parsed[-1], EVIDENCE))
                size += len(parsed[-1].tags)
                if size >= SCORED_NODES:
                    out.extend(texts(parsed, features))
                    parsed, features, size = [], [], 0
            if parsed:
                out.extend(texts(parsed, features))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], schema.names)

    return pages.mapInArrow(extract, schema)
