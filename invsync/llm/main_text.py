"""The main text of web pages."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.block_labels import Labeller, block_vector, fitted_labeller, path_place

#: Blocks labelled at once; a single longer page is labelled alone.
BLOCKS = 4000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*>"
    r"|([^<]++|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open paragraph.
_ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)


def _without_open_tags(page: str) -> str:
    """A ``<`` that no ``>`` follows opens no tag, so it becomes text; an open comment at the end goes."""
    last = page.rfind(">") + 1
    return page[:last] + page[last:].split("<!--")[0].replace("<", "&lt;")


def page_blocks(page: str) -> list[tuple[str, list[int], list[str], float]]:
    """For each block in order its text, the places of the names on its path, its words, and the share of characters in links.

    The time is linear in the length of the page, however deep its tags are.
    """
    found, path, parts, links, linked = [], [], [], 0, 0
    tags: Counter[str] = Counter()
    places: Counter[int] = Counter()

    def leave() -> None:
        tag, own = path.pop()
        tags[tag] -= 1
        for place in own:
            places[place] -= 1
            if not places[place]:
                del places[place]

    def finish() -> None:
        nonlocal parts, linked
        words = html.unescape("".join(parts)).split()
        if words:
            text = " ".join(words)
            found.append((text, list(places), words, min(1.0, linked / len(text))))
        parts, linked = [], 0

    for token in _TOKEN.finditer(_without_open_tags(page)):
        closing, tag, attributes, text = token.group(2, 3, 4, 5)
        if text is not None:
            parts.append(text)
            linked += len(text) * (links > 0)
        elif tag is not None:
            tag = tag.lower()
            if tag == "a":
                links = 0 if closing else 1
            if tag == "br":
                parts.append(" ")
            if tag in _INLINE or tag == "br":
                continue
            finish()
            if closing:
                while tags[tag]:
                    last = path[-1][0]
                    leave()
                    if last == tag:
                        break
            elif tag not in _EMPTY:
                if path and (path[-1][0] == "p" and tag in _ENDS_PARAGRAPH or path[-1][0] == tag == "li"):
                    leave()
                names = [x.lower() for value in _NAMED.findall(attributes) for x in re.findall(r"[A-Za-z]+", value)]
                path.append((tag, [path_place(name) for name in (f"<{tag}>", *names)]))
                tags[tag] += 1
                places.update(path[-1][1])
    finish()
    return found


def main_texts(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The main text of each page, its blocks joined by empty lines."""
    out: list[str] = []
    waiting: list[list] = []

    def flush() -> None:
        vectors = [np.stack([block_vector(*rest) for _, *rest in blocks]) if blocks else np.zeros((0, 1)) for blocks in waiting]
        for blocks, chances in zip(waiting, labeller.chances(vectors)):
            out.append("\n\n".join(text for (text, *_), chance in zip(blocks, chances) if chance >= 0.5))
        waiting.clear()

    size = 0
    for page in pages:
        waiting.append(page_blocks(page or ""))
        size += len(waiting[-1])
        if size >= BLOCKS:
            flush()
            size = 0
    flush()
    return out


def extracted(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with its markup replaced by ``text`` and ``n_chars``, the text's code points.

    The text is empty for null or empty pages and those without main text.
    Columns named ``text`` or ``n_chars`` are replaced; others stay as they are.
    """
    kept = [name for name in pages.columns if name not in (html_column, "text", "n_chars")]
    labeller = fitted_labeller()

    @F.pandas_udf("string")
    def text_of(markup: pd.Series) -> pd.Series:
        return pd.Series(main_texts(markup.to_list(), labeller))

    found = pages.select(*kept, text_of(F.col(html_column).cast("string")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extracted_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extracted(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
