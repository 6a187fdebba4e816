"""Extract the main text of web pages by removing site template boilerplate."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tapelake.llm.arrays import lookup
from tapelake.llm.frames import (
    CachedBroadcast,
    row_key,
    settle,
    with_struct_fields,
    join_results,
)
from tapelake.llm.markup import Page
from tapelake.llm.texts import TextBatch, map_texts

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_RESULT_SCHEMA = "text string, n_template long"
_DOUBTFUL, _CERTAIN = 1, 2


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum number (``pages``) and fraction (``share``) of a host's pages that a template subtree must occur on.

    The fraction is ignored once the count reaches ``ample_pages``, since a section of a large host has its own
    templates.
    """

    pages: int
    share: float
    ample_pages: float = math.inf

    def is_met(self) -> Column:
        relative_threshold = least(
            self.share * col("host_pages"), lit(self.ample_pages)
        )
        return (col("pages") >= self.pages) & (col("pages") >= relative_threshold)


def extract_main_text(
    pages: DataFrame,
    *,
    around: TemplateThreshold = TemplateThreshold(3, 0.01, ample_pages=20),
    inside: TemplateThreshold = TemplateThreshold(10, 0.8),
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and ``n_template``, the number of site template subtrees.

    Every block-level subtree is hashed and counted per ``url`` host, and recurring subtrees are removed. The low
    ``around`` threshold applies outside a declared article or main section, and on pages without one. The ``inside``
    threshold is much higher because articles quote each other. Subtrees that reach neither ``ample_pages`` nor
    ``inside.share`` of their host are kept where they make up most of a page. Comments, ads and the menus of small
    hosts don't recur, so they are removed by tag or exact class name, unless they contain the page's main block. The
    remaining blocks are decoded, trimmed and joined, with whitespace collapsed to single spaces.

    Each template takes nine bytes. Templates that fit in ``max_broadcast_bytes`` are broadcast to avoid shuffling the
    pages. Otherwise, each page is joined with its own list of templates.

    Null or empty HTML produces empty text. HTML of any depth is parsed in full, so it must fit in a task's memory.
    Pages with the same body count once, so duplicate rows don't create templates. Pages without a host have no
    templates, ids don't affect the result, and empty input produces empty output. Existing ``text`` and ``n_template``
    columns are overwritten.
    """
    key = row_key("page_id", "url", "html")
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    host = when(hostname != "", xxhash64(hostname)).alias("host")
    pages_with_host = pages.select(key, host, "html").filter("host IS NOT NULL")
    outline = map_texts(
        _extract_outlines, "content long, subtrees array<long>", "html", "host"
    )
    outlines = settle(with_struct_fields(pages_with_host, outline).drop("html"))
    subtrees = outlines.select(
        "row", "host", "content", explode("subtrees").alias("subtree")
    )

    # Distinct counts shuffle by (host, content), then only partial sums by host, so large hosts don't cause skew.
    host_sizes = outlines.groupBy("host").agg(
        count_distinct("content").alias("host_pages")
    )
    counts = subtrees.groupBy("subtree", "host").agg(
        count_distinct("content").alias("pages")
    )
    counts = counts.filter(col("pages") >= min(around.pages, inside.pages)).join(
        settle(host_sizes), "host"
    )
    is_template = when(col("subtree").bitwiseAND(1) == 1, inside.is_met()).otherwise(
        around.is_met()
    )
    is_certain = (
        TemplateThreshold(0, inside.share, around.ample_pages)
        .is_met()
        .alias("is_certain")
    )
    templates = settle(counts.filter(is_template).select("subtree", is_certain))

    if 9 * templates.count() <= max_broadcast_bytes:
        broadcast_templates = CachedBroadcast(
            pages.sparkSession, _Templates.of(templates.toArrow())
        )

        def extract_with_broadcast(texts: TextBatch, hosts: pa.Array) -> dict:
            return _extract_main_text_batch(
                texts, hosts, [broadcast_templates.value] * len(texts)
            )

        return with_struct_fields(
            pages, map_texts(extract_with_broadcast, _RESULT_SCHEMA, "html", host)
        )

    def extract_with_join(
        texts: TextBatch, hosts: pa.Array, page_templates: pa.Array
    ) -> dict:
        return _extract_main_text_batch(
            texts,
            hosts,
            [
                _Templates.of(pa.Table.from_struct_array(x.values))
                for x in page_templates
            ],
        )

    def build_result(joined: Column) -> Column:
        return map_texts(
            extract_with_join,
            _RESULT_SCHEMA,
            "html",
            host,
            coalesce(joined["own"], array()),
        )

    page_templates = collect_set(struct(*templates.columns)).alias("own")
    return join_results(
        pages,
        key,
        settle(subtrees.join(templates, "subtree").groupBy("row").agg(page_templates)),
        build_result,
    )


class _Templates(NamedTuple):
    """A lookup table of sorted template subtree keys, each classified as ``_CERTAIN`` or ``_DOUBTFUL``."""

    keys: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Templates":
        keys, is_certain = (
            column.to_numpy() for column in table.sort_by("subtree").columns
        )
        return cls(keys, np.where(is_certain, _CERTAIN, _DOUBTFUL).astype(np.int8))


def _parse_pages(
    texts: TextBatch, hosts: pa.Array
) -> Iterator[tuple[Page, np.ndarray]]:
    """Yield each parsed page with its subtree keys: hashes of subtree and host, with ``in_content`` as the low bit."""
    for html, host in zip(texts, hosts.to_pylist(), strict=True):
        page = Page(html.decode(errors="replace"))
        yield page, np.array(
            [
                (tree.digest ^ (host or 0)) & ~1 | tree.in_content
                for tree in page.subtrees
            ],
            np.int64,
        )


def _extract_outlines(texts: TextBatch, hosts: pa.Array) -> dict:
    outlines = {"content": [], "subtrees": []}
    for page, keys in _parse_pages(texts, hosts):
        body = page.text_of(page.body()[0])
        outlines["content"].append(
            xxhash.xxh3_64_intdigest(body.encode()) >> 1 if body else None
        )
        outlines["subtrees"].append(keys)
    return outlines


def _extract_main_text_batch(
    texts: TextBatch, hosts: pa.Array, templates: Sequence[_Templates]
) -> dict:
    result = {"text": [], "n_template": []}
    for (page, keys), page_templates in zip(
        _parse_pages(texts, hosts), templates, strict=True
    ):
        kinds = lookup(*page_templates, keys, 0)
        result["text"].append(
            page.main_text(
                np.flatnonzero(kinds == _CERTAIN), np.flatnonzero(kinds == _DOUBTFUL)
            )
        )
        result["n_template"].append(np.count_nonzero(kinds))
    return result
