"""Main-text extraction from web pages using per-host templates.

Blocks that are not part of the template (see ``html_templates``) are grouped into *slots* by role
and template gap. Per-host statistics show which slots contain article text and which contain links
or repetitive text. The article is taken from the element whose slots score highest.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import Columns, map_batches, iter_chunks
from airloom.llm.documents import id_column, text_column, url_host
from airloom.llm.html_pages import (
    CONTENT,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from airloom.llm.html_templates import (
    SupportThreshold,
    Template,
    infer_templates,
    map_cached_by_host,
)
from airloom.storage import materialize

_MAX_LINK_DENSITY = 0.5
_MIN_DISTINCT_SHARE = 0.2
_MIN_SURROUNDING_SCORE = 0.2
_OUTLINES_SCHEMA = (
    "host string, page long, tokens array<long>, token_counts map<long, int>,"
    " blocks array<array<long>>"
)


class SlotStats(NamedTuple):
    """A slot's mean characters per container, link density and fraction of distinct texts."""

    chars: float
    link_share: float
    distinct_share: float

    @property
    def worth(self) -> float:
        return self.chars * (1 - self.link_share) * self.distinct_share


def _slot_key(gap: int, role: int) -> int:
    return gap ^ (role << 1)


def _build_outline(page: Page) -> tuple:
    """Summarize a page's structure without its text. The ``page`` hash ignores boilerplate."""
    blocks = [block for block in page.blocks if block.element.hint == CONTENT]
    block_stats = [
        (
            b.position,
            b.element.role,
            b.element.container.first_block,
            len(b.text),
            b.link_chars,
        )
        for b in blocks
    ]
    content_hash = hash(tuple(page.tokens[block.position] for block in blocks))
    return content_hash, page.tokens, list(Counter(page.tokens).items()), block_stats


def _build_outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "html"):
        outlines = (
            _build_outline(parse_page(source)) for source in chunk["html"].to_pylist()
        )
        yield chunk["host"], *zip(*outlines)


def _extract_slot_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield container, character and link-character counts and text hashes per page and slot."""
    for batch in batches:
        rows, hosts = [], batch["host"].to_pylist()
        pages = zip(
            hosts,
            batch["tokens"],
            batch["blocks"],
            map_cached_by_host(batch, "classes", Template),
        )
        for host, arrow_tokens, blocks, template in pages:
            tokens = arrow_tokens.values.to_numpy().tolist()
            slots = {}
            gaps, _ = template.match(tokens)
            for position, role, *stats in (
                blocks.values.flatten().to_numpy().reshape(-1, 5).tolist()
            ):
                if tokens[position] not in template.class_of:
                    slots.setdefault(_slot_key(gaps[position], role), []).append(
                        (*stats, tokens[position])
                    )
            for key, slot_blocks in slots.items():
                containers, chars, link_chars, text_hashes = zip(*slot_blocks)
                rows.append(
                    (
                        host,
                        key,
                        len(set(containers)),
                        sum(chars),
                        sum(link_chars),
                        text_hashes,
                    )
                )
        if rows:
            yield list(zip(*rows))


def _aggregate_host_slots(
    outlines: DataFrame, templates: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Return one row per host with a map from its frequent slots to their ``SlotStats`` fields."""
    pages = outlines.select("host", "tokens", "blocks").join(templates, "host")
    schema = "host string, name long, containers int, chars long, links long, texts array<long>"
    slot_contents = materialize(
        map_batches(pages, _extract_slot_contents, schema), "slots"
    )
    distinct_shares = (
        slot_contents.select("host", "name", F.explode("texts").alias("text"))
        .groupBy("host", "name")
        .agg((F.approx_count_distinct("text") / F.count("*")).alias("distinct_share"))
    )
    size_stats = slot_contents.groupBy("host", "name").agg(
        F.count("*").alias("pages"),
        (F.sum("chars") / F.sum("containers")).alias("chars"),
        (F.sum("links") / F.sum("chars")).alias("link_share"),
    )
    slot_map = F.map_from_entries(
        F.collect_list(F.struct("name", F.struct(*SlotStats._fields)))
    )
    frequent_slots = support.frequent(
        size_stats.join(distinct_shares, ["host", "name"]), outlines
    )
    return frequent_slots.groupBy("host").agg(slot_map.alias("slots"))


def _narrow_to_titled_article(
    page: Page, main: Element, slot_by_block: Mapping[Block, int]
) -> Element:
    """Narrow a <main> to the <article> containing its only title, if that article has body text."""
    blocks = page.blocks[main.first_block : main.end_block]
    titles = [
        b.element
        for b in blocks
        if b.element.tag == "h1" and b.element.hint != FURNITURE
    ]
    if len(titles) != 1 or not (article := titles[0].article):
        return main
    blocks = page.blocks[article.first_block : article.end_block]
    return (
        article
        if any(b in slot_by_block and b.element.tag not in HEADING_TAGS for b in blocks)
        else main
    )


def _select_article_blocks(
    page: Page, scores: Counter, slot_by_block: Mapping[Block, int]
) -> list[Block]:
    """Return the blocks of the <article> or <main> enclosing the top-ranked container. If there is
    neither, expand the container to its sibling sections, surrounding paragraphs and title.
    """

    def rank(container: Element) -> tuple[bool, float]:
        article = container.article
        return bool(article and article.holds_article), scores[container]

    root = best = max(scores, key=rank)
    if enclosing := best.article:
        article = (
            _narrow_to_titled_article(page, enclosing, slot_by_block)
            if enclosing.tag == "main"
            else enclosing
        )
        return page.blocks[article.first_block : article.end_block]
    for ancestor in best.lineage():
        if (
            ancestor.parent
            and scores[ancestor] >= _MIN_SURROUNDING_SCORE * scores[best]
        ):
            root = ancestor
    while root.is_repeated and (root.name or root.tag == "section"):
        root = root.parent
    blocks = page.blocks[: root.end_block]
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and block in slot_by_block
    ]
    return blocks[min([root.first_block, *title_indices[-1:]]) :]


def _find_template_dominated_roles(
    blocks: list[Block], slot_by_block: Mapping[Block, int]
) -> set[int]:
    """Return roles where template blocks outnumber page-specific ones and have over twice the text.

    This indicates that the host serves versions of one article, which was mistaken for a template.
    """
    excess_blocks, excess_chars = Counter(), Counter()
    for block in blocks:
        excess_blocks[block.element.role] += -1 if block in slot_by_block else 1
        excess_chars[block.element.role] += len(block.text) * (
            -2 if block in slot_by_block else 1
        )
    roles = {block.element.role for block in blocks if block in slot_by_block}
    return {
        role for role in roles if excess_blocks[role] > 0 and excess_chars[role] > 0
    }


def extract_main_text(
    page: Page, template: Template, host_slots: Mapping[int, SlotStats]
) -> str:
    """Return a page's article text. Slots missing from ``host_slots`` use page-level statistics."""
    gaps, _ = template.match(page.tokens)
    content_blocks = [block for block in page.blocks if block.element.hint == CONTENT]
    # Fall back to all content blocks: an article shared by all of a host's pages matches the template.
    data_blocks = [
        b for b in content_blocks if page.tokens[b.position] not in template.class_of
    ] or content_blocks
    slot_by_block = {
        block: _slot_key(gaps[block.position], block.element.role)
        for block in data_blocks
    }
    chars = Counter()
    link_chars = Counter()
    non_link_chars = Counter()
    for block, key in slot_by_block.items():
        chars[key] += len(block.text)
        link_chars[key] += block.link_chars
        non_link_chars[block.element.container, key] += (
            len(block.text) - block.link_chars
        )
    slots = {
        k: host_slots.get(k) or SlotStats(chars[k], link_chars[k] / chars[k], 1.0)
        for k in chars
    }

    scores = Counter()
    for (container, key), page_score in non_link_chars.items():
        has_article_markup = container.holds_article or container.tag in (
            "article",
            "main",
        )
        host_score = host_slots[key].worth if key in host_slots else page_score
        scores[container] += math.sqrt(page_score * host_score) * (
            1 + has_article_markup
        )
    if not any(scores.values()):
        return ""
    baseline_distinct_share = max(
        slots.values(), key=lambda slot: slot.worth
    ).distinct_share
    blocks = _select_article_blocks(page, scores, slot_by_block)
    template_dominated_roles = _find_template_dominated_roles(blocks, slot_by_block)

    def is_article_block(block: Block) -> bool:
        if block.element.tag in HEADING_TAGS:
            return block in slot_by_block or block.element.hint == HEADER
        if block not in slot_by_block:
            return (
                block.element.role in template_dominated_roles
                and block.element.hint == CONTENT
            )
        slot = slots[slot_by_block[block]]
        is_repetitive = (
            slot.distinct_share < _MIN_DISTINCT_SHARE * baseline_distinct_share
        )
        return slot.link_share <= _MAX_LINK_DENSITY and not is_repetitive

    return "\n\n".join(block.text for block in blocks if is_article_block(block))


def _build_slot_lookup(entries: list[tuple] | None) -> dict[int, SlotStats]:
    return {key: SlotStats(**fields) for key, fields in entries or ()}


def _extract_article_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        host_models = zip(
            map_cached_by_host(batch, "classes", Template),
            map_cached_by_host(batch, "slots", _build_slot_lookup),
        )
        for chunk in iter_chunks([batch], "html"):
            texts = [
                extract_main_text(parse_page(html), *next(host_models))
                for html in chunk["html"].to_pylist()
            ]
            yield chunk["page_id"], chunk["url"], texts


def extract_articles(
    pages: DataFrame, support: SupportThreshold = SupportThreshold()
) -> DataFrame:
    """Return page_id, url and ``text`` (the article's blocks joined by blank lines) for every row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed based
    on the host template and the markup. Pages with no URL, or whose host has too few pages to infer
    a template, are processed using only their own markup and text. Null html and pages without an
    article produce empty text. Duplicate pages count once during template inference.
    """
    url = F.col("url").cast("string")
    url_columns = url.alias("url"), url_host(url).alias("host")
    pages = pages.select(id_column("page_id"), *url_columns, text_column("html"))
    pages_with_host = pages.select("host", "html").filter(F.col("host").isNotNull())
    outlines = map_batches(pages_with_host, _build_outline_batches, _OUTLINES_SCHEMA)
    # Deduplicate pages by content, choosing the representative deterministically.
    representative = F.min_by(
        F.struct("tokens", "token_counts", "blocks"), F.xxhash64("tokens")
    )
    outlines = outlines.groupBy("host", "page").agg(representative.alias("one"))
    outlines = materialize(outlines.select("host", "page", "one.*"), "outlines")
    templates = infer_templates(outlines, support)
    host_models = templates.join(
        _aggregate_host_slots(outlines, templates, support), "host", "left"
    )
    pages_with_templates = pages.join(
        materialize(host_models, "templates"), "host", "left"
    )
    return map_batches(
        pages_with_templates,
        _extract_article_batches,
        "page_id long, url string, text string",
    )
