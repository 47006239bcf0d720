"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often in every page: they share an
*occurrence vector* and form an equivalence class. A class is valid if its tokens have a consistent
order and it is fully nested in one gap between the tokens of another class. The nested valid
classes make up the template, and the content of their gaps is data.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.batches import Columns, map_batches
from airloom.storage import materialize

# Minimum fraction of a class's pages that must share a layout; some are truncated or irregular.
_MIN_AGREEMENT = 0.9
_HOST_CACHE_SIZE = 256


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum number and fraction of a host's pages an item must occur in to be in its template.

    Regardless of a host's page count, its template has at most 1 / min_share times as many tokens
    as its average page.
    """

    min_pages: int = 4
    min_share: float = 0.05

    def frequent(self, counts_df: DataFrame, pages_df: DataFrame) -> DataFrame:
        """Filter ``counts_df`` to rows whose ``pages`` count meets their host's threshold."""
        host_counts_df = materialize(pages_df.groupBy("host").count(), "hosts")
        return (
            counts_df.filter(F.col("pages") >= self.min_pages)
            .join(host_counts_df, "host")
            .filter(F.col("pages") >= self.min_share * F.col("count"))
            .drop("count")
        )


class TokenClass(NamedTuple):
    """A sortable equivalence class. When two cross, the one that sorts lower is deemed spurious."""

    pages: int
    size: int
    vector: int


class Template:
    """A host's equivalence classes, indexed by token for matching against its pages."""

    def __init__(self, classes: Iterable[dict] | None):
        self.class_of = {
            token: TokenClass(entry["pages"], len(entry["tokens"]), entry["vector"])
            for entry in classes or ()
            for token in entry["tokens"]
        }

    def match(
        self, tokens: list[int]
    ) -> tuple[list[int], dict[TokenClass, tuple | None]]:
        """Return the enclosing gap of each token in a page and the layout of each class.

        A gap is identified by the template token that opens it. A layout is the parent gap and a
        hash of the token order, or None if the class is not ordered and nested in this page.
        """
        crossing: set[TokenClass] = set()
        first_pass = self._nest(tokens, crossing)
        gaps, layouts = self._nest(tokens, crossing) if crossing else first_pass
        return gaps, layouts | dict.fromkeys(crossing)

    def _nest(
        self, tokens: list[int], crossing: set[TokenClass]
    ) -> tuple[list[int], dict]:
        """Run one nesting pass, skipping ``crossing`` classes and adding new ones to that set."""
        gaps, layouts, gap = [], {}, 0
        open_classes: dict[TokenClass, list[int]] = {}
        for token in tokens:
            gaps.append(gap)
            token_class = self.class_of.get(token)
            if token_class is None or token_class in crossing:
                continue
            open_classes.setdefault(token_class, [gap]).append(token)
            while (
                token_class in open_classes
                and (inner := next(reversed(open_classes))) != token_class
            ):
                crossing.add(min(token_class, inner))
                del open_classes[min(token_class, inner)]
            if len(open_classes.get(token_class, ())) > token_class.size:
                parent_gap, *order = open_classes.pop(token_class)
                layout = parent_gap, hash(tuple(order))
                is_valid = (
                    len(set(order)) == token_class.size
                    and layouts.get(token_class, layout) == layout
                )
                layouts[token_class] = layout if is_valid else None
            gap = next(reversed(open_classes.values()))[-1] if open_classes else 0
        crossing.update(open_classes)
        return gaps, layouts


def map_cached_by_host[Built](
    batch: pa.RecordBatch, column: str, build: Callable[..., Built]
) -> Iterator[Built]:
    """Yield ``build(value)`` per row, cached by host. ``column`` must depend only on the host."""
    cache: dict[str | None, Built] = {}
    for row_index, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            if len(cache) == _HOST_CACHE_SIZE:
                cache.clear()
            cache[host] = build(batch[column][row_index].as_py())
        yield cache[host]


def _find_equivalence_classes(
    pages_df: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Return (host, vector, pages, tokens) rows. Each occurrence vector is stored as a hash that
    supports partial aggregation, so a host's pages are never shuffled to a single partition.
    """
    counts_df = pages_df.select(
        "host", "page", F.explode("token_counts").alias("token", "uses")
    )
    vectors_df = counts_df.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "uses")).alias("vector"),
        F.count("*").alias("pages"),
    )
    return (
        support.frequent(vectors_df, pages_df)
        .groupBy("host", "vector", "pages")
        .agg(F.collect_list("token").alias("tokens"))
        # Text tokens that co-occur without any markup are a quoted passage, not part of a template.
        .filter(F.array_max("tokens") >= 0)
    )


def _group_classes_by_host(classes_df: DataFrame) -> DataFrame:
    class_structs = F.collect_list(F.struct(*classes_df.drop("host").columns))
    return materialize(
        classes_df.groupBy("host").agg(class_structs.alias("classes")), "classes"
    )


def _extract_class_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = []
        templates = map_cached_by_host(batch, "classes", Template)
        for host, tokens, template in zip(
            batch["host"].to_pylist(), batch["tokens"], templates
        ):
            _, layouts = template.match(tokens.values.to_numpy().tolist())
            rows += [
                (host, token_class.vector, *layout)
                for token_class, layout in layouts.items()
                if layout
            ]
        if rows:
            yield list(zip(*rows))


def infer_templates(
    pages_df: DataFrame, support: SupportThreshold = SupportThreshold()
) -> DataFrame:
    """Return one row per host with its valid ``classes``, each with its tokens and ``parent_gap``.

    ``pages_df`` is a materialized table of distinct pages: host, page, tokens and token_counts.
    """
    candidates_df = _group_classes_by_host(_find_equivalence_classes(pages_df, support))
    pages_with_classes_df = pages_df.select("host", "tokens").join(
        candidates_df, "host"
    )
    schema = "host string, vector long, parent_gap long, order long"
    layouts_df = map_batches(pages_with_classes_df, _extract_class_layouts, schema)
    valid_df = (
        candidates_df.select("host", F.inline("classes"))
        .join(layouts_df.groupBy(*layouts_df.columns).count(), ["host", "vector"])
        .filter(F.col("count") >= _MIN_AGREEMENT * F.col("pages"))
    )
    return _group_classes_by_host(valid_df.drop("order", "count"))
