"""Infer each host's wrapper from all its pages and use it to extract each page's main text."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)

from marketframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_stream,
    iter_rows,
    sanitize_text,
)
from marketframe.llm.joins import (
    with_hash_join_hint,
    skew_safe_join,
    materialize_to_parquet,
)
from marketframe.llm.pages.article import find_article_slots, prepare_page_stats
from marketframe.llm.pages.markup import parse_page
from marketframe.llm.pages.wrapper import Node, generalize

_WRAPPER_SCHEMA = "host string, expression string, wrapper string"
_ALIGNED_SCHEMA = f"{_WRAPPER_SCHEMA}, layouts array<long>, is_main boolean"
_PARTS_PER_HOST = 256
_BATCH_BYTES = 8 << 20


def infer_wrappers(pages: DataFrame, max_nodes: int = 1000) -> DataFrame:
    """Infer, per ``host``, a regular ``expression`` for its pages and a ``wrapper`` with its slots.

    Pages with identical layouts are merged before the shuffle. Each host's layouts are then aligned
    in a deterministic order and in two stages, first within salted partitions and then across them,
    so a large host cannot overload a single task.

    Every page is counted in exactly one wrapper. A layout that would make a wrapper more than
    ``max_nodes`` nodes larger than its largest member starts a new wrapper. Overflow wrappers list
    their layout hashes in ``layouts``. That column is null for the host's main wrapper, which
    covers all other layouts.
    """

    def merge_equal_layouts(batch: pa.RecordBatch) -> Columns:
        layouts: dict[tuple[str, str], Node] = {}
        for host, html in iter_rows([batch]):
            page_wrapper = prepare_page_stats(parse_page(html)[0])
            key = host, page_wrapper.expression()
            layouts[key] = (
                generalize(layouts[key], page_wrapper)
                if key in layouts
                else page_wrapper
            )
        return _serialize_wrappers(
            [(host, wrapper) for (host, _), wrapper in layouts.items()]
        )

    html_df = pages.select(_host(), sanitize_text("html")).where(col("host") != "")
    layouts_df = map_batches(
        html_df, merge_equal_layouts, _WRAPPER_SCHEMA, _BATCH_BYTES
    )
    salt = pmod(_layout_hash(), lit(_PARTS_PER_HOST))
    partial_df = _align_layouts(
        layouts_df.withColumn("layouts", array(_layout_hash())), salt, max_nodes
    )
    # Only each partition's main wrapper is merged per host. Overflow wrappers are already final.
    merged_df = _align_layouts(partial_df, when(col("is_main"), 0), max_nodes)
    return merged_df.withColumn("layouts", when(~col("is_main"), col("layouts"))).drop(
        "is_main"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url``, the main ``text`` of its ``html``, and ``n_chars``.

    The text contains the article's blocks, one per line, without menus, headers, footers, sidebars,
    notices, ads, forms, scripts and comments. ``wrappers`` can be a saved result of
    ``infer_wrappers``; by default it is inferred from ``pages``.

    Pages are parsed in full, and a null or empty page gives an empty text. A page with an unknown
    host is used as its own wrapper. Duplicate rows and null ids are preserved, and empty input
    gives empty output.
    """

    def extract_batches(batches: Batches) -> Iterator[Columns]:
        @lru_cache(256)
        def load_wrapper(main_json: str, overflow_json: str | None) -> Node:
            return (
                generalize(
                    _deserialize_wrapper(main_json), _deserialize_wrapper(overflow_json)
                )
                if overflow_json
                else _deserialize_wrapper(main_json)
            )

        def extract_page(
            html: str, main_json: str | None, overflow_json: str | None
        ) -> str:
            page_wrapper, blocks = parse_page(html, numbered=True)
            slots = find_article_slots(
                generalize(load_wrapper(main_json, overflow_json), page_wrapper)
                if main_json
                else page_wrapper
            )
            return "\n".join(
                blocks[i] for i in sorted(i for slot in slots for i in slot.blocks)
            )

        for batch in batches:
            inputs = batch.select(["html", "wrapper", "further"])
            texts = [extract_page(*row) for row in iter_rows([inputs])]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    if wrappers is None:
        wrappers = materialize_to_parquet(infer_wrappers(pages))
    page_id = col("page_id").cast("long").alias("page_id")
    html_df = pages.select(page_id, "url", _host(), sanitize_text("html"))
    joined_df = _with_wrappers(html_df, wrappers)
    extracted_df = map_stream(
        joined_df, extract_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _with_wrappers(html_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its host's main ``wrapper`` and its overflow one (``further``), if any."""
    if "layouts" not in wrappers.columns:
        wrappers = wrappers.withColumn("layouts", lit(None).cast("array<long>"))
    main_df = wrappers.where("layouts IS NULL").select("host", "wrapper")
    overflow_df = wrappers.where("layouts IS NOT NULL")
    null_string = lit(None).cast("string")
    if overflow_df.isEmpty():
        return skew_safe_join(html_df, main_df, "host", "page_id", "left").withColumn(
            "further", null_string
        )

    def parse_layouts(batch: pa.RecordBatch) -> Columns:
        expressions = [
            parse_page(html)[0].expression() for html in batch["html"].to_pylist()
        ]
        return {"page": batch["page"], "host": batch["host"], "expression": expressions}

    wrapper_key = concat_ws("/", "host", col("layouts")[0]).alias("name")
    keyed_overflow_df = overflow_df.select(
        "host", wrapper_key, col("wrapper").alias("further")
    )
    paired_df = skew_safe_join(keyed_overflow_df, main_df, "host", "name")
    wrapper_lookup_df = paired_df.select("name", "wrapper", "further").union(
        main_df.withColumn("further", null_string)
    )
    overflow_layouts_df = overflow_df.select(
        "host", explode("layouts").alias("layout"), wrapper_key
    )

    html_df = html_df.withColumn("page", sha2(concat_ws("/", "host", "html"), 256))
    candidates_df = html_df.join(
        with_hash_join_hint(
            materialize_to_parquet(overflow_df.select("host").distinct())
        ),
        "host",
        "semi",
    )
    layouts_df = map_batches(
        candidates_df, parse_layouts, "page string, host string, expression string"
    )
    page_layouts_df = layouts_df.select(
        "page", "host", _layout_hash().alias("layout")
    ).distinct()
    page_keys_df = materialize_to_parquet(
        page_layouts_df.join(overflow_layouts_df, ["host", "layout"]).select(
            "page", "name"
        )
    )
    keyed_pages_df = skew_safe_join(html_df, page_keys_df, "page", "page_id", "left")
    keyed_pages_df = keyed_pages_df.withColumn("name", coalesce("name", "host"))
    return skew_safe_join(
        keyed_pages_df,
        materialize_to_parquet(wrapper_lookup_df),
        "name",
        "page_id",
        "left",
    )


def _align_layouts(layouts_df: DataFrame, salt: Column, max_nodes: int) -> DataFrame:
    """Merge layouts into wrappers per host and salt. The one with the most texts gets ``is_main``.

    Layouts are streamed and merged one at a time. Rows with a null salt pass through unmerged.
    """

    def merge_layouts(rows: Iterator[tuple]) -> Iterator[tuple[Node, set[int]]]:
        wrapper = None
        member_hashes = set()
        max_layout_nodes = 0
        for _, layout_rows in groupby(rows, itemgetter(2)):
            layout, layout_hashes = None, set()
            for *_, wrapper_json, hashes in layout_rows:
                layout = (
                    generalize(layout, _deserialize_wrapper(wrapper_json))
                    if layout
                    else _deserialize_wrapper(wrapper_json)
                )
                layout_hashes.update(hashes)
            merged = generalize(wrapper, layout) if wrapper else layout
            max_layout_nodes = max(max_layout_nodes, _count_nodes(layout))
            if wrapper and _count_nodes(merged) > max_layout_nodes + max_nodes:
                yield wrapper, member_hashes
                merged = layout
                member_hashes = set()
                max_layout_nodes = _count_nodes(layout)
            wrapper = merged
            member_hashes |= layout_hashes
        yield wrapper, member_hashes

    def align_group(
        host: str, salt_value: int | None, rows: Iterator[tuple]
    ) -> Iterator[tuple]:
        if salt_value is None:
            yield from (
                (host, _deserialize_wrapper(wrapper_json), hashes, False)
                for *_, wrapper_json, hashes in rows
            )
            return
        wrappers = (
            (host, wrapper, sorted(member_hashes))
            for wrapper, member_hashes in merge_layouts(rows)
        )
        main = next(wrappers)
        for candidate in wrappers:
            overflow, main = sorted(
                (candidate, main), key=lambda row: _count_texts(row[1])
            )
            yield *overflow, False
        yield *main, True

    def align_partition(batches: Batches) -> Iterator[Columns]:
        groups = groupby(iter_rows(batches), itemgetter(0, 1))
        wrappers = (row for key, rows in groups for row in align_group(*key, rows))
        while chunk := list(islice(wrappers, 100)):
            _, _, member_hashes, is_main = zip(*chunk)
            yield {
                **_serialize_wrappers([row[:2] for row in chunk]),
                "layouts": member_hashes,
                "is_main": is_main,
            }

    sorted_df = (
        layouts_df.select(
            "host", salt.alias("part"), "expression", "wrapper", "layouts"
        )
        .repartition("host", coalesce("part", col("layouts")[0]))
        .sortWithinPartitions("host", "part", "expression")
    )
    return map_stream(sorted_df, align_partition, _ALIGNED_SCHEMA)


def _layout_hash() -> Column:
    return xxhash64("expression")


def _count_nodes(wrapper: Node) -> int:
    return sum(1 for _ in wrapper.walk())


def _count_texts(wrapper: Node) -> int:
    return sum(node.slot.count for node in wrapper.walk() if node.slot)


def _host() -> Column:
    host = regexp_extract(
        sanitize_text("url"), r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return lower(host).alias("host")


def _deserialize_wrapper(wrapper_json: str) -> Node:
    return Node.from_lists(json.loads(wrapper_json))


def _serialize_wrappers(wrappers: list[tuple[str, Node]]) -> Columns:
    return {
        "host": [host for host, _ in wrappers],
        "expression": [wrapper.expression() for _, wrapper in wrappers],
        "wrapper": [
            json.dumps(wrapper, separators=(",", ":")) for _, wrapper in wrappers
        ],
    }
