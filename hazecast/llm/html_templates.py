"""Main-text extraction by inferring each host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated together by a template occur equally often on every page of the host: they share an occurrence vector.
A frequent class of such tokens is valid if it always appears in the same order and nests with the other classes. The
valid classes form the template, and the gaps between their tokens are its slots. The main text is the content of the
slots under the innermost template element that contains most of the host's variable prose.

A host's pages are never collected in one place. Vectors are aggregated as hashes, and template joins are salted.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazecast.llm.batches import pieces, with_computed_columns
from hazecast.llm.html_tokens import (
    ARTICLE_START,
    END,
    LINKS,
    PROSE,
    START,
    Tokens,
    tokenize,
)
from hazecast.llm.relational import get_hot_key_salts, let, salted_join, settle

# A class is frequent if it occurs on this fraction of the host's pages. This caps template size at five average pages.
MIN_SUPPORT = 0.2
# A class is valid if this fraction of those pages agrees on its order and nesting.
MIN_AGREEMENT = 0.9
# Minimum page count for text to be part of the template: the first if it always fills an element, otherwise the second.
MIN_PAGES, MIN_PAGES_LOOSE = 3, 8
# An element is a main-text candidate if it contains over this fraction of the variable prose on the pages that have it.
MIN_MAIN_PROSE_RATIO = 0.7

_OUTLINE_SCHEMA = pa.schema(
    {
        "roles": pa.list_(pa.int64()),
        "kinds": pa.list_(pa.int8()),
        "sizes": pa.list_(pa.int32()),
    }
)
_EVIDENCE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("host", "role", "order", "pages", "fixed", "prose", "all_prose")
    }
)


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer one template per `host` (a hash): `n_rows`, the roles of `fixed` texts, and those of `main` candidates.

    Duplicate pages count once. A page with no host in its `url` is treated as its own host.
    """
    keyed_pages = pages.select(_host_hash().alias("host"), "html")
    outlines = with_computed_columns(
        keyed_pages, "html", _OUTLINE_SCHEMA, _build_outlines, drop=["html"]
    )
    outlines = settle(
        outlines.groupBy("host", *_OUTLINE_SCHEMA.names).agg(
            F.count("*").alias("copies")
        ),
        "outlines",
    )
    host_counts = outlines.groupBy("host").agg(
        F.count("*").alias("n_pages"), F.sum("copies").alias("n_rows")
    )
    hot_key_salts = get_hot_key_salts(host_counts, "host", "n_pages")
    classes = settle(
        _find_frequent_classes(outlines, host_counts, hot_key_salts), "token-classes"
    )

    outlines_with_classes = salted_join(
        outlines, classes, ["host"], hot_key_salts, F.col("roles")
    )
    evidence = (
        outlines_with_classes.mapInArrow(
            _aggregate_evidence, from_arrow_schema(_EVIDENCE_SCHEMA)
        )
        .groupBy("host", "role", "order")
        .agg(*(F.sum(name).alias(name) for name in _EVIDENCE_SCHEMA.names[3:]))
        .groupBy("host", "role")
        .agg(
            F.max(F.when(F.col("order").isNotNull(), F.col("pages"))).alias("agreeing"),
            *(F.sum(name).alias(name) for name in _EVIDENCE_SCHEMA.names[3:]),
        )
    )
    templates = (
        evidence.where(F.col("agreeing") >= MIN_AGREEMENT * F.col("pages"))
        .groupBy("host")
        .agg(
            F.collect_list(F.when(F.col("fixed") > 0, F.col("role"))).alias("fixed"),
            F.collect_list(
                F.when(
                    F.col("prose") > MIN_MAIN_PROSE_RATIO * F.col("all_prose"),
                    F.col("role"),
                )
            ).alias("main"),
        )
    )
    return settle(
        templates.join(host_counts.select("host", "n_rows"), "host"), "templates"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and `text` (the main slot's blocks, joined by blank lines) for each row of `pages`.

    If `templates` is omitted, they are inferred from `pages`. Character references are decoded, and whitespace within a
    block is collapsed. Boilerplate such as menus, ads and comments is also removed based on markup alone, since it can
    vary from page to page. Pages from unknown hosts are processed using only their markup.

    A null or empty page yields an empty text, and pages are never truncated. Null and duplicate ids and URLs are
    preserved. Other columns are ignored, and empty input gives an empty result.
    """
    templates = infer_templates(pages) if templates is None else templates
    keyed_pages = pages.select("page_id", "url", "html", _host_hash().alias("host"))
    hot_key_salts = get_hot_key_salts(templates, "host", "n_rows")
    keyed_pages = salted_join(
        keyed_pages,
        templates,
        ["host"],
        hot_key_salts,
        F.struct("page_id", "url"),
        "left",
    )
    return keyed_pages.mapInArrow(
        _extract_text_batches,
        pages.select("page_id", "url").schema.add("text", "string"),
    )


def _host_hash() -> Column:
    host = F.lower(
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)", 1
        )
    )
    return F.when(host != "", F.xxhash64(host)).otherwise(
        F.xxhash64(F.lit(0), "page_id", "html")
    )


def _build_outlines(pages: pa.Array) -> list[list]:
    outlines = [
        (roles, kinds, list(map(len, texts)))
        for roles, kinds, texts in map(tokenize, pages.to_pylist())
    ]
    return list(map(list, zip(*outlines)))


def _find_frequent_classes(
    outlines: DataFrame, host_counts: DataFrame, hot_key_salts: dict
) -> DataFrame:
    """Return the `members` of each host's frequent classes as flattened (role, vector hash, support) triples."""
    vectors = (
        outlines.select("host", F.xxhash64("roles").alias("page"), "roles")
        .select("host", "page", F.inline(let(F.sort_array("roles"), _run_lengths)))
        .groupBy("host", "role")
        .agg(
            F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
            F.count("*").alias("support"),
        )
    )
    return (
        salted_join(vectors, host_counts, ["host"], hot_key_salts, F.col("role"))
        .where(F.col("support") >= MIN_SUPPORT * F.col("n_pages"))
        .groupBy("host")
        .agg(
            F.flatten(F.collect_list(F.array("role", "vector", "support"))).alias(
                "members"
            )
        )
    )


def _run_lengths(roles: Column) -> Column:
    """Run-length encode a sorted array as (`role`, `times`) structs."""

    def encode_runs(ends: Column) -> Column:
        def encode_run(end: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, idx - 1), F.lit(-1))
            return F.struct(roles[end].alias("role"), (end - prev_end).alias("times"))

        return F.transform(ends, encode_run)

    run_ends = F.transform(
        roles, lambda role, idx: F.when(~role.eqNullSafe(F.get(roles, idx + 1)), idx)
    )
    return let(F.array_compact(run_ends), encode_runs)


def hash_class_orders(
    roles: list[int], role_to_class: dict[int, int]
) -> dict[int, int | None]:
    """Map each class on a page to a hash of its token order, or to None if it isn't ordered and nested on that page.

    A class is ordered if its tokens always repeat in the same sequence. It is nested if each repetition ends before
    the enclosing class continues, so that it lies within a single slot of that class.
    """
    sequences = defaultdict(list)
    for role in filter(role_to_class.__contains__, roles):
        sequences[role_to_class[role]].append(role)
    patterns = {
        class_id: list(dict.fromkeys(sequence))
        for class_id, sequence in sequences.items()
    }
    order_hashes = {
        class_id: (
            hash(tuple(pattern))
            if sequences[class_id]
            == pattern * (len(sequences[class_id]) // len(pattern))
            else None
        )
        for class_id, pattern in patterns.items()
    }
    open_classes = []
    for role in filter(role_to_class.__contains__, roles):
        if order_hashes[class_id := role_to_class[role]] is None:
            continue
        if role == patterns[class_id][0]:
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            order_hashes[open_classes.pop()] = None
        if role == patterns[class_id][-1]:
            open_classes.pop()
    return order_hashes


def _aggregate_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate page counts, fixed-text counts and prose lengths by host, role and class order in each batch."""
    for batch in pieces(batches, "roles", 1 << 18):
        totals, host_cache = defaultdict(lambda: [0, 0, 0, 0]), {}
        columns = (batch[name].to_pylist() for name in ("host", *_OUTLINE_SCHEMA.names))
        for idx, (host, *outline) in enumerate(zip(*columns)):
            if host not in host_cache:
                roles, vectors, supports = (
                    batch["members"][idx].values.to_numpy().reshape(-1, 3).T.tolist()
                )
                host_cache[host] = dict(zip(roles, vectors)), dict(zip(roles, supports))
            for (
                role,
                order_hash,
                is_fixed,
                prose_len,
                page_prose_len,
            ) in _extract_page_evidence(*outline, *host_cache[host]):
                total = totals[host, role, order_hash]
                total[:] = (
                    total[0] + 1,
                    total[1] + is_fixed,
                    total[2] + prose_len,
                    total[3] + page_prose_len,
                )
        yield pa.record_batch(
            list(map(list, zip(*((*key, *total) for key, total in totals.items())))),
            schema=_EVIDENCE_SCHEMA,
        )


def _extract_page_evidence(
    roles: list[int],
    kinds: list[int],
    sizes: list[int],
    role_to_class: dict[int, int],
    support: dict[int, int],
) -> Iterator[tuple]:
    """Yield (role, order, fixed, prose, all_prose) for each fixed text and frequent element on a page.

    Text is fixed if it shares a class with markup. Only an element that occurs once can contain the main text.
    """
    order_hashes = hash_class_orders(roles, role_to_class)
    role_counts = Counter(roles)
    markup_classes = {
        role_to_class.get(role) for role, kind in zip(roles, kinds) if kind == END
    }
    stack, prose_len, num_blocks, prose_by_role, fixed_roles = [], 0, 0, {}, set()
    for role, kind, size in zip(roles, kinds, sizes):
        if kind in (START, ARTICLE_START):
            stack.append((role, prose_len, num_blocks))
        elif kind == END:
            start_role, prose_before, blocks_before = stack.pop()
            if start_role in role_to_class:
                prose_by_role[start_role] = (
                    prose_len - prose_before
                    if role_counts[start_role] == 1 and num_blocks - blocks_before > 1
                    else 0
                )
        elif (
            role in role_to_class
            and role_to_class[role] in markup_classes
            and support[role]
            >= (
                MIN_PAGES
                if role_to_class[role] == role_to_class.get(stack[-1][0])
                else MIN_PAGES_LOOSE
            )
        ):
            fixed_roles.add(role)
        elif kind == PROSE:
            prose_len, num_blocks = prose_len + size, num_blocks + 1
    # A page with no variable prose is one of several renderings of the same article, so it isn't evidence of fixed text.
    yield from (
        (role, order_hashes[role_to_class[role]], prose_len > 0, 0, 0)
        for role in fixed_roles
    )
    yield from (
        (role, order_hashes[role_to_class[role]], 0, length, prose_len)
        for role, length in prose_by_role.items()
    )


def select_main_text(
    tokens: Tokens, fixed_roles: set[int], main_roles: set[int]
) -> str:
    """Return the variable blocks under the innermost main element, or under the `article` with most of their prose."""
    roles, kinds, texts = tokens
    variable_mask = [
        kind in (PROSE, LINKS) and role not in fixed_roles
        for role, kind in zip(roles, kinds)
    ]
    prose_offsets = [
        0,
        *accumulate(
            len(text) * (is_variable and kind == PROSE)
            for text, is_variable, kind in zip(texts, variable_mask, kinds)
        ),
    ]
    stack, main_span, article_spans = [], None, []
    for idx, kind in enumerate(kinds):
        if kind in (START, ARTICLE_START):
            stack.append(idx)
        elif kind == END:
            start = stack.pop()
            if kinds[start] == ARTICLE_START:
                article_spans.append((start, idx))
            if main_span is None and (
                not stack
                or roles[start] in main_roles
                and prose_offsets[idx] > prose_offsets[start]
            ):
                main_span = (start, idx)

    def get_prose_overlap(span: tuple[int, int]) -> int:
        return (
            prose_offsets[min(span[1], main_span[1])]
            - prose_offsets[max(span[0], main_span[0])]
        )

    best_article = max(article_spans, key=get_prose_overlap, default=None)
    use_article = best_article is not None and 2 * get_prose_overlap(
        best_article
    ) > get_prose_overlap(main_span)
    blocks = [
        idx
        for idx in range(*(best_article if use_article else main_span))
        if variable_mask[idx]
    ]
    if not use_article:
        # Drop leading and trailing link lists as navigation. Links between prose blocks are part of the text.
        prose_blocks = [idx for idx in blocks if kinds[idx] == PROSE]
        blocks = [
            idx
            for idx in blocks
            if prose_blocks and prose_blocks[0] <= idx <= prose_blocks[-1]
        ]
    return "\n\n".join(texts[idx] for idx in blocks)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        rows = zip(*(batch[name].to_pylist() for name in ("html", "fixed", "main")))
        texts = [
            select_main_text(
                tokenize(html), set(fixed_roles or ()), set(main_roles or ())
            )
            for html, fixed_roles, main_roles in rows
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
