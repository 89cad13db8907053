"""An exact Jaccard self-join on word shingles, with the adaptive prefixes of Wang, Li and Feng (2012).

Order all shingles from rare to common. Two sets that must share ``overlap`` shingles then have their first ``matches``
common ones among the first ``size - overlap + matches`` of each. Every set picks its own ``matches``: a longer prefix
makes more join rows, but lets fewer pairs through to verification.

No step lists the pairs of a group. Equal sets become one, and each set is first tried against the *hubs* of its prefix,
the most typical holder of each shingle, which connects a group of near copies with about one link a member. Whatever
that leaves in different components is then compared in tiles of bounded size, so no link is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mirante.llm.components import connected_components
from mirante.llm.rows import row_key
from mirante.llm.words import (
    WHITESPACE_TRANSLATION,
    RaggedArray,
    find_words,
    shingles,
    to_struct_array,
    batched_text_udf,
)
from mirante.llm.workspace import SaveFn, save_result, workspace
from mirante.operators.keyed import first_per_key

MAX_MATCHES = 8
"""The most prefix shingles that a set may ask its partners to share."""

VERIFY_COST = 0.1
"""What verifying one shingle of a candidate costs, in rows of the prefix join."""

_FINGERPRINT_COLUMNS = ["size", "checksum", "lowest"]


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join."""

    groups: DataFrame
    """``doc_id``, ``n_shingles``, ``set_id`` (the smallest id with the same non-empty set) and ``component_id``."""

    links: DataFrame
    """``left``, ``right`` and ``jaccard``: verified links between set ids, the smaller on the left."""


@dataclass(frozen=True)
class _JaccardThreshold:
    """The similarity ``wanted / of`` in whole numbers. Its tests take columns or arrays alike."""

    wanted: int
    of: int

    def links(self, overlap, size, other_size):
        return self.of * overlap >= self.wanted * (size + other_size - overlap)

    def may_link(self, overlap, size):
        """Whether ``overlap`` is enough with the most favourable partner, one that has no other shingles."""
        return self.of * overlap >= self.wanted * size


def _shingle_set(width: int, share: float) -> Column:
    """The size and identity of a text's set, with those of its shingles that lie in ``share`` of the hash range."""
    highest = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def describe(texts: pa.Array) -> pa.Array:
        sets = shingles(
            find_words(texts, WHITESPACE_TRANSLATION).hashes, width
        ).distinct()
        lowest = np.append(sets.values, np.uint64(0))[sets.bounds[:-1]] * (
            sets.sizes > 0
        )
        return to_struct_array(
            size=sets.sizes,
            checksum=sets.totals(sets.values).view(np.int64),
            lowest=lowest.view(np.int64),
            shingles=sets.where(sets.values <= highest).to_arrow(),
        )

    described = batched_text_udf(
        describe, "size long, checksum long, lowest long, shingles array<long>"
    )
    return inline(array(described("text")))


def _distinct_sets(
    docs: DataFrame, width: int, threshold: _JaccardThreshold, save: SaveFn
) -> DataFrame:
    """Each document's ``key``, ``size`` and ``set_id``, and whether that set ``may_link`` with another.

    A shingle that no other set holds cannot be part of an overlap. Most sets are ruled out by finding enough of those
    in a part of the hash range, which spares shuffling the rest of their shingles.
    """
    share = 4 / 3 * (1 - threshold.wanted / threshold.of)
    with workspace(docs.sparkSession) as save_briefly:
        described = save_briefly(
            docs.select("doc_id", row_key().alias("key"), _shingle_set(width, share))
        )
        holders = described.select(
            "checksum", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        holders = holders.agg(
            F.min("checksum").alias("checksum"), F.max("checksum").alias("other")
        )
        private = (
            holders.where("checksum = other")
            .groupBy("checksum")
            .agg(count("*").alias("private"))
        )

        members = first_per_key(described.drop("shingles"), ["doc_id"], ["key"])
        sets = (
            members.groupBy(_FINGERPRINT_COLUMNS)
            .agg(F.min("doc_id").alias("set_id"))
            .join(private, "checksum", "left")
        )
        may_link = (col("size") > 0) & threshold.may_link(
            col("size") - zeroifnull("private"), col("size")
        )
        sets = save_briefly(
            sets.select(*_FINGERPRINT_COLUMNS, "set_id", may_link.alias("may_link"))
        )
        set_id = when(col("size") > 0, col("set_id")).otherwise(col("doc_id"))
        return save(
            members.join(sets, _FINGERPRINT_COLUMNS).select(
                "doc_id", "key", "size", set_id.alias("set_id"), "may_link"
            )
        )


def _choose_match_count(holders: Column, shortest: Column) -> Column:
    """How many matches to ask for, given how many sets hold each shingle and the length of the one-match prefix.

    A prefix makes a join row for every other holder of its shingles, and each candidate uses up ``matches`` of them.
    """

    def option(matches: Column) -> Column:
        join_rows = aggregate(
            F.slice(holders, 1, shortest + matches - 1),
            lit(0.0),
            lambda rows, n: rows + n - 1,
        )
        cost = join_rows + join_rows / matches * VERIFY_COST * col("size")
        return struct(cost.alias("cost"), matches.alias("matches"))

    most = least(lit(MAX_MATCHES), F.size(holders) - shortest + 1)
    return array_min(transform(sequence(lit(1), most), option))["matches"]


def _ranked_sets(
    texts: DataFrame, width: int, threshold: _JaccardThreshold, save: SaveFn
) -> DataFrame:
    """Each set's shared ``shingles``, rarest first, with its ``matches``, ``prefix`` length and how ``typical`` it is.

    Shingles that one set alone holds would come first and match nothing, so they are only counted in its size.
    """
    with workspace(texts.sparkSession) as save_briefly:
        whole = save_briefly(texts.select("set_id", _shingle_set(width, 1)))
        held = whole.select("set_id", explode("shingles").alias("shingle"))
        shared = save_briefly(
            held.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        # The rows of a set are scattered by then, so collecting them before the shuffle would save nothing.
        ranked = held.join(shared, "shingle").repartition("set_id").groupBy("set_id")
        ranked = ranked.agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("ranked")
        )

        holders = col("ranked.holders")
        shortest = (
            F.size("ranked") - ceil(col("size") * threshold.wanted / threshold.of) + 1
        ).cast("int")
        ranked = ranked.join(whole.select("set_id", "size"), "set_id").where(
            shortest > 0
        )
        return save(
            ranked.withColumn("matches", _choose_match_count(holders, shortest)).select(
                "set_id",
                "size",
                "matches",
                (shortest + col("matches") - 1).alias("prefix"),
                (
                    aggregate(holders, lit(0.0), lambda total, n: total + n)
                    / col("size")
                ).alias("typical"),
                col("ranked.shingle").alias("shingles"),
            )
        )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """One row per prefix shingle. Its ``reach`` is the greatest required overlap whose prefix still holds it."""
    postings = sets.select("*", F.size("shingles").alias("shared"))
    postings = postings.select(
        "*", posexplode(F.slice("shingles", 1, col("prefix"))).alias("place", "shingle")
    )
    reach = col("shared") - col("place") + col("matches") - 1
    return postings.withColumn("reach", reach).drop(
        "shingles", "shared", "prefix", "place"
    )


def _find_hub_links(
    sets: DataFrame, threshold: _JaccardThreshold, save: SaveFn
) -> DataFrame:
    """The links between each set and the hubs with which it shares enough of its prefix."""
    postings = _build_prefix_postings(sets)
    hub = F.max(struct("typical", "set_id", "size", "matches", "reach"))
    hubs = save(postings.groupBy("shingle").agg(hub.alias("hub")))
    in_reach = least("reach", "hub.reach", "size", "hub.size")
    pairs = (
        postings.join(hubs, "shingle")
        .where(
            (col("set_id") != col("hub.set_id"))
            & threshold.links(in_reach, col("size"), col("hub.size"))
        )
        .groupBy(col("set_id").alias("left"), col("hub.set_id").alias("right"))
        .agg(
            (count("*") >= F.min(least("matches", "hub.matches"))).alias("is_candidate")
        )
        .where("is_candidate")
    )
    for side in ("left", "right"):
        contents = sets.select(
            col("set_id").alias(side), struct("size", "shingles").alias(f"{side}_set")
        )
        pairs = pairs.join(contents, side)
    # Behind a generator the intersection is computed once, and not again for each mention in the filter.
    shared = explode(
        array(
            F.size(array_intersect("left_set.shingles", "right_set.shingles")).cast(
                "long"
            )
        )
    )
    overlap = col("overlap")
    sizes = (col("left_set.size"), col("right_set.size"))
    linked = pairs.select("*", shared.alias("overlap")).where(
        threshold.links(overlap, *sizes)
    )
    ends = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return save(
        linked.select(*ends, (overlap / (sum(sizes) - overlap)).alias("jaccard"))
    )


def _find_candidate_groups(
    sets: DataFrame, threshold: _JaccardThreshold, save: SaveFn
) -> DataFrame:
    """Sets that might still link across components, gathered by the ``hub`` of a prefix shingle that they share.

    A set is ``settled`` if it is in the hub's component. The smaller set of a linked pair holds the first common
    shingle early enough for a partner of its own size, which bounds how small a partner through that shingle can be.
    """
    postings = _build_prefix_postings(sets)
    reach = col("reach")
    size = col("size")
    contested = postings.groupBy("shingle").agg(
        F.max(struct("typical", "set_id", "component")).alias("hub"),
        F.min(when(threshold.links(reach, size, size), size)).alias("smallest"),
        (F.min("component") != F.max("component")).alias("is_contested"),
    )
    contested = save(contested.where("is_contested AND smallest IS NOT NULL"))
    members = postings.join(contested, "shingle").where(
        threshold.links(reach, size, col("smallest"))
    )
    settled = col("component") == col("hub.component")
    return save(
        members.select(
            col("hub.set_id").alias("hub"), "set_id", "size", settled.alias("settled")
        ).distinct()
    )


def _build_tiles(circles: DataFrame, block_shingles: int, save: SaveFn) -> DataFrame:
    """Cut each circle into blocks, and send a block to one tile with every other, except settled with settled."""
    # However short its sets, a block holds no more than about a thousand.
    load = greatest(col("size") / block_shingles, lit(0.001))
    blocks = circles.groupBy("hub").agg(
        ceil(F.sum(when(~col("settled"), load))).alias("n_open"),
        ceil(F.sum(when(col("settled"), load).otherwise(0))).alias("n_settled"),
        count("*").alias("n_sets"),
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    draw = xxhash64("set_id")
    block = when(col("settled"), n_open + pmod(draw, n_settled)).otherwise(
        pmod(draw, n_open)
    )
    n_partners = when(col("settled"), n_open).otherwise(n_open + n_settled)
    sent = circles.join(save(blocks.where("n_open > 0 AND n_sets > 1")), "hub").select(
        "hub",
        "set_id",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    return sent.select(
        "hub",
        "set_id",
        "block",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )


def _link_tile(
    tile: pa.Table, threshold: _JaccardThreshold, every_link: bool
) -> pa.Table:
    """Links between the two blocks of a tile. Short of ``every_link``, pairs that it has connected are passed over."""
    names = ("set_id", "size", "matches", "prefix", "component", "block", "low", "high")
    ids, size, matches, prefix, component, block, low, high = (
        tile[name].to_numpy().copy() for name in names
    )
    hashed = RaggedArray.from_arrow(tile["shingles"].combine_chunks())
    vocabulary, numbers = np.unique(hashed.values, return_inverse=True)
    sets = RaggedArray(numbers, hashed.bounds)
    owners, is_partner = sets.owners, block == high
    prefixes = sets.where(
        is_partner[owners]
        & (np.arange(len(numbers)) < (sets.bounds[:-1] + prefix)[owners])
    )

    links = []
    for own in np.flatnonzero(block == low):
        is_partner[own] = False
        held = np.zeros(len(vocabulary), bool)
        mine = numbers[sets.bounds[own] : sets.bounds[own + 1]]
        held[mine[: prefix[own]]] = True
        is_candidate = prefixes.totals(held[prefixes.values]) >= np.minimum(
            matches, matches[own]
        )
        is_candidate &= is_partner & (component != component[own])
        if not is_candidate.any():
            continue
        held[mine] = True
        candidates = sets.where(np.repeat(is_candidate, sets.sizes))
        overlap = candidates.totals(held[candidates.values])
        for other in np.flatnonzero(threshold.links(overlap, size, size[own])):
            if component[other] != component[own]:
                jaccard = overlap[other] / (size[own] + size[other] - overlap[other])
                links.append((*sorted(ids[[own, other]]), jaccard))
                if not every_link:
                    component[component == component[other]] = component[own]
    link = pa.struct({"left": pa.int64(), "right": pa.int64(), "jaccard": pa.float64()})
    return pa.Table.from_struct_array(pa.array(links, link))


def _find_tile_links(
    sets: DataFrame,
    threshold: _JaccardThreshold,
    block_shingles: int,
    every_link: bool,
    save: SaveFn,
) -> DataFrame:
    """The links between sets that are not yet in the same ``component``."""
    tiles = _build_tiles(
        _find_candidate_groups(sets, threshold, save), block_shingles, save
    ).join(sets, "set_id")
    links = tiles.groupBy("hub", "low", "high").applyInArrow(
        lambda tile: _link_tile(tile.sort_by("set_id"), threshold, every_link),
        "left long, right long, jaccard double",
    )
    return save(links)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, col("set_id") == col("node"), "left")
    return joined.withColumn("component", coalesce("component", "set_id")).drop("node")


def similarity_join(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = 250_000,
    every_link: bool = False,
) -> SimilarityJoinResult:
    """Link the documents whose sets of shingles have at least the Jaccard ``similarity``, and find the components.

    Words are split at ASCII white space, with A-Z lower-cased, and shingles are compared by 64-bit hash. A text of
    fewer than ``shingle_words`` words is one shingle. A null text, or one without words, has none and links with
    nothing. A pair exactly at the threshold links. Rows without ``doc_id`` are left out; rows that share one give a
    single row, for the text with the smallest hash. ``block_shingles`` bounds a task's memory and changes no result.

    The components are exact either way. With ``every_link`` the links are all those between distinct sets, and not
    just enough to connect them; they then grow with the square of a group of near copies.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = _JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    docs = docs.select(col("doc_id").cast("long"), "text").where(
        col("doc_id").isNotNull()
    )
    with workspace(docs.sparkSession) as save:
        members = _distinct_sets(docs, shingle_words, threshold, save)
        wanted = members.where("may_link AND doc_id = set_id").select("key", "set_id")
        texts = (
            docs.select(row_key().alias("key"), "text")
            .join(wanted, "key")
            .dropDuplicates(["key"])
        )
        sets = _ranked_sets(texts, shingle_words, threshold, save)

        hub_links = _find_hub_links(
            sets.limit(0) if every_link else sets, threshold, save
        )
        components = connected_components(hub_links, save)
        tile_links = _find_tile_links(
            _with_component(sets, components),
            threshold,
            block_shingles,
            every_link,
            save,
        )
        if not tile_links.isEmpty():
            components = connected_components(
                components.toDF("left", "right").union(tile_links.drop("jaccard")), save
            )

        groups = _with_component(members, components).select(
            "doc_id",
            col("size").alias("n_shingles"),
            "set_id",
            col("component").alias("component_id"),
        )
        return SimilarityJoinResult(
            save_result(groups), save_result(hub_links.union(tile_links)).distinct()
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of each component of ``similarity_join``, that of its smallest id. Rows without an id all stay."""
    copies = (
        similarity_join(docs, **options)
        .groups.where("doc_id <> component_id")
        .select("doc_id")
    )
    identified = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    kept = first_per_key(
        identified.join(copies, "doc_id", "left_anti"),
        ["doc_id"],
        [xxhash64("row.text")],
    )
    return kept.select("row.*").union(docs.where(col("doc_id").isNull()))
