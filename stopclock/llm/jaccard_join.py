"""Exact n-gram Jaccard similarity join, implemented as a metric-space join.

Pivots partition a region into Voronoi cells. Sets near a boundary are replicated to the neighbouring cell, using
windows derived from the triangle inequality. Cells are partitioned recursively: by Spark while they are too large for
one task, then locally within a task.

Unrelated texts are all at distance 1, so pivots cannot separate them and every window would contain every set. The
initial regions are therefore built by blocking on rare shingles: a rare shingle's pivot is the most central set that
contains it, and each set is assigned to the regions of its rare shingles' pivots. This produces no false negatives;
see `shingles.build_keyed_sets`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from stopclock.llm import voronoi
from stopclock.llm.arrays import WORD_PATTERN, mark_run_starts
from stopclock.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    settle,
)
from stopclock.llm.shingles import build_keyed_sets
from stopclock.operators.graphs import connected_components
from stopclock.sources.scratch import release

# A set's weight is its shingle count, floored at this value. The floor also bounds the number of sets per task.
MIN_WEIGHT = 500
# Regions that are still oversized after this many splits, or that a split barely shrank, fall back to a tiled join.
MAX_SPLITS = 8
MAX_SHRINK_RATIO = 0.95

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_CELL_SCHEMA = (
    "region long, set_id long, weight long, centrality double, open_weight long, "
    "pivot_id long, guest boolean, similarity double"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text shorter
    than `shingle_words` forms a single shingle. Null and blank texts never match, not even each other. Rows with
    duplicate ids are each matched on their own text. Rows with a null id match normally but never supply a group's id.
    Each task holds about twice `task_shingles` shingles; this setting does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    task_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and a shingle has at least one word."
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and the documents with a `copy_of` column added.

        Pairs have the columns `left_id`, `right_id` and `similarity`. Exact duplicates are represented by their
        smallest `doc_id`, which is stored in `copy_of`.
        """
        aliased = alias_passthrough_columns(docs, "doc_id", "text")
        texts, links = self._join(aliased, every_link=True)
        for side in "ab":
            links = links.join(
                texts.selectExpr(f"set_id AS {side}", f"first_id AS {side}_id"), side
            )
        pair_ids = sort_array(array("a_id", "b_id"))
        joined = aliased.withColumn("digest", _text_digest()).join(texts, "digest")
        return (
            links.select(
                pair_ids[0].alias("left_id"),
                pair_ids[1].alias("right_id"),
                "similarity",
            ),
            restore_passthrough_columns(
                joined, docs, {"copy_of": "if(size = 0, doc_id, first_id)"}
            ),
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest `doc_id` in the row's connected component."""
        aliased = alias_passthrough_columns(docs, "doc_id", "text")
        grouped = aliased.withColumn("digest", _text_digest()).join(
            self._text_groups(aliased), "digest"
        )
        return restore_passthrough_columns(
            grouped,
            docs,
            {
                "n_shingles": "size",
                "component_id": "if(size = 0, doc_id, leader.first_id)",
            },
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` in each group. Rows with the same id and text count as one."""
        aliased = alias_passthrough_columns(docs, "doc_id", "text")
        canonical = self._text_groups(aliased).where("digest = leader.digest")
        keep_keys = canonical.select(
            _document_key("first_id", col("digest")), lit(True).alias("stays")
        )
        distinct = aliased.select(
            "*", _document_key("doc_id", _text_digest())
        ).dropDuplicates(["identity"])
        is_blank = ~coalesce("text", lit("")).rlike(WORD_PATTERN)
        return restore_passthrough_columns(
            distinct.join(keep_keys, "identity", "left").where(col("stays") | is_blank),
            docs,
            {},
        )

    def _text_groups(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text with `leader`, the `first_id` and `digest` of its group's canonical text."""
        texts, links = self._join(docs, every_link=False)
        components = connected_components(
            texts.selectExpr("set_id AS node"), links.select("a", "b")
        )
        labelled = settle(
            texts.join(components.withColumnRenamed("node", "set_id"), "set_id")
        )
        sort_key = struct(isnull("first_id").alias("nameless"), "first_id", "digest")
        canonical = settle(
            labelled.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        return labelled.join(canonical, "component")

    def _join(self, docs: DataFrame, every_link: bool) -> tuple[DataFrame, DataFrame]:
        """Return the distinct texts (`digest`, `first_id`, `set_id`, `size`) and links (`a`, `b`) between set ids."""
        distinct = settle(
            docs.groupBy(_text_digest().alias("digest"))
            .agg(F.min("doc_id").alias("first_id"), F.max("text").alias("text"))
            .withColumns(
                {
                    "set_id": monotonically_increasing_id(),
                    "n_bytes": octet_length("text"),
                }
            )
        )
        sets = settle(build_keyed_sets(distinct, self.shingle_words, self._ratio))
        texts = settle(
            distinct.join(sets, "set_id").select("digest", "first_id", "set_id", "size")
        )
        release(distinct)
        links = settle(self._links(sets, every_link))
        release(sets)
        return texts, links

    def _links(self, sets: DataFrame, every_link: bool) -> DataFrame:
        shingles = sets.where("shingles IS NOT NULL").select("set_id", "shingles")
        members = _init_regions(sets)
        links = []
        leaves = []
        is_shrinking = col("open_weight") < MAX_SHRINK_RATIO * col("parent_weight")
        for depth in range(MAX_SPLITS + 1):
            regions = settle(_get_pending_regions(members))
            should_split = (
                (col("open_weight") > self.task_shingles)
                & is_shrinking
                & lit(depth < MAX_SPLITS)
            )
            members = members.select(
                "region", "set_id", "weight", "centrality", "guest", "core"
            )
            leaves.append(members.join(regions.where(~should_split), "region"))
            if regions.where(should_split).isEmpty():
                break
            members = self._split(
                members, regions.where(should_split), shingles, every_link
            )
            links.append(
                members.where("similarity > 0").selectExpr(
                    "pivot_id AS a", "set_id AS b", "similarity"
                )
            )
        links.append(
            self._join_leaves(
                reduce(DataFrame.unionByName, leaves), shingles, every_link
            )
        )
        all_links = reduce(DataFrame.unionByName, links).where("a <> b")
        return all_links.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()

    def _slices(self, weight: Column) -> Column:
        return ceil(weight / self.task_shingles)

    def _split(
        self,
        members: DataFrame,
        regions: DataFrame,
        shingles: DataFrame,
        every_link: bool,
    ) -> DataFrame:
        """Partition oversized regions into cells, one task per slice. A region's slices share its pivot candidates."""
        regions = regions.withColumn("slices", self._slices(col("total_weight")))
        sliced = members.join(
            regions.select("region", "slices", "open_weight"), "region"
        )
        candidates = regions.selectExpr(
            "region", "explode(sequence(0, slices - 1)) AS slice", "candidates"
        ).select(
            "region", "slice", posexplode("candidates").alias("candidate", "set_id")
        )
        threshold = self._ratio
        cells = (
            sliced.withColumn("slice", pmod(xxhash64("set_id"), "slices"))
            .unionByName(candidates, allowMissingColumns=True)
            .join(shingles, "set_id")
            .groupBy("region", "slice")
            .applyInArrow(lambda table: _split_slice(table, threshold), _CELL_SCHEMA)
        )
        cols = {
            "region": xxhash64("region", "pivot_id"),
            "core": (col("similarity") > 0) & lit(not every_link),
        }
        return settle(
            cells.withColumns(cols).withColumnRenamed("open_weight", "parent_weight")
        )

    def _join_leaves(
        self, members: DataFrame, shingles: DataFrame, every_link: bool
    ) -> DataFrame:
        """Self-join leaf regions within tasks. Oversized regions are sliced, and each pair of slices forms a tile.

        Core members are assigned to the last slices, which are never paired with each other.
        """
        fits_in_task = col("total_weight") <= self.task_shingles
        core_weight = col("total_weight") - col("open_weight")
        tiles = settle(
            members.withColumns(
                {
                    "open_slices": self._slices(col("open_weight")),
                    "core_slices": when(fits_in_task, 0).otherwise(
                        self._slices(core_weight)
                    ),
                    "apart": col("core") & ~fits_in_task,
                    "draw": xxhash64("set_id"),
                }
            )
            .selectExpr(
                *("region", "set_id", "weight", "centrality", "guest", "core"),
                "if(apart, open_slices + pmod(draw, core_slices), pmod(draw, open_slices)) AS slice",
                "explode(sequence(0, open_slices + if(apart, 0, core_slices) - 1)) AS other",
            )
            .selectExpr(
                *("set_id", "weight", "centrality", "core"),
                "xxhash64(region, least(slice, other), greatest(slice, other)) AS tile",
                "if(slice = other, guest, slice > other) AS guest",
            )
        )
        n_tasks = (tiles.agg(F.sum("weight")).first()[0] or 0) // self.task_shingles + 1
        threshold = self._ratio
        return (
            tiles.join(shingles, "set_id")
            .withColumn("task", pmod("tile", lit(n_tasks)))
            .groupBy("task")
            .applyInArrow(
                lambda table: _join_tiles(table, threshold, every_link),
                "a long, b long, similarity double",
            )
        )


def _text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _document_key(id_col: str, digest: Column) -> Column:
    return concat(
        digest, coalesce(col(id_col).cast("string"), lit("")).cast("binary")
    ).alias("identity")


def _init_regions(sets: DataFrame) -> DataFrame:
    blocking_keys = sets.select(
        "set_id", "size", "centrality", explode("keys").alias("key")
    )
    pivots = settle(
        blocking_keys.groupBy("key")
        .agg(
            F.max(struct("centrality", "set_id"))["set_id"].alias("region"),
            count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    members = (
        blocking_keys.join(pivots, "key")
        .select("region", "set_id", "size", "centrality")
        .distinct()
    )
    initial_cols = {
        "guest": lit(False),
        "core": lit(False),
        "parent_weight": lit(2**63 - 1),
    }
    return settle(
        members.withColumns(
            {"weight": greatest("size", lit(MIN_WEIGHT))} | initial_cols
        )
    )


def _get_pending_regions(members: DataFrame) -> DataFrame:
    """Return the regions that still have pairs to compare, with their weights and pivot candidates."""
    sort_keys = [col("centrality")]
    sort_keys += [
        xxhash64("region", "set_id", lit(salt))
        for salt in range(1, voronoi.PIVOT_CANDIDATES)
    ]
    candidates = [
        F.max(struct(sort_key.alias("order"), "set_id"))["set_id"]
        for sort_key in sort_keys
    ]
    return (
        members.groupBy("region")
        .agg(
            F.sum("weight").alias("total_weight"),
            expr("sum(if(core, 0, weight)) AS open_weight"),
            F.max("parent_weight").alias("parent_weight"),
            array_distinct(array(*candidates)).alias("candidates"),
            expr("count(*) > 1 AND any(NOT guest) AND any(NOT core) AS has_pairs"),
        )
        .where("has_pairs")
    )


def _extract_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    return list(table["shingles"].to_numpy())


def _split_slice(table: pa.Table, threshold: Fraction) -> pa.Table:
    candidates = table.filter(table["candidate"].is_valid()).sort_by("candidate")
    members = table.filter(table["candidate"].is_null())
    passthrough = members.select(
        ["region", "set_id", "weight", "centrality", "open_weight"]
    )
    cells = [voronoi.Cell(None, np.empty(0, np.int64), np.empty(0, bool), np.empty(0))]
    if len(members):
        cells = voronoi.split(
            _extract_shingle_sets(members),
            members["guest"].to_numpy(),
            _extract_shingle_sets(candidates),
            threshold,
        )
    return pa.concat_tables(
        passthrough.take(cell.members)
        .append_column(
            "pivot_id",
            candidates["set_id"].take(
                pa.array([cell.pivot] * len(cell.members), pa.int64())
            ),
        )
        .append_column("guest", pa.array(cell.guest))
        .append_column("similarity", pa.array(cell.similarity))
        for cell in cells
    )


def _join_tiles(table: pa.Table, threshold: Fraction, every_link: bool) -> pa.Table:
    table = table.sort_by(
        [("tile", "ascending"), ("centrality", "descending"), ("set_id", "descending")]
    )
    tile_ids, set_ids, is_guest, is_core = (
        table[name].to_numpy() for name in ("tile", "set_id", "guest", "core")
    )
    sets = _extract_shingle_sets(table)
    offsets = [*np.flatnonzero(mark_run_starts(tile_ids)), len(table)]
    links = [
        {"a": set_ids[start + a], "b": set_ids[start + b], "similarity": similarity}
        for start, end in zip(offsets, offsets[1:])
        for a, b, similarity in voronoi.join_region(
            sets[start:end],
            is_guest[start:end],
            is_core[start:end],
            threshold,
            every_link,
        )
    ]
    return pa.Table.from_pylist(links, _LINK_SCHEMA)
