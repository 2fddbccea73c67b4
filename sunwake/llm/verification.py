"""Verify the sets matched by a similarity index without materializing the candidate pairs.

Matching sets form groups, which are split into parts of bounded size. A task processes a *tile*: the sets from
two parts that match each other. For connected components, the parts of a large group are first linked along a tree.
Sets then known to be connected are not compared again, so a huge group of near-duplicates takes linear work.

Only the members table carries texts. All partitioning decisions are computed on narrow rows.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwake.functions.sql import named
from sunwake.llm.corpus import (
    Materializer,
    materialize_lookup,
    map_in_arrow,
    materialize_with_metrics,
)
from sunwake.llm.kernels.pigeonhole import Scheme
from sunwake.llm.kernels.tiles import TILE_COLUMNS, verified_links
from sunwake.operators.components import find_component_roots
from sunwake.operators.joins import broadcast_if_small, join_lookup
from sunwake.session import get_task_count

PART_SHINGLES = 500_000

_MIN_PART_SHINGLES = 10_000
# Up to this many parts, an all-pairs comparison is cheaper than a tree and a second pass.
_SMALL_GROUP_PARTS = 3
# Keep the tree shallow: longer paths need more connected-components iterations.
_TREE_FAN_OUT = 64
# A group with at least this many members is a hub. Groups that match it on at least this share of keys are merged into it.
_HUB_MEMBERS = 32
_HUB_SHARE = 1 / 8


class _Groups(NamedTuple):
    """The ``id``, ``weight`` and ``group`` of each member, and the ``weight`` and ``size`` of each group.

    A negative group id marks a group known to be connected. ``heaviest`` is the maximum weight of the other groups.
    """

    members: DataFrame
    sizes: DataFrame
    weight: int
    heaviest: int
    hubs: int


@dataclass(frozen=True)
class Verifier:
    """Verifies candidate pairs among materialized ``members``.

    Each member has a non-negative ``id`` and ``group``, a ``text``, its ``weight`` and ``keys``. Two members are
    candidates if they have keys that differ only in the lowest bit.
    """

    members: DataFrame
    scheme: Scheme
    part_shingles: int
    keep: Materializer

    def links(self) -> DataFrame:
        """Return each pair of similar members once, as ``id`` and ``other``."""
        return self._compared(self._partners(self._joined_to_hubs()), every_link=True)

    def connections(self) -> DataFrame:
        """Return a sparse edge list, about one edge per member, with the same connected components as `links`."""
        groups = self._joined_to_hubs()
        part_weight = self._bounded(groups.weight / self._task_count)
        if groups.heaviest <= _SMALL_GROUP_PARTS * part_weight:
            return self._compared(self._partners(groups))
        roots = find_component_roots(
            self._compared(_explode_tree_neighbours(_assign_parts(groups, part_weight)))
        )
        return self._compared(
            self._partners(self._with_connected(groups, roots, part_weight))
        ).union(roots)

    @property
    def _task_count(self) -> int:
        return get_task_count(self.members.sparkSession)

    def _bounded(self, part_weight: float) -> int:
        return min(max(math.ceil(part_weight), _MIN_PART_SHINGLES), self.part_shingles)

    def _weighed(self, members: DataFrame) -> _Groups:
        sizes, metrics = materialize_with_metrics(
            members.groupBy("group").agg(*named(weight="sum(weight)", size="count(*)")),
            self.keep,
            weight="sum(weight)",
            heaviest="max(if(group < 0, 0, weight))",
            hubs=f"count_if(size >= {_HUB_MEMBERS})",
        )
        return _Groups(members, sizes, **metrics)

    def _joined_to_hubs(self) -> _Groups:
        """Merge each group into the largest hub it matches on enough keys, to avoid replicating the hub per group."""
        groups = self._weighed(self.members.select("id", "weight", "group"))
        if not groups.hubs:
            return groups
        hubs = broadcast_if_small(
            groups.sizes.where(f"size >= {_HUB_MEMBERS}").select("group", "size"),
            groups.hubs,
        )
        hub_matches = (
            compute_hub_key_stats(self.members, hubs)
            .groupBy("group", "hub", "size")
            .agg(*named(count="sum(count)"))
        )
        key_counts = self.members.groupBy("group").agg(*named(keys="sum(size(keys))"))
        eligible_hubs = hub_matches.join(key_counts, "group").where(
            f"count >= keys * {_HUB_SHARE}"
        )
        with_hub = groups.members.join(
            eligible_hubs.groupBy("group").agg(*named(hub="max((size, hub)).hub")),
            "group",
            "left",
        )
        return self._weighed(
            self.keep(with_hub.selectExpr("id", "weight", "nvl(hub, group) AS group"))
        )

    def _with_connected(
        self, groups: _Groups, roots: DataFrame, part_weight: int
    ) -> _Groups:
        """Move each connected component that is larger than one part into its own group."""
        with_component = groups.members.join(roots.toDF("id", "root"), "id", "left")
        with_component = self.keep(
            with_component.selectExpr(
                "id", "weight", "group", "-1 - nvl(root, id) AS component"
            )
        )
        large_components = (
            with_component.groupBy("component")
            .agg(*named(large=f"sum(weight) > {part_weight}"))
            .where("large")
        )
        flagged = join_lookup(with_component, large_components, ["component"])
        return self._weighed(
            self.keep(
                flagged.selectExpr(
                    "id", "weight", "if(large, component, group) AS group"
                )
            )
        )

    def _partners(self, groups: _Groups) -> DataFrame:
        """Return one row per member and part in which it has a candidate.

        Parts are as large as possible while the heaviest group, compared with all members, still yields one tile per
        task. A connected group's keys are joined at group level, so its many parts are never matched with each other.
        """
        assignments = _assign_parts(
            groups,
            self._bounded(
                math.sqrt(groups.weight * groups.heaviest / self._task_count)
            ),
        )
        with_keys = self.keep(self.members.select("id", "keys").join(assignments, "id"))
        keys = with_keys.selectExpr(
            "id", "group", "part", "parts", "explode(keys) AS key"
        )
        part_range = (
            "if(group < 0, 0, part) AS from_part",
            "if(group < 0, parts - 1, part) AS to_part",
        )
        key_lookup = keys.selectExpr(
            "key ^ 1 AS key", "group AS other_group", *part_range
        ).distinct()
        matches = (
            keys.join(key_lookup, "key")
            .where("group != other_group OR group >= 0")
            .drop("key")
            .distinct()
        )
        return matches.selectExpr(
            "*", "explode(sequence(from_part, to_part)) AS other_part"
        )

    def _compared(self, replicas: DataFrame, every_link: bool = False) -> DataFrame:
        """Co-locate the members of each pair of parts in one tile and compare them."""
        own_cols = ("group", "part")
        other_cols = ("other_group", "other_part")
        is_first = "group < other_group OR group = other_group AND part <= other_part"
        tile_exprs = [
            f"if({is_first}, {col}, {swapped_col}) AS {name}"
            for col, swapped_col, name in zip(
                own_cols + other_cols, other_cols + own_cols, TILE_COLUMNS
            )
        ]
        tile_assignments = materialize_lookup(
            replicas.selectExpr("id", *tile_exprs, f"{is_first} AS is_first"), self.keep
        )
        tiles = self.members.select("id", "text").join(tile_assignments, "id")
        # Range partitioning balances rows per task; hash partitioning would balance tiles, whatever their size.
        tiles = tiles.repartitionByRange(self._task_count, F.xxhash64(*TILE_COLUMNS))
        compare = partial(verified_links, scheme=self.scheme, every_link=every_link)
        return self.keep(
            map_in_arrow(
                tiles.sortWithinPartitions(*TILE_COLUMNS),
                compare,
                "id long, other long",
            )
        )


def compute_hub_key_stats(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """For each ``group`` and ``key`` that matches a hub, return its member ``count``, largest ``hub`` and hub ``size``.

    A large cluster of near-duplicates has many hubs with the same keys, so both sides are aggregated before the
    join and the output never has more rows than there are keys. The result affects only where sets are compared,
    so no links are lost.
    """
    key_counts = (
        members.selectExpr("group", "explode(keys) AS key")
        .groupBy("group", "key")
        .count()
    )
    hub_keys = key_counts.join(hubs, "group").selectExpr(
        "key ^ 1 AS key", "struct(size, group AS hub) AS offer"
    )
    largest_hub_by_key = (
        hub_keys.groupBy("key").agg(*named(offer="max(offer)")).select("key", "offer.*")
    )
    return join_lookup(key_counts, largest_hub_by_key, ["key"], "inner")


def _assign_parts(groups: _Groups, part_weight: int) -> DataFrame:
    """Return each member's ``id``, ``group``, the group's number of ``parts`` and its hash-assigned ``part``."""
    oversized_groups = groups.sizes.where(f"weight > {part_weight}")
    part_counts = oversized_groups.selectExpr(
        "group", f"least(ceil(weight / {part_weight}), size) AS parts"
    )
    with_part_count = groups.members.join(
        broadcast_if_small(part_counts, groups.weight // part_weight), "group", "left"
    )
    return with_part_count.selectExpr(
        "id",
        "group",
        "nvl(parts, 1) AS parts",
        "pmod(xxhash64(id), nvl(parts, 1)) AS part",
    )


def _explode_tree_neighbours(assignments: DataFrame) -> DataFrame:
    """Replicate each member for the parent and every child of its part, in a tree over its group's parts."""
    children_expr = (
        f"sequence({_TREE_FAN_OUT} * part + 1, {_TREE_FAN_OUT} * (part + 1))"
    )
    neighbours_expr = f"explode(array_append({children_expr}, (part - 1) DIV {_TREE_FAN_OUT})) AS other_part"
    replicas = assignments.where("parts > 1").selectExpr(
        "*", "group AS other_group", neighbours_expr
    )
    return replicas.where("other_part != part AND other_part < parts")
