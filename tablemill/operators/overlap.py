"""Exact set similarity join that avoids enumerating every pair of owners that share an item.

Owners are paired directly only through infrequent items. Owners with identical frequent items
form an equivalence class, and one representative is matched on behalf of the whole class. Only
the class pairs that meet the overlap thresholds are expanded into owner pairs.

Both steps use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Items are ordered by
ascending frequency. Two sets that share k items must share one that is not among the last k - 1
of either, so that suffix is excluded from the join and only looked up to verify candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.operators.ordering import with_row_numbers
from tablemill.sources.scratch import materialize

_SET_KEY = ["is_left", "owner"]
_OWNER_COLUMNS = ["left_owner", "right_owner"]
_PAIR_COLUMNS = [*_OWNER_COLUMNS, "left_items", "right_items"]

# An item that is still shared by many classes is salted into at most `_MAX_BLOCKS` blocks.
_OWNERS_PER_BLOCK = 1024
_MAX_BLOCKS = 1024


def find_overlapping_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    *,
    at_least: int = 2,
    jaccard: float = 0.0,
    crowd: int = 64,
) -> DataFrame:
    """Return all pairs with `at_least` shared items and a Jaccard similarity >= `jaccard`.

    The inputs hold distinct `owner` and `item` rows. Without `right`, `left` is self-joined, with
    the lower owner first in each pair. Returns `left_owner`, `right_owner`, their set sizes
    `left_items` and `right_items`, and the exact intersection size `shared`. If the inputs give
    each item a `value`, `mean_value` is the mean of the shared items' non-null values. An item
    with more than `crowd` owners is frequent; this affects the query plan but never the result.
    """
    similarity_join = SetSimilarityJoin(
        left, right, at_least=at_least, jaccard=jaccard, crowd=crowd
    )
    direct_df = similarity_join.direct_pairs().drop("shared_crowded")
    if similarity_join.classes.isEmpty():
        return direct_df
    direct_df = materialize(direct_df)
    return direct_df.unionByName(
        similarity_join.pairs_by_class().join(direct_df, _OWNER_COLUMNS, "left_anti")
    )


class SetSimilarityJoin:
    """The stages of `find_overlapping_pairs`, for jobs that can use classes without expanding them.

    `classes` has `is_left`, `owner` and `captain`, the class representative (its lowest owner).
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame | None = None,
        *,
        at_least: int = 2,
        jaccard: float = 0.0,
        crowd: int = 64,
    ):
        if at_least < 2:
            raise ValueError(
                "pairs must share at least two items; one would pair whole groups"
            )
        self.at_least = at_least
        self.jaccard = jaccard
        self.crowd = crowd
        self.within_left = right is None
        members = _select_set_members(left, is_left=True)
        if right is not None:
            members = members.unionByName(_select_set_members(right, is_left=False))
        self.members = self._with_cuts(materialize(members))
        self.classes = self._classes()

    def direct_pairs(self) -> DataFrame:
        """Return the pairs that share an infrequent item.

        `shared_crowded` is the number of frequent items that the pair also shares.
        """
        # If both prefixes end at the frequent items, the set with fewer of them drives the lookup.
        infrequent_cutoff = _compute_prefix_cutoff(
            F.lit(self.crowd + 1), F.lit(None), F.col("crowded_items")
        )
        members = self.members.withColumn("cut", F.least("cut", infrequent_cutoff))
        return self._match(members, F.col("left_owner") < F.col("right_owner"))

    def class_pairs(self) -> DataFrame:
        """Return representative pairs, including self-pairs, that match on frequent items alone."""
        representatives = self.classes.filter("owner = captain").select(*_SET_KEY)
        members = skew_aware_join(
            self.members.filter("is_crowded"), representatives, _SET_KEY, "left_semi"
        )
        return self._match(
            materialize(members), F.col("left_owner") <= F.col("right_owner")
        )

    def pairs_by_class(self) -> DataFrame:
        """Expand `class_pairs` into owner pairs, still counting only frequent items."""
        representative_cols = dict(
            zip(_OWNER_COLUMNS, ["left_captain", "right_captain"])
        )
        pairs = self.class_pairs().select(*_OWNER_COLUMNS, "shared", "mean_value")
        pairs = pairs.withColumnsRenamed(representative_cols)
        for side, is_left in (("left", True), ("right", self.within_left)):
            side_classes = self.classes.filter(F.col("is_left") == is_left)
            aliased_cols = [
                F.col(name).alias(f"{side}_{name}")
                for name in ("captain", "owner", "items")
            ]
            pairs = skew_aware_join(
                pairs, side_classes.select(aliased_cols), f"{side}_captain", "inner"
            )
        if not self.within_left:
            return pairs.drop(*representative_cols.values())
        side_structs = [
            F.struct(
                F.col(f"{side}_owner").alias("owner"),
                F.col(f"{side}_items").alias("items"),
            )
            for side in ("left", "right")
        ]
        low = F.least(*side_structs)
        high = F.greatest(*side_structs)
        ordered_cols = dict(
            zip(
                _PAIR_COLUMNS,
                [low["owner"], high["owner"], low["items"], high["items"]],
            )
        )
        unique_pairs = pairs.filter(
            "left_captain != right_captain OR left_owner < right_owner"
        )
        return unique_pairs.withColumns(ordered_cols).drop(
            *representative_cols.values()
        )

    def _held_back(self, set_size: Column) -> Column:
        return (
            F.greatest(F.lit(self.at_least), F.ceil(set_size * self.jaccard - 1e-6)) - 1
        )

    def _is_enough(self, shared: Column) -> Column:
        union_size = F.col("left_items") + F.col("right_items") - shared
        return (shared >= self.at_least) & (shared >= union_size * self.jaccard)

    def _with_cuts(self, members: DataFrame) -> DataFrame:
        """Add each set's `items` and `crowded_items` counts and its prefix cutoff, `cut`.

        A set with an empty prefix is too small to be in any pair and is dropped.
        """
        item_counts = members.groupBy("item").agg(F.count("*").alias("crowd"))
        ranked_df = with_row_numbers(
            skew_aware_join(members, item_counts, "item"), [*_SET_KEY, "crowd", "item"]
        )
        ranked_df = ranked_df.withColumn("is_crowded", F.col("crowd") > self.crowd)
        suffix_length = self._held_back(F.col("items"))
        size_cols = ["items", "crowded_items"]
        cutoffs_df = (
            ranked_df.groupBy(*_SET_KEY)
            .agg(F.count("*"), F.count_if("is_crowded"), F.max("position"))
            .toDF(*_SET_KEY, *size_cols, "end")
            .filter(F.col("items") > suffix_length)
            .select(*size_cols, (F.col("end") - suffix_length).alias("position"))
            .join(ranked_df, "position")
            .select(
                *_SET_KEY,
                *size_cols,
                _compute_prefix_cutoff(
                    F.col("crowd"), F.col("item"), suffix_length
                ).alias("cut"),
            )
        )
        return materialize(
            skew_aware_join(ranked_df.drop("position"), cutoffs_df, _SET_KEY, "inner")
        )

    def _classes(self) -> DataFrame:
        """Group sets into classes by their frequent items, and also by size if `jaccard` is set."""
        # Fingerprint each set with two independent 64-bit digests to avoid collecting its items.
        digests = {
            f"digest_{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "item"))
            for seed in (1, 2)
        }
        fingerprints_df = (
            self.members.filter("is_crowded")
            .groupBy(*_SET_KEY, "items")
            .agg(*(digest.alias(name) for name, digest in digests.items()))
        )
        class_key = ["is_left", *digests, *(["items"] if self.jaccard else [])]
        representatives = fingerprints_df.groupBy(*class_key).agg(
            F.min("owner").alias("captain")
        )
        return materialize(
            skew_aware_join(fingerprints_df, representatives, class_key).drop(*digests)
        )

    def _match(self, members: DataFrame, self_join_filter: Column) -> DataFrame:
        in_prefix = F.struct("crowd", "item") <= F.col("cut").dropFields("held")
        members = members.withColumn("is_probe", in_prefix)
        prefix_matches = _join_on_prefix_items(members, self.within_left)
        earlier_cutoff = F.least("left_cut", "right_cut")
        candidates = (
            (
                prefix_matches.filter(self_join_filter)
                if self.within_left
                else prefix_matches
            )
            .filter(self._is_enough(F.least("left_items", "right_items")))
            .groupBy(
                *_PAIR_COLUMNS,
                (F.col("left_cut") == earlier_cutoff).alias("left_cuts_first"),
            )
            .agg(
                F.max(earlier_cutoff["held"]).alias("unchecked"),
                F.count("*").alias("met"),
                F.count("value").alias("met_values"),
                F.zeroifnull(F.sum("value")).alias("met_total"),
            )
            .filter(self._is_enough(F.col("met") + F.col("unchecked")))
        )
        overlap_counts = _count_shared_items(candidates, members, self.within_left)
        return overlap_counts.filter(self._is_enough(F.col("shared")))


def _select_set_members(rows: DataFrame, is_left: bool) -> DataFrame:
    value = F.col("value") if "value" in rows.columns else F.lit(None)
    return rows.select(
        F.lit(is_left).alias("is_left"),
        "owner",
        "item",
        value.cast("double").alias("value"),
    )


def _compute_prefix_cutoff(
    crowd: Column, item: Column, suffix_length: Column
) -> Column:
    """Build a struct of where a set's prefix ends in the item order, and its suffix length."""
    return F.struct(
        crowd.cast("bigint").alias("crowd"),
        item.alias("item"),
        suffix_length.alias("held"),
    )


def _pick_by_earlier_cutoff(if_left: str, if_right: str) -> Column:
    return F.when(F.col("left_cuts_first"), F.col(if_left)).otherwise(F.col(if_right))


def _join_on_prefix_items(members: DataFrame, is_self_join: bool) -> DataFrame:
    """Return one row per pair of sets and item that appears in both of their prefixes."""
    prefix_items = members.filter(F.col("is_probe") & (F.col("crowd") > 1))
    num_blocks = F.least(F.ceil(F.col("crowd") / _OWNERS_PER_BLOCK), F.lit(_MAX_BLOCKS))

    def select_side(side: str, is_left: bool, salt: Column) -> DataFrame:
        aliased_cols = [
            F.col(column).alias(f"{side}_{column}")
            for column in ("owner", "items", "cut")
        ]
        return prefix_items.filter(F.col("is_left") == is_left).select(
            "item", "value", salt.alias("block"), *aliased_cols
        )

    owner_salt = F.pmod(F.xxhash64("owner"), num_blocks)
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    return select_side("left", True, owner_salt).join(
        select_side("right", is_self_join, all_salts).drop("value"), ["item", "block"]
    )


def _count_shared_items(
    candidates: DataFrame, members: DataFrame, is_self_join: bool
) -> DataFrame:
    """Compute the exact intersection size of each candidate pair.

    Any shared item past the earlier cutoff is in the suffix of the set with that cutoff, so only
    that suffix is looked up in the other set.
    """
    earlier_is_left = F.col("left_cuts_first") | F.lit(is_self_join)
    other_is_left = ~F.col("left_cuts_first") | F.lit(is_self_join)
    keyed_by_earlier = candidates.withColumns(
        {
            "is_left": earlier_is_left,
            "owner": _pick_by_earlier_cutoff("left_owner", "right_owner"),
        }
    )
    suffix_items = skew_aware_join(
        keyed_by_earlier,
        members.filter(~F.col("is_probe")).select(*_SET_KEY, "item"),
        _SET_KEY,
    )
    keyed_by_other = suffix_items.withColumns(
        {
            "is_left": other_is_left,
            "owner": _pick_by_earlier_cutoff("right_owner", "left_owner"),
        }
    )
    lookup_df = members.select(*_SET_KEY, "item", "value", "is_crowded")
    value_sum = F.max("met_total") + F.zeroifnull(F.sum("value"))
    return (
        skew_aware_join(keyed_by_other, lookup_df, [*_SET_KEY, "item"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            (F.max("met") + F.count("is_crowded")).alias("shared"),
            F.try_divide(value_sum, F.max("met_values") + F.count("value")).alias(
                "mean_value"
            ),
            F.count_if("is_crowded").alias("shared_crowded"),
        )
    )
