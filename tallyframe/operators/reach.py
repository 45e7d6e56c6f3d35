"""Exact maximum coverage: find the itemsets that cover the most baskets.

A set covers a basket that contains any of its members, and its reach is the number of baskets it
covers. A basket with ``k`` members is counted ``k`` times by the single members and ``k - 1`` times
by the pairs with none of the basket's other members between them. Reach can therefore be computed
from item counts and pair counts, plus a correction for baskets in which a pair does have a member
in between. Subsets of a basket larger than a pair are never enumerated.

Item IDs start at 1, in descending order of frequency. A set is stored as ascending IDs in columns
``k1`` onwards, a pair's *code* packs its two IDs into one integer, and a *mask* has one bit per item.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.arrays import array_literal
from tallyframe.operators.combinatorics import combinations
from tallyframe.operators.itemsets import most_common_items
from tallyframe.operators.ranking import top_k_rows
from tallyframe.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    repartition_for_fanout,
)

BEAM_WIDTH = 200
# Limited because the counts of all item pairs are shipped with the tasks.
MAX_ITEMS = 2000

# Prunes partial sets, given the names of the member columns added so far.
PruneFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_max_coverage_sets(
    baskets: DataFrame, n_items: int, size: int, top: int
) -> DataFrame:
    """Return the ``top`` sets of ``size`` items by ``reach``, among the ``n_items`` most frequent.

    Baskets use the schema of :mod:`tallyframe.operators.itemsets`. Members are returned in sorted
    order as ``k1`` onwards, and ties are broken by members ascending. Most sets are never scored:
    a fast beam search finds ``top`` good ones, and the full search prunes any set that can't beat
    the worst of them.
    """
    baskets = checkpoint(baskets)
    search = _CoverageSearch(baskets, most_common_items(baskets, n_items), size)

    def prune_to_beam(sets: DataFrame, members: Sequence[str]) -> DataFrame:
        return sets.orderBy(F.desc("at_most"), *members).limit(max(BEAM_WIDTH, top))

    beam_results = (
        search.score(search.grow(prune_to_beam))
        .orderBy(F.desc("reach"), "names")
        .take(top)
    )
    cutoff_names, cutoff_reach = (
        beam_results[-1] if len(beam_results) == top else ([], 0)
    )

    def prune_by_bound(sets: DataFrame, members: Sequence[str]) -> DataFrame:
        sets = sets.filter(
            F.col("at_most") + search.best_completion(members) >= cutoff_reach
        )
        return repartition_for_fanout(sets) if len(members) == 2 else sets

    wins_tiebreak = search.names() <= array_literal(cutoff_names, "string")
    candidates = search.grow(prune_by_bound).filter(
        (F.col("at_most") > cutoff_reach) | wins_tiebreak
    )
    top_sets = top_k_rows(
        search.score(candidates), [F.desc("reach"), "names"], top, "sort_pos"
    )
    member_cols = [
        F.col("names")[index].alias(member)
        for index, member in enumerate(search.members)
    ]
    return top_sets.select("sort_pos", *member_cols, "reach")


class _CoverageSearch:
    """Generates and scores candidate sets, given a mapping of items to their basket counts."""

    def __init__(self, baskets: DataFrame, items: Mapping[str, int], size: int) -> None:
        self._spark = baskets.sparkSession
        self._n_items = len(items)
        self._base = len(items) + 1
        if size < 1 or len(items) > MAX_ITEMS:
            raise ValueError(f"can't search the sets of {size} of {len(items)} items")
        self.members = [f"k{position}" for position in range(1, size + 1)]
        self._item_names = array_literal(items, "string")
        self._item_counts = array_literal(items.values(), "bigint")
        self._words = range(math.ceil(self._base / 64))
        self._basket_pairs = self._list_basket_pairs(baskets)
        self._pair_counts = self._list_pair_counts()

    def grow(self, prune: PruneFn) -> DataFrame:
        """Extend sets one member at a time, pruning by ``at_most``, an upper bound on the reach.

        A new member adds at most its own basket count minus its largest overlap with any existing
        member (Hunter, 1976).
        """
        n_excluded = self._n_items - len(self.members)
        sets = self._spark.range(int(n_excluded >= 0), numPartitions=1).selectExpr(
            "0L as at_most"
        )
        for index, member in enumerate(self.members):
            prefix = self.members[:index]
            candidate_ids = (
                f"sequence({prefix[-1] if prefix else 0} + 1, {index + 1 + n_excluded})"
            )
            overlaps = [
                "0L",
                *(f"pairs[int({self._code([k, member])})]" for k in prefix),
            ]
            gain = self._count_of(member) - F.expr(
                f"greatest(0L, {', '.join(overlaps)})"
            )
            extended = (
                sets.withColumn("pairs", self._pair_counts)
                .withColumn(member, F.expr(f"explode({candidate_ids})"))
                .select(*prefix, member, (F.col("at_most") + gain).alias("at_most"))
            )
            sets = prune(extended, [*prefix, member])
        return sets

    def best_completion(self, members: Sequence[str]) -> Column:
        """Bound the reach that the remaining members can add by summing the next items' counts."""
        offsets = range(1, len(self.members) - len(members) + 1)
        return sum(
            (self._count_of(f"{members[-1]} + {offset}") for offset in offsets),
            F.lit(0),
        )

    def names(self) -> Column:
        """Return the sorted item names of a complete set."""
        return F.sort_array(
            F.array([self._item_names[F.col(k) - 1] for k in self.members])
        )

    def score(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``names`` and exact ``reach``."""
        sets, n_sets = checkpoint_and_count(sets.select(*self.members))
        pairs = list(itertools.combinations(range(len(self.members)), 2))
        codes = {
            (i, j): self._code([self.members[i], self.members[j]]) for i, j in pairs
        }
        pair_total = F.expr(
            " + ".join(["0L", *(f"pairs[int({code})]" for code in codes.values())])
        )
        lower_bound = (sum(map(self._count_of, self.members)) - pair_total).alias(
            "n_baskets"
        )
        terms = sets.withColumn("pairs", self._pair_counts).select(
            *self.members, lower_bound
        )

        nonadjacent_pairs = [
            f"struct({code} as code, {self._mask_words(self.members[i + 1 : j])})"
            for (i, j), code in codes.items()
            if j > i + 1
        ]
        if nonadjacent_pairs:
            probes = sets.selectExpr(
                "*", f"inline(array({', '.join(nonadjacent_pairs)}))"
            )
            probes = broadcast_if_small(
                probes, n_sets * len(nonadjacent_pairs), len(probes.columns)
            )
            has_member_between = " or ".join(
                f"(mask{n} & between{n}) != 0" for n in self._words
            )
            corrections = self._basket_pairs.join(probes, "code").filter(
                has_member_between
            )
            terms = terms.unionByName(corrections.select(*self.members, "n_baskets"))
        totals = terms.groupBy(*self.members).agg(F.sum("n_baskets").alias("reach"))
        return totals.select(self.names().alias("names"), "reach")

    def _count_of(self, item_id: str) -> Column:
        return F.element_at(self._item_counts, F.expr(item_id))

    def _code(self, members: Sequence[str]) -> str:
        return " + ".join(
            f"{member} * {self._base**n}L" for n, member in enumerate(members)
        )

    def _mask_words(self, members: Sequence[str]) -> str:
        words = (
            " | ".join(_item_bit_sql(member, n) for member in members)
            for n in self._words
        )
        return ", ".join(f"{word} as between{n}" for n, word in enumerate(words))

    def _list_basket_pairs(self, baskets: DataFrame) -> DataFrame:
        """Return one row per distinct mask and item pair in it, with ``code`` and ``n_baskets``."""
        item_ids = F.transform(
            "items", lambda item: F.array_position(self._item_names, item)
        )
        encoded_baskets = (
            baskets.groupBy(F.sort_array(F.array_remove(item_ids, 0)).alias("items"))
            .agg(F.sum("n_baskets").alias("n_baskets"))
            .withColumns({f"mask{n}": _bitmask_word("items", n) for n in self._words})
        )
        code = F.expr(self._code(["k1", "k2"]))
        pairs = combinations(encoded_baskets, "items", 2).withColumn("code", code)
        return checkpoint(pairs.drop("k1", "k2"))

    def _list_pair_counts(self) -> Column:
        """Return all pair counts as one constant array, indexed by pair code."""
        counts = [0] * self._base**2
        for code, n_baskets in (
            self._basket_pairs.groupBy("code").sum("n_baskets").collect()
        ):
            counts[code] = n_baskets
        return self._spark.createDataFrame(pa.table({"counts": [counts]})).scalar()


def _item_bit_sql(item_id: str, word_index: int) -> str:
    """Build SQL for an item's bit in one 64-bit word of a mask, or 0 if it is in another word."""
    return (
        f"if({item_id} div 64 = {word_index}, shiftleft(1L, int({item_id} % 64)), 0L)"
    )


def _bitmask_word(item_ids: str, word_index: int) -> Column:
    return F.expr(
        f"aggregate({item_ids}, 0L, (mask, number) -> mask | {_item_bit_sql('number', word_index)})"
    )
