"""Detection of trader rings that repeatedly take opposite sides of the same deals.

A *deal* is identified by symbol, timestamp, price and quantity. Two traders *cross* when one buys
and the other sells in a deal, and they are *linked* once they cross at enough distinct timestamps.

Joining all buyers of a deal to all its sellers would cause a join explosion on a *hot* deal (the
``crowded`` flag), such as an auction. Only deals with one small side are therefore joined pairwise,
which keeps the cost linear in their row count. In hot deals, traders with identical legs are grouped
into a *cohort*, and cohorts are joined on whole combinations of legs so that only linked cohorts
match. Both paths give exact results.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_buy, affects_position
from deskwatch.operators.graphs import connected_components
from deskwatch.operators.joins import repartition_for_skew_join, with_group_aggregates
from deskwatch.operators.salting import salted_join
from deskwatch.sources.scratch import materialize

MIN_CROSSINGS = 3
MAX_SMALL_SIDE_SIZE = 8

_DEAL_KEY = ["symbol", "trade_ts", "price", "quantity"]
_LEG_KEY = [*_DEAL_KEY, "buys"]
_PAIR_KEY = ["a", "b"]
_COHORT_PAIR_KEY = ["lighter", "heavier"]


def find_crossing_rings(
    trades: DataFrame, min_crossings: int = MIN_CROSSINGS
) -> DataFrame:
    """Return each linked trader's ring ID (its minimum trader ID), ring size and partner count."""
    legs = _get_two_sided_legs(trades)
    normal_legs = legs.filter(~F.col("crowded"))
    hot_legs = legs.filter("crowded")
    crossings = _symmetrize_pairs(
        _crossings(normal_legs.filter("is_short"), normal_legs.filter("NOT is_short"))
    )
    if hot_legs.isEmpty():
        edges = _find_linked_pairs(crossings, min_crossings).withColumn(
            "partners", F.lit(1)
        )
    else:
        edges = _build_cohort_edges(crossings, hot_legs, min_crossings)
    edges = materialize(edges)

    rings = connected_components(edges).toDF("trader_id", "ring_id")
    rings = with_group_aggregates(rings, ["ring_id"], F.count("*").alias("ring_size"))
    partner_counts = edges.groupBy(F.col("a").alias("trader_id")).agg(
        F.sum("partners").alias("partners")
    )
    return rings.join(partner_counts, "trader_id").select(
        "trader_id", "ring_id", "ring_size", "partners"
    )


def _get_two_sided_legs(trades: DataFrame) -> DataFrame:
    """Return one row per trader and side for every deal that has both a buyer and a seller."""
    legs = trades.filter(affects_position()).select(
        *_DEAL_KEY, "trader_id", is_buy().alias("buys")
    )
    side_counts = F.count_if("buys").alias("purchases"), F.count_if(
        ~F.col("buys")
    ).alias("sales")
    deals = materialize(
        legs.groupBy(*_DEAL_KEY).agg(*side_counts).filter("purchases > 0 AND sales > 0")
    )
    deal_sizes = deals.withColumn("count", F.col("purchases") + F.col("sales"))
    is_hot_deal = (F.least("purchases", "sales") > MAX_SMALL_SIDE_SIZE).alias("crowded")
    is_small_side = (F.col("buys") == (F.col("purchases") <= F.col("sales"))).alias(
        "is_short"
    )
    matched_legs = salted_join(legs, deals, _DEAL_KEY, "trader_id", counts=deal_sizes)
    return materialize(
        matched_legs.select(*legs.columns, is_hot_deal, is_small_side).distinct()
    )


def _crossings(legs: DataFrame, other_legs: DataFrame) -> DataFrame:
    """Return ``(a, b, trade_ts)`` for each pair of traders on opposite sides of a deal.

    The join is salted to split up deals with a very large number of ``other_legs``.
    """
    legs_a = legs.select(*_LEG_KEY, F.col("trader_id").alias("a"))
    return salted_join(_flip_leg_sides(other_legs), legs_a, _LEG_KEY, "b").select(
        *_PAIR_KEY, "trade_ts"
    )


def _flip_leg_sides(legs: DataFrame) -> DataFrame:
    """Invert each leg's side so it joins to its counterparties, and alias its trader as ``b``."""
    return legs.select(
        *_DEAL_KEY, (~F.col("buys")).alias("buys"), F.col("trader_id").alias("b")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(
        F.inline(F.array(F.struct(*_PAIR_KEY), swapped)),
        *pairs.drop(*_PAIR_KEY).columns,
    )


def _find_links_in_hot_deals(legs: DataFrame, min_crossings: int) -> DataFrame:
    """Find trader pairs that cross often enough in ``legs``, in both directions and with self-pairs.

    Two traders are linked if one has a combination of legs at distinct timestamps and the other has
    the same combination on the opposite sides. A very active trader has more combinations than
    counterparties in their prefix and is joined to those directly instead, so each trader takes the
    cheaper of the two strategies.
    """
    legs = _with_prefix_flag(legs, min_crossings)
    combination_count = math.prod(
        (F.count("*") - n) / (n + 1) for n in range(min_crossings)
    )
    counterparty_count = F.sum(F.when(F.col("in_prefix"), F.col("count")).otherwise(0))
    is_active = (combination_count > counterparty_count).alias("is_active")
    legs = materialize(with_group_aggregates(legs, ["trader_id"], is_active))
    direct_links = _filter_by_min_crossings(
        _find_crossings_by_prefix(legs.filter("is_active"), legs), min_crossings
    )

    leg_hashes = (
        F.array(F.xxhash64(*_DEAL_KEY, side))
        for side in (F.col("buys"), ~F.col("buys"))
    )
    hashed_legs = legs.filter("NOT is_active").select(
        "trader_id", "trade_ts", *leg_hashes
    )
    combinations = hashed_legs.toDF("trader_id", "until", "taken", "mirrored")
    for _ in range(min_crossings - 1):
        extended = combinations.join(
            hashed_legs.toDF("trader_id", "time", "leg", "mirror"), "trader_id"
        )
        extended = extended.filter("until < time").select(
            "trader_id",
            "time",
            F.concat("taken", "leg"),
            F.concat("mirrored", "mirror"),
        )
        combinations = extended.toDF(*combinations.columns)
    combinations_a = combinations.select("trader_id", "taken").toDF("a", "legs")
    matched = combinations_a.join(
        combinations.select("trader_id", "mirrored").toDF("b", "legs"), "legs"
    )
    return matched.select(*_PAIR_KEY).union(_symmetrize_pairs(direct_links)).distinct()


def _with_prefix_flag(legs: DataFrame, min_crossings: int) -> DataFrame:
    """Add each leg's counterparty ``count`` and an ``in_prefix`` flag for prefix filtering.

    A trader's prefix excludes their ``min_crossings - 1`` legs with the most counterparties. Those
    alone are too few to form a link, so every partner also matches at least one leg in the prefix.
    """
    counterparty_counts = _flip_leg_sides(legs).groupBy(*_LEG_KEY).count()
    legs = materialize(
        legs.join(repartition_for_skew_join(counterparty_counts), _LEG_KEY)
    )
    rank_window = Window.partitionBy("trader_id").orderBy(F.desc("count"), *_LEG_KEY)
    ranked_df = legs.select(
        "trader_id", *_LEG_KEY, F.row_number().over(rank_window).alias("rank")
    )
    joined_df = legs.join(
        ranked_df.filter(F.col("rank") < min_crossings),
        ["trader_id", *_LEG_KEY],
        "left",
    )
    return joined_df.select(*legs.columns, F.col("rank").isNull().alias("in_prefix"))


def _find_crossings_by_prefix(legs: DataFrame, other_legs: DataFrame) -> DataFrame:
    """Find all crossings of the pairs that match in the prefix of ``a``.

    Legs outside the prefix generate no new pairs; they are only looked up for those candidates.
    """
    prefix_crossings = materialize(_crossings(legs.filter("in_prefix"), other_legs))
    suffix_legs = legs.filter("NOT in_prefix").select(
        *_LEG_KEY, F.col("trader_id").alias("a")
    )
    candidates = salted_join(
        prefix_crossings.select(*_PAIR_KEY).distinct(), suffix_legs, ["a"], "b"
    )
    suffix_crossings = candidates.join(
        _flip_leg_sides(other_legs), [*_LEG_KEY, "b"], "left_semi"
    )
    return prefix_crossings.union(suffix_crossings.select(prefix_crossings.columns))


def _filter_by_min_crossings(crossings: DataFrame, min_crossings: int) -> DataFrame:
    crossing_counts = crossings.groupBy(*_PAIR_KEY).agg(
        F.count_distinct("trade_ts").alias("times")
    )
    return crossing_counts.filter(F.col("times") >= min_crossings).select(*_PAIR_KEY)


def _find_linked_pairs(crossings: DataFrame, min_crossings: int) -> DataFrame:
    return _filter_by_min_crossings(
        crossings.filter(F.col("a") != F.col("b")), min_crossings
    )


def _assign_cohorts(legs: DataFrame) -> DataFrame:
    """Group traders with identical legs into a ``cohort``, identified by its minimum trader ID.

    Each row also has the cohort's ``size`` and its number of distinct timestamps (``times``).
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *_DEAL_KEY, "buys").cast("decimal(20)"))
        for seed in (0, 1)
    ]
    signatures = legs.groupBy("trader_id").agg(
        F.struct(*hash_sums).alias("signature"),
        F.count_distinct("trade_ts").alias("times"),
    )
    cohort_id = F.min("trader_id").alias("cohort")
    cohort_size = F.count("*").alias("size")
    return materialize(
        with_group_aggregates(signatures, ["signature"], cohort_id, cohort_size).drop(
            "signature"
        )
    )


def _build_cohort_edges(
    crossings: DataFrame, crowded: DataFrame, min_crossings: int
) -> DataFrame:
    """Build ``(a, b, partners)`` edges with the same connected components as the full link graph.

    ``partners`` is the number of ``a``'s links that an edge represents.
    """
    members = _assign_cohorts(crowded)
    representatives = members.filter(F.col("trader_id") == F.col("cohort"))
    cohort_legs = materialize(crowded.join(representatives, "trader_id"))
    eligible_legs = cohort_legs.filter(F.col("times") >= min_crossings)
    cohort_links = materialize(_find_links_in_hot_deals(eligible_legs, min_crossings))

    # Unlinked cohorts have few crossings, but these may complete a link partly formed in normal deals.
    unresolved = _with_cohort_pair(crossings, members).join(
        cohort_links.toDF(*_COHORT_PAIR_KEY), _COHORT_PAIR_KEY, "left_anti"
    )
    hot_crossings = _lookup_hot_deal_crossings(
        unresolved.drop("trade_ts").distinct(), cohort_legs
    )
    trader_links = _find_linked_pairs(
        unresolved.unionByName(hot_crossings), min_crossings
    )

    # Each cohort member is linked to every member of the linked cohorts, excluding themselves.
    partner_count = F.col("size") - (F.col("a") == F.col("b")).cast("int")
    partners_per_member = (
        cohort_links.join(
            representatives.select(F.col("cohort").alias("b"), "size"), "b"
        )
        .groupBy(F.col("a").alias("cohort"))
        .agg(F.sum(partner_count).alias("partners"))
        .filter(F.col("partners") > 0)
    )
    return (
        members.join(repartition_for_skew_join(partners_per_member), "cohort")
        .select(F.col("trader_id").alias("a"), F.col("cohort").alias("b"), "partners")
        .unionByName(cohort_links.withColumn("partners", F.lit(0)))
        .unionByName(trader_links.withColumn("partners", F.lit(1)))
    )


def _with_cohort_pair(crossings: DataFrame, members: DataFrame) -> DataFrame:
    """Add both traders' cohorts if each has one. ``lighter`` has fewer distinct timestamps."""
    cohorts = members.select("trader_id", F.struct("times", "cohort"))
    joined_df = crossings.join(cohorts.toDF("a", "of_a"), "a", "left")
    joined_df = joined_df.join(cohorts.toDF("b", "of_b"), "b", "left")
    has_both_cohorts = F.col("of_a").isNotNull() & F.col("of_b").isNotNull()
    return joined_df.select(
        *crossings.columns,
        F.when(has_both_cohorts, F.least("of_a", "of_b")["cohort"]).alias("lighter"),
        F.when(has_both_cohorts, F.greatest("of_a", "of_b")["cohort"]).alias("heavier"),
    )


def _lookup_hot_deal_crossings(pairs: DataFrame, cohort_legs: DataFrame) -> DataFrame:
    """Look up when the given pairs crossed in hot deals, joining from the ``lighter`` cohort's legs."""
    lighter_legs = cohort_legs.select(
        *_DEAL_KEY, "buys", F.col("cohort").alias("lighter")
    )
    heavier_legs = lighter_legs.withColumn("buys", ~F.col("buys")).withColumnRenamed(
        "lighter", "heavier"
    )
    crossings = pairs.join(lighter_legs, "lighter").join(
        heavier_legs, heavier_legs.columns, "left_semi"
    )
    return crossings.select(*pairs.columns, "trade_ts")
