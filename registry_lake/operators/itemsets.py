"""Exact frequent itemset mining with a maximum itemset size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.sources.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of at most ``max_size`` items that occur in at least ``min_count`` baskets.

    ``basket_items`` has distinct ``(basket, item)`` rows; the result has the sorted ``items`` and
    ``n_baskets``. Itemsets grow by one item per iteration, and candidates are generated per basket
    by joining two frequent itemsets that differ only in the last item. Cost therefore scales with
    the frequent itemsets rather than all subsets of large baskets. MLlib's FP-growth has no size
    limit, so a few baskets that share forty items would make it enumerate 2^40 itemsets.
    """
    item_type = basket_items.schema["item"].dataType.simpleString()
    candidates = basket_items.withColumn("stem", F.array().cast(f"array<{item_type}>"))
    levels = []
    while True:
        support_counts = candidates.groupBy("stem", "item").agg(
            F.count("*").alias("n_baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("n_baskets") >= min_count))
        )
        if len(levels) == max_size:
            break
        # Collect only frequent items, so large baskets of rare items do not inflate the arrays.
        suffixes = materialize(
            candidates.join(levels[-1], ["stem", "item"], "left_semi")
            .groupBy("basket", "stem")
            .agg(F.sort_array(F.collect_list("item")).alias("endings"))
            .filter(F.size("endings") > 1)
        )
        candidates = suffixes.select("*", F.posexplode("endings")).select(
            "basket",
            F.array_append("stem", F.col("col")).alias("stem"),
            F.explode(F.slice("endings", F.col("pos") + 2, F.size("endings"))).alias(
                "item"
            ),
        )
    return reduce(DataFrame.unionByName, levels).select(
        F.array_append("stem", F.col("item")).alias("items"), "n_baskets"
    )
