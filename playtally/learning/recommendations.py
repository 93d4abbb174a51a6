"""Item-based product recommendations from co-purchase data.

Each basket is a vector over the catalog, and a product's affinities are the sum of its buyers'
vectors. The row count grows only with purchases, and no user pairs are generated. Affinities form a
dense product-by-product matrix, which suits an in-game shop but not many thousands of products.
"""

import logging
from datetime import timedelta

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_repeat,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from playtally.functions.events import is_type
from playtally.functions.numbers import ratio
from playtally.learning.features import HORIZON_DAYS
from playtally.operators.calendar import latest_day
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_window_columns, row_number
from playtally.runtime import snapshot
from playtally.schema import PURCHASE
from playtally.sources.table import write_table

log = logging.getLogger(__name__)

NUM_RECOMMENDATIONS = 5


def _vector_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(col(column))))


def _array_sum(array: Column) -> Column:
    return aggregate(array, lit(0.0), lambda acc, value: acc + value)


def product_affinities(purchases: DataFrame, num_products: int) -> DataFrame:
    """Compute the co-purchase distribution for each product index (`slot`).

    Every buyer has the same total weight, so a shared account that bought everything has little
    effect. Smoothing with one average buyer makes rare products fall back on overall popularity.
    """
    slots = col("slots")
    basket_weights = transform(
        sequence(lit(0), lit(num_products - 1)),
        lambda slot: array_contains(slots, slot).cast("double") / size(slots),
    )
    co_purchases = snapshot(
        purchases.groupBy("user_id")
        .agg(collect_list("slot").alias("slots"))
        .withColumn("basket", basket_weights)
        .withColumn("slot", explode(slots))
        .groupBy("slot")
        .agg(_vector_sum("basket").alias("together")),
        "affinities",
    )
    buyer_counts = col("buyers")
    popularity = co_purchases.groupBy(lit(True).alias("all")).agg(
        _vector_sum("together")
    )
    other_products_weight = _array_sum(col("together")) - get("together", col("slot"))
    return (
        co_purchases.withColumn("buyers", popularity.drop("all").scalar())
        .withColumns(
            {"all_buyers": _array_sum(buyer_counts), "others": other_products_weight}
        )
        .select(
            "slot",
            zip_with(
                "together",
                buyer_counts,
                lambda weight, count: (weight + count / col("all_buyers"))
                / (col("others") + 1),
            ).alias("affinity"),
        )
    )


def recommend(
    purchases: DataFrame, num_products: int, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Rank each user's `top_k` unpurchased products, given purchase counts per user and `slot`."""
    scores = aggregate(
        "basket",
        array_repeat(lit(0.0), num_products),
        lambda acc, item: zip_with(
            acc,
            item["affinity"],
            lambda score, affinity: score + item["purchases"] * affinity,
        ),
    )
    # Round to nine decimals to remove floating-point noise, so ties resolve to the lower slot.
    ranking = sort_array(
        transform(
            scores, lambda score, slot: struct(-F.round(score, 9), slot.alias("slot"))
        )
    )
    top_slots = F.slice(array_except(ranking["slot"], col("basket.slot")), 1, top_k)
    # Repartition by user before the join widens the rows; catalog size bounds each user's basket.
    by_user = purchases.repartition("user_id")
    return (
        lookup_join(
            by_user,
            product_affinities(purchases, num_products),
            ["slot"],
            "user_id",
            "inner",
        )
        .groupBy("user_id")
        .agg(collect_list(struct("slot", "purchases", "affinity")).alias("basket"))
        .select("user_id", posexplode(top_slots).alias("position", "slot"))
        .select("user_id", (col("position") + 1).alias("list_rank"), "slot")
    )


def hit_rate(recommendations: DataFrame, new_purchases: DataFrame) -> DataFrame:
    """Compute the hit rate among users who had recommendations and bought a new product."""
    per_user = recommendations.groupBy("user_id").agg(
        collect_list("product_id").alias("offered")
    )
    return (
        new_purchases.join(per_user, "user_id")
        .groupBy("user_id")
        .agg(bool_or(array_contains("offered", col("product_id"))).alias("hit"))
        .agg(F.count("*").alias("test_users"), count_if("hit").alias("hits"))
        .withColumn("hit_rate", ratio("hits", "test_users"))
    )


def backtest(events: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Build recommendations from catalog purchases, holding out the last two weeks for evaluation.

    Writes the `recommendations` and `quality` tables to `out_dir` and returns the recommendations.
    """
    numbered = with_window_columns(catalog, [], ["product_id"], number=row_number())
    product_index = numbered.select(
        "product_id", (col("number") - 1).cast("int").alias("slot")
    )
    purchases = lookup_join(
        events.filter(is_type(PURCHASE)),
        product_index,
        ["product_id"],
        "event_id",
        "inner",
    )
    is_train = col("event_date") <= latest_day(purchases, "event_date") - timedelta(
        days=HORIZON_DAYS
    )
    purchase_counts = snapshot(
        purchases.groupBy("user_id", "product_id", "slot").agg(
            count_if(is_train).alias("purchases")
        ),
        "owned",
    )
    ranked = recommend(purchase_counts.filter(col("purchases") > 0), catalog.count())
    ranked_products = lookup_join(
        ranked, product_index, ["slot"], "user_id", "inner"
    ).drop("slot")
    recommendations = write_table(ranked_products, "recommendations", out_dir)
    metrics = hit_rate(recommendations, purchase_counts.filter(col("purchases") == 0))
    log.info("Recommendations: %s", write_table(metrics, "quality", out_dir).first())
    return recommendations
