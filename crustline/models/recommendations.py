"""Recommend pizzas that a customer has not purchased before.

Customers are clustered with a mixture of multinomials over the menu, fitted by alternating between
cluster assignment and profile updates (hard EM). Each customer is recommended the most popular
products in their cluster. Cost is linear in the number of purchases, as there are no item-item or
user-user comparisons. All products are included, and the catalogue is never collected to the
driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    log,
    log2,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from crustline.operators.joins import broadcast_if_small, skew_join
from crustline.sources.scratch import materialize

# Smooth each cluster with this many pizzas of the overall mix, so no product has zero probability.
PRIOR_PIZZAS = 100
# Each cluster is initialised to the overall mix plus this share of total sales for one best seller.
SEED_SHARE = 0.1


def build_customer_purchases(items: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Return a purchase ``weight`` per non-null customer and product in ``pizza_names``.

    Weights are log-scaled purchase counts, so that a shared account cannot dominate a cluster.
    """
    counts = (
        items.filter(isnotnull("customer_id"))
        .groupBy("customer_id", "pizza_id")
        .count()
    )
    menu_counts = skew_join(
        counts, pizza_names.select("pizza_id"), "pizza_id", "left_semi"
    )
    return menu_counts.select(
        "customer_id", "pizza_id", log2(col("count") + 1).alias("weight")
    )


def recommend(
    purchases: DataFrame,
    top_n: int = 3,
    num_clusters: int = 10,
    num_iterations: int = 2,
) -> DataFrame:
    """Return each customer's top products among those purchased only by other customers."""
    # Per-customer purchase arrays and per-cluster rankings are bounded by the size of the menu.
    purchase_list = collect_list(struct("pizza_id", "weight")).alias("bought")
    customers = materialize(
        purchases.groupBy("customer_id").agg(purchase_list), "purchases"
    )
    sales = customers.select(inline("bought")).groupBy("pizza_id")
    sales = materialize(sales.agg(F.sum("weight").alias("sold")), "sales")
    num_products, total_weight = sales.agg(
        count("*"), coalesce(F.sum("sold"), lit(1.0))
    ).first()

    profiles = _init_cluster_profiles(sales, num_clusters, SEED_SHARE * total_weight)
    for iteration in range(num_iterations + 1):
        assignments = _assign_clusters(customers, profiles, num_clusters, num_products)
        if iteration == num_iterations:
            assignments = materialize(assignments, "tastes")
        profiles = materialize(
            _compute_cluster_profiles(
                assignments, num_clusters, PRIOR_PIZZAS / total_weight
            ),
            "appetites",
        )
    rankings = broadcast_if_small(_rank_products(profiles), num_products * num_clusters)
    return _select_top_unpurchased(assignments, rankings, top_n)


def _init_cluster_profiles(
    sales: DataFrame, num_clusters: int, seed_boost: float
) -> DataFrame:
    """Initialise each cluster to the overall sales mix, boosting a different best seller in each.

    The output has the same schema as `_compute_cluster_profiles`.
    """
    sort_keys = [desc(F.round("sold", 6)), "pizza_id"]
    rank = row_number().over(Window.orderBy(*sort_keys)) - 1
    seeds = (
        sales.orderBy(*sort_keys)
        .limit(num_clusters)
        .select("pizza_id", rank.alias("seed"))
    )
    boosts = [
        when(col("seed") == cluster, seed_boost).otherwise(0)
        for cluster in range(num_clusters)
    ]
    cluster_weights = [col("sold") + boost for boost in boosts]
    seeded = sales.join(broadcast(seeds), "pizza_id", "left")
    return seeded.select("pizza_id", array(*cluster_weights).alias("appetites"))


def _assign_clusters(
    customers: DataFrame, profiles: DataFrame, num_clusters: int, num_products: int
) -> DataFrame:
    """Add ``likeliest``, an array of each customer's maximum-likelihood cluster and any ties."""
    cluster_weights = [col("appetites")[cluster] for cluster in range(num_clusters)]
    totals = profiles.agg(*map(F.sum, cluster_weights)).first()
    log_probs = array(
        *(log(weight / total) for weight, total in zip(cluster_weights, totals))
    )
    log_probs_df = broadcast_if_small(
        profiles.select("pizza_id", log_probs.alias("logs")),
        num_products * num_clusters,
    )
    purchases = skew_join(
        customers.select("customer_id", inline("bought")), log_probs_df, "pizza_id"
    )
    # Round to mask differences caused by floating-point summation order.
    log_likelihoods = [
        F.round(F.sum(col("weight") * col("logs")[cluster]), 6)
        for cluster in range(num_clusters)
    ]
    scored = purchases.groupBy("customer_id").agg(
        collect_list(struct("pizza_id", "weight")).alias("bought"),
        array(*log_likelihoods).alias("fits"),
    )
    max_log_likelihood = array_max("fits")
    best_clusters = F.filter(
        lit(list(range(num_clusters))),
        lambda cluster: col("fits")[cluster] == max_log_likelihood,
    )
    return scored.select("customer_id", "bought", best_clusters.alias("likeliest"))


def _compute_cluster_profiles(
    customers: DataFrame, num_clusters: int, prior_share: float
) -> DataFrame:
    """Return one row per product with ``appetites``, its smoothed purchase weight per cluster.

    A customer tied between several clusters is split evenly across them, so ties favour none.
    """
    memberships = [
        array_contains("likeliest", cluster).cast("int") / size("likeliest")
        for cluster in range(num_clusters)
    ]
    cluster_weights = [
        F.sum(col("weight") * (membership + prior_share)) for membership in memberships
    ]
    purchases = customers.select("likeliest", inline("bought"))
    return purchases.groupBy("pizza_id").agg(array(*cluster_weights).alias("appetites"))


def _rank_products(profiles: DataFrame) -> DataFrame:
    ranking = sort_array(collect_list(struct(-F.round("appetite", 6), "pizza_id")))
    return (
        profiles.select("pizza_id", posexplode("appetites").alias("taste", "appetite"))
        .groupBy("taste")
        .agg(ranking["pizza_id"].alias("ranking"))
    )


def _select_top_unpurchased(
    customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    # This slice is long enough even if all of a customer's purchases are at the top of the ranking.
    candidates = F.slice("ranking", 1, size("bought") + top_n)
    unpurchased = F.slice(array_except(candidates, "bought.pizza_id"), 1, top_n)
    return (
        skew_join(
            customers.withColumn("taste", col("likeliest")[0]),
            rankings,
            "taste",
            "left",
        )
        .select("customer_id", posexplode(unpurchased).alias("place", "pizza_id"))
        .select("customer_id", (col("place") + 1).alias("suggestion_rank"), "pizza_id")
    )
