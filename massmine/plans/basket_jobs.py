"""Market-basket jobs over the ``basket_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.operators import itemsets as ops
from massmine.session import cut_lineage, read_table, scratch_path
from massmine.sources.store import replace_table

MINSUP = 0.01
MINCONF = 0.3


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of the purchase lines, materialised once for the several passes of a job."""
    lines = read_table(spark, data_dir, "basket_lines").select("tid", "item")
    return cut_lineage(ops.build_baskets(lines))


def build_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines").select("tid", "item")
    return ops.build_baskets(lines)


def top_items(b: DataFrame, m: int) -> DataFrame:
    """The m most frequent items (ties by item), a bounded list derived from the data."""
    return ops.item_counts(b).orderBy(F.col("freq").desc(), F.col("item")).limit(m).select("item")


def probe_itemsets(b: DataFrame, m: int = 12) -> DataFrame:
    """Itemsets to look up: each of the m top items, every pair of them, and one unseen item."""
    top = top_items(b, m)
    pairs = (top.withColumnRenamed("item", "a").join(top.withColumnRenamed("item", "b"),
                                                      F.col("a") < F.col("b"))
             .select(F.array("a", "b").alias("items")))
    unseen = b.sparkSession.createDataFrame([(["no such item"],)], "items array<string>")
    return top.select(F.array("item").alias("items")).unionByName(pairs).unionByName(unseen)


def itemset_support_job(spark: SparkSession, data_dir: str, itemsets: list[list[str]] | None = None) -> DataFrame:
    b = baskets(spark, data_dir)
    sets = (spark.createDataFrame([(x,) for x in itemsets], "items array<string>")
            if itemsets is not None else probe_itemsets(b))
    return ops.itemset_support(b, sets)


def frequent_itemsets_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP) -> DataFrame:
    return ops.frequent_itemsets(baskets(spark, data_dir), minsup)


def apriori_itemsets_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                         max_len: int | None = None) -> DataFrame:
    return ops.apriori(baskets(spark, data_dir), minsup, max_len)


def frequent_pairs_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                       buckets: int = 1_000_003) -> DataFrame:
    return ops.frequent_pairs(baskets(spark, data_dir), minsup, buckets)


def frequent_itemsets_partitioned_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                                      blocks: int = 4) -> DataFrame:
    return ops.frequent_itemsets_partitioned(baskets(spark, data_dir), minsup, blocks)


def frequent_itemsets_sampled_job(spark: SparkSession, data_dir: str, minsup: float = 0.05,
                                  eps: float = 0.04, delta: float = 0.1, seed: int = 42) -> DataFrame:
    return ops.frequent_itemsets_sampled(baskets(spark, data_dir), minsup, eps, delta, seed)


def association_rules_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                          minconf: float = MINCONF) -> DataFrame:
    b = baskets(spark, data_dir)
    n = b.count()
    return ops.association_rules(cut_lineage(ops.frequent_itemsets(b, minsup, n)), n, minconf)


def closed_itemsets_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP) -> DataFrame:
    return ops.closed_itemsets(ops.frequent_itemsets(baskets(spark, data_dir), minsup))


def maximal_itemsets_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP) -> DataFrame:
    return ops.maximal_itemsets(ops.frequent_itemsets(baskets(spark, data_dir), minsup))


def itemset_closure_job(spark: SparkSession, data_dir: str, itemsets: list[list[str]] | None = None) -> DataFrame:
    b = baskets(spark, data_dir)
    sets = (spark.createDataFrame([(x,) for x in itemsets], "items array<string>")
            if itemsets is not None else probe_itemsets(b))
    return ops.itemset_closure(b, sets)


def expand_closed_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                      store: str | None = None) -> DataFrame:
    """Writes the closed itemsets to a table, then expands them from that table alone."""
    b = baskets(spark, data_dir)
    n = b.count()
    store = store or scratch_path(spark, "closed_itemsets")
    replace_table(ops.closed_itemsets(ops.frequent_itemsets(b, minsup, n)), store)
    return ops.expand_closed(spark.read.parquet(store).select("items", "freq"), n)


def top_k_itemsets_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_k_itemsets(baskets(spark, data_dir), k)


def top_k_closed_itemsets_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_k_closed_itemsets(baskets(spark, data_dir), k)


def contingency_table_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP, minconf: float = MINCONF,
                          rules: list[tuple[list[str], list[str]]] | None = None) -> DataFrame:
    """Two-by-two counts for the given rules, or for every rule found at the given thresholds."""
    b = baskets(spark, data_dir)
    n = b.count()
    if rules is not None:
        return ops.contingency_table(b, spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>"), n)
    found = ops.association_rules(cut_lineage(ops.frequent_itemsets(b, minsup, n)), n, minconf)
    return ops.contingency_table(b, found.select("antecedent", "consequent"), n)


def rank_rules_by_lift_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                           minconf: float = MINCONF) -> DataFrame:
    rules = association_rules_job(spark, data_dir, minsup, minconf)
    return ops.rank_rules(rules).select(F.col("rank").cast("int").alias("rank"),
                                        "antecedent", "consequent", "lift")


def basket_rules_report(spark: SparkSession, lines: DataFrame, out_root: str,
                        minsup: float = MINSUP, minconf: float = MINCONF) -> DataFrame:
    """Raw lines to ranked rules; writes baskets, itemsets and rules tables (replacing old runs)."""
    clean = lines.dropDuplicates(["line_id"]).select("tid", "item")
    replace_table(ops.build_baskets(clean), f"{out_root}/baskets")
    b = spark.read.parquet(f"{out_root}/baskets")
    n = b.count()
    replace_table(ops.frequent_itemsets(b, minsup, n), f"{out_root}/itemsets")
    sets = spark.read.parquet(f"{out_root}/itemsets")
    ranked = ops.rank_rules(ops.association_rules(sets, n, minconf))
    replace_table(ranked.select(F.col("rank").cast("int").alias("rank"), "antecedent", "consequent",
                                "support", "confidence", "lift", F.lit(n).cast("long").alias("n_baskets")),
                  f"{out_root}/rules")
    return spark.read.parquet(f"{out_root}/rules")


def basket_rules_report_job(spark: SparkSession, data_dir: str, minsup: float = MINSUP,
                            minconf: float = MINCONF, out_root: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines")
    return basket_rules_report(spark, lines, out_root or scratch_path(spark, "basket_rules"),
                               minsup, minconf)


# DuckDB statements of the same results, used as test oracles.
BASKETS_SQL = """
SELECT tid, coalesce(list_sort(list_distinct(list(item))), [])::VARCHAR[] AS items,
       len(coalesce(list_distinct(list(item)), []))::INTEGER AS n_items
FROM basket_lines GROUP BY tid
"""

FREQUENT_PAIRS_SQL = f"""
WITH b AS ({BASKETS_SQL}),
n AS (SELECT count(*) AS n FROM b),
p AS (SELECT tid, unnest(items) AS i FROM b),
c AS (SELECT p1.i AS item_a, p2.i AS item_b, count(*) AS freq FROM p p1 JOIN p p2
      ON p1.tid = p2.tid AND p1.i < p2.i GROUP BY ALL)
SELECT item_a, item_b, freq::BIGINT AS freq, freq / (SELECT n FROM n) AS support
FROM c WHERE freq >= ceil({MINSUP} * (SELECT n FROM n))
"""


def item_name_edit_join_job(spark: SparkSession, data_dir: str, t: int = 2) -> DataFrame:
    from massmine.operators.simjoin import edit_join
    items = read_table(spark, data_dir, "basket_lines").select(F.col("item").alias("name"))
    return edit_join(items, t)


def basket_jaccard_join_job(spark: SparkSession, data_dir: str, t: float = 0.25, m: int = 3) -> DataFrame:
    from massmine.operators.simjoin import jaccard_join
    b = ops.build_baskets(read_table(spark, data_dir, "basket_lines").select("tid", "item"))
    pairs = jaccard_join(b.where(F.col("n_items") >= m), t, "tid")
    return pairs.select(F.col("id_a").alias("tid_a"), F.col("id_b").alias("tid_b"), "distance")


BASKET_JACCARD_JOIN_SQL = """
WITH b AS (SELECT tid, list_distinct(list(item)) AS s FROM basket_lines WHERE item IS NOT NULL GROUP BY tid
           HAVING len(list_distinct(list(item))) >= 3),
p AS (SELECT x.tid AS tid_a, y.tid AS tid_b, len(list_intersect(x.s, y.s)) AS i, len(x.s) + len(y.s) AS t
      FROM b x JOIN b y ON x.tid < y.tid)
SELECT tid_a, tid_b, 1.0 - i / (t - i) AS distance FROM p WHERE 4 * (t - 2 * i) <= t - i
"""
