"""Frequent itemsets, association rules and related summaries.

Itemsets are ``array<string>`` columns sorted by code point (Spark compares
strings by their UTF-8 bytes, which is code-point order).  Support is a
fraction of N, the number of baskets, empty baskets included.  Thresholds are
compared exactly: ``freq >= minsup * N`` becomes ``freq >= min_count`` with
the integer ``min_count`` computed from the decimal value of ``minsup``.

Counting which baskets hold a given itemset uses a containment join keyed on
the itemset's rarest item: each basket is exploded once per item, joined on
that key, and checked with ``array_except``.  A popular key item makes a
large join partition, which adaptive execution splits (skew join).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from massmine.functions.random import bucket, uniform
from massmine.session import cut_lineage

ITEMSET_SCHEMA = "items array<string>, size int, freq bigint, support double"


def exact_fraction(x: float) -> Fraction:
    """The decimal value of a parameter such as 0.07, not its binary neighbour."""
    return Fraction(repr(float(x)))


def min_count(minsup: float, n: int) -> int:
    """Smallest integer count c with c >= minsup * n (exact); at least 1."""
    if not 0 < minsup <= 1:
        raise ValueError("minsup must lie in (0, 1]")
    return max(1, math.ceil(exact_fraction(minsup) * n))


def build_baskets(lines: DataFrame, tid: str = "tid", item: str = "item") -> DataFrame:
    """One sorted, distinct item set per transaction: (tid, items, n_items).

    A transaction whose items are all null keeps an empty array.
    """
    return (lines.groupBy(tid)
            .agg(F.array_sort(F.collect_set(F.col(item))).alias("items"))
            .withColumn("n_items", F.size("items").cast("int"))
            .withColumnRenamed(tid, "tid"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Baskets per item: (item, freq)."""
    return (baskets.select(F.explode("items").alias("item"))
            .groupBy("item").agg(F.count(F.lit(1)).alias("freq")))


def with_support(df: DataFrame, n: int) -> DataFrame:
    return (df.withColumn("size", F.size("items").cast("int"))
            .withColumn("support", F.col("freq") / F.lit(float(n)))
            .select("items", "size", F.col("freq").cast("long").alias("freq"), "support"))


def normalise_itemsets(itemsets: DataFrame, col: str = "items") -> DataFrame:
    """Distinct, sorted, duplicate-free itemsets; empty ones are rejected."""
    items = F.array_sort(F.array_distinct(F.col(col)))
    return itemsets.select(_guarded(items, F.size(items) < 1, "empty itemset").alias("items")).distinct()


def _guarded(value: Column, bad: Column, message: str) -> Column:
    """``value``, or a runtime error when ``bad`` holds for the row."""
    return F.when(bad, F.raise_error(F.lit(message)).cast("array<string>")).otherwise(value)


def _key_item(itemsets: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``key``: the itemset's least frequent item (unseen items count 0)."""
    ex = itemsets.select("items", F.explode("items").alias("item"))
    keyed = (ex.join(counts, "item", "left")
             .groupBy("items")
             .agg(F.min(F.struct(F.coalesce("freq", F.lit(0)).alias("f"), F.col("item").alias("i")))
                  .alias("k")))
    return keyed.select("items", F.col("k.i").alias("key"))


def containing(baskets: DataFrame, itemsets: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Pairs (items, tid, basket) where the basket holds every item of ``items``."""
    counts = counts if counts is not None else item_counts(baskets)
    keyed = _key_item(itemsets, counts)
    exploded = baskets.select("tid", F.col("items").alias("basket"),
                              F.explode("items").alias("key"))
    return (exploded.join(keyed, "key")
            .where(F.size(F.array_except("items", "basket")) == 0)
            .select("items", "tid", "basket"))


def itemset_support(baskets: DataFrame, itemsets: DataFrame, n: int | None = None) -> DataFrame:
    """Absolute and relative support of the given itemsets; unseen ones get 0."""
    n = n if n is not None else baskets.count()
    sets = normalise_itemsets(itemsets)
    hits = containing(baskets, sets).groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    return (sets.join(hits, "items", "left")
            .select("items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))
            .withColumn("support", F.col("freq") / F.lit(float(max(n, 1)))))


def frequent_itemsets(baskets: DataFrame, minsup: float, n: int | None = None,
                      count: int | None = None) -> DataFrame:
    """Every itemset with freq >= minsup * N, mined with MLlib's parallel FP-growth.

    FP-growth derives its count threshold as ceil(minSupport * rows), which
    can miss an exact threshold in floating point; it is given
    (min_count - 0.5) / rows instead, whose ceiling is exactly min_count.
    """
    from pyspark.ml.fpm import FPGrowth

    n = n if n is not None else baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    c = count if count is not None else min_count(minsup, n)
    model = FPGrowth(itemsCol="items", minSupport=(c - 0.5) / n, minConfidence=1.0) \
        .fit(baskets.select("items"))
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    return with_support(found.where(F.col("freq") >= c), n)


def _drop_one(items: Column) -> Column:
    """Array of the itemset's subsets with one item removed (empty for size 1)."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0))),
        lambda i: F.filter(items, lambda x, j: j != i),
    ).alias("subs")


def _item_pairs(df: DataFrame, items: str, keep: list[str]) -> DataFrame:
    """(keep..., a, b): every pair of a row's sorted items, a before b, made one by one."""
    first = df.select(*keep, items, F.posexplode(items).alias("_at", "a"))
    return first.select(*keep, "a", F.explode(F.slice(items, F.col("_at") + 2, F.size(items))).alias("b"))


def apriori(baskets: DataFrame, minsup: float, max_len: int | None = None,
            group: str | None = None, n: int | None = None) -> DataFrame:
    """Level-wise mining: candidates of size k+1 come only from frequent k-itemsets.

    With ``group`` the mining runs for every group at once, each with its own
    threshold ceil(minsup * group size); the output then carries the group.
    """
    gcols = [group] if group else []
    sizes = baskets.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"))
    frac = exact_fraction(minsup)
    thresholds = [(r[group] if group else None, max(1, math.ceil(frac * r["_n"])))
                  for r in sizes.collect()]
    if not thresholds:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    if group:
        tmap = F.create_map(*[x for g, c in thresholds for x in (F.lit(g), F.lit(c))])
        need = F.element_at(tmap, F.col(group))
    else:
        need = F.lit(thresholds[0][1])
    exploded = baskets.select(*gcols, "tid", F.explode("items").alias("item"))
    level = (exploded.groupBy(*gcols, "item").agg(F.count(F.lit(1)).alias("freq"))
             .where(F.col("freq") >= need)
             .select(*gcols, F.array("item").alias("items"), "freq"))
    level = cut_lineage(level)
    # Baskets keep only items that are frequent on their own.
    singles = level.select(*gcols, F.col("items")[0].alias("item"), F.col("freq").alias("ifreq"))
    kept = (exploded.join(singles, gcols + ["item"])
            .groupBy(*gcols, "tid").agg(F.array_sort(F.collect_list("item")).alias("basket")))
    kept = cut_lineage(kept.where(F.size("basket") >= 2))
    result = [level]
    if max_len is None or max_len > 1:
        # Only pairs that stand together in a basket can be frequent, so they are counted as they occur.
        level = cut_lineage(_item_pairs(kept, "basket", gcols)
                            .groupBy(*gcols, F.array("a", "b").alias("items")).agg(F.count(F.lit(1)).alias("freq"))
                            .where(F.col("freq") >= need))
        result.append(level)
    k = 2
    while max_len is None or k < max_len:
        prev = level.select(*gcols, "items")
        a = prev.select(*gcols, F.slice("items", 1, k - 1).alias("prefix"),
                        F.element_at("items", -1).alias("la"))
        b = prev.select(*gcols, F.slice("items", 1, k - 1).alias("prefix"),
                        F.element_at("items", -1).alias("lb"))
        cand = (a.join(b, gcols + ["prefix"]).where(F.col("la") < F.col("lb"))
                .select(*gcols, F.concat("prefix", F.array("la", "lb")).alias("items")))
        subs = cand.select(*gcols, "items", F.explode(_drop_one(F.col("items"))).alias("sub"))
        bad = (subs.join(prev.withColumnRenamed("items", "sub"), gcols + ["sub"], "left_anti")
               .select(*gcols, "items").distinct())
        cand = cut_lineage(cand.join(bad, gcols + ["items"], "left_anti"))
        if cand.isEmpty():
            break
        # Count: baskets meet the candidates on their rarest item.
        ex = kept.select(*gcols, "tid", "basket", F.explode("basket").alias("key"))
        keyed = (cand.select(*gcols, "items", F.explode("items").alias("item")).join(singles, gcols + ["item"])
                 .groupBy(*gcols, "items").agg(F.min(F.struct("ifreq", "item")).alias("rarest"))
                 .select(*gcols, "items", F.col("rarest.item").alias("key")))
        level = (ex.join(keyed, gcols + ["key"])
                 .where(F.size(F.array_except("items", "basket")) == 0)
                 .groupBy(*gcols, "items").agg(F.count(F.lit(1)).alias("freq"))
                 .where(F.col("freq") >= need))
        level = cut_lineage(level)
        if level.isEmpty():
            break
        result.append(level)
        k += 1
    out = result[0]
    for part in result[1:]:
        out = out.unionByName(part)
    if group:
        return out.withColumn("size", F.size("items").cast("int"))
    n = n if n is not None else baskets.count()
    return with_support(out, n)


def pairs_of_frequent_buckets(pairs: DataFrame, least: int, buckets: int) -> DataFrame:
    """The pairs (a, b) whose hash bucket holds ``least`` pairs or more.

    The frequent buckets form a map of one byte each, so the filter needs no join.
    """
    own = bucket(F.struct("a", "b"), buckets, salt=17)
    frequent = pairs.groupBy(own.alias("bucket")).count().where(F.col("count") >= least).select("bucket")
    marks = bytearray(buckets)
    for row in frequent.toLocalIterator():
        marks[row["bucket"]] = 1
    return pairs.where(F.substring(F.lit(marks), own.cast("int") + 1, F.lit(1)) == F.lit(bytearray(b"\x01")))


def frequent_pairs(baskets: DataFrame, minsup: float, buckets: int = 1_000_003,
                   n: int | None = None) -> DataFrame:
    """Frequent pairs after item-count and hashed pair-bucket filters (PCY).

    The first pass counts items, the second how many pairs of frequent items
    fall in each hash bucket.  The third counts exactly the pairs whose bucket
    is frequent; the others are dropped where they arise.  The filters only
    prune candidates, so the bucket count never changes the answer.
    """
    n = n if n is not None else baskets.count()
    c = min_count(minsup, n)
    frequent_items = item_counts(baskets).where(F.col("freq") >= c).select("item")

    pruned = (baskets.select("tid", F.explode("items").alias("item"))
              .join(frequent_items, "item", "left_semi")
              .groupBy("tid").agg(F.array_sort(F.collect_list("item")).alias("items")))
    pairs = _item_pairs(cut_lineage(pruned), "items", [])
    counted = pairs_of_frequent_buckets(pairs, c, buckets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("freq"))
    return (counted.where(F.col("freq") >= c)
            .select(F.col("a").alias("item_a"), F.col("b").alias("item_b"),
                    F.col("freq").cast("long").alias("freq"),
                    (F.col("freq") / F.lit(float(n))).alias("support")))


def frequent_itemsets_partitioned(baskets: DataFrame, minsup: float, blocks: int,
                                  n: int | None = None) -> DataFrame:
    """Exact frequent itemsets by local mining per block and one global recount (SON).

    An itemset frequent overall is frequent in at least one block at the same
    relative threshold, so the union of the local results holds every answer;
    the recount over all baskets removes the rest.
    """
    if blocks < 1:
        raise ValueError("blocks must be >= 1")
    n = n if n is not None else baskets.count()
    c = min_count(minsup, n)
    blocked = baskets.withColumn("block", bucket(F.col("tid"), blocks, salt=3))
    local = apriori(blocked, minsup, group="block").select("items").distinct()
    counted = itemset_support(baskets, local, n)
    return with_support(counted.where(F.col("freq") >= c).select("items", "freq"), n)


def frequent_itemsets_sampled(baskets: DataFrame, minsup: float, eps: float, delta: float,
                              seed: int = 42) -> DataFrame:
    """Approximate frequent itemsets from a with-replacement sample of baskets.

    Sample size is (4c / eps^2)(h + ln(1/delta)) with c = 0.5 and h the
    largest basket; itemsets reaching minsup - eps/2 in the sample are
    returned with their sample support.  Baskets are numbered 0..N-1 by a
    distributed rank; each draw is a hashed uniform index joined to them.
    """
    from massmine.operators.ranking import global_rank

    if not 0 < eps < minsup:
        raise ValueError("eps must lie in (0, minsup)")
    if not 0 < delta < 1:
        raise ValueError("delta must lie in (0, 1)")
    spark = baskets.sparkSession
    stats = baskets.agg(F.count(F.lit(1)).alias("n"), F.max("n_items").alias("h")).first()
    n, h = stats["n"], stats["h"] or 0
    size = int(math.ceil((4 * 0.5 / eps ** 2) * (h + math.log(1 / delta))))
    numbered = global_rank(baskets.select("tid", "items").withColumn("_k", F.col("tid").cast("double")),
                           "_k", "tid", rank="idx").select((F.col("idx") - 1).alias("idx"), "items")
    draws = spark.range(size).select(
        F.floor(uniform(seed, 0, F.col("id")) * F.lit(n)).cast("long").alias("idx"))
    sample = draws.join(numbered, "idx").select("items")
    threshold = exact_fraction(minsup) - exact_fraction(eps) / 2
    c = max(1, math.ceil(threshold * size))
    found = frequent_itemsets(sample, float(threshold), n=size, count=c)
    return found.select("items", "size", F.col("support").alias("est_support"))


def association_rules(itemsets: DataFrame, n: int, minconf: float) -> DataFrame:
    """All rules X -> Y (Y may hold several items) from a table of frequent itemsets.

    Moving an item from X to Y never raises the confidence.  Consequents
    therefore grow item by item, in order, from those that passed, and no
    itemset is too long.  Both sides are frequent by downward closure, so their counts come from
    the same table by equi-joins.  Confidence is compared exactly as
    freq(Z) * q >= p * freq(X) for minconf = p / q.
    """
    if not 0 < minconf <= 1:
        raise ValueError("minconf must lie in (0, 1]")
    conf = exact_fraction(minconf)
    exact = lambda c, by: F.col(c).cast("decimal(19,0)") * F.lit(by).cast("decimal(18,0)")
    freq = itemsets.select("items", "freq")
    level = itemsets.where(F.col("size") >= 2).select(
        F.col("items").alias("antecedent"), F.array().cast("array<string>").alias("consequent"), F.col("freq").alias("fz"))
    rules = None
    while True:
        last = F.try_element_at("consequent", F.lit(-1))
        moved = (level.where(F.size("antecedent") > 1)
                 .select("*", F.explode(F.filter("antecedent", lambda x: last.isNull() | (x > last))).alias("item"))
                 .select(F.array_remove("antecedent", F.col("item")).alias("antecedent"),
                         F.concat("consequent", F.array("item")).alias("consequent"), "fz"))
        level = cut_lineage(moved.join(freq.withColumnsRenamed({"items": "antecedent", "freq": "fx"}), "antecedent")
                            .where(exact("fz", conf.denominator) >= exact("fx", conf.numerator)))
        rules = level if rules is None else rules.unionByName(level)
        if level.isEmpty():
            break
        level = level.drop("fx")
    fz, fx, fy = (F.col(c).cast("double") for c in ("fz", "fx", "fy"))
    return rules.join(freq.withColumnsRenamed({"items": "consequent", "freq": "fy"}), "consequent").select(
        "antecedent", "consequent", (fz / F.lit(float(n))).alias("support"), (fz / fx).alias("confidence"),
        (fz * F.lit(float(n)) / (fx * fy)).alias("lift"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no proper superset of equal freq.

    If a superset with equal freq exists, one with a single extra item does
    too, so only drop-one subsets of each itemset need checking.
    """
    covered = (itemsets.where(F.col("size") >= 2)
               .select(F.explode(_drop_one(F.col("items"))).alias("items"), "freq"))
    return itemsets.join(covered, ["items", "freq"], "left_anti").select(*itemsets.columns)


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    covered = (itemsets.where(F.col("size") >= 2)
               .select(F.explode(_drop_one(F.col("items"))).alias("items")))
    return itemsets.join(covered, "items", "left_anti").select(*itemsets.columns)


def itemset_closure(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Intersection of all baskets holding each itemset: (items, freq, closure)."""
    sets = normalise_itemsets(itemsets)
    hits = containing(baskets, sets)
    freq = hits.groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    per_item = (hits.select("items", F.explode("basket").alias("item"))
                .groupBy("items", "item").agg(F.count(F.lit(1)).alias("c")))
    closure = (per_item.join(freq, "items").where(F.col("c") == F.col("freq"))
               .groupBy("items").agg(F.array_sort(F.collect_list("item")).alias("closure")))
    return (sets.join(freq, "items", "left").join(closure, "items", "left")
            .select("items", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"), "closure"))


def expand_closed(closed: DataFrame, n: int) -> DataFrame:
    """All frequent itemsets from the closed ones: each subset takes the largest freq.

    Works from the longest itemsets down, one item shorter at a time, so equal
    subsets are merged before they are taken apart further.
    """
    closed = closed.select(F.col("items"), F.col("freq"))
    longest = closed.agg(F.max(F.size("items"))).first()[0] or 0
    found, level = None, closed.where(F.size("items") == longest)
    for size in range(longest, 0, -1):
        level = cut_lineage(level.groupBy("items").agg(F.max("freq").alias("freq")))
        found = level if found is None else found.unionByName(level)
        shorter = level.select(F.explode(_drop_one(F.col("items"))).alias("items"), "freq")
        level = shorter.unionByName(closed.where(F.size("items") == size - 1))
    return with_support(closed if found is None else found, n)


def top_k_itemsets(baskets: DataFrame, k: int, n: int | None = None) -> DataFrame:
    """Itemsets whose freq is at least the k-th highest freq of all itemsets.

    Mining at a low count is costly, as a large basket of rare items has very
    many subsets.  So the count starts at a quarter of the most frequent item's
    and is halved until there are k itemsets.  It never has to fall below the
    k-th highest item count, as every single item is an itemset.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    n = n if n is not None else baskets.count()
    counts = item_counts(baskets)
    top = counts.orderBy(F.col("freq").desc()).limit(k).agg(
        F.min("freq").alias("t"), F.max("freq").alias("most"), F.count(F.lit(1)).alias("m")).first()
    if not top["m"]:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    least = top["t"] if top["m"] == k else 1
    t = max(least, top["most"] // 4)
    while True:
        mined = cut_lineage(frequent_itemsets(baskets, 1.0, n=n, count=t))
        if t == least or mined.count() >= k:
            break
        t = max(least, t // 2)
    fk = mined.orderBy(F.col("freq").desc()).limit(k).agg(F.min("freq")).first()[0]
    return mined.where(F.col("freq") >= fk)


def top_k_closed_itemsets(baskets: DataFrame, k: int, n: int | None = None) -> DataFrame:
    """Closed itemsets whose freq is at least the k-th highest closed freq.

    Mines at a count threshold t (starting at a quarter of the highest item
    count, or the k-th highest if that is more) and halves it until k closed itemsets are found; closedness of an itemset
    at or above t is decided by itemsets at or above t alone.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    n = n if n is not None else baskets.count()
    counts = item_counts(baskets)
    top = counts.orderBy(F.col("freq").desc()).limit(k).agg(
        F.min("freq").alias("t"), F.max("freq").alias("most"), F.count(F.lit(1)).alias("m")).first()
    if not top["m"]:
        return baskets.sparkSession.createDataFrame([], ITEMSET_SCHEMA)
    least = top["t"] if top["m"] == k else 1
    t = max(least, top["most"] // 4)
    while True:
        closed = cut_lineage(closed_itemsets(frequent_itemsets(baskets, 1.0, n=n, count=t)))
        m = closed.count()
        if m >= k or t == 1:
            break
        t = max(1, t // 2)
    fk = closed.orderBy(F.col("freq").desc()).limit(k).agg(F.min("freq")).first()[0]
    return closed.where(F.col("freq") >= fk)


def contingency_table(baskets: DataFrame, rules: DataFrame, n: int | None = None) -> DataFrame:
    """Two-by-two basket counts for each rule (antecedent, consequent)."""
    n = n if n is not None else baskets.count()
    r = rules.select(F.array_sort(F.array_distinct("antecedent")).alias("antecedent"),
                     F.array_sort(F.array_distinct("consequent")).alias("consequent")).distinct()
    r = r.withColumn("both", F.array_sort(F.array_union("antecedent", "consequent")))
    sets = (r.select(F.col("antecedent").alias("items"))
            .union(r.select(F.col("consequent").alias("items")))
            .union(r.select(F.col("both").alias("items"))).distinct())
    sup = itemset_support(baskets, sets, n).select("items", "freq")
    out = (r.join(sup.withColumnsRenamed({"items": "antecedent", "freq": "nx"}), "antecedent")
           .join(sup.withColumnsRenamed({"items": "consequent", "freq": "ny"}), "consequent")
           .join(sup.withColumnsRenamed({"items": "both", "freq": "nxy"}), "both"))
    return out.select(
        "antecedent", "consequent",
        F.col("nxy").alias("n_xy"),
        (F.col("nx") - F.col("nxy")).alias("n_x_only"),
        (F.col("ny") - F.col("nxy")).alias("n_y_only"),
        (F.lit(n) - F.col("nx") - F.col("ny") + F.col("nxy")).cast("long").alias("n_neither"),
        F.lit(n).cast("long").alias("n_total"))


def rank_rules(rules: DataFrame) -> DataFrame:
    """Ranks 1.. by lift desc, confidence desc, then '|'-joined sides ascending."""
    from massmine.operators.ranking import rank_by

    keyed = (rules.withColumn("_a", F.concat_ws("|", "antecedent"))
             .withColumn("_c", F.concat_ws("|", "consequent")))
    ranked = rank_by(keyed, [F.col("lift").desc(), F.col("confidence").desc(),
                             F.col("_a").asc(), F.col("_c").asc()])
    return ranked.drop("_a", "_c")
