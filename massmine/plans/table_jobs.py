"""Jobs over the run log, the observations, the vector lines and the purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from massmine.operators.ranking import global_rank
from massmine.session import read_table, scratch_path, table_path
from massmine.sources.parse import parse_vector_lines
from massmine.sources.readers import read_run_log
from massmine.sources.store import CommittedState, merge_by_key, replace_table

CONFIG = ["file_n", "total_executors", "executors", "centers", "num_blocks"]


def complete_runs(log: DataFrame) -> DataFrame:
    """One row per run_id (copies are exact) with no null column."""
    return log.dropDuplicates(["run_id"]).na.drop(how="any")


def run_log_slices(log: DataFrame, file_n: int = 500000, blocks: int = 25,
                   centers: int = 10) -> DataFrame:
    """The three series of final time: against centres, against blocks, against their product."""
    runs = complete_runs(log)
    member = F.array(
        F.struct(F.lit("centers").alias("series"),
                 ((F.col("file_n") == file_n) & (F.col("num_blocks") == blocks)).alias("keep"),
                 F.col("centers").cast("long").alias("x")),
        F.struct(F.lit("blocks").alias("series"),
                 ((F.col("file_n") == file_n) & (F.col("centers") == centers)).alias("keep"),
                 F.col("num_blocks").cast("long").alias("x")),
        F.struct(F.lit("product").alias("series"), F.lit(True).alias("keep"),
                 (F.col("centers").cast("long") * F.col("num_blocks")).alias("x")),
    )
    return (runs.select("run_id", "file_n", "final_s",
                        F.explode(F.filter(member, lambda s: s["keep"])).alias("s"))
            .select(F.col("s.series").alias("series"), "run_id", "file_n",
                    F.col("s.x").alias("x"), "final_s"))


def run_log_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log_slices(read_run_log(spark, table_path(data_dir, "run_log")))


def summarise_runs(runs: DataFrame) -> DataFrame:
    """Per configuration: distinct runs and the means of the measured columns."""
    return (runs.na.drop(how="any", subset=CONFIG)
            .groupBy(*CONFIG)
            .agg(F.count_distinct("run_id").alias("n_runs"),
                 F.avg("distance").alias("mean_distance"),
                 F.avg("coreset_s").alias("mean_coreset_s"),
                 F.avg("final_s").alias("mean_final_s")))


def merge_runs(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """Upsert a batch of logged runs into the run table at ``store`` by run_id."""
    return merge_by_key(spark, store, batch.dropDuplicates(["run_id"]), ["run_id"])


def run_log_merge_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the log in two batches (the second one twice) and summarise configurations."""
    log = read_run_log(spark, table_path(data_dir, "run_log"))
    store = store or scratch_path(spark, "run_table")
    mid = log.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    first = log.where(F.col("run_id") <= F.lit(mid)) if mid is not None else log
    second = log.where(F.col("run_id") > F.lit(mid)) if mid is not None else log.limit(0)
    merge_runs(spark, first, store)
    merge_runs(spark, second, store)
    table = merge_runs(spark, second, store)
    return summarise_runs(table)


def sample_sort_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null observation value with its global rank from 1."""
    obs = read_table(spark, data_dir, "observations").select("obs_id", "value")
    return global_rank(obs, "value", "obs_id").select("obs_id", "value", "rank")


def vector_ingest(spark: SparkSession, lines: DataFrame, out_root: str | None = None,
                  widths: dict[str, int] | None = None) -> DataFrame:
    """Validate vector lines; write 'ok' rows as points and the rest to quarantine.

    Both tables are overwritten, so a rerun replaces rather than duplicates.
    Returns the status of every line.
    """
    parsed = parse_vector_lines(lines, widths).select("line_id", "dataset", "status", "coords")
    if out_root is not None:
        parsed = parsed.cache()
        replace_table(parsed.where(F.col("status") == "ok")
                      .select(F.col("line_id").alias("point_id"), "dataset", "coords"),
                      f"{out_root}/points")
        replace_table(parsed.where(F.col("status") != "ok").join(
            lines.select("line_id", "line"), "line_id").select("line_id", "dataset", "line", "status"),
            f"{out_root}/quarantine")
    return parsed


def vector_ingest_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "vector_lines")
    return vector_ingest(spark, lines, out_root or scratch_path(spark, "vector_ingest"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id (rows sharing a line_id are exact re-deliveries)."""
    return lines.dropDuplicates(["line_id"])


def item_frequency(lines: DataFrame) -> DataFrame:
    """Per item: distinct lines, distinct baskets and the quantity over distinct lines.

    Partial aggregation in every stage keeps a very frequent item from
    landing on one task: the distinct-basket count first shuffles on
    (item, tid) and only then on item, one row per task.
    """
    per_basket = (distinct_lines(lines.select("line_id", "tid", "item", "qty"))
                  .where(F.col("item").isNotNull())
                  .groupBy("item", "tid")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q")))
    return per_basket.groupBy("item").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_baskets"),
        F.sum("q").cast("long").alias("qty_sum"))


def category_count_job(spark: SparkSession, data_dir: str, table: str = "observations", column: str = "series") -> DataFrame:
    """Rows per value of a column; null is a value of its own.  Counts are summed before they are shuffled."""
    rows = read_table(spark, data_dir, table).select(F.col(column).cast("string").alias("category"))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


CATEGORY_COUNT_SQL = "SELECT series::VARCHAR AS category, count(*)::BIGINT AS n FROM observations GROUP BY series"


def item_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_frequency(read_table(spark, data_dir, "basket_lines"))


def load_basket_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Merge purchase lines into ``target`` once per line_id; quarantine null items.

    Loading the same lines again, or after a stop, adds nothing.
    """
    clean = distinct_lines(lines)
    merge_by_key(spark, f"{target}/quarantine", clean.where(F.col("item").isNull()), ["line_id"])
    return merge_by_key(spark, f"{target}/lines", clean.where(F.col("item").isNotNull()), ["line_id"])


def basket_lines_load_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines")
    target = target or scratch_path(spark, "basket_lines")
    load_basket_lines(spark, lines, target)
    out = load_basket_lines(spark, lines, target)
    return out.select("line_id", "tid", "store_id", "ts", "item", "qty")


# DuckDB statements of the same results, used as test oracles.
RUN_LOG_SLICES_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_log
              WHERE COLUMNS(*) IS NOT NULL)
SELECT 'centers' AS series, run_id, file_n, centers::BIGINT AS x, final_s FROM runs
 WHERE file_n = 500000 AND num_blocks = 25
UNION ALL
SELECT 'blocks', run_id, file_n, num_blocks::BIGINT, final_s FROM runs WHERE file_n = 500000 AND centers = 10
UNION ALL
SELECT 'product', run_id, file_n, centers::BIGINT * num_blocks, final_s FROM runs
"""

RUN_LOG_MERGE_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_log)
SELECT file_n, total_executors, executors, centers, num_blocks, count(DISTINCT run_id)::BIGINT AS n_runs,
       avg(distance) AS mean_distance, avg(coreset_s) AS mean_coreset_s, avg(final_s) AS mean_final_s
FROM runs
WHERE file_n IS NOT NULL AND total_executors IS NOT NULL AND executors IS NOT NULL
  AND centers IS NOT NULL AND num_blocks IS NOT NULL
GROUP BY ALL
"""

SAMPLE_SORT_RANKS_SQL = """
SELECT obs_id, value + 0.0 AS value, row_number() OVER (ORDER BY value + 0.0, obs_id)::BIGINT AS rank
FROM observations WHERE value IS NOT NULL
"""

VECTOR_INGEST_SQL = r"""
WITH t AS (
  SELECT line_id, dataset, regexp_replace(coalesce(line, ''), '^ +| +$', '', 'g') AS s,
         CASE dataset WHEN 'plane' THEN 2 WHEN 'emb16' THEN 16 END AS w
  FROM vector_lines),
p AS (SELECT *, regexp_split_to_array(s, ' +') AS pieces FROM t),
c AS (SELECT *, CASE WHEN s = '' THEN 'empty'
                     WHEN NOT list_bool_and(list_transform(pieces, lambda x:
                          regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
                          THEN 'bad_number'
                     WHEN len(pieces) <> w THEN 'wrong_width' ELSE 'ok' END AS status FROM p)
SELECT line_id, dataset, status,
       CASE WHEN status = 'ok' THEN list_transform(pieces, lambda x: x::DOUBLE) END AS coords
FROM c
"""

ITEM_FREQUENCY_SQL = """
WITH l AS (SELECT DISTINCT * FROM basket_lines)
SELECT item, count(*)::BIGINT AS n_lines, count(DISTINCT tid)::BIGINT AS n_baskets, sum(qty)::BIGINT AS qty_sum
FROM l WHERE item IS NOT NULL GROUP BY item
"""

BASKET_LINES_LOAD_SQL = """
SELECT DISTINCT line_id, tid, store_id, ts, item, qty FROM basket_lines WHERE item IS NOT NULL
"""
