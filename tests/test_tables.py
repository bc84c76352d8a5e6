import pytest
from massmine.plans import table_jobs as jobs
from tests.compare import duck, rows_of, same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_table_jobs_match_sql(spark, sf001, odd_dir, which):
    d = sf001 if which == "sf" else odd_dir
    for job, sql in [(jobs.run_log_slices_job, jobs.RUN_LOG_SLICES_SQL),
                     (jobs.run_log_merge_job, jobs.RUN_LOG_MERGE_SQL),
                     (jobs.sample_sort_ranks_job, jobs.SAMPLE_SORT_RANKS_SQL),
                     (jobs.vector_ingest_job, jobs.VECTOR_INGEST_SQL),
                     (jobs.item_frequency_job, jobs.ITEM_FREQUENCY_SQL),
                     (jobs.basket_lines_load_job, jobs.BASKET_LINES_LOAD_SQL)]:
        same_rows(rows_of(job(spark, d)), duck(d, sql))


def test_run_merge_is_idempotent(spark, sf001, tmp_path):
    from massmine.sources.readers import read_run_log
    log = read_run_log(spark, f"{sf001}/run_log.parquet")
    store = str(tmp_path / "runs")
    a = jobs.merge_runs(spark, log, store).count()
    b = jobs.merge_runs(spark, log, store).count()
    assert a == b == log.select("run_id").distinct().count()


def test_run_log_from_csv(spark, tmp_path):
    from massmine.sources.readers import read_run_log
    path = tmp_path / "log.csv"
    path.write_text("run_id,file_n,total_executors,executors,distance,coreset_s,final_s,centers,num_blocks,"
                    "logged_at\n1,500000,16,4,7.7,24.0,3.1,10,25,2026-01-01 00:00:00\n"
                    "2,500000,16,4,,24.0,3.1,10,25,2026-01-01 00:00:00\n")
    out = rows_of(jobs.run_log_slices(read_run_log(spark, str(path))))
    assert sorted(out) == [("blocks", 1, 500000, 25, 3.1), ("centers", 1, 500000, 10, 3.1),
                           ("product", 1, 500000, 250, 3.1)]
