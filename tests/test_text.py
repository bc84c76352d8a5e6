from pyspark.sql import Row

from massmine.operators import text as ops
from massmine.plans import text_jobs as jobs
from tests.compare import duck, rows_of, same_rows


def test_word_count_matches_sql(spark, sf001):
    same_rows(rows_of(jobs.word_count_job(spark, sf001)), duck(sf001, jobs.WORD_COUNT_SQL))


def test_salted_equals_plain(spark, sf001):
    plain = rows_of(jobs.word_count_job(spark, sf001))
    for b in (1, 7, 40):
        same_rows(rows_of(jobs.word_count_salted_job(spark, sf001, buckets=b)), plain)


def test_doc_term_counts_matches_sql(spark, sf001):
    same_rows(rows_of(jobs.doc_term_counts_job(spark, sf001)), duck(sf001, jobs.DOC_TERM_COUNTS_SQL))


def test_space_count_matches_sql(spark, sf001):
    same_rows(rows_of(jobs.word_count_space_job(spark, sf001)), duck(sf001, jobs.WORD_COUNT_SPACE_SQL))


def test_report_matches_sql(spark, sf001):
    same_rows(rows_of(jobs.word_count_report_job(spark, sf001)), duck(sf001, jobs.WORD_COUNT_REPORT_SQL))


def test_letter_counts_matches_sql(spark, odd_dir):
    same_rows(rows_of(jobs.line_letter_counts_job(spark, odd_dir)), duck(odd_dir, jobs.LINE_LETTER_COUNTS_SQL))


def test_numbers_match_sql(spark, odd_dir):
    same_rows(rows_of(jobs.number_square_sum_job(spark, odd_dir)), duck(odd_dir, jobs.NUMBER_SQUARE_SUM_SQL))


def test_small_tokenisers(spark):
    df = spark.createDataFrame([Row(line_id=1, text="a b a"), Row(line_id=2, text="b  c"),
                                Row(line_id=3, text=""), Row(line_id=4, text="c\ta"),
                                Row(line_id=5, text=None), Row(line_id=6, text=" la la,　La \r")])
    wc = dict(rows_of(ops.word_count(df)))
    assert wc == {"a": 3, "b": 2, "c": 2, "la": 1, "la,": 1, "La": 1}
    sp = dict(rows_of(ops.word_count_space(df.where("line_id <= 4"))))
    assert sp == {"a": 2, "b": 2, "": 2, "c": 1, "c\ta": 1}
    top = rows_of(ops.top_k_words(ops.word_count(df.where("line_id <= 4")), 2))
    assert top == [(1, "a", 3), (2, "b", 2)]
    assert rows_of(ops.line_letter_counts(df)) == [(6, 3, 2)]


def test_merge_resumes_without_double_counting(spark, sf001, tmp_path):
    import datetime as dt
    from massmine.plans.incremental import even_cutoffs, merge_word_counts
    lines = jobs.corpus(spark, sf001).select("line_id", "text", "loaded_at")
    root = str(tmp_path / "wc")
    cuts = even_cutoffs(lines, 5)
    merge_word_counts(spark, lines, root, cuts, stop_after=2)
    again = lines.unionByName(lines.limit(50))  # the same lines delivered twice
    final = merge_word_counts(spark, again, root, cuts)
    same_rows(rows_of(final), duck(sf001, jobs.WORD_COUNT_MERGE_SQL))
    assert isinstance(cuts[0], dt.datetime)
