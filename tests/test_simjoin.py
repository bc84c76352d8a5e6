import random
from massmine.plans import basket_jobs, point_jobs, text_jobs
from tests.compare import duck, rows_of, same_rows


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b):
            cur.append(prev[j] + 1 if x == y else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_joins_match_sql(spark, sf001):
    same_rows(rows_of(point_jobs.hamming_join_job(spark, sf001)), duck(sf001, point_jobs.HAMMING_JOIN_SQL))
    same_rows(rows_of(basket_jobs.basket_jaccard_join_job(spark, sf001)),
              duck(sf001, basket_jobs.BASKET_JACCARD_JOIN_SQL))
    same_rows(rows_of(text_jobs.corpus_near_duplicates_job(spark, sf001)),
              duck(sf001, text_jobs.CORPUS_NEAR_DUPLICATES_SQL))
