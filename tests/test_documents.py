import math
import random
from collections import Counter

import duckdb
import pytest

from massmine.operators.docsearch import similar_documents
from massmine.plans import document_jobs
from tests.compare import rows_of


def slow_similar(docs, asked, k):
    counts = {i: Counter((t or "").split()) for i, t in docs}
    out = []
    for q in asked:
        found = []
        for i, c in counts.items():
            dot = sum(n * c[w] for w, n in counts[q].items())
            if i != q and dot:
                square = sum(n * n for n in c.values())
                own = sum(n * n for n in counts[q].values())
                found.append((-dot * dot / square, i, math.atan2(math.sqrt(square * own - dot * dot), dot)))
        out += [(q, r, i, a) for r, (_, i, a) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_similar_documents_match_brute_force(spark, k):
    """Frequent words, copies, proportional counts, and queries without partners or words."""
    rng = random.Random(k)
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(200)], k=rng.randrange(1, 30)))) for i in range(400)]
    docs += [(400, docs[0][1]), (401, docs[0][1] + "  " + docs[0][1]), (402, "alone"), (403, None), (404, " "), (405, "w0"), (406, "w0\u3000w0 w0")]
    asked = [0, 5, 17, 402, 403, 404, 405]
    df = spark.createDataFrame(docs, "line_id long, text string")
    got = rows_of(similar_documents(df, spark.createDataFrame([(i,) for i in asked], "id long"), k).orderBy("query_id", "rank"))
    want = slow_similar(docs, asked, k)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(math.isclose(a[3], b[3], abs_tol=1e-12) for a, b in zip(got, want))
    assert {r[3] for r in got if r[:1] + r[2:3] in {(0, 400), (0, 401), (405, 406)}} == {0.0}


def test_similar_documents_default_queries(spark, odd_dir):
    lines = duckdb.sql(f"SELECT line_id, text, file_name FROM '{odd_dir}/corpus_lines.parquet'").fetchall()
    first = {}
    for i, text, name in sorted(lines):
        if (text or "").split():
            first.setdefault(name, i)
    got = rows_of(document_jobs.similar_documents_job(spark, odd_dir).orderBy("query_id", "rank"))
    assert [r[:3] for r in got] == [r[:3] for r in slow_similar([r[:2] for r in lines], sorted(first.values()), 10)]


def test_word_counts_of_a_folder(spark, tmp_path, caplog):
    """All three line ends, words at file ends, empty lines and an empty file."""
    files = {"a.txt": "x y x\ny\r\n\rx\u3000Z", "sub/b.txt": "x\n\nx\n", "c.txt": "", "d.txt": "\u00e9 e\u0301\r"}
    (tmp_path / "sub").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with caplog.at_level("INFO"):
        got = rows_of(document_jobs.text_folder_word_counts_job(spark, str(tmp_path)))
    assert sorted(got) == sorted([("x", 5, 4, 2), ("y", 2, 2, 1), ("Z", 1, 1, 1), ("\u00e9", 1, 1, 1), ("e\u0301", 1, 1, 1)])
    assert "8 documents" in caplog.text
