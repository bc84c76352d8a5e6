"""Repeated passages by winnowing over the hashes of lines and sentences; DataFrame functions only.

A text is cut into pieces at line ends and sentence ends.  From every piece on, the
shortest stretch of half the minimum length is hashed.  A window is the shortest
stretch of the full length; the least of the hashes that start in its first half is
its fingerprint.  A fingerprint depends on nothing outside its window, so copies of a
long enough passage share one in every window.  Where a fingerprint has several places,
the match is extended both ways to the windows around it, and a window repeats
where an earlier place has all of it.  A longer passage is the union of its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from massmine.session import cut_lineage

#: Runs shorter than this are left alone: short sentences and headings recur in unrelated texts.
MIN_CHARS = 160


def _pieces(text: str = "text") -> Column:
    """The text in pieces that together are the text; each ends after line ends or after a sentence and its space."""
    return F.split(text, r"(?<=\n)(?=[^\r\n])|(?<=[.!?] )", -1)


def _part(array: str, first: Column, last: Column) -> Column:
    """Elements ``first`` to ``last``.  Unlike ``slice``, it doesn't read the whole array, which would cost long texts a square."""
    return F.transform(F.sequence(first, last), lambda at: F.get(array, at))


def _windows(docs: DataFrame, min_chars: int) -> DataFrame:
    """Per text, arrays over its pieces: ``h`` hash, ``end`` last piece of the window, ``mark`` its fingerprint and place."""
    half = max(min_chars // 2, 1)
    # after a final space comes an empty piece, which is no text
    trimmed = docs.select("doc_id", F.xxhash64("text").alias("version"), F.transform(
        F.filter(_pieces(), lambda x: x != ""), lambda x: F.btrim(x, F.lit(" \t\r\n"))).alias("p"))
    rows = trimmed.select("doc_id", "version", F.transform("p", lambda x: F.xxhash64(x)).alias("h"),
                          F.transform("p", lambda x: F.least(F.length(x) + 1, F.lit(min_chars))).alias("s1"))
    # s2, s4, ... have the characters of so many pieces from each on; every piece has one at least
    steps = [1]
    while 2 * steps[-1] < min_chars:
        k = steps[-1]
        rows = rows.withColumn(f"s{2 * k}", F.transform(f"s{k}", lambda x, i: x + F.coalesce(F.get(f"s{k}", i + k), F.lit(0))))
        steps.append(2 * k)
    for name, chars in (("middle", half), ("end", min_chars)):
        # from each piece go on, in ever smaller steps, while characters are missing
        rows = rows.withColumn(name, F.transform("s1", lambda x, i: F.struct(i.alias("at"), F.lit(chars).alias("missing"))))
        for k in reversed([k for k in steps if k < chars]):
            size = lambda x: F.get(f"s{k}", x["at"])
            rows = rows.withColumn(name, F.transform(name, lambda x: F.when(size(x) < x["missing"], F.struct(
                (x["at"] + k).alias("at"), (x["missing"] - size(x)).alias("missing"))).otherwise(x)))
        rows = rows.withColumn(name, F.transform(name, lambda x: F.when(x["at"] < F.size("h"), x["at"])))
    rows = rows.withColumn("half", F.transform("middle", lambda to, i: F.struct(
        F.xxhash64(_part("h", i, to)).alias("hash"), i.alias("at"))))
    mark = F.transform("end", lambda to, i: F.when(
        to.isNotNull(), F.array_min(_part("half", i, F.get("middle", i)))))
    return rows.select("doc_id", "version", "h", "end", mark.alias("mark"))


def _extended(end: Column, i: Column) -> Column:
    """The window from piece ``i`` on, and its extensions that end before the next piece's window."""
    until = F.greatest(end, F.coalesce(F.get("end", i + 1), F.size("h")) - 1)
    return F.transform(F.sequence(end, until), lambda last: F.struct(
        last.alias("last"), F.xxhash64(_part("h", i, last)).alias("hash")))


def _join_places(places: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Joins many places with one row per key, which has their number ``n``.

    Keys with more than one in 2,000 of all places, fewer than 2,000 by that, are broadcast: no task gets all their places.
    """
    total = keys.agg(F.sum("n").alias("total"))
    sized = keys.join(F.broadcast(total)).withColumn("hot", F.col("n") * 2000 > F.col("total")).drop("total", "n")
    hot = F.broadcast(sized.where("hot").drop("hot"))
    return (places.join(hot, key)
            .unionByName(places.join(hot, key, "left_anti").join(sized.where("not hot").drop("hot"), key)))


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, version, runs): the runs of pieces, as (first, last) numbers, that repeat an earlier text.

    ``version`` is the hash of the text, which tells rows with one id apart.
    """
    texts = cut_lineage(_windows(docs, min_chars))
    # neighbouring windows mostly choose the same place, which counts once
    chosen = F.filter("mark", lambda m, i: m.isNotNull() & ~m["at"].eqNullSafe(F.get("mark", i - 1)["at"]))
    shared = cut_lineage(texts.select(F.explode(F.transform(chosen, lambda m: m["hash"])).alias("mark"))
                         .groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    windows = F.filter(F.transform("end", lambda to, i: F.when(to.isNotNull(), F.struct(
        F.get("mark", i)["hash"].alias("mark"), i.alias("first"), _extended(to, i).alias("to")))), lambda x: x.isNotNull())
    places = texts.select("doc_id", "version", F.explode(windows).alias("w")).select("doc_id", "version", "w.*")
    # few windows have a shared fingerprint; writing them out saves finding them twice
    met = cut_lineage(_join_places(places, shared, "mark").select("doc_id", "version", "first", F.explode("to").alias("to"))
                      .select("doc_id", "version", "first", "to.*"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "first")
    source = met.groupBy("hash").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = _join_places(met, cut_lineage(source), "hash").where(place != F.col("source"))

    in_text = Window.partitionBy("doc_id", "version").orderBy("first", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (again.select("doc_id", "version", "first", "last")
            .withColumn("new", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "version", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")))


def remove_repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Deletes every run of at least ``min_chars`` characters that an earlier text, or an earlier place of the text, has.

    White space around a line or sentence counts as one character.  Texts are ordered by ``doc_id``, a null
    id last; the first keeps the run.  Returns (doc, text, n_runs) for
    every row, with the input row in ``doc`` and the number of deleted runs.  A text that is repeated as a
    whole becomes empty, a null text stays null.  Rows that repeat both id and text count as one.
    """
    runs = repeated_runs(docs.select("doc_id", "text"), min_chars).select(F.col("doc_id").alias("run_id"), F.col("version").alias("run_version"), "runs")
    docs = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("version"))
    both = docs.join(runs, F.col("doc.doc_id").eqNullSafe(F.col("run_id")) & (F.col("version") == F.col("run_version")), "left")
    # cut once, into a column of its own: inside the functions below the text would be cut for every run
    both = both.withColumn("pieces", F.when(F.col("runs").isNotNull(), _pieces("doc.text")))
    pieces = F.col("pieces")
    # what is kept lies between the end of one run and the start of the next
    start = lambda i: F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))
    end = lambda i: F.coalesce(F.get("runs", i)["first"], F.size(pieces))
    kept = F.transform(F.sequence(F.lit(0), F.size("runs")),
                       lambda i: F.array_join(F.slice(pieces, start(i) + 1, end(i) - start(i)), ""))
    text = F.when(F.size("runs") > 0, F.array_join(kept, "")).otherwise(F.col("doc.text"))
    return both.select("doc", text.alias("text"), F.coalesce(F.size("runs"), F.lit(0)).alias("n_runs"))
