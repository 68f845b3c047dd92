"""Jobs over a forum comment dump: loading, per-forum statistics, relative scores,
latest snapshots, per-author activity, thread depths and forum overlaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import words
from quarry.functions.timeconv import epoch_text_to_ntz
from quarry.operators.cooccurrence import shared_member_counts
from quarry.operators.forest import forest_depths
from quarry.operators.latest import latest_per_key
from quarry.operators.materialize import materialize, publish
from quarry.operators.running import mean_of_non_null, rows_to_threshold
from quarry.operators.topk import first_per_group, top_n_per_group
from quarry.session import new_work_path
from quarry.sources.buckets import BucketedTable
from quarry.sources.readers import read_comments, table_path
from quarry.sources import records, sinks
from quarry.sources.schemas import COMMENT_SCHEMA

TABLE = "forum_comments"
DELETED_AUTHOR = "[deleted]"

#: Forum means, about, that are sent to every executor at a time.
BROADCAST_FORUMS = 1_000_000


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment table of ``data_dir``, read with the declared 21-field schema."""
    return read_comments(spark, table_path(data_dir, TABLE))


def _non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def is_valid(df: DataFrame) -> Column:
    """A record is valid when subreddit, score and author are all present."""
    return F.col("subreddit").isNotNull() & F.col("score").isNotNull() & F.col("author").isNotNull()


def latest_snapshot(comments: DataFrame) -> DataFrame:
    """Per comment id, the row retrieved last (rows tied there are identical)."""
    return latest_per_key(comments, ["id"], ["retrieved_on"])


# --- loading -------------------------------------------------------------------------

def split_valid(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, broken records); every input row lands in exactly one."""
    valid = is_valid(comments)
    return comments.filter(valid), comments.filter(~valid)


def store_comments(comments: DataFrame, table: str, quarantine: str,
                   mode: str = "overwrite") -> int:
    """Write valid records as a Parquet table and broken ones to the quarantine folder;
    returns the number of quarantined records (read from the written files' metadata).

    The input is scanned once per output rather than cached: the broken records are
    few, and a second scan of a columnar file costs less than spilling the whole dump.
    """
    valid, broken = split_valid(comments)
    valid.write.mode(mode).parquet(table)
    broken.write.mode(mode).parquet(quarantine)
    return comments.sparkSession.read.parquet(quarantine).count()


def run_comment_load(spark: SparkSession, data_dir: str, table: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Load the dump into a table of valid comments; returns the stored table."""
    table = table or new_work_path(spark, "comments")
    quarantine = quarantine or new_work_path(spark, "comments-quarantine")
    store_comments(load(spark, data_dir), table, quarantine)
    return read_comments(spark, table)


def load_json_dump(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load plain or gzip dump files, a JSON object per line, into a typed comment table;
    returns its comments. Lines that hold no object are set aside in the same table, see
    :func:`quarry.sources.records.read_malformed`."""
    return records.load_json_lines(spark, folder, table or new_work_path(spark, "comments"), COMMENT_SCHEMA)


# --- per-forum means -----------------------------------------------------------------

def average_score(comments: DataFrame) -> DataFrame:
    """Mean score per forum over every row with a forum and a score, repeats included.
    Partial sums and counts are combined in each task before the shuffle."""
    return (_non_null(comments, "subreddit", "score")
            .groupBy("subreddit").agg(F.avg("score").alias("avg_score"))
            .orderBy("subreddit"))


def run_average_score(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Also written as CSV without a header line."""
    return publish(average_score(load(spark, data_dir)), "average-score", out, sinks.write_csv, order=("subreddit",))


AVERAGE_SCORE_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS avg_score
FROM forum_comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL
GROUP BY subreddit
"""


def comment_split(comments: DataFrame, letter: str = "e") -> DataFrame:
    """Valid comments of forums whose name contains ``letter`` (any case), labelled
    'positive' when the score is above zero and 'negative' otherwise."""
    kept = (comments.filter(is_valid(comments))
            .filter(F.lower(F.col("subreddit")).contains(letter.lower())))
    polarity = F.when(F.col("score") > 0, F.lit("positive")).otherwise(F.lit("negative"))
    return kept.select("subreddit", "score", "author", polarity.alias("polarity"))


def run_comment_split(spark: SparkSession, data_dir: str, out: str | None = None,
                      letter: str = "e") -> DataFrame:
    """Both outputs come from one scan and one write, as folders ``polarity=positive``
    and ``polarity=negative`` of JSON lines."""
    out = out or new_work_path(spark, "comment-split")
    result = comment_split(load(spark, data_dir), letter)
    sinks.write_json(result, out, partition_by=["polarity"])
    return spark.read.schema(result.schema).json(out)


COMMENT_SPLIT_SQL = """
SELECT subreddit, score, author,
       CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM forum_comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL AND author IS NOT NULL
  AND contains(lower(subreddit), 'e')
"""


def _positive_means(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("subreddit").agg(F.avg("score").alias("mean"))
                .filter(F.col("mean") > 0))


def relative_score(comments: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Each valid comment's score divided by its forum's mean score, highest first;
    forums whose mean is zero or negative are left out.

    The means are joined by a shuffle join; a forum holding a large share of the
    comments is a skewed key, which adaptive execution splits across tasks.
    """
    rows = comments.filter(is_valid(comments)).select("subreddit", "score", "author")
    means = means if means is not None else _positive_means(rows)
    return (rows.join(means, "subreddit")
                .select((F.col("score") / F.col("mean")).alias("relative_score"), "author")
                .orderBy(F.col("relative_score").desc()))


def relative_score_broadcast(comments: DataFrame, slice_forums: int = BROADCAST_FORUMS) -> DataFrame:
    """Same result as :func:`relative_score`, with the forum means sent to every executor so
    that the comments are not shuffled for the join.

    The means are cut into slices of about ``slice_forums``, which bounds each broadcast;
    every slice is joined on its own and the results are put together.
    """
    rows = comments.filter(is_valid(comments)).select("subreddit", "score", "author")
    means = materialize(_positive_means(rows), "forum-means")
    slices = max(1, -(-means.count() // slice_forums))
    part = F.pmod(F.xxhash64("subreddit"), F.lit(slices))
    joined = [rows.join(F.broadcast(means.filter(part == i)), "subreddit") for i in range(slices)]
    return (reduce(DataFrame.unionByName, joined)
            .select((F.col("score") / F.col("mean")).alias("relative_score"), "author")
            .orderBy(F.col("relative_score").desc()))


def _written_scores(result: DataFrame, out: str | None) -> DataFrame:
    spark = result.sparkSession
    out = out or new_work_path(spark, "relative-score")
    sinks.write_json_arrays(result, out)
    fields = spark.read.option("lineSep", "\n").text(out).select(F.from_json("value", "array<string>").alias("f"))
    return fields.select(F.get("f", 0).cast("double").alias("relative_score"), F.get("f", 1).alias("author"))


def run_relative_score(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Written as JSON arrays, one per line, and read back."""
    return _written_scores(relative_score(load(spark, data_dir)), out)


def run_relative_score_broadcast(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _written_scores(relative_score_broadcast(load(spark, data_dir)), out)


RELATIVE_SCORE_SQL = """
WITH rows AS (
  SELECT subreddit, score, author FROM forum_comments
  WHERE subreddit IS NOT NULL AND score IS NOT NULL AND author IS NOT NULL),
means AS (SELECT subreddit, avg(score) AS mean FROM rows GROUP BY subreddit HAVING avg(score) > 0)
SELECT (rows.score / means.mean)::DOUBLE AS relative_score, rows.author
FROM rows JOIN means USING (subreddit)
"""


# --- latest snapshots ----------------------------------------------------------------

def keyed_upsert(comments: DataFrame) -> DataFrame:
    """The latest snapshot of every comment id, all 21 columns unchanged."""
    return latest_snapshot(comments)


def run_keyed_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the result to a new table (never over the input) and reads it back."""
    source = table_path(data_dir, TABLE)
    out = out or new_work_path(spark, "comments-latest")
    sinks.write_new_table(keyed_upsert(load(spark, data_dir)), out, [source], keys=["id"])
    return read_comments(spark, out)


KEYED_UPSERT_SQL = """
SELECT * FROM forum_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""


def subreddit_daily_activity(comments: DataFrame) -> DataFrame:
    """Per forum and UTC day: comments (each id once), distinct authors and scores."""
    latest = latest_snapshot(_non_null(comments, "subreddit", "score"))
    day = F.to_date(epoch_text_to_ntz(F.col("created_utc")))
    return (latest.groupBy("subreddit", day.alias("day"))
                  .agg(F.count(F.lit(1)).alias("n_comments"),
                       F.count_distinct("author").alias("n_authors"),
                       F.sum("score").alias("total_score"))
                  .withColumn("avg_score", F.col("total_score") / F.col("n_comments")))


def run_subreddit_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return subreddit_daily_activity(load(spark, data_dir))


_LATEST_SQL = """
latest AS (
  SELECT * FROM forum_comments WHERE {cond}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)
"""

SUBREDDIT_DAILY_ACTIVITY_SQL = "WITH " + _LATEST_SQL.format(
    cond="subreddit IS NOT NULL AND score IS NOT NULL") + """
SELECT subreddit, CAST(make_timestamp(CAST(created_utc AS BIGINT) * 1000000) AS DATE) AS day,
       count(*) AS n_comments, count(DISTINCT author) AS n_authors,
       sum(score)::BIGINT AS total_score, (sum(score) / count(*))::DOUBLE AS avg_score
FROM latest GROUP BY 1, 2
"""


def author_activity(comments: DataFrame) -> DataFrame:
    """Per author: comments, forums, total score and first and last comment times."""
    latest = latest_snapshot(_non_null(comments, "author", "subreddit", "score"))
    created = F.col("created_utc").try_cast("bigint")
    return (latest.groupBy("author")
                  .agg(F.count(F.lit(1)).alias("n_comments"),
                       F.count_distinct("subreddit").alias("n_subreddits"),
                       F.sum("score").alias("total_score"),
                       F.min(created).alias("__first"), F.max(created).alias("__last"))
                  .select("author", "n_comments", "n_subreddits", "total_score",
                          epoch_text_to_ntz(F.col("__first")).alias("first_seen"),
                          epoch_text_to_ntz(F.col("__last")).alias("last_seen")))


def run_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_activity(load(spark, data_dir))


AUTHOR_ACTIVITY_SQL = "WITH " + _LATEST_SQL.format(
    cond="author IS NOT NULL AND subreddit IS NOT NULL AND score IS NOT NULL") + """
SELECT author, count(DISTINCT id) AS n_comments, count(DISTINCT subreddit) AS n_subreddits,
       sum(score)::BIGINT AS total_score,
       make_timestamp(min(CAST(created_utc AS BIGINT)) * 1000000) AS first_seen,
       make_timestamp(max(CAST(created_utc AS BIGINT)) * 1000000) AS last_seen
FROM latest GROUP BY author
"""


def top_comment_per_subreddit(comments: DataFrame) -> DataFrame:
    """Per forum, the comment with the highest score; the smallest id breaks ties."""
    latest = latest_snapshot(_non_null(comments, "subreddit", "score", "author"))
    best = first_per_group(latest, ["subreddit"], [F.col("score").desc(), F.col("id").asc()])
    return best.select("subreddit", "id", "author", "score")


def run_top_comment_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_comment_per_subreddit(load(spark, data_dir))


TOP_COMMENT_PER_SUBREDDIT_SQL = "WITH " + _LATEST_SQL.format(
    cond="subreddit IS NOT NULL AND score IS NOT NULL AND author IS NOT NULL") + """
SELECT subreddit, id, author, score FROM latest
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) = 1
"""


def comment_rows_to_threshold(comments: DataFrame, threshold: int = 100,
                              bucket_seconds: int = 3600) -> DataFrame:
    """Per author, how many comments (in creation order, then id) it takes for the
    running score to first reach ``threshold``; null if it never does. Rows of one
    author are split into ``bucket_seconds`` time ranges so a prolific author is
    spread over many tasks."""
    latest = latest_snapshot(_non_null(comments, "author", "score"))
    rows = latest.select("author", "id", "score",
                         F.col("created_utc").try_cast("bigint").alias("created"))
    bucket = F.floor(F.col("created") / F.lit(bucket_seconds))
    return rows_to_threshold(rows, "author", ["created", "id"], "score", threshold, bucket)


def run_rows_to_threshold(spark: SparkSession, data_dir: str, threshold: int = 100,
                          out: str | None = None) -> DataFrame:
    """The per-author rows are written to ``out/authors`` and the mean of the non-null
    counts, reported alongside, to ``out/mean``."""
    out = out or new_work_path(spark, "rows-to-threshold")
    result = materialize(comment_rows_to_threshold(load(spark, data_dir), threshold), "rows-to-threshold", path=f"{out}/authors")
    rows_to_threshold_mean(result).write.mode("overwrite").json(f"{out}/mean")
    return result


def rows_to_threshold_mean(result: DataFrame) -> DataFrame:
    """The mean of the non-null ``n_rows``, reported alongside the per-author rows."""
    return mean_of_non_null(result, "n_rows")


ROWS_TO_THRESHOLD_SQL = "WITH " + _LATEST_SQL.format(
    cond="author IS NOT NULL AND score IS NOT NULL") + """,
running AS (
  SELECT author,
         row_number() OVER w AS pos,
         sum(score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM latest
  WINDOW w AS (PARTITION BY author ORDER BY CAST(created_utc AS BIGINT), id))
SELECT author, min(CASE WHEN run >= 100 THEN pos END)::BIGINT AS n_rows
FROM running GROUP BY author
"""


def subreddit_author_overlap(comments: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of forums (a < b) sharing at least ``min_shared`` distinct authors,
    '[deleted]' excluded."""
    members = (_non_null(comments, "subreddit", "author")
               .filter(F.col("author") != DELETED_AUTHOR))
    pairs = shared_member_counts(members, "subreddit", "author", min_shared)
    return pairs.select(F.col("group_a").alias("subreddit_a"), F.col("group_b").alias("subreddit_b"),
                        F.col("shared").alias("shared_authors"))


def run_subreddit_author_overlap(spark: SparkSession, data_dir: str, min_shared: int = 5) -> DataFrame:
    return subreddit_author_overlap(load(spark, data_dir), min_shared)


SUBREDDIT_AUTHOR_OVERLAP_SQL = """
WITH m AS (
  SELECT DISTINCT subreddit, author FROM forum_comments
  WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]')
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared_authors
FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def comment_sample(comments: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``, by a hash of ``seed`` and the
    row's place in its file. ``comments`` must come straight from a file scan; the same
    files, fraction and seed then give the same rows, however the scan is split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return (comments.filter(F.shiftrightunsigned(place, 11) < F.lit(int(fraction * (1 << 53))))
                    .select("id", "subreddit", "author", "score", "retrieved_on", "body"))


def run_comment_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                       seed: int = 17) -> DataFrame:
    return comment_sample(load(spark, data_dir), fraction, seed)


def approx_distinct_authors(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per forum (HyperLogLog++, relative standard error
    ``rsd``); each task merges its own sketches before the shuffle."""
    return (_non_null(comments, "subreddit", "author")
            .groupBy("subreddit")
            .agg(F.approx_count_distinct("author", rsd).alias("n_authors")))


def run_approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_authors(load(spark, data_dir))


def score_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per forum: comment count and approximate median and 90th percentile of score
    (Greenwald-Khanna summaries; rank error at most n/``accuracy``)."""
    latest = latest_snapshot(_non_null(comments, "subreddit", "score"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (latest.groupBy("subreddit")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
                  .select("subreddit", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def run_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quantiles(load(spark, data_dir))


def comment_score_histogram(comments: DataFrame, bounds: tuple[int, ...] = (-10, 0, 1, 2, 5, 10, 100, 1000)) -> DataFrame:
    """Per forum, how many comments (latest snapshot per id) fall into each score band.

    The ascending ``bounds`` cut all scores into bands, each from ``low`` (included, null
    for the first band) to ``high`` (excluded, null for the last). Empty bands appear with
    0. A forum costs one row per task in the shuffle, whatever its size.
    """
    latest = latest_snapshot(_non_null(comments, "subreddit", "score"))
    edges = [None, *bounds, None]
    bands = []
    for band, (low, high) in enumerate(zip(edges, edges[1:])):
        inside = F.lit(True) if low is None else F.col("score") >= low
        inside = inside if high is None else inside & (F.col("score") < high)
        bands.append(F.struct(F.lit(band).alias("band"), F.lit(low).cast("bigint").alias("low"),
                              F.lit(high).cast("bigint").alias("high"), F.count_if(inside).alias("n_comments")))
    return (latest.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"), F.array(*bands).alias("bands"))
                  .select("subreddit", "n", F.inline("bands"))
                  .select("subreddit", "band", "low", "high", "n_comments", (F.col("n_comments") / F.col("n")).alias("share")))


def run_comment_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_score_histogram(load(spark, data_dir))


COMMENT_SCORE_HISTOGRAM_SQL = """
WITH latest AS (
  SELECT subreddit, score FROM forum_comments WHERE subreddit IS NOT NULL AND score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
bands(band, low, high) AS (
  VALUES (0, NULL, -10), (1, -10, 0), (2, 0, 1), (3, 1, 2), (4, 2, 5), (5, 5, 10), (6, 10, 100),
         (7, 100, 1000), (8, 1000, NULL)),
counts AS (
  SELECT subreddit, band, low, high, count(*) AS n,
         count(*) FILTER (WHERE (low IS NULL OR score >= low) AND (high IS NULL OR score < high)) AS n_comments
  FROM latest CROSS JOIN bands GROUP BY ALL)
SELECT subreddit, band::INTEGER AS band, low::BIGINT AS low, high::BIGINT AS high, n_comments,
       n_comments / n AS share
FROM counts
"""


def comment_thread_depth(comments: DataFrame) -> DataFrame:
    """Depth of every comment (latest snapshot per id) in its thread: 1 under the thread
    itself, the parent's depth + 1 under a comment, null below a missing comment."""
    latest = latest_snapshot(comments).select("id", "link_id", "parent_id")
    parent = (F.when(F.col("parent_id").startswith("t3_"), F.lit(None).cast("string"))
               .when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1 << 20))
               .otherwise(F.lit("\u0000unknown")))
    nodes = latest.select("id", "link_id", parent.alias("parent"))
    depths = forest_depths(nodes.select("id", "parent"), "id", "parent")
    return nodes.select("id", "link_id").join(depths, "id")


def run_comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_thread_depth(load(spark, data_dir))


COMMENT_THREAD_DEPTH_SQL = """
WITH RECURSIVE latest AS (
  SELECT id, link_id, parent_id FROM forum_comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
d(id, depth) AS (
  SELECT id, 1 FROM latest WHERE parent_id LIKE 't3\\_%' ESCAPE '\\'
  UNION ALL
  SELECT c.id, d.depth + 1 FROM latest c JOIN d ON c.parent_id = 't1_' || d.id)
SELECT latest.id, latest.link_id, d.depth::INTEGER AS depth
FROM latest LEFT JOIN d USING (id)
"""


COMMENT_LOAD_SQL = """
SELECT * FROM forum_comments
WHERE subreddit IS NOT NULL AND score IS NOT NULL AND author IS NOT NULL
"""


# --- words of a forum ------------------------------------------------------------------

#: Bodies that stand for a comment that is gone.
REMOVED_BODIES = ["[deleted]", "[removed]"]


def subreddit_keywords(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that set each forum's comments apart: ``subreddit``, ``rank``, ``word``,
    ``occurrences`` and ``score`` = occurrences * ln(forums with words / forums with this word).

    Each comment counts once, by its latest snapshot; words are those of a word count. Words
    found in every forum score 0 and are left out. Ties go by the word's bytes.
    """
    said = latest_snapshot(_non_null(comments, "subreddit", "body").select("id", "retrieved_on", "subreddit", "body"))
    said = said.filter(~F.col("body").isin(REMOVED_BODIES))
    counts = materialize(said.select("subreddit", F.explode(words(F.col("body"))).alias("word"))
                         .groupBy("subreddit", "word").agg(F.count("*").alias("occurrences")), "forum-words")
    forums = counts.select("subreddit").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("forums")).filter(F.col("forums") < forums)
    score = F.round(F.col("occurrences") * F.log(F.lit(forums) / F.col("forums")), 6)
    scored = counts.join(spread, "word").withColumn("score", score).filter("score != 0")
    best = top_n_per_group(scored, ["subreddit"], [F.desc("score"), F.asc("word")], k)
    return best.select("subreddit", "rank", "word", "occurrences", "score")


def run_subreddit_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return subreddit_keywords(load(spark, data_dir), k)


def stored_comments(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    """The stored comment table at ``path``: the latest snapshot of every comment id."""
    return BucketedTable(spark, path, COMMENT_SCHEMA, ["id"], buckets)


def merge_dump(table: BucketedTable, dump: DataFrame) -> DataFrame:
    """Merge a newly arrived dump into the stored comments and report what it changed.

    Ids that are new are added, and a stored row gives way to one retrieved later. Broken
    records are merged too. Only buckets with such a change are rewritten, so a dump that
    was merged before leaves every file as it is.

    One row per forum of the merged table, null excepted: comments ``added``, ``updated`` and
    ``unchanged``, and ``score_change``, by how much the scores of updated comments rose
    (0 where the old or new score is missing).
    """
    stored = table.read().select("id", F.col("retrieved_on").alias("old_retrieved_on"),
                                 F.col("score").alias("old_score"))
    is_new = F.col("old_retrieved_on").isNull()
    changes = materialize(latest_snapshot(dump).join(stored, "id", "left")
                          .filter(is_new | (F.col("retrieved_on") > F.col("old_retrieved_on"))), "comment-changes")
    table.put(changes)
    changed = (changes.groupBy("subreddit")
               .agg(F.count_if(is_new).alias("added"), F.count_if(~is_new).alias("updated"),
                    F.sum(F.col("score") - F.col("old_score")).alias("score_change")))
    comments = _non_null(table.read(), "subreddit").groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"))
    counted = comments.join(changed, "subreddit", "left").na.fill(0, ["added", "updated", "score_change"])
    return counted.select("subreddit", "added", "updated",
                          (F.col("comments") - F.col("added") - F.col("updated")).alias("unchanged"), "score_change")


def author_replies(comments: DataFrame) -> DataFrame:
    """Who answers whom: per ordered pair of authors, how many comments of ``author`` answer one
    of ``replied_to``, and in how many threads.

    Each comment counts once, by its latest snapshot. Comments on the thread itself, answers
    to comments that the data lack and those from or to a deleted author are left out.
    """
    known = F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)
    latest = latest_snapshot(comments.select("id", "retrieved_on", "author", "parent_id", "link_id")).filter(known)
    replies = (latest.filter(F.col("parent_id").startswith("t1_"))
                     .select("author", "link_id", F.expr("substring(parent_id, 4)").alias("parent")))
    parents = latest.select(F.col("id").alias("parent"), F.col("author").alias("replied_to"))
    # Threads are summed up first, so that a busy pair's replies never meet in one task.
    per_thread = (replies.join(parents, "parent").groupBy("author", "replied_to", "link_id")
                         .agg(F.count(F.lit(1)).alias("replies")))
    return (per_thread.groupBy("author", "replied_to")
                      .agg(F.sum("replies").alias("replies"), F.count("link_id").alias("threads")))


def run_author_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_replies(load(spark, data_dir))


AUTHOR_REPLIES_SQL = "WITH " + _LATEST_SQL.format(cond="true") + """
SELECT r.author, p.author AS replied_to, count(*) AS replies, count(DISTINCT r.link_id) AS threads
FROM latest r JOIN latest p ON r.parent_id = 't1_' || p.id
WHERE r.author <> '[deleted]' AND p.author <> '[deleted]' GROUP BY 1, 2
"""
