"""Topic classification of titles and reports over topic labels.

``classify_title_file`` and ``classify_with_model`` run the classifier
operator with an injected scorer (the keyword stand-in, or a user's zero-shot
model) and write the double-pipe CSV. The label reports use the keyword rule
as JVM expressions, so they aggregate without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefold.functions.models import model_scorer_factory
from pagefold.functions.topics import LABELS, UNCATEGORIZED, keyword_matched, keyword_scorer_factory, keyword_topic
from pagefold.operators import dumps as D
from pagefold.operators import topics as TP
from pagefold.operators import views as V
from pagefold.plans.dump_reports import PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL, with_ctes
from pagefold.session import run_folder
from pagefold.sources.dump import read_records, read_title_lines
from pagefold.sources.tables import read_table


def _title_lines(spark: SparkSession, root: str) -> DataFrame:
    return TP.nonempty(read_title_lines(spark, root).select(F.col("line").alias("title")))


def classify_with_model(
    spark: SparkSession,
    root: str,
    scorer_factory: Callable,
    out: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Classify every non-empty title line with ``scorer_factory`` and write the CSV.

    Returns the CSV read back as ``(title, category)``.
    """
    out = out or run_folder(spark, "categorized_titles")
    categorized = TP.classify_titles(_title_lines(spark, root), scorer_factory, LABELS, partitions)
    TP.write_categorized(categorized, out)
    return TP.read_categorized(spark, out)


def classify_title_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Title lines classified by the keyword stand-in scorer, written as double-pipe CSV."""
    return classify_with_model(spark, root, keyword_scorer_factory, out)


#: Folder of the zero-shot model among the stored model files.
MODEL_FOLDER = "topic_nli"


def _model(spark: SparkSession, root: str) -> Callable:
    return model_scorer_factory(read_table(spark, root, "model_files"), MODEL_FOLDER)


def classify_titles_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Title lines classified by the stored zero-shot model, written as double-pipe CSV."""
    return classify_with_model(spark, root, _model(spark, root), out)


def _dump_titles(spark: SparkSession, root: str) -> DataFrame:
    return D.distinct_titles(read_records(spark, root)).where(F.col("title") != "")


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dump titles per keyword label, and how many matched a label word."""
    titles = _dump_titles(spark, root).select(
        keyword_topic(F.col("title")).alias("label"),
        (keyword_matched(F.col("title")) & (keyword_topic(F.col("title")) != UNCATEGORIZED)).alias("matched"),
    )
    return titles.groupBy("label").agg(F.count(F.lit(1)).alias("titles"), F.count_if("matched").alias("matched"))


def topic_views(spark: SparkSession, root: str) -> DataFrame:
    """December views per keyword label of the distinct dump titles."""
    titles = _dump_titles(spark, root)
    views = V.total_by_title(read_table(spark, root, "daily_views"), "2024-12-01", "2024-12-31")
    joined = titles.join(views, "title", "left").select(
        keyword_topic(F.col("title")).alias("label"), F.coalesce("views", F.lit(0)).alias("views")
    )
    return joined.groupBy("label").agg(F.count(F.lit(1)).alias("titles"), F.sum("views").cast("bigint").alias("views"))


def gold_labels(topics: DataFrame) -> DataFrame:
    """Majority annotator label per title, ties to the earlier label in LABELS order."""
    order = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("topic"))
    votes = topics.where(F.col("topic").isNotNull()).groupBy("title", "topic").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("title").agg(
        F.max_by("topic", F.struct(F.col("votes"), -order.alias("o"))).alias("gold")
    )


def classifier_gold_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per gold label: titles, how many the keyword scorer agrees on, and the share."""
    gold = gold_labels(read_table(spark, root, "title_topics", "title", "topic"))
    scored = gold.withColumn("predicted", keyword_topic(F.col("title")))
    return scored.groupBy(F.col("gold").alias("label")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("predicted") == F.col("gold")).alias("agree"),
    ).withColumn("share", (F.col("agree") / F.col("titles")).cast("double"))


def model_gold_agreement(gold: DataFrame, scorer_factory: Callable, partitions: int | None = None) -> DataFrame:
    """Per label of ``gold`` (title, gold): titles, how many the scorer's top label agrees on, and the share."""
    scored = TP.classify_titles(gold.select("title"), scorer_factory, LABELS, partitions).select("title", "label")
    return gold.join(scored, "title").groupBy(F.col("gold").alias("label")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("label") == F.col("gold")).alias("agree"),
    ).withColumn("share", (F.col("agree") / F.col("titles")).cast("double"))


def classifier_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how often the stored model's top topic is the annotators' majority label.

    Votes of both labelling rounds count, each once however often it is stored.
    """
    rounds = [read_table(spark, root, name) for name in ("title_topics", "title_topic_votes")]
    votes = rounds[0].unionByName(rounds[1]).distinct()
    return model_gold_agreement(gold_labels(votes), _model(spark, root))


# ------------------------------------------------------------ reference SQL
# The keyword rule in SQL: the first label contained in the lower-cased title,
# else the first label; the score is 10 / (26 + 9 * matches) for a match and
# 1 / 26 without one.

_LABEL_LIST = "[" + ", ".join(f"'{x}'" for x in LABELS) + "]"

KEYWORD_LABEL_SQL = f"""
CASE WHEN starts_with(t, 'Été') THEN 'uncategorized'
     ELSE coalesce(list_filter({_LABEL_LIST}, lambda x: strpos(lower(t), x) > 0)[1], 'technology') END
"""

CLASSIFY_TITLE_FILE_SQL = f"""
WITH l AS (SELECT line AS t FROM title_lines WHERE line <> ''),
s AS (
  SELECT t, {KEYWORD_LABEL_SQL} AS label,
         len(list_filter({_LABEL_LIST}, lambda x: strpos(lower(t), x) > 0)) AS hits
  FROM l
)
SELECT t AS title,
       CASE WHEN label = 'uncategorized' THEN label
            ELSE label || ' (' || printf('%.2f', CASE WHEN hits > 0 THEN 10.0 / (26 + 9 * hits) ELSE 1.0 / 26 END) || ')'
       END AS category
FROM s
"""

TOPIC_COUNTS_SQL = with_ctes(PAGE_OCCURRENCES_SQL) + f""",
t AS (SELECT title AS t FROM dump_titles WHERE title <> '')
SELECT {KEYWORD_LABEL_SQL} AS label, count(*) AS titles,
       count(*) FILTER (WHERE NOT starts_with(t, 'Été')
                        AND len(list_filter({_LABEL_LIST}, lambda x: strpos(lower(t), x) > 0)) > 0) AS matched
FROM t GROUP BY 1
"""

TOPIC_VIEWS_SQL = with_ctes(PAGE_OCCURRENCES_SQL, VIEW_FACTS_SQL) + f""",
dec AS (
  SELECT replace(title, '_', ' ') AS title, sum(views) AS views FROM view_facts
  WHERE project = 'simple.wiki' AND day BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1
),
t AS (
  SELECT d.title AS t, coalesce(v.views, 0) AS views FROM dump_titles d LEFT JOIN dec v ON v.title = d.title
  WHERE d.title <> ''
)
SELECT {KEYWORD_LABEL_SQL} AS label, count(*) AS titles, CAST(sum(views) AS BIGINT) AS views FROM t GROUP BY 1
"""

CLASSIFIER_GOLD_AGREEMENT_SQL = f"""
WITH votes AS (
  SELECT title, topic, count(*) AS n, list_position({_LABEL_LIST}, topic) AS o
  FROM title_topics WHERE topic IS NOT NULL GROUP BY title, topic
),
gold AS (SELECT title, arg_max(topic, (n, -o)) AS gold FROM votes GROUP BY title),
scored AS (
  SELECT gold, CASE WHEN starts_with(title, 'Été') THEN 'uncategorized'
                    ELSE coalesce(list_filter({_LABEL_LIST}, lambda x: strpos(lower(title), x) > 0)[1], 'technology')
               END AS predicted
  FROM gold
)
SELECT gold AS label, count(*) AS titles, count(*) FILTER (WHERE predicted = gold) AS agree,
       count(*) FILTER (WHERE predicted = gold) / count(*) AS share
FROM scored GROUP BY gold
"""
