"""Jobs that generate predictions and recommendations from the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.sides import ITEM, USER
from tastegrid.jobs.inputs import INPUTS_SQL, InputTables, resolve_output_dir
from tastegrid.operators import reasons, recommend, scoring
from tastegrid.sources.tables import write_table
from tastegrid.sources.versions import replace_table

LIST_LENGTH = 10
LIKED_FROM = 4.0

# Target recall of the approximate searches, relative to the exact top-k results.
ITEM_RECALL = 0.96
NEIGHBOUR_RECALL = 0.9

_LISTS_SQL = f"""{INPUTS_SQL},
lists AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(p, q) DESC, item_id)
            AS place,
        item_id, list_dot_product(p, q) AS prediction
    FROM users, items QUALIFY place <= 10
)
"""


def predict_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a prediction for each requested pair that has both user and item factors."""
    inputs = InputTables(spark, data_dir)
    pairs = inputs.table("score_pairs").select("pair_id", "user_id", "item_id")
    path = f"{resolve_output_dir(spark, output_dir)}/predictions"
    return write_table(inputs.model.predict(pairs), path)


PREDICT_PAIRS_SQL = f"""{INPUTS_SQL}
SELECT pair_id, user_id, item_id, prediction FROM predicted_pairs WHERE prediction IS NOT NULL
"""


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair with the model, falling back to the item, user or global mean."""
    inputs = InputTables(spark, data_dir)
    predictions = scoring.predict_with_fallback(
        inputs.table("score_pairs"), inputs.model, inputs.ratings
    )
    return predictions.select("pair_id", "prediction", "basis")


PREDICT_WITH_FALLBACK_SQL = f"""{INPUTS_SQL}
SELECT pair_id,
    coalesce(pairs.prediction, item_mean, user_mean, (SELECT avg(score) FROM used)) AS prediction,
    CASE WHEN pairs.prediction IS NOT NULL THEN 'model' WHEN item_mean IS NOT NULL THEN 'item_mean'
        WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'overall_mean' END AS basis
FROM predicted_pairs pairs
LEFT JOIN (SELECT user_id, avg(score) AS user_mean FROM used GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT item_id, avg(score) AS item_mean FROM used GROUP BY item_id) USING (item_id)
"""


def rerank_request_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each request's candidates by the stored model's predictions."""
    inputs = InputTables(spark, data_dir)
    return scoring.rerank(inputs.table("score_pairs"), inputs.model)


RERANK_REQUEST_CANDIDATES_SQL = f"""{INPUTS_SQL}
SELECT *, row_number() OVER (
    PARTITION BY request_id ORDER BY prediction DESC NULLS LAST, item_id, user_id
) AS place
FROM (
    SELECT DISTINCT request_id, user_id, item_id, prediction FROM predicted_pairs
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
"""


def requested_pair_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each requested pair with the most similar other item the user rated 4 or higher."""
    inputs = InputTables(spark, data_dir)
    liked = inputs.ratings.filter(F.col("score") >= LIKED_FROM)
    explanations = reasons.with_reasons(
        inputs.table("score_pairs"), liked, inputs.model.items
    )
    return explanations.select("pair_id", "n_reasons", "reason_item_id", "similarity")


REQUESTED_PAIR_REASONS_SQL = f"""{INPUTS_SQL},
directed AS (SELECT *, sqrt(list_dot_product(q, q)) AS norm FROM items WHERE norm > 0),
liked AS (SELECT DISTINCT user_id, item_id AS reason_item_id FROM used WHERE score >= 4),
candidates AS MATERIALIZED (
    SELECT pair_id, item_id, reason_item_id FROM score_pairs JOIN liked USING (user_id)
    WHERE reason_item_id <> item_id
),
best AS (
    SELECT pair_id, count(*) OVER (PARTITION BY pair_id) AS n_reasons, reason_item_id,
        list_dot_product(a.q, b.q) / (a.norm * b.norm) AS similarity
    FROM candidates JOIN directed a USING (item_id) JOIN directed b ON b.item_id = reason_item_id
    QUALIFY row_number() OVER (
        PARTITION BY pair_id ORDER BY round(similarity, 9) DESC, reason_item_id
    ) = 1
)
SELECT pair_id, coalesce(n_reasons, 0) AS n_reasons, reason_item_id, similarity
FROM score_pairs LEFT JOIN best USING (pair_id)
"""


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items per user by predicted score."""
    return recommend.recommend_items(InputTables(spark, data_dir).model, LIST_LENGTH)


TOP_ITEMS_PER_USER_SQL = f"{_LISTS_SQL} SELECT * FROM lists"


def approx_top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 items per user, scoring far fewer items than exact search."""
    return recommend.recommend_items(
        InputTables(spark, data_dir).model, LIST_LENGTH, recall=ITEM_RECALL
    )


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users per item by predicted score."""
    return recommend.recommend_users(InputTables(spark, data_dir).model, LIST_LENGTH)


TOP_USERS_PER_ITEM_SQL = f"""{INPUTS_SQL}
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY list_dot_product(p, q) DESC, user_id) AS place,
    user_id, list_dot_product(p, q) AS prediction
FROM users, items QUALIFY place <= 10
"""


def recommend_unseen_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 items per user, excluding user-item pairs in the ratings table."""
    inputs = InputTables(spark, data_dir)
    recommendations = recommend.recommend_items(
        inputs.model, LIST_LENGTH, seen=inputs.table("ratings")
    )
    return replace_table(
        recommendations, f"{resolve_output_dir(spark, output_dir)}/recommendations"
    )


RECOMMEND_UNSEEN_ITEMS_SQL = f"""{INPUTS_SQL}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place,
    item_id, prediction
FROM (SELECT user_id, item_id, list_dot_product(p, q) AS prediction FROM users, items)
ANTI JOIN ratings USING (user_id, item_id)
QUALIFY place <= 10
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity, excluding itself."""
    return recommend.most_similar(InputTables(spark, data_dir).model, ITEM, LIST_LENGTH)


SIMILAR_ITEMS_SQL = f"""{INPUTS_SQL},
directed AS (SELECT *, sqrt(list_dot_product(q, q)) AS norm FROM items WHERE norm > 0),
cosines AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
        list_dot_product(a.q, b.q) / (a.norm * b.norm) AS similarity
    FROM directed a, directed b WHERE a.item_id <> b.item_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)
        AS place,
    similar_item_id, similarity
FROM cosines QUALIFY place <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours by cosine similarity."""
    model = InputTables(spark, data_dir).model
    return recommend.most_similar(model, USER, LIST_LENGTH, recall=NEIGHBOUR_RECALL)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user precision, recall and NDCG at 10 against items later rated 4 or higher."""
    inputs = InputTables(spark, data_dir)
    return recommend.ranking_metrics(
        inputs.model, inputs.events, LIST_LENGTH, LIKED_FROM
    )


RANKING_METRICS_SQL = f"""{_LISTS_SQL},
liked AS (SELECT DISTINCT user_id, item_id FROM new_events WHERE score >= 4),
hits AS (
    SELECT user_id, count(*) AS n_liked, count(place) AS n_hits,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked JOIN users USING (user_id) LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
)
SELECT user_id, n_liked, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
    gain / list_sum(list_transform(range(least(n_liked, 10)), lambda j: 1 / log2(j + 2)))
        AS ndcg_at_10
FROM hits
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's recommendation count with its rating count."""
    inputs = InputTables(spark, data_dir)
    return recommend.exposure(inputs.model, inputs.ratings, LIST_LENGTH)


RECOMMENDATION_EXPOSURE_SQL = f"""{_LISTS_SQL}
SELECT item_id, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
    count(place) / nullif((SELECT count(*) FROM users), 0) AS list_share,
    (SELECT count(*) FROM used WHERE used.item_id = items.item_id) AS n_ratings
FROM items LEFT JOIN lists USING (item_id) GROUP BY item_id
"""
