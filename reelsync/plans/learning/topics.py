"""Cluster film descriptions into topics using spherical k-means over TF-IDF vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.model import FILM_WORK, STOP_WORDS
from reelsync.operators.analyzer import analyze_by_id
from reelsync.operators.groups import skew_join, top_n_per_key
from reelsync.session import create_literal_df
from reelsync.sources.inputs import read_input
from reelsync.sources.scratch import materialize
from reelsync.sources.table import publish

# Feature hashing dimensions. Hashing bounds the model size without dropping any terms.
DIMENSIONS = 1 << 15
# Document frequency at which a term gets half of its full weight.
_DOC_FREQ_SMOOTHING = 5
KEYWORDS_PER_TOPIC = 8


def _merge_closest_centroids(centroids: np.ndarray, n_topics: int) -> list[int]:
    """Merge centroids into at most ``n_topics`` groups and return each centroid's topic index.

    Each step merges the two groups whose vectors minimise ``|a| + |b| - |a + b|``. This favours
    similar groups and prevents a large group from absorbing the rest.
    """
    centroid_gram = centroids @ centroids.T
    membership = np.eye(len(centroids))
    while len(membership) > n_topics:
        group_gram = membership @ centroid_gram @ membership.T
        squared_norms = group_gram.diagonal()
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        merge_costs = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * group_gram
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.argmax(axis=0).tolist()


def _build_feature_vectors(documents: DataFrame) -> DataFrame:
    """Hash each document's ``terms`` into a weighted TF-IDF vector; return ``(id, features)``.

    Squared IDF downweights boilerplate, and a document frequency factor downweights rare terms.
    All weights are positive, so no vector is zero and cosine distance is always defined.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="slots", numFeatures=DIMENSIONS, binary=True
    )
    hashed = hashing_tf.transform(documents)
    idf_model = IDF(inputCol="slots").fit(hashed)
    doc_freq = np.array(idf_model.docFreq)
    weights = (
        idf_model.idf.toArray() ** 2
        * doc_freq**2
        / (doc_freq**2 + _DOC_FREQ_SMOOTHING**2)
        + 1e-6
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="slots", outputCol="features"
    )
    return materialize(scaler.transform(hashed).select("id", "features"))


def _cluster_documents(documents: DataFrame, n_topics: int) -> DataFrame:
    """Cluster documents with non-empty ``terms`` and return ``(id, topic)``.

    K-means cannot separate two topics that start in one cluster, so it runs with twice as many
    clusters as topics, and the closest centroids are merged afterwards.
    """
    if documents.isEmpty():
        return create_literal_df(documents.sparkSession, [], "id string, topic int")
    features = _build_feature_vectors(documents)
    model = KMeans(k=2 * n_topics, distanceMeasure="cosine", maxIter=15, seed=1).fit(
        features
    )
    cluster_to_topic = _merge_closest_centroids(
        np.array(model.clusterCenters()), n_topics
    )
    topic = F.get(F.lit(cluster_to_topic), "prediction").alias("topic")
    return materialize(model.transform(features).select("id", topic))


def find_topics(texts: DataFrame, stop_words: DataFrame, n_topics: int) -> DataFrame:
    """Return ``(id, topic, keywords)`` for each text with at least one term.

    A topic's keywords are its most overrepresented terms relative to the corpus, favouring terms
    exclusive to the topic. Each keyword is displayed as the term's shortest token.
    """
    tokenized = materialize(
        analyze_by_id(texts, stop_words)
        .groupBy("id")
        .agg(F.expr("collect_list(struct(term, token)) AS words"))
        .selectExpr("id", "sort_array(array_distinct(words.term)) AS terms", "words")
    )
    documents = materialize(
        tokenized.drop("words").repartition("id").sortWithinPartitions("id")
    )
    topics = _cluster_documents(documents, n_topics)
    shortest_tokens = (
        tokenized.selectExpr("inline(words)")
        .distinct()
        .groupBy("term")
        .agg(F.expr("min_by(token, struct(length(token), token)) AS token"))
    )
    vocabulary = (
        documents.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS n_texts"))
        .join(shortest_tokens, "term")
    )
    topic_shares = topics.groupBy("topic").agg(
        (F.count("*") / max(topics.count(), 1)).alias("share")
    )
    topic_terms = documents.join(topics, "id").selectExpr(
        "topic", "explode(terms) AS term"
    )
    topic_term_counts = topic_terms.groupBy("topic", "term").count()
    keyword_scores = (
        skew_join(
            skew_join(topic_term_counts, vocabulary, "term"), topic_shares, "topic"
        )
        .selectExpr("topic", "token", "count * (count / n_texts - share) AS salience")
        .filter("salience > 0 OR share = 1")
    )
    keywords = (
        top_n_per_key(
            keyword_scores, ["topic"], [F.desc("salience"), "token"], KEYWORDS_PER_TOPIC
        )
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list(struct(rank, token))).token AS keywords"))
    )
    return skew_join(topics, keywords, "topic", "left")


def description_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_topics: int = 32
) -> DataFrame:
    """Write ``film_topics``, which tags each film with a topic and that topic's keywords.

    Both are null for a film whose description contains only stop words.
    """
    films = read_input(spark, data_dir, FILM_WORK)
    texts = films.selectExpr("id", "description AS text").dropna()
    topics = find_topics(texts, read_input(spark, data_dir, STOP_WORDS), n_topics)
    return publish(
        films.selectExpr("id").join(topics, "id", "left"), out_dir, "film_topics"
    )
