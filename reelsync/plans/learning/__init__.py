"""Machine learning jobs that impute missing catalogue values and enrich search."""

from reelsync.plans.learning.genres import predict_film_genres
from reelsync.plans.learning.ratings import predict_film_ratings
from reelsync.plans.learning.related_terms import learn_related_terms
from reelsync.plans.learning.topics import description_topics

__all__ = [
    "description_topics",
    "learn_related_terms",
    "predict_film_genres",
    "predict_film_ratings",
]
