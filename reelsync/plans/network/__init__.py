"""Graph analytics jobs for the collaboration network."""

from reelsync.plans.network.credits import (
    collaboration_distance,
    credit_components,
    director_actor_pairs,
    person_prominence,
    similar_films,
)

__all__ = [
    "collaboration_distance",
    "credit_components",
    "director_actor_pairs",
    "person_prominence",
    "similar_films",
]
