"""Define the holdout set of films used for model evaluation."""

# Selects 3/16 of random ids. The split depends only on the id, so a film never moves between the
# training and test sets as the catalogue grows.
HOLDOUT_CONDITION = "right(id, 1) IN ('0', '1', '2')"
