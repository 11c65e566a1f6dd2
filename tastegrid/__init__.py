"""Train, evaluate and serve latent-factor models of user-item ratings on Spark."""

from tastegrid.model import FactorModel
from tastegrid.operators.ratings import as_ratings, split_ratings, usable_ratings
from tastegrid.plans.scratch import temporary_results
from tastegrid.training.settings import SgdSettings

__all__ = [
    "FactorModel",
    "SgdSettings",
    "as_ratings",
    "split_ratings",
    "temporary_results",
    "usable_ratings",
]
