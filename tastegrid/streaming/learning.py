"""Online learning from a stream of ratings.

Vectors are stored in versioned tables because other consumers cannot read the state store. Each
batch starts from the version preceding its own, so replays are idempotent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.sides import ITEM
from tastegrid.functions.vectors import to_double_vector
from tastegrid.kernels.adaptation import adapt_users
from tastegrid.model import FactorModel
from tastegrid.operators.ratings import deduplicate_valid_events
from tastegrid.plans.joins import attach
from tastegrid.sources.versions import KeyedTable, VersionStore
from tastegrid.streaming.base import StreamJob
from tastegrid.training.fit import fit
from tastegrid.training.settings import DEFAULT_PENALTY, SgdSettings


class UserAdaptation(StreamJob):
    """Updates a user's vector on each event. New events must arrive in ``event_id`` order per user.

    Item vectors stay fixed, and events with no item vector are skipped. A user without a vector
    is initialised to zeros. A user's k-th event applies 1/k of the regularisation penalty.
    """

    SCHEMA = (
        "user_id bigint, n_updates bigint, last_event_id bigint, features array<double>"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        learning_rate: float = 0.01,
        penalty: float = DEFAULT_PENALTY,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._adapt = partial(adapt_users, learning_rate, penalty)
        self._users = KeyedTable(spark, f"{folder}/users", self.SCHEMA, ["user_id"])

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_valid_events(events).select(
            "event_id", "user_id", "item_id", "score"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        events = attach(batch, ITEM, self._model.items).selectExpr(
            "user_id",
            "0L AS n_updates",
            "event_id",
            "score",
            "item_features AS features",
        )
        states_and_events = self._states(
            batch.select("user_id").distinct(), batch_id
        ).unionByName(events, allowMissingColumns=True)
        updated_users = (
            states_and_events.repartition("user_id")
            .sortWithinPartitions("user_id", F.asc_nulls_first("event_id"))
            .mapInArrow(self._adapt, states_and_events.schema)
            .filter(F.isnotnull("event_id"))
            .withColumnRenamed("event_id", "last_event_id")
        )
        self._users.upsert(updated_users, batch_id)

    def read(self) -> DataFrame:
        return self._users.read()

    def _states(self, users: DataFrame, batch_id: int) -> DataFrame:
        initial_vectors = self._model.users.toDF("user_id", "stored").join(
            users, "user_id", "semi"
        )
        zero_vector = F.array_repeat(F.lit(0.0), self._model.rank)
        return (
            users.join(self._users.rows_for(users, before=batch_id), "user_id", "left")
            .join(initial_vectors, "user_id", "left")
            .select(
                "user_id",
                F.zeroifnull("n_updates").alias("n_updates"),
                F.coalesce("features", to_double_vector("stored"), zero_vector).alias(
                    "features"
                ),
            )
        )


class OnlineTraining(StreamJob):
    """Trains user and item vectors once per event and publishes the full model after each batch."""

    COLUMNS = ("side", "id", "n_updates", "features")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: FactorModel,
        settings: SgdSettings = SgdSettings(),
    ):
        super().__init__(spark, folder)
        self._initial = model.vectors.withColumns(
            {
                "n_updates": F.lit(0).cast("bigint"),
                "features": to_double_vector("features"),
            }
        ).select(*self.COLUMNS)
        self._settings = replace(
            settings, rank=model.rank, iterations=1, strata="rotate"
        )
        self.versions = VersionStore(spark, f"{folder}/model")

    def transform(self, events: DataFrame) -> DataFrame:
        return deduplicate_valid_events(events).selectExpr(
            "event_id AS rating_id", "user_id", "item_id", "score"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        fitted = fit(batch, self._settings, warm_start=self.read(before=batch_id))
        self.versions.publish_table(
            batch_id, fitted.vectors.select(*self.COLUMNS), rank=fitted.rank
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the vectors of the latest version, or of the version preceding batch ``before``."""
        version_id = self.versions.latest(before)
        return self._initial if version_id is None else self.versions.table(version_id)

    def latest_model(self) -> FactorModel:
        """Return the latest published model for serving."""
        return FactorModel.from_vectors(self._settings.rank, self.read())
