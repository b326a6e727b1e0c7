"""Score features to produce health records. Shared by batch and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.health import anomaly_score, is_anomaly
from wearline.functions.life import clip_rul
from wearline.models.bundle import FOREST_ROLLING, RUL_ROLLING, ModelLoader
from wearline.models.trees import IsolationForest, BoostedRegressor
from wearline.recipes import Recipe, merge_recipes
from wearline.sources.locations import DataLocation


@dataclass(frozen=True)
class HealthScorer:
    """Score readings with an RUL regressor and an isolation forest for anomaly detection."""

    regressor: BoostedRegressor
    forest: IsolationForest

    @classmethod
    def load(cls, spark: SparkSession, data: DataLocation) -> "HealthScorer":
        """Load the deployed live models, or the regressor and forest listed in a model bundle."""
        loader = ModelLoader(spark, data)
        regressor = loader.regressor(loader.name_of(RUL_ROLLING, "regressor"))
        return cls(regressor, loader.forest(loader.name_of(FOREST_ROLLING, "forest")))

    @property
    def recipe(self) -> Recipe:
        """The merged feature recipe for both models."""
        return merge_recipes(self.regressor.recipe, self.forest.recipe)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `predicted_rul`, `anomaly_score` and `is_anomaly` to a DataFrame of unscaled features."""
        raw_scores_df = features_df.withColumns(
            {
                "predicted_rul": self.regressor.prediction(),
                "decision": self.forest.decision(),
            }
        )
        decision = F.col("decision")
        health_cols = {
            "predicted_rul": clip_rul(F.col("predicted_rul")),
            "anomaly_score": anomaly_score(decision),
            "is_anomaly": is_anomaly(decision),
        }
        return raw_scores_df.withColumns(health_cols).drop("decision")
