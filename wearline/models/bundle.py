"""Save and load models as small Parquet tables.

A bundle is a directory containing these tables and a manifest, which records each model's recipe, window,
ordered features and threshold. Scoring jobs accept a bundle wherever they accept deployed model tables.
Models with the same recipe share a scaler, unless a model-specific row overrides it.
"""

from dataclasses import replace
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.models.base import Autoencoder, Model
from wearline.models.linear import LinearAutoencoder
from wearline.models.recurrent import RecurrentAutoencoder
from wearline.models.scaler import Scaler
from wearline.models.trees import (
    LEAF,
    TreeEnsemble,
    IsolationForest,
    Node,
    BoostedRegressor,
)
from wearline.recipes import EXPANDING, SEQUENCE_ROWS, WINDOW_ROWS
from wearline.sources.folders import SharedPath, create_small_table, write
from wearline.sources.locations import DataLocation, Locations

MODEL_TABLES = {
    "saved_scalers": (
        "recipe string, features array<struct<feature: string, low: double, high: double>>,"
        " window_rows int, model string"
    ),
    "saved_trees": (
        "tree_name string, model string, tree_no int, base double, nodes array<struct<feature: string,"
        " threshold: double, null_left: boolean, left_child: int, right_child: int, leaf_value: double, n_rows: int>>"
    ),
    "saved_network": "layer string, w_input array<array<double>>, w_hidden array<array<double>>, bias array<double>",
    "saved_components": "mean array<double>, components array<array<double>>",
    "saved_manifest": (
        "model string, kind string, recipe string, features array<string>, parts int, threshold double,"
        " window_rows int, sequence_rows int"
    ),
}

# Names of the deployed models that scoring jobs load.
RUL_EXPANDING = "rul_expanding"
RUL_ROLLING = "rul_rolling"
FOREST_ROLLING = "forest_rolling"
NETWORK_EXPANDING = "network_expanding"

# The entire model is serialized to every task, so larger model tables are rejected.
MAX_TABLE_BYTES = 64 * 2**20

_MODEL_KINDS = {
    BoostedRegressor: "regressor",
    IsolationForest: "forest",
    RecurrentAutoencoder: "network",
    LinearAutoencoder: "linear",
}
_LAYER_NAMES = ("encoder", "decoder")


class BundleError(ValueError):
    """Raised when saved models are incomplete or incompatible with their scaler."""


class ModelLoader:
    """Loads models on demand. Model names are suffixed with their recipe, e.g. rul_expanding."""

    def __init__(self, spark: SparkSession, data: DataLocation):
        self._spark = spark
        self._locations = Locations.of(data)

    def table(self, name: str) -> DataFrame:
        path = self._locations.path(name)
        table_path = SharedPath(self._spark, path)
        if not table_path.exists():
            raise BundleError(f"The saved models are incomplete: {path} is missing.")
        if table_path.size() > MAX_TABLE_BYTES:
            raise BundleError(f"{path} is too large to send to every task.")
        return self._spark.read.schema(MODEL_TABLES[name]).parquet(path)

    def _fetch(self, df: DataFrame, description: str) -> pa.Table:
        arrow_table = df.toArrow()
        if not arrow_table:
            raise BundleError(
                f"The saved models are incomplete: there are no rows for {description}."
            )
        return arrow_table

    def has(self, table: str) -> bool:
        return SharedPath(self._spark, self._locations.path(table)).exists()

    @cached_property
    def _scalers(self) -> dict[tuple[str, str | None], Scaler]:
        rows = self._fetch(self.table("saved_scalers"), "scalers").to_pylist()
        return {(row["recipe"], row["model"]): _scaler_from_row(row) for row in rows}

    @cached_property
    def _manifest(self) -> dict[str, dict]:
        """Manifest entries keyed by model name. Deployed model tables may have no manifest."""
        if not self.has("saved_manifest"):
            return {}
        manifest_df = self.table("saved_manifest").fillna({"window_rows": WINDOW_ROWS})
        return {
            entry["model"]: entry
            for entry in self._fetch(manifest_df, "the manifest").to_pylist()
        }

    def scaler(self, recipe: str) -> Scaler:
        if (recipe, None) not in self._scalers:
            raise BundleError(f"No scaler is saved for recipe {recipe}.")
        return self._scalers[recipe, None]

    def scalers(self) -> list[Scaler]:
        return [
            self.scaler(recipe)
            for recipe in sorted({recipe for recipe, _ in self._scalers})
        ]

    def _scaler_of(self, model: str) -> Scaler:
        recipe = model.rpartition("_")[2]
        return self._scalers.get((recipe, model)) or self.scaler(recipe)

    def name_of(self, default_name: str, *kinds: str) -> str:
        """Resolve a model name among the manifest entries of the given kinds.

        Return `default_name` if it is one of them or there are none, otherwise the first name alphabetically.
        """
        names = [
            name for name, entry in self._manifest.items() if entry["kind"] in kinds
        ]
        return (
            default_name if default_name in names else min(names, default=default_name)
        )

    def _as_listed(self, model: Autoencoder) -> Autoencoder:
        entry = self._manifest.get(model.name, {})
        sequence_length = entry.get("sequence_rows") or SEQUENCE_ROWS
        return replace(
            model, threshold=entry.get("threshold"), sequence_rows=sequence_length
        )

    def _ensemble(self, ensemble_cls: type[TreeEnsemble], name: str) -> TreeEnsemble:
        scaler = self._scaler_of(name)
        tree_table = self._fetch(
            self.table("saved_trees").filter(F.col("model") == name), name
        ).sort_by("tree_no")
        nodes = pc.list_flatten(tree_table["nodes"]).combine_chunks()
        if unknown := set(
            nodes.field("feature").drop_null().unique().to_pylist()
        ) - set(scaler.features):
            raise BundleError(
                f"{name} reads features that its scaler lacks: {', '.join(sorted(unknown))}."
            )
        fields = {field: nodes.field(field) for field in Node._fields}
        fields["feature"] = pc.index_in(fields["feature"], pa.array(scaler.features))
        filled_columns = (
            fields[field].fill_null(default)
            for field, default in Node._field_defaults.items()
        )
        node_iter = map(
            Node,
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in filled_columns
            ),
        )
        trees = [
            [next(node_iter) for _ in range(size)]
            for size in pc.list_value_length(tree_table["nodes"]).to_pylist()
        ]
        return ensemble_cls(name, scaler, tree_table["base"][0].as_py(), trees)

    def regressor(self, name: str) -> BoostedRegressor:
        return self._ensemble(BoostedRegressor, name)

    def forest(self, name: str) -> IsolationForest:
        return self._ensemble(IsolationForest, name)

    def network(self, name: str = NETWORK_EXPANDING) -> RecurrentAutoencoder:
        scaler = self._scaler_of(name)
        layer_rows = {
            row["layer"]: row
            for row in self._fetch(self.table("saved_network"), name).to_pylist()
        }
        if any(layer not in layer_rows for layer in _LAYER_NAMES):
            raise BundleError(f"{name} needs an encoder and a decoder.")
        if len(layer_rows["encoder"]["w_input"][0]) != len(scaler.features):
            raise BundleError(
                f"{name} reads a different number of features than its scaler has."
            )
        get_weights = itemgetter("w_input", "w_hidden", "bias")
        layers = (
            np.column_stack(get_weights(layer_rows[layer])) for layer in _LAYER_NAMES
        )
        return self._as_listed(RecurrentAutoencoder(name, scaler, *layers))

    def linear(self, name: str = f"linear_{EXPANDING.name}") -> LinearAutoencoder:
        row = self._fetch(self.table("saved_components"), name).to_pylist()[0]
        mean = np.array(row["mean"])
        components = np.array(row["components"])
        return self._as_listed(
            LinearAutoencoder(name, self._scaler_of(name), mean, components)
        )

    def sequence_detector(self) -> Autoencoder:
        """Load the recurrent or linear autoencoder, including its threshold if one was saved."""
        name = self.name_of(NETWORK_EXPANDING, "network", "linear")
        return (
            self.linear(name)
            if self._manifest.get(name, {}).get("kind") == "linear"
            else self.network(name)
        )

    def listed(self) -> dict[str, Model]:
        """Load every model in the manifest and validate it against its manifest entry."""
        loaders = {
            "regressor": self.regressor,
            "forest": self.forest,
            "network": self.network,
            "linear": self.linear,
        }
        if not self._manifest:
            raise BundleError("The saved models are incomplete: there is no manifest.")
        models = {
            name: loaders[entry["kind"]](name) for name, entry in self._manifest.items()
        }
        for name, model in models.items():
            if _manifest_entry(model) != self._manifest[name]:
                raise BundleError(
                    f"{name} is not the model that the manifest describes."
                )
        return models


def _get_threshold(model: Model) -> float | None:
    if isinstance(model, Autoencoder):
        return model.threshold
    return model.base if isinstance(model, IsolationForest) else None


def _manifest_entry(model: Model) -> dict:
    return {
        "model": model.name,
        "kind": _MODEL_KINDS[type(model)],
        "recipe": model.scaler.recipe,
        "features": list(model.scaler.features),
        "parts": len(model.trees) if isinstance(model, TreeEnsemble) else 1,
        "threshold": _get_threshold(model),
        "window_rows": model.scaler.window_rows,
        "sequence_rows": (
            model.sequence_rows if isinstance(model, Autoencoder) else None
        ),
    }


def _scaler_from_row(row: dict) -> Scaler:
    names, low, high = zip(
        *((entry["feature"], entry["low"], entry["high"]) for entry in row["features"])
    )
    low, high = np.array([low, high], dtype=np.float64)
    return Scaler(row["recipe"], names, low, high, row["window_rows"] or WINDOW_ROWS)


def _scaler_to_row(scaler: Scaler) -> dict:
    lows, highs = (
        np.where(np.isnan(bound), None, bound).tolist()
        for bound in (scaler.low, scaler.high)
    )
    ranges = [
        {"feature": name, "low": low, "high": high}
        for name, low, high in zip(scaler.features, lows, highs)
    ]
    return {
        "recipe": scaler.recipe,
        "features": ranges,
        "window_rows": scaler.window_rows,
    }


def _model_to_rows(model: Model) -> tuple[str, list[dict]]:
    """Serialize a model, returning its target table name and rows."""
    if isinstance(model, LinearAutoencoder):
        return "saved_components", [
            {"mean": model.mean.tolist(), "components": model.components.tolist()}
        ]
    if isinstance(model, RecurrentAutoencoder):
        rows = []
        for name, layer in zip(_LAYER_NAMES, (model.encoder, model.decoder)):
            w_input, w_hidden, bias = np.split(
                layer, [-1 - len(layer) // 4, -1], axis=1
            )
            rows.append(
                {
                    "layer": name,
                    "w_input": list(w_input),
                    "w_hidden": list(w_hidden),
                    "bias": bias[:, 0],
                }
            )
        return "saved_network", rows

    def node_to_row(node: Node) -> dict:
        if node.feature == LEAF:
            return {
                "leaf_value": (
                    node.leaf_value if isinstance(model, BoostedRegressor) else None
                ),
                "n_rows": node.n_rows,
            }
        return node._asdict() | {
            "feature": model.scaler.features[node.feature],
            "leaf_value": None,
        }

    common_fields = {"model": model.name, "base": model.base}
    return "saved_trees", [
        common_fields
        | {
            "tree_name": f"{model.name}_{tree_no:03d}",
            "tree_no": tree_no,
            "nodes": list(map(node_to_row, tree)),
        }
        for tree_no, tree in enumerate(model.trees, start=1)
    ]


def _write(spark: SparkSession, folder: str, table: str, rows: list[dict]) -> None:
    write(
        create_small_table(spark, rows, MODEL_TABLES[table]),
        Locations(folder).path(table),
    )


def save_scaler(spark: SparkSession, folder: str, scaler: Scaler) -> None:
    """Upsert a recipe's shared scaler, preserving model-specific scalers and those of other recipes."""
    loader = ModelLoader(spark, folder)
    existing_rows = (
        loader.table("saved_scalers").toArrow().to_pylist()
        if loader.has("saved_scalers")
        else []
    )
    retained_rows = [
        row for row in existing_rows if row["model"] or row["recipe"] != scaler.recipe
    ]
    _write(spark, folder, "saved_scalers", [*retained_rows, _scaler_to_row(scaler)])


def save_bundle(spark: SparkSession, folder: str, *models: Model) -> None:
    """Save models and their scalers. The manifest is populated last, so a partially written bundle fails to load."""
    scalers = {model.name: _scaler_to_row(model.scaler) for model in models}
    shared_scalers = {row["recipe"]: row for row in reversed(scalers.values())}
    overrides = [
        row | {"model": name}
        for name, row in scalers.items()
        if row != shared_scalers[row["recipe"]]
    ]
    tables = {"saved_scalers": [*shared_scalers.values(), *overrides]}
    for table, rows in map(_model_to_rows, models):
        tables.setdefault(table, []).extend(rows)
    if ModelLoader(spark, folder).has("saved_manifest"):
        _write(spark, folder, "saved_manifest", [])
    for table, rows in tables.items():
        _write(spark, folder, table, rows)
    _write(
        spark, folder, "saved_manifest", [_manifest_entry(model) for model in models]
    )


def load_bundle(spark: SparkSession, folder: str) -> dict[str, Model]:
    """Load a bundle's models, keyed by name. Raises BundleError if any part is missing or inconsistent."""
    return ModelLoader(spark, folder).listed()
