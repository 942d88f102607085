"""Scoring with stored forests, using each customer's model and falling back to the global model.

Joining a forest onto every row would copy it once per row. Instead, models and rows are
co-partitioned and sorted so that each model directly precedes its rows. Each task then streams
through its partition, holding one batch in memory regardless of how many rows a customer has.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.text import GLOBAL_MODEL, customer_model_name
from spendloom.models.batches import (
    to_writable_numpy,
    to_feature_matrix,
    get_list_offsets,
    replace_column_values,
)
from spendloom.models.forest import Forest, read_forest
from spendloom.models.packing import get_model_slices, unpack_models
from spendloom.operators.registry import get_active_models_for_customers
from spendloom.operators.skew import SHARD, salt_hot_keys
from spendloom.schemas import CUSTOMER, OBSERVED_FEATURES
from spendloom.session import materialize, get_parallelism

# About 64 MB. A larger global forest is applied in multiple passes, each with a subset of trees.
MAX_BROADCAST_NODES = 2_000_000
ROWS_PER_SHARD = 5_000

LOCAL = "local_prediction"
_GLOBAL = "global_prediction"

# Maps a batch and its predictions to the next batch to score, with the same schema.
Feedback = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


class _CustomerModels(NamedTuple):
    """A batch's customer trees, a mask of rows that have a model, and those rows' tree ranges."""

    trees: Forest
    rows: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _limit_packed_models_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "trees" in batch.schema.names and not pa.types.is_list(batch["trees"].type):
            yield from (
                batch[row_slice] for row_slice in get_model_slices(batch["trees"])
            )
        else:
            yield batch


def _split_rows_and_models(
    batches: Iterator[pa.RecordBatch], features: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, _CustomerModels | None]]:
    """Split each batch from `_interleave_models_and_rows` into its input rows and models."""
    last_model = []
    for batch in _limit_packed_models_per_batch(batches):
        if "trees" not in batch.schema.names:
            yield batch, None
            continue
        # Carry over the previous batch's last model, since its rows may continue in this batch.
        batch = pa.concat_batches([*last_model, batch])
        is_model = to_writable_numpy(batch["trees"].is_valid())
        last_model = [batch.take(np.flatnonzero(is_model)[-1:])]

        rows = batch.drop_columns("trees").filter(~is_model)
        prev_model_indices = np.maximum.accumulate(np.arange(len(batch)) * is_model)[
            ~is_model
        ]
        same_customer = pc.equal(
            rows[CUSTOMER], batch[CUSTOMER].take(prev_model_indices)
        )
        has_model = is_model[prev_model_indices] & to_writable_numpy(
            same_customer.fill_null(False)
        )
        models = unpack_models(batch["trees"])
        trees = read_forest(models.flatten(), features)
        offsets = get_list_offsets(models)
        model_indices = prev_model_indices[has_model]
        yield rows, _CustomerModels(
            trees, has_model, offsets[model_indices], offsets[model_indices + 1]
        )


def _apply_feedback(feedback: Feedback, scored: pa.RecordBatch) -> pa.RecordBatch:
    next_batch = feedback(
        scored, to_writable_numpy(pc.coalesce(scored[LOCAL], scored[_GLOBAL]))
    )
    return replace_column_values(next_batch, {LOCAL: np.nan, _GLOBAL: np.nan})


@dataclass(frozen=True)
class _PartitionScorer:
    """Populates the prediction columns for the rows in a partition."""

    features: Sequence[str]
    global_part: Broadcast | None
    global_tree_count: int
    global_for_all: bool
    feedback: Sequence[Feedback]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, models in _split_rows_and_models(batches, self.features):
            for feedback in self.feedback:
                batch = _apply_feedback(feedback, self._score(batch, models))
            yield self._score(batch, models)

    def _score(
        self, batch: pa.RecordBatch, models: _CustomerModels | None
    ) -> pa.RecordBatch:
        x = to_feature_matrix(batch, self.features)
        local_preds = to_writable_numpy(batch[LOCAL])
        global_preds = to_writable_numpy(batch[_GLOBAL])
        if models:
            local_preds[models.rows] = models.trees.predict_each(
                x[models.rows], models.first, models.stop
            )
        needs_global = np.isnan(local_preds) | self.global_for_all
        if needs_global.any():
            if self.global_part is None:
                raise LookupError(
                    "A row has no model of its own, and there is no global model"
                )
            forest = Forest(*self.global_part.value)
            weight = forest.tree_count / self.global_tree_count
            global_preds[needs_global] = np.nan_to_num(
                global_preds[needs_global]
            ) + weight * forest.predict(x[needs_global])
        return replace_column_values(batch, {LOCAL: local_preds, _GLOBAL: global_preds})


class Scorer:
    """Scores DataFrames that contain the `features` columns.

    `global_trees` has the columns `tree_no` and `nodes`. The `models` passed to each method have
    one row per `customer_id`, with packed or unpacked `trees`. Scoring fails if a row has neither
    a customer model nor a global model.
    """

    def __init__(
        self, global_trees: DataFrame, features: Sequence[str] = OBSERVED_FEATURES
    ):
        self.features = tuple(features)
        self._trees = global_trees.select("tree_no", "nodes")
        self._tree_count, node_count = self._trees.agg(
            F.count("*"), F.sum(F.size("nodes"))
        ).first()
        self._part_count = max(1, math.ceil((node_count or 0) / MAX_BROADCAST_NODES))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the global model's `prediction` without shuffling the input."""
        return self._apply(df).withColumnRenamed(_GLOBAL, "prediction").drop(LOCAL)

    def fall_back(self, df: DataFrame) -> DataFrame:
        """Add `model_used` and `prediction`, using the global model if `local_prediction` is null."""
        return _coalesce_predictions(self._apply(df))

    def route(
        self,
        df: DataFrame,
        models: DataFrame | None,
        row_id_col: str,
        *,
        keep_global: bool = False,
        registry: DataFrame | None = None,
    ) -> DataFrame:
        """Add `model_used` and `prediction`, preferring the customer's own model.

        `row_id_col` distinguishes a customer's rows so that hot keys can be salted across tasks.
        Unused models are filtered out before the shuffle. `keep_global` also adds
        `global_prediction` to every row. If a `registry` is given, only its active models are used.
        """
        if models is None:
            partitioned = df.repartition(get_parallelism(df.sparkSession), row_id_col)
        else:
            customers = df.select(CUSTOMER).distinct()
            if registry is None:
                required_models = models.join(customers, CUSTOMER, "left_semi")
            else:
                required_models = get_active_models_for_customers(
                    customers, models, registry
                )
            required_models = required_models.select(CUSTOMER, "trees")
            df, required_models = salt_hot_keys(
                df, required_models, [CUSTOMER], row_id_col, ROWS_PER_SHARD
            )
            partitioned = _interleave_models_and_rows(
                df, required_models, [CUSTOMER, SHARD]
            ).drop(SHARD)
        return _coalesce_predictions(
            self._apply(partitioned, global_for_all=keep_global), keep_global
        )

    def compare(self, df: DataFrame, models: DataFrame) -> DataFrame:
        """Add `local_prediction` and `global_prediction`. Assumes few rows per customer."""
        return self._apply(
            _interleave_models_and_rows(df, models, [CUSTOMER]), global_for_all=True
        )

    def roll_forward(
        self, df: DataFrame, models: DataFrame, feedback: Sequence[Feedback]
    ) -> DataFrame:
        """Score one row per customer like `route`, rescoring after each `feedback` step.

        All steps share one shuffle of the models, unless the global forest needs multiple passes.
        """
        while feedback and self._part_count > 1:
            step, *feedback = feedback
            scored = self._apply(_interleave_models_and_rows(df, models, [CUSTOMER]))
            df = scored.mapInArrow(
                partial(map, partial(_apply_feedback, step)), scored.schema
            )
        return _coalesce_predictions(
            self._apply(
                _interleave_models_and_rows(df, models, [CUSTOMER]), feedback=feedback
            )
        )

    def _apply(
        self,
        df: DataFrame,
        *,
        global_for_all: bool = False,
        feedback: Sequence[Feedback] = (),
    ) -> DataFrame:
        def run_scoring_pass(
            source: DataFrame, forest_part: Broadcast | None
        ) -> DataFrame:
            scorer = _PartitionScorer(
                self.features, forest_part, self._tree_count, global_for_all, feedback
            )
            return source.mapInArrow(scorer, source.drop("trees").schema)

        missing_cols = [name for name in (LOCAL, _GLOBAL) if name not in df.columns]
        df = df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("double")))
        if self._part_count == 1:
            return run_scoring_pass(df, self._whole_forest)
        for part_index in range(self._part_count):
            in_part = (
                F.pmod(F.xxhash64("tree_no"), F.lit(self._part_count)) == part_index
            )
            if forest_part := self._broadcast(self._trees.filter(in_part)):
                df = materialize(run_scoring_pass(df, forest_part))
                forest_part.unpersist()
        return df

    @cached_property
    def _whole_forest(self) -> Broadcast | None:
        return self._broadcast(self._trees)

    def _broadcast(self, trees: DataFrame) -> Broadcast | None:
        nodes = trees.toArrow().sort_by("tree_no")["nodes"].combine_chunks()
        if not len(nodes):
            return None
        return trees.sparkSession.sparkContext.broadcast(
            tuple(read_forest(nodes, self.features))
        )


def _interleave_models_and_rows(
    df: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union rows and models, partitioned and sorted so each model directly precedes its rows."""
    return (
        df.unionByName(models.select(*keys, "trees"), allowMissingColumns=True)
        .repartition(get_parallelism(df.sparkSession), *keys)
        .sortWithinPartitions(*keys, F.col("trees").isNull())
    )


def _coalesce_predictions(scored: DataFrame, keep_global: bool = False) -> DataFrame:
    local_model_name = F.when(
        F.col(LOCAL).isNotNull(), customer_model_name(F.col(CUSTOMER))
    )
    output_cols = {
        "model_used": F.coalesce(local_model_name, F.lit(GLOBAL_MODEL)),
        "prediction": F.coalesce(LOCAL, _GLOBAL),
    }
    return scored.withColumns(output_cols).drop(
        LOCAL, *([] if keep_global else [_GLOBAL])
    )
