"""End-to-end forecasting pipeline, from raw invoice lines to prediction monitoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from spendloom.models.learners import RandomForest
from spendloom.models.requests import answers
from spendloom.models.scoring import Scorer
from spendloom.operators.registry import build_registry_entries
from spendloom.plans import features, ingest, monitoring, scoring, training
from spendloom.session import run_concurrently
from spendloom.sources.inputs import resolve_input_path, get_input_version, load
from spendloom.sources.workspace import Workspace

__all__ = ["spend_forecast_end_to_end"]

# Groups run in order. Stages within a group are independent and run concurrently.
_STAGE_GROUPS = (
    ("snapshot",),
    ("roll_up",),
    ("build_features",),
    ("train_global", "train_customers"),
    ("register",),
    ("score",),
    ("monitor",),
)
STAGES = tuple(chain(*_STAGE_GROUPS))


@dataclass(frozen=True)
class _PipelineStages:
    """Pipeline stages. Each reads the latest upstream output and publishes under the same label.

    Stages are idempotent: if the input is unchanged, the label is already published and the stage
    is a no-op.
    """

    spark: SparkSession
    data_dir: str
    workspace: Workspace
    label: str | None
    global_forest: RandomForest
    customer_forest: RandomForest

    def snapshot(self) -> None:
        source_path = resolve_input_path(self.spark, self.data_dir, "invoice_lines")
        label = self.label or get_input_version(
            self.spark, self.data_dir, "invoice_lines"
        )
        lines = load(self.spark, self.data_dir, "invoice_lines")
        ingest.snapshot_lines(self.workspace, lines, source_path, label)

    def roll_up(self) -> None:
        raw = self.workspace.raw_lines.newest()
        ingest.publish_series(
            self.workspace, self.workspace.raw_lines.read(), raw.path, raw.label
        )

    def build_features(self) -> None:
        features.publish_features(self.workspace, self.workspace.series.newest().label)

    def train_global(self) -> None:
        features_df = self.workspace.features.read()
        label = self.workspace.features.newest().label
        if not self.workspace.forests.global_metadata.has(label):
            training.fit_global_forest(
                self.workspace, features_df, self.global_forest, label
            )

    def train_customers(self) -> None:
        features_df = self.workspace.features.read()
        label = self.workspace.features.newest().label
        training.fit_customer_forests(
            self.workspace, features_df, self.customer_forest, label
        )

    def register(self) -> None:
        models = self.workspace.forests.customers
        self.workspace.registry.replace(
            build_registry_entries(models.read()), models.newest().label
        )

    def score(self) -> None:
        requests = load(self.spark, self.data_dir, "score_requests")
        label = get_input_version(self.spark, self.data_dir, "score_requests")
        store = self.workspace.forests
        scorer = Scorer(store.global_trees.read_or_empty())
        models = store.customers.read_or_empty()
        scoring.score_by_registry(self.workspace, requests, scorer, models, label)

    def monitor(self) -> None:
        log = self.workspace.predictions
        baseline = self.workspace.baseline.read_or_empty()
        monitoring.monitor(
            self.workspace, log.read(), baseline, log.table.newest().label
        )


def spend_forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stages: Sequence[str] = STAGES,
    label: str | None = None,
    global_forest: RandomForest = training.GLOBAL_FOREST,
    customer_forest: RandomForest = training.CUSTOMER_FOREST,
) -> DataFrame:
    """Snapshot, roll up, build features, train, register, score and monitor in one resumable run.

    A rerun with the same `out_dir` only executes incomplete or stale stages: new requests are
    scored without retraining, and new invoice lines trigger retraining. Pass a new `label` to
    force retraining on unchanged lines. Use `stages` to run a subset, so that stages can be
    scheduled separately. Returns all scoring responses in the prediction log.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}"
        )
    workspace = Workspace(spark, out_dir)
    pipeline = _PipelineStages(
        spark, data_dir, workspace, label, global_forest, customer_forest
    )
    for group in _STAGE_GROUPS:
        run_concurrently(
            spark, *(getattr(pipeline, stage) for stage in group if stage in stages)
        )
    return answers(workspace.predictions.read())
