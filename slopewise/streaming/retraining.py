"""Streaming job that retrains the mapping model as labelled revisions arrive."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, posexplode

from slopewise.factors import EXTENDED_FACTORS, FactorSet
from slopewise.models.ensemble import TreeEnsemble
from slopewise.models.histograms import BoostSettings
from slopewise.operators.revisions import (
    VERSION_ORDER,
    is_active,
    get_latest_records,
    to_site_versions,
)
from slopewise.operators.roc import summarise_margins
from slopewise.operators.sampling import SEED, TEST_SHARE, seeded_hash, split_classes
from slopewise.operators.validation import usable_sites
from slopewise.plans.steps import staged_model
from slopewise.runtime import create_local_df, stash_scope, checkpoint_to_parquet
from slopewise.sources.tables import read_stream, read_table
from slopewise.sources.workspace import Workspace
from slopewise.streaming.runner import process_available_batches, deduplicate_stream

_LOG = (
    "model_no int, mapping_model_no int, n_new_labels bigint, n_train bigint, n_test bigint,"
    " auc double, incumbent_auc double, is_promoted boolean"
)


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factors: FactorSet = EXTENDED_FACTORS,
    settings: BoostSettings = BoostSettings(),
    min_new_labels: int = 100,
    seed: int = SEED,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Retrain as labelled revisions accumulate, promoting a model only if holdout AUC improves.

    Model 0 is trained on the inventory. Every batch is merged into `sites`; once `min_new_labels`
    usable revisions have accumulated, a challenger is trained and compared with the mapping model
    on the same holdout set. Holdout membership is fixed by a hash of the site ID, so test sites
    never leak into training. Returns `training_log`, one row per batch; see `load_mapping_model`.
    """
    workspace = Workspace(spark, output_dir)
    workspace.pin_settings(factors=factors, seed=seed)
    trainer = _Trainer(workspace, factors, settings, min_new_labels, seed)
    trainer.start(read_table(spark, data_dir, "sites"))
    revisions = read_stream(spark, data_dir, "site_revisions", files_per_batch)
    process_available_batches(
        deduplicate_stream(revisions, "revision_id"),
        workspace,
        "retraining",
        trainer.take_batch,
    )
    return trainer.log.read()


def load_mapping_model(workspace: Workspace) -> TreeEnsemble:
    """Load the model most recently promoted by `stream_model_retraining`."""
    return _load_model(workspace, _read_latest_log_entry(workspace).mapping_model_no)


@dataclass(frozen=True)
class _LogEntry:
    """Training log entry for one batch. Split sizes and AUCs are None if no model was trained."""

    model_no: int
    mapping_model_no: int
    n_new_labels: int
    n_train: int | None = None
    n_test: int | None = None
    auc: float | None = None
    incumbent_auc: float | None = None
    is_promoted: bool = False


class _Trainer:
    """Merges batches and trains challenger models. Appending a log entry commits a promotion."""

    def __init__(
        self,
        workspace: Workspace,
        factors: FactorSet,
        settings: BoostSettings,
        min_new_labels: int,
        seed: int,
    ):
        self._workspace = workspace
        self._factors = factors
        self._settings = settings
        self._min_new_labels = min_new_labels
        self._seed = seed
        self._sites = workspace.table("sites", key=["site_id"])
        self.log = workspace.table("training_log")

    def start(self, inventory: DataFrame) -> None:
        """Copy the inventory and train the initial model, unless a previous run already did."""
        self._workspace.stage(self._sites, lambda: to_site_versions(inventory))
        if not self.log.exists():
            self._record(
                self._challenge(model_no=0, n_new_labels=0, incumbent_no=None), None
            )

    def take_batch(self, revisions: DataFrame, batch: int | None) -> None:
        """Upsert a batch of deduplicated revisions and retrain if there are enough new labels."""
        if batch is None or self.log.has_batch(batch):
            return
        versions = to_site_versions(revisions).unionByName(
            self._sites.read_matching(revisions)
        )
        self._sites.upsert(
            get_latest_records(versions, "site_id", VERSION_ORDER), batch
        )

        latest_entry = _read_latest_log_entry(self._workspace)
        n_pending_labels = (
            latest_entry.n_new_labels if latest_entry.n_train is None else 0
        )
        n_pending_labels += usable_sites(
            revisions.filter(is_active()), self._factors
        ).count()
        if n_pending_labels >= self._min_new_labels:
            entry = self._challenge(
                batch + 1, n_pending_labels, latest_entry.mapping_model_no
            )
        else:
            entry = _LogEntry(
                batch + 1, latest_entry.mapping_model_no, n_pending_labels
            )
        self._record(entry, batch)

    def _challenge(
        self, model_no: int, n_new_labels: int, incumbent_no: int | None
    ) -> _LogEntry:
        factors, seed = self._factors, self._seed
        is_held_out = (
            seeded_hash("site_id", seed, "holdout") / 2.0**64 + 0.5 < TEST_SHARE
        )
        usable_df = usable_sites(self._sites.read().filter(is_active()), factors)
        with stash_scope(self._workspace.spark):
            # Caching the sites would compete for memory with the blocks read on each boosting pass.
            sites = checkpoint_to_parquet(
                usable_df.select("site_id", "label", *factors.columns)
            )
            split = split_classes(
                sites.filter(~is_held_out), "site_id", seed, test_share=0
            )
            challenger = staged_model(
                self._workspace,
                f"models/{model_no}",
                split.train,
                factors,
                self._settings,
                seed,
            )
            models = [challenger]
            if incumbent_no is not None:
                models.append(_load_model(self._workspace, incumbent_no))
            margins = posexplode(array(*(model.margin() for model in models)))
            scored_df = sites.filter(is_held_out).select(
                "label", margins.alias("position", "margin")
            )
            metrics = {
                row.position: row
                for row in summarise_margins(scored_df, ["position"]).collect()
            }

        auc, incumbent_auc = (
            metrics[position].auc if position in metrics else None
            for position in (0, 1)
        )
        is_promoted = incumbent_no is None or (auc is not None and auc > incumbent_auc)
        return _LogEntry(
            model_no=model_no,
            mapping_model_no=model_no if is_promoted else incumbent_no,
            n_new_labels=n_new_labels,
            n_train=split.n_train,
            n_test=metrics[0].n_rows if metrics else 0,
            auc=auc,
            incumbent_auc=incumbent_auc,
            is_promoted=is_promoted,
        )

    def _record(self, entry: _LogEntry, batch: int | None) -> None:
        self.log.append(
            create_local_df(self._workspace.spark, [astuple(entry)], _LOG), batch
        )


def _read_latest_log_entry(workspace: Workspace) -> _LogEntry:
    return _LogEntry(
        *workspace.table("training_log").read().orderBy(desc("model_no")).first()
    )


def _load_model(workspace: Workspace, model_no: int) -> TreeEnsemble:
    return TreeEnsemble.from_nodes(workspace.table(f"models/{model_no}").read())
