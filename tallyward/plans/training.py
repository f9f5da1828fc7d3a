"""Train on earlier months, score the most recent ones, and save the model with a quality report.

Each job writes ``model`` and ``quality`` under ``model_dir``. Neither path may already exist.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tallyward.functions.dates import period_to_month_index
from tallyward.functions.sql import is_in, literal
from tallyward.keys import PERIOD
from tallyward.models import linkage
from tallyward.models.linear import LinearModel
from tallyward.runtime import create_local_df, materialize, scratch_folder, written


def train_and_score(
    model: LinearModel,
    examples: DataFrame,
    scored_periods: Sequence[str],
    model_dir: str,
) -> DataFrame:
    """Train only on labels known before the earliest of ``scored_periods``, then score those periods."""
    examples = materialize(examples)
    training = examples.filter(
        f"label_month < {period_to_month_index(literal(min(scored_periods, default=None)))}"
    )
    model.fit(training).save(f"{model_dir}/model")
    # Score with the saved model. A freshly fitted one references the session, which is not always serializable.
    scored = model.score(
        PipelineModel.load(f"{model_dir}/model"),
        examples.filter(is_in(PERIOD, scored_periods)),
    )
    _write_quality_report(scored, model.quality(scored, training), model_dir)
    return scored


def link_providers(
    staged: DataFrame,
    providers: DataFrame,
    scored_periods: Sequence[str],
    model_dir: str,
) -> DataFrame:
    """Suggest providers for the named roster rows in ``scored_periods``, using match statistics from earlier months."""
    with scratch_folder(staged.sparkSession, "linkage") as scratch:
        rows = written(
            linkage.get_named_roster_rows(staged, providers), f"{scratch}/rows"
        )
        candidates = written(
            linkage.find_candidates(rows, providers), f"{scratch}/candidates"
        )
        training = rows.filter(
            f"{PERIOD} < {literal(min(scored_periods, default=None))}"
        )
        match_stats = written(
            linkage.fit_match_statistics(candidates, training), f"{model_dir}/model"
        )
        suggestions = materialize(
            linkage.suggest_npis(
                rows.filter(is_in(PERIOD, scored_periods)), candidates, match_stats
            )
        )
    _write_quality_report(suggestions, linkage.compute_accuracy(suggestions), model_dir)
    return suggestions


def _write_quality_report(
    scored: DataFrame, metrics: Mapping[str, float | None], model_dir: str
) -> None:
    report = create_local_df(
        scored.sparkSession, [metrics], ", ".join(f"{name} double" for name in metrics)
    )
    report.write.json(f"{model_dir}/quality", ignoreNullFields=False)
