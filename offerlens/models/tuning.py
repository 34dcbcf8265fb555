"""Bayesian optimization of tree hyperparameters (Snoek et al., NIPS 2012).

Every trial is a distributed cross-validation on the same folds. Between trials, a Gaussian
process fitted to the trial log selects the settings with the highest expected improvement.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from offerlens.models.trees import CrossValidationCurve, TreeFolds, TreeSettings
from offerlens.session import create_report_df, run_together

# Lower and upper bounds of each hyperparameter. Integer bounds produce integer samples.
SEARCH_SPACE = {
    "trees": (100, 300),
    "learning_rate": (0.01, 1.0),
    "feature_fraction": (0.1, 0.9),
    "max_depth": (5, 9),
    "min_split_gain": (0.001, 0.1),
    "min_child_weight": (5.0, 50.0),
}

# Each guided trial maximizes expected improvement over this many random candidates.
NUM_CANDIDATES = 2_000


@dataclass(frozen=True)
class TreeSearch:
    """Search space and trial budget. Each concurrent fit caches its own training data."""

    random_trials: int = 15
    guided_trials: int = 25
    folds: int = 5
    seed: int = 0
    space: Mapping[str, tuple[float, float]] = field(default_factory=SEARCH_SPACE.copy)
    concurrent_fits: int = 6

    def draw(self, num_samples: int, rng: np.random.Generator) -> list[TreeSettings]:
        """Draw distinct settings by Latin hypercube sampling, so even a few cover every range."""
        columns = []
        for low, high in self.space.values():
            quantiles = (
                rng.permutation(num_samples) + rng.random(num_samples)
            ) / num_samples
            if isinstance(low, int):
                columns.append(
                    (low + quantiles * (high - low + 1)).astype(int).tolist()
                )
            else:
                columns.append((low + quantiles * (high - low)).tolist())
        samples = [dict(zip(self.space, row)) for row in zip(*columns)]
        return list(
            dict.fromkeys(TreeSettings(seed=self.seed, **params) for params in samples)
        )

    def position(self, settings: TreeSettings) -> list[float]:
        """Min-max scale the settings to [0, 1] using the bounds of the search space."""
        return [
            (getattr(settings, name) - low) / (high - low or 1)
            for name, (low, high) in self.space.items()
        ]


@dataclass(frozen=True)
class Trial:
    """Evaluated settings, with their best cross-validated normalized entropy and boosting round."""

    phase: str
    settings: TreeSettings
    cv_ne: float | None
    best_round: int | None

    @property
    def score(self) -> float:
        """The normalized entropy, or 1.0 (a constant prediction) if no fold had both labels."""
        return 1.0 if self.cv_ne is None else self.cv_ne


@dataclass(frozen=True)
class TrialLog:
    """All trials of a search, in the order in which they were chosen."""

    trials: list[Trial]

    @property
    def best(self) -> Trial:
        """The trial with the lowest score. Ties go to the earliest trial."""
        return min(self.trials, key=lambda trial: trial.score)

    @property
    def winning_settings(self) -> TreeSettings:
        """The best trial's settings, with the tree count set to its best boosting round."""
        return replace(
            self.best.settings, trees=self.best.best_round or self.best.settings.trees
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial. `num_leaves` is null because MLlib only limits tree depth."""
        records = [
            (
                trial_number,
                trial.phase,
                trial.settings.trees,
                trial.settings.learning_rate,
                trial.settings.feature_fraction,
                trial.settings.max_depth,
                None,
                trial.settings.min_split_gain,
                trial.settings.min_child_weight,
                trial.best_round,
                trial.cv_ne,
                trial is self.best,
            )
            for trial_number, trial in enumerate(self.trials, start=1)
        ]
        return create_report_df(
            spark,
            records,
            "trial int, phase string, trees int, learning_rate double, feature_fraction double,"
            " max_depth int, num_leaves int, min_split_gain double, min_child_weight double,"
            " best_round int, cv_ne double, is_best boolean",
        )


def tune_trees(
    df: DataFrame, features: Sequence[str], search: TreeSearch = TreeSearch()
) -> TrialLog:
    """Run the random trials concurrently, then the guided trials sequentially."""
    folds = TreeFolds(df, features, search.folds, search.seed)
    parallelism = max(folds.fits_at_once(search.concurrent_fits) // search.folds, 1)
    with folds.curves(search.concurrent_fits) as cross_validate:
        return _run_trials(df.sparkSession, search, cross_validate, parallelism)


def _run_trials(
    spark: SparkSession,
    search: TreeSearch,
    cross_validate: Callable[[TreeSettings], CrossValidationCurve],
    parallelism: int,
) -> TrialLog:
    rng = np.random.default_rng(search.seed)

    def run_trial(phase: str, settings: TreeSettings) -> Trial:
        return Trial(phase, settings, *cross_validate(settings).best)

    initial_settings = search.draw(search.random_trials, rng)
    trials = run_together(
        spark, lambda s: run_trial("random", s), initial_settings, parallelism
    )
    for _ in range(search.guided_trials):
        evaluated = [trial.settings for trial in trials]
        candidates = [
            sample
            for sample in search.draw(NUM_CANDIDATES, rng)
            if sample not in evaluated
        ]
        if not candidates:
            break
        improvements = expected_improvement(
            np.array([search.position(settings) for settings in evaluated]),
            np.array([trial.score for trial in trials]),
            np.array([search.position(settings) for settings in candidates]),
        )
        trials.append(run_trial("guided", candidates[int(improvements.argmax())]))
    return TrialLog(trials)


def expected_improvement(
    evaluated: np.ndarray, scores: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each candidate's expected improvement on the lowest score, in standard deviations."""
    scores = (scores - scores.mean()) / (scores.std() or 1)
    noise = 1e-3 * np.eye(len(evaluated))
    cross_covariance = _matern_kernel(evaluated, candidates)
    weights = np.linalg.solve(
        _matern_kernel(evaluated, evaluated) + noise, cross_covariance
    )
    posterior_std = np.sqrt(
        np.maximum(1 - (weights * cross_covariance).sum(axis=0), 1e-12)
    )
    z_scores = (scores.min() - scores @ weights) / posterior_std
    normal = NormalDist()
    return posterior_std * np.array(
        [z * normal.cdf(z) + normal.pdf(z) for z in z_scores]
    )


def _matern_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Matern 5/2 kernel, with a length scale near the typical unit-cube distance."""
    length_scale = 0.4 * np.sqrt(left.shape[1])
    distance = (
        np.sqrt(5) * np.linalg.norm(left[:, None] - right[None], axis=2) / length_scale
    )
    return (1 + distance + distance**2 / 3) * np.exp(-distance)
