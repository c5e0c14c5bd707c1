"""A common interface for fitting, saving and loading the three classifier families."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from paysieve.models import boosting, forest, logistic
from paysieve.models.scoring import Model
from paysieve.models.training import TrainingSet, Trial
from paysieve.sources.outputs import Version


@dataclass(frozen=True)
class ModelFamily:
    """The training function and default tuning configuration for one type of classifier.

    ``candidates`` takes an optional count. ``parameters`` lists the name and SQL type of each tuned hyperparameter.
    """

    name: str
    model_type: type[Model]
    default_settings: Any
    fit_trials: Callable[[TrainingSet, Sequence[Trial]], Iterator[dict[Trial, Model]]]
    candidates: Callable[..., list]
    fold_count: int
    parameters: str

    def fit(self, training: TrainingSet, settings: Any = None) -> Model:
        """Fit one model on the full training set."""
        trial = Trial(settings or self.default_settings)
        (models_by_trial,) = self.fit_trials(training, [trial])
        return models_by_trial[trial]


LOGISTIC = ModelFamily(
    name="logistic",
    model_type=logistic.LogisticModel,
    default_settings=logistic.LogisticSettings(),
    fit_trials=logistic.fit_trials,
    candidates=logistic.candidates,
    fold_count=5,
    parameters="c double",
)
FOREST = ModelFamily(
    name="forest",
    model_type=forest.ForestModel,
    default_settings=forest.ForestSettings(),
    fit_trials=forest.fit_trials,
    candidates=forest.candidates,
    fold_count=3,
    parameters=(
        "trees int, max_features string, max_depth int, min_split_rows int, min_leaf_rows int, "
        "bootstrap boolean, criterion string"
    ),
)
BOOSTED = ModelFamily(
    name="boosted",
    model_type=boosting.BoostedModel,
    default_settings=boosting.BoostingSettings(),
    fit_trials=boosting.fit_trials,
    candidates=boosting.candidates,
    fold_count=3,
    parameters="max_depth int, min_leaf_weight int, min_split_gain double, feature_share double",
)
FAMILIES = {family.name: family for family in (LOGISTIC, FOREST, BOOSTED)}


def save_model(model: Model, version: Version) -> None:
    """Save a model and its family name to an open output version."""
    (family_name,) = [
        family.name
        for family in FAMILIES.values()
        if isinstance(model, family.model_type)
    ]
    version.write_json("model.json", {"family": family_name})
    model.save(version)


def load_model(version: Version) -> Model:
    """Load a model saved by ``save_model``."""
    return FAMILIES[version.read_json("model.json")["family"]].model_type.load(version)
