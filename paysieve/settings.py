"""User-configurable job settings. Each field is also exposed as a CLI option."""

from dataclasses import dataclass, field, replace

from paysieve.models.binning import MAX_BINS
from paysieve.models.families import ModelFamily
from paysieve.models.search import METRICS
from paysieve.operators.features import MAX_LEVELS
from paysieve.operators.profile import MAX_MISSING_FRACTION
from paysieve.operators.splits import FIT_FRACTION


def _cli_option(default: object, help_text: str, **argparse_kwargs: object):
    return field(default=default, metadata={"help": help_text, **argparse_kwargs})


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for preprocessing raw payments into fit, validation and test sets."""

    max_missing: float = _cli_option(
        MAX_MISSING_FRACTION,
        "drop columns that more than this share of the rows miss",
        type=float,
    )
    fit_share: float = _cli_option(
        float(FIT_FRACTION),
        "fit on this earliest share of the labelled rows",
        type=float,
    )
    max_levels: int = _cli_option(
        MAX_LEVELS, "stop if the text columns have more levels than this", type=int
    )
    leak_free: bool = _cli_option(
        False, "learn the preparation from the fit rows alone", action="store_true"
    )

    def __post_init__(self) -> None:
        if not (0 <= self.max_missing <= 1 and 0 < self.fit_share <= 1):
            raise ValueError("max_missing must lie in [0, 1], and fit_share in (0, 1].")


@dataclass(frozen=True)
class JobSettings(PreparationSettings):
    """Settings for preprocessing and hyperparameter search."""

    candidate_count: int | None = _cli_option(
        None, "how many settings to try: 10 penalties or 100 kinds of tree", type=int
    )
    fold_count: int | None = _cli_option(
        None, "how many folds to score them on: 5, or 3 for trees", type=int
    )
    metric: str = _cli_option(
        "accuracy", "what to choose the settings by", choices=METRICS
    )
    max_bins: int = _cli_option(
        MAX_BINS,
        "how many quantile bins trees cut each feature into, 255 at most",
        type=int,
    )

    def folds(self, family: ModelFamily) -> int:
        """Return the number of cross-validation folds for this model family."""
        return self.fold_count or family.fold_count

    def candidates(self, family: ModelFamily) -> list:
        """Return the hyperparameter candidates to evaluate for this model family."""
        param_sets = (
            family.candidates(self.candidate_count)
            if self.candidate_count
            else family.candidates()
        )
        return [
            (
                replace(params, max_bins=self.max_bins)
                if hasattr(params, "max_bins")
                else params
            )
            for params in param_sets
        ]
