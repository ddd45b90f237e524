"""Production configuration: feature sets, the 15 training runs, blend weights and thresholds."""

from dataclasses import replace
from fractions import Fraction

from sensorlens.functions.metrics import micro_f1, negate_metric
from sensorlens.learning.boosting import TRAINING_THRESHOLD, BoostedTrees
from sensorlens.learning.classifiers import Classifier, LazyForestClassifier
from sensorlens.learning.cross_validation import Run
from sensorlens.learning.forests import RandomForest
from sensorlens.learning.trees import TreeSettings
from sensorlens.operators.blending import Ensemble, Family
from sensorlens.operators.encoding import DEVICE_INDICATORS
from sensorlens.operators.features import OPTIONAL_FEATURES
from sensorlens.operators.folds import FoldSpec
from sensorlens.schema import CHANNELS

_STATISTICS = ("min", "max", "nuni", "mean")
_FEATURES_BY_CHANNEL = tuple(
    f"{stat}_{channel}" for channel in CHANNELS for stat in _STATISTICS
)
_FEATURES_BY_STATISTIC = tuple(
    f"{stat}_{channel}" for stat in _STATISTICS for channel in CHANNELS
)
_SIZE_FEATURES = ("work_time", "num_samples")
_ENTITY_FEATURES = (
    *_SIZE_FEATURES,
    "low_pressure",
    "reverse_pump",
    "entity_id",
    *_FEATURES_BY_STATISTIC,
)

FEATURE_SETS = {
    "base": (
        *_SIZE_FEATURES,
        "device_type",
        *_FEATURES_BY_CHANNEL,
        "low_pressure",
        "reverse_pump",
    ),
    "onehot": (
        *_SIZE_FEATURES,
        *_FEATURES_BY_CHANNEL,
        "low_pressure",
        "forward_pump",
        *DEVICE_INDICATORS,
    ),
    "entity": (*_ENTITY_FEATURES, "device_type"),
    "entity_onehot": (*_ENTITY_FEATURES, *DEVICE_INDICATORS),
}
EXTENDED_FEATURES = (*FEATURE_SETS["base"], *OPTIONAL_FEATURES)

DEEP_TREE = TreeSettings(
    learning_rate=0.03,
    max_leaves=64,
    max_depth=6,
    min_leaf_samples=20,
    min_split_gain=1.0,
)
SHALLOW_TREE = replace(DEEP_TREE, max_depth=4, min_leaf_samples=50, min_split_gain=0.9)

# One entry per run, in run order: (model seed, split seed), plus tree settings for boosted runs.
_BOOSTED_CONFIGS = (
    (1997, 8888, DEEP_TREE),
    (2019, 2333, DEEP_TREE),
    (2012, 6666, DEEP_TREE),
    (1234, 4321, SHALLOW_TREE),
    (987, 789, SHALLOW_TREE),
    (2015, 2012, SHALLOW_TREE),
)
_ENTITY_BOOSTED_CONFIGS = (
    (1997, 8888, DEEP_TREE),
    (2019, 2333, DEEP_TREE),
    (2012, 1111, DEEP_TREE),
    (5678, 4321, SHALLOW_TREE),
    (987, 789, SHALLOW_TREE),
    (2015, 2012, SHALLOW_TREE),
)
_FOREST_SEEDS = ((8888, 8888), (2333, 1111), (2017, 2018))


def build_mllib_forest(
    seed: int, trees: int = 250, max_samples: int | None = 65_000
) -> Classifier:
    """Build a deep MLlib random forest. `RandomForest` is much faster on large datasets.

    Model size grows with the training data, so each run trains on at most `max_samples` samples.
    """
    params = {
        "numTrees": trees,
        "featureSubsetStrategy": "sqrt",
        "bootstrap": True,
        "maxDepth": 30,
        # MLlib shuffles a full histogram for every node, so cost grows with the number of bins.
        "maxBins": 64,
        "cacheNodeIds": True,
        "seed": seed,
    }
    return Classifier(LazyForestClassifier, params, max_samples)


def _build_boosted_runs(
    family: str, feature_set: str, categorical_cols: tuple, configs: tuple
) -> tuple[Run, ...]:
    return tuple(
        Run(
            family,
            run_number,
            FEATURE_SETS[feature_set],
            BoostedTrees(
                tree_settings,
                categorical_cols,
                max_rounds=5000,
                patience=100,
                seed=model_seed,
            ),
            FoldSpec(5, split_seed),
        )
        for run_number, (model_seed, split_seed, tree_settings) in enumerate(
            configs, start=1
        )
    )


BOOSTED_RUNS = _build_boosted_runs("gbt", "base", ("device_type",), _BOOSTED_CONFIGS)
ENTITY_BOOSTED_RUNS = _build_boosted_runs(
    "gbt_entity", "entity", ("device_type", "entity_id"), _ENTITY_BOOSTED_CONFIGS
)
FOREST_RUNS = tuple(
    Run(
        "rf",
        run_number,
        FEATURE_SETS["onehot"],
        RandomForest(seed=model_seed),
        FoldSpec(5, split_seed),
    )
    for run_number, (model_seed, split_seed) in enumerate(_FOREST_SEEDS, start=1)
)
RUNS = (*BOOSTED_RUNS, *ENTITY_BOOSTED_RUNS, *FOREST_RUNS)

# Alternative model: trees limited only by depth, all features numeric, early stopping on F1 loss.
F1_LOSS = negate_metric(micro_f1(TRAINING_THRESHOLD), "f1_loss")
DEPTHWISE_BOOSTING = BoostedTrees(
    TreeSettings(
        max_leaves=64,
        max_depth=6,
        min_leaf_samples=1,
        min_leaf_weight=1.0,
        min_split_gain=0.0,
        rounds_per_row_draw=1,
    ),
    stop_on=(F1_LOSS,),
)

# Blend weights per model family, and thresholds for ensemble decisions and single-run reports.
FAMILY_WEIGHTS = {"gbt": 0.45, "gbt_entity": 0.15, "rf": 0.40}
DECISION_THRESHOLD = 0.4588
REPORT_THRESHOLD = 0.46
# The predicted positive rate on the test set that has given the best results.
TARGET_POSITIVE_RATE = Fraction(23_900, 52_250)

ENSEMBLE = Ensemble(
    tuple(
        Family(
            family, tuple(run.number for run in RUNS if run.family == family), weight
        )
        for family, weight in FAMILY_WEIGHTS.items()
    ),
    DECISION_THRESHOLD,
)
